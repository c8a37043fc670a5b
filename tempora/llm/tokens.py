"""Token counts of a SentencePiece BPE vocabulary without encoding every text.

Merges of such a model never leave a stretch of text whose borders no vocabulary entry spans. The vocabulary
is searched for entries that would span a border before a blank or beside a line feed. Where there are none,
each stretch (blanks and the word after them) has a count of its own. Those that are entries and are proven
to encode as themselves count one; only the rest is merged by the tokenizer, once per distinct stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANK = "▁"
_STRETCH = re.compile(r" +[^ \n]*|\n|[^ \n]+")
#: Distinct merged stretches that one Python worker remembers; beyond it, it starts afresh.
REMEMBERED = 400_000


class TokenCounter:
    """Counts tokens as ``SentencePieceProcessor.encode`` does, without begin and end tokens."""

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        entries = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        self.splits = not any(re.search(rf"[^{_BLANK}]{_BLANK}|.\n|\n.", x, re.S) for x in entries) and \
            self._length("\n ") == 2 and self.encoder.encode("a", out_type=str)[0][0] == _BLANK
        self.proven = self._single(entries) if self.splits else {}
        self.known = dict(self.proven)

    def _length(self, stretch: str) -> int:
        """Tokens of a stretch inside a text: a leading line feed, itself never merged, keeps the added blank away."""
        return len(self.encoder.encode("\n" + stretch)) - 2

    def _single(self, entries: list[str]) -> dict[str, int]:
        """Vocabulary entries that form a whole stretch and encode alone as exactly one token."""
        texts = [x.replace(_BLANK, " ") for x in entries if x[0] == _BLANK]
        texts = [x for x in texts if _STRETCH.fullmatch(x)]
        return {x: 1 for x, ids in zip(texts, self.encoder.encode(["\n" + x for x in texts])) if len(ids) == 3}

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; what must be merged is gathered from all of them first."""
        if not self.splits:
            return [len(self.encoder.encode(x)) if x else 0 for x in texts]
        cuts = [_STRETCH.findall(" " + x.replace(_BLANK, " ")) if x else [] for x in texts]
        used = {s for stretches in cuts for s in stretches}
        if len(self.known) > REMEMBERED:
            self.known = dict(self.proven)
        new = [s for s in used if s not in self.known]
        self.known.update((s, len(ids) - 2) for s, ids in zip(new, self.encoder.encode(["\n" + s for s in new], num_threads=1)))
        return [sum(map(self.known.__getitem__, stretches)) for stretches in cuts]


@lru_cache(maxsize=2)
def token_counter(model: bytes) -> TokenCounter:
    """One counter per model and Python worker, so that later tasks reuse what it remembers."""
    return TokenCounter(model)


def count_tokens(df: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Per row: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether they exceed ``limit``.

    ``model`` is the content of a ``.model`` file. A NULL or empty text has no bytes and no tokens. Rows with
    NULL or repeated ids each keep their row; other columns are ignored.
    """
    rows = df.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("body"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model)
        for batch in batches:
            n = [k for i in range(0, len(batch), 256) for k in counter.count(batch.column(1)[i:i + 256].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64())], ["row_id", "n_tokens"])

    kind = rows.schema["row_id"].dataType.simpleString()
    rows = rows.select(F.struct("row_id", F.octet_length(F.coalesce("body", F.lit(""))).cast("long").alias("n_bytes")).alias("row_id"), "body")
    out = rows.mapInArrow(counted, f"row_id struct<row_id:{kind},n_bytes:bigint>, n_tokens bigint")
    return out.select(F.col("row_id.row_id").alias(id_column), "row_id.n_bytes", "n_tokens",
                      (F.col("n_tokens") > limit).alias("over_limit"))
