"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes, and how common each pair is.

Texts are shuffled whole, so each different one is tokenized and aligned once, with the number of its copies as weight.
Tokens of both sides are linked where their bytes overlap. Blocks of texts keep their links by place in the block's own
list of pairs; only these lists meet the counts of the whole corpus, and what a text's links add up to follows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.llm.encoding import load_tokenizer, stretches
from tempora.llm.shared import text_key, written
from tempora.llm.words import slices

#: Bytes of text whose pairs are counted together before they are shuffled.
BLOCK_BYTES = 1 << 22
#: Stretches that one Python worker remembers; beyond it, it starts afresh.
REMEMBERED = 300_000
_NAMES = ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
_TEXT = pa.struct([("key", pa.binary()), *((n, pa.int64()) for n in _NAMES[1:5]), ("groups_sha256", pa.string())])


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100 on."""
    printable = [b for b in range(256) if chr(b).isprintable() and b != 32 and b != 0xAD]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _parts(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of all members of the stretches that begin at ``values`` and have ``sizes`` members."""
    return np.arange(sizes.sum()) + np.repeat(values - (np.cumsum(sizes) - sizes), sizes)


class Aligner:
    """Aligns texts stretch by stretch: both tokenizers treat what lies between single blanks independently.

    Per stretch it remembers the numbers of tokens, groups and links, the groups as text, and its pairs of ids.
    """

    def __init__(self, definition: str, model: bytes):
        self.a, cuts = load_tokenizer(definition, special=False)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        alphabet, pieces = byte_alphabet(), [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.cuts = cuts and not any(re.search("[^▁]▁", x) for x in pieces)
        self.bytes_a = [bytes(alphabet.get(c, 63) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        self.sizes_a, self.sizes_b = np.array([*map(len, self.bytes_a)]), np.array([*map(len, self.bytes_b)])
        most = max(len(self.bytes_a), len(self.bytes_b))
        self.shown = np.array([f"{i}{end}" for end in ",|;" for i in range(most)], object).reshape(3, most)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts, self.first, self.pairs = np.zeros((0, 4), np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def learn(self, new: list[str]) -> None:
        """Align new stretches, each of which starts with a blank; those whose bytes a side changes have no groups."""
        ids_a = [e.ids for e in self.a.encode_batch_fast(new, add_special_tokens=False)]
        ids_b = self.b.encode([s[1:] for s in new], num_threads=1)
        same = np.array([b"".join(map(self.bytes_a.__getitem__, x)) == b"".join(map(self.bytes_b.__getitem__, y)) == s.encode()
                         for s, x, y in zip(new, ids_a, ids_b)], bool)
        kept = [i for i, ok in enumerate(same) if ok]
        borders = np.cumsum([0] + [len(new[i].encode()) for i in kept])[1:]
        a = np.array([t for i in kept for t in ids_a[i]], np.int64)
        b = np.array([t for i in kept for t in ids_b[i]], np.int64)
        end_a, end_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        common, every = np.intersect1d(end_a, end_b), np.union1d(end_a, end_b)
        # Bytes between two neighbouring ends belong to one token of either side: one link each.
        pairs = a[np.searchsorted(end_a, every)] << 32 | b[np.searchsorted(end_b, every)]
        counts = np.zeros((len(new), 4), np.int64)
        for k, ends in enumerate((end_a, end_b, common, every)):
            counts[kept, k] = np.diff(np.searchsorted(ends, borders, "right"), prepend=0)
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        last = lambda group: np.append(group[1:] != group[:-1], True)[:len(group)].astype(int)
        texts = np.concatenate([self.shown[last(group_a), a], self.shown[2 * last(group_b), b]])
        texts = texts[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].tolist()
        ends = np.cumsum(counts[:, 0] + counts[:, 1]).tolist()
        self.known.update((s, len(self.groups) + i if same[i] else -1) for i, s in enumerate(new))
        self.groups += ["".join(texts[i:j]) for i, j in zip([0, *ends], ends)]
        self.counts = np.concatenate([self.counts, counts])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts[:, 3])])
        self.pairs = np.concatenate([self.pairs, pairs])

    def block(self, keys: pa.Array, texts: list[str], copies: np.ndarray) -> dict[str, pa.Array]:
        """One row for a block of texts: measures per text, its stretches, their pairs, and how many documents hold each pair."""
        if len(self.known) > REMEMBERED:
            self.forget()
        cuts = [[" " + s for s in (stretches(t) if self.cuts else [t])] if t else [] for t in texts]
        self.learn([s for s in dict.fromkeys(s for c in cuts for s in c) if s not in self.known])
        found = [[*map(self.known.__getitem__, c)] for c in cuts]
        found = [[] if -1 in c else c for c in found]
        shown = ["".join(map(self.groups.__getitem__, c))[:-1] for c in found]
        sizes = np.array([*map(len, found)])
        used, place = np.unique(np.array([i for c in found for i in c], np.int64), return_inverse=True)
        text = np.repeat(np.arange(len(texts)), sizes)
        totals = np.stack([np.bincount(text, self.counts[used, k][place], len(texts)) for k in range(4)]).astype(np.int64)

        width = self.counts[used, 3]
        pairs, pair = np.unique(self.pairs[_parts(self.first[used], width)], return_inverse=True)
        begins = np.cumsum(width) - width
        # Each text holds a pair once, however many of its stretches do.
        once = np.unique(text * len(used) + place)
        holder, own = once // max(1, len(used)), once % max(1, len(used))
        once = np.unique(np.repeat(holder, width[own]) * len(pairs) + pair[_parts(begins[own], width[own])])
        held = np.bincount(once % max(1, len(pairs)), copies[once // max(1, len(pairs))], len(pairs)).astype(np.int64)
        rows = pa.StructArray.from_arrays([keys, *map(pa.array, totals), pa.array([hashlib.sha256(s.encode()).hexdigest() if s else "" for s in shown])], _NAMES)
        return {"texts": rows, "sizes": pa.array(sizes, pa.int32()), "stretches": pa.array(place, pa.int32()), "widths": pa.array(width, pa.int32()),
                "links": pa.array(pair, pa.int32()), "pairs": pa.array(pairs, pa.int64()), "held": pa.array(held, pa.int64())}


@lru_cache(maxsize=2)
def aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per pair of tokenizers and Python worker."""
    return Aligner(definition, model)


def align_tokens(docs: DataFrame, tokenizer: str, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file (side A), ``model`` that of a SentencePiece
    ``.model`` file (side B). Both encode a blank and the text, special strings as plain text. A pair of ids counts the
    rows that hold it linked, copies included; ``count_sum`` adds this up over links, and ``n_best`` counts links
    whose pair is the most common one of its A id, ties included. A text that is NULL, empty or changed by a tokenizer
    has no tokens. Rows with NULL or repeated ids each keep their row; other columns are ignored.
    """
    spark = docs.sparkSession
    given = spark.sparkContext.broadcast((tokenizer, model))
    kinds = {"block": "binary", "texts": "array<struct<key:binary,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>", "sizes": "array<int>",
             "stretches": "array<int>", "widths": "array<int>", "links": "array<int>", "pairs": "array<long>", "held": "array<long>"}

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1), BLOCK_BYTES):
                key, body, copies = (c[i:j] for c in batch.columns)
                row = {"block": key[:1]} | aligner(*given.value).block(key, body.to_pylist(), copies.to_numpy())
                columns = [row["block"], *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in [*row.values()][1:])]
                yield pa.RecordBatch.from_arrays(columns, [*kinds])

    # The shuffle goes by the text itself: its copies meet, counted on the way.
    texts = docs.groupBy(F.coalesce(text, F.lit("")).alias("body")).agg(F.count("*").alias("copies"))
    blocks = written(texts.select(text_key("body").alias("key"), "body", "copies").mapInArrow(aligned, ", ".join(f"{k} {v}" for k, v in kinds.items())), "aligned")

    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "p")).select("block", "place", "p.pairs", "p.held")
    counts = pairs.groupBy("pairs").agg(F.sum("held").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.shiftright("pairs", 32)))
    counts = written(counts.withColumn("best", F.col("total") == most), "pairs")
    told = pairs.hint("merge").join(counts, "pairs").groupBy("block").agg(F.collect_list(F.struct("place", "total", "best")).alias("told"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows, sizes, stretches, widths, links, told = (c[i].values for c in batch.columns)
                place, total, best = (told.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                sums = []
                for values in (best, total):
                    by_place = np.zeros(len(place), np.int64)
                    by_place[place] = values
                    # Running sums turn values of pairs into those of stretches, and these into those of texts.
                    for members, length in ((links, widths), (stretches, sizes)):
                        run = np.concatenate([[0], np.cumsum(by_place[members.to_numpy()])])
                        by_place = np.diff(run[np.cumsum(np.concatenate([[0], length.to_numpy()]))])
                    sums.append(pa.array(by_place))
                yield pa.RecordBatch.from_arrays([*rows.flatten(), *sums], [*_NAMES, "n_best", "count_sum"])

    sides = blocks.select("block", "texts", "sizes", "stretches", "widths", "links").hint("merge").join(told, "block", "left").drop("block")
    sides = sides.withColumn("told", F.coalesce("told", F.array().cast("array<struct<place:int,total:long,best:boolean>>")))
    measures = written(sides.mapInArrow(summed, "key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"), "measures")
    rows = docs.select(F.col(doc_id).alias("id"), text_key(text).alias("key"))
    return rows.hint("merge").join(measures, "key").select(F.col("id").alias(doc_id), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
