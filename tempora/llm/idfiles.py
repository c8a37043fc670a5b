"""Token ids of a corpus in compact binary files, in the order of the documents' ids.

Ids are packed by Simple-8b: the upper four bits of each 64-bit word say how many ids of which width share the
other 60. Ids that need more than 60 bits stand in a list of their own, and an escape word holds their place in it.
Every ``BLOCK`` ids start a new word whose place the file lists, so any stretch can be read alone. Words don't depend
on their neighbours: NumPy packs and unpacks all words of one kind at once.

A file holds, as little-endian 64-bit integers: a mark, the file's two ordinals, the numbers of documents, ids, words and
escaped ids; then each document's id, whether it has one, and where its ids end; the first word of each block; the
words; the escaped ids. Spark's text writer adds the line feed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.llm.encoding import encoder
from tempora.llm.words import slices

#: Ids that share a word, and their bits, by selector. Selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 4096
#: Ids after which a file is full; it ends with the slice of documents that reaches them.
FILE_IDS = 1 << 24
_MARK = int.from_bytes(b"IDS-S8B1", "little")
_CHUNK = 256 * BLOCK


def _runs(fits: np.ndarray, n: int) -> np.ndarray:
    """Whether ``n`` true values in a row start at each place of each block."""
    length = 1
    while length < n:
        step = min(length, n - length)
        longer = np.zeros_like(fits)
        longer[:, :-step] = fits[:, :-step] & fits[:, step:]
        fits, length = longer, length + step
    return fits


def _pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the place of each block's first word, and escaped ids, for a bounded number of ids."""
    place = np.arange(len(ids))
    narrowest = np.full(-(-len(ids) // BLOCK) * BLOCK, len(WIDTHS), np.uint8)
    narrowest[:len(ids)] = 1 + np.searchsorted(np.uint64(1) << WIDTHS[1:].astype(np.uint64), ids, "right")
    selector = np.zeros(len(narrowest), np.uint8)
    for s in range(len(COUNTS) - 1, 0, -1):
        np.copyto(selector, s, where=_runs(narrowest.reshape(-1, BLOCK) <= s, COUNTS[s]).ravel())
    # All blocks advance together, each by the ids of its next word.
    at, starts = np.arange(0, len(ids), BLOCK), []
    while len(at):
        starts.append(at)
        at = at + COUNTS[selector[at]]
        at = at[(at % BLOCK > 0) & (at < len(ids))]
    starts = np.sort(np.concatenate(starts)) if starts else place
    selector = selector[starts]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector[selector > 0]):
        own, lane = selector == s, np.arange(COUNTS[s])
        words[own] |= np.bitwise_or.reduce(ids[starts[own][:, None] + lane] << (lane * WIDTHS[s]).astype(np.uint64), axis=1)
    escaped = ids[starts[selector == 0]]
    words[selector == 0] = np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(starts, np.arange(0, len(ids), BLOCK)), escaped


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the place of each block's first word, and escaped ids, for unsigned 64-bit ids."""
    words, blocks, escaped = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    count = escapes = 0
    for i in range(0, len(ids), _CHUNK):
        w, b, e = _pack(ids[i:i + _CHUNK].astype(np.uint64))
        w[w >> np.uint64(60) == 0] += np.uint64(escapes)
        words.append(w), blocks.append(b + count), escaped.append(e)
        count, escapes = count + len(w), escapes + len(e)
    return np.concatenate(words), np.concatenate(blocks), np.concatenate(escaped)


def unpack(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The ids of whole words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    ids = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for s in np.unique(selector):
        own, lane = selector == s, np.arange(COUNTS[s])
        values = words[own][:, None] >> (lane * WIDTHS[s]).astype(np.uint64) & np.uint64((1 << int(WIDTHS[s])) - 1)
        ids[(ends[own] - COUNTS[s])[:, None] + lane] = values if s else escaped[values.astype(np.int64)]
    return ids


class IdFile:
    """One file's documents: ``doc_ids`` (None where NULL) and ``ends`` (ids up to each document's last)."""

    def __init__(self, content: bytes):
        data = np.frombuffer(content, "<u8", len(content) // 8)
        mark, part, number, docs, self.size, words, escaped = map(int, data[:7])
        if mark != _MARK:
            raise ValueError("not a file of token ids")
        self.order = part, number
        doc_ids, known, ends, self.blocks, self.words, self.escaped = np.split(
            data[7:], np.cumsum([docs, docs, docs, -(-self.size // BLOCK), words]))
        self.doc_ids = pa.array(doc_ids.view(np.int64), mask=known == 0)
        self.ends = ends.astype(np.int64)

    @staticmethod
    def content(order: tuple[int, int], doc_ids: list[int | None], ids: np.ndarray, ends: np.ndarray) -> bytes:
        words, blocks, escaped = pack(ids)
        head = [_MARK, *order, len(doc_ids), len(ids), len(words), len(escaped)]
        known = np.array([i or 0 for i in doc_ids], np.int64).view(np.uint64)
        return b"".join(np.asarray(x).astype("<u8").tobytes() for x in (head, known, [i is not None for i in doc_ids], ends, blocks, words, escaped))

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to before ``end``, decoded from their blocks alone."""
        first, last = start // BLOCK, -(-end // BLOCK)
        stop = self.blocks[last] if last < len(self.blocks) else len(self.words)
        return unpack(self.words[int(self.blocks[first]):int(stop)], self.escaped)[start - first * BLOCK:end - first * BLOCK] if end > start else self.words[:0]


def write_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and write the ids below ``path`` in ascending order of the documents' ids.

    ``tokenizer`` is the content of a tokenizer's JSON file. A NULL or empty text is only its end. NULL ids come first,
    repeated ids by a hash of their texts; rows equal in both are alike. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("body"), F.xxhash64(text).alias("tie"))
    rows = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "body")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, size, held = TaskContext.get().partitionId(), 0, 0, []

        def file() -> pa.RecordBatch:
            counts = np.concatenate([n for _, _, n in held])
            content = IdFile.content((part, number), [i for own, _, _ in held for i in own], np.concatenate([x for _, x, _ in held]), np.cumsum(counts))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["file"])

        for batch in batches:
            for a, b in slices(batch.column(1), 1 << 20):
                ids, ends = encoder(tokenizer).encode(batch.column(1)[a:b])
                counts = np.diff(ends, prepend=0) + 1
                held.append((batch.column(0)[a:b].to_pylist(), np.insert(ids, ends, end_id), counts))
                size += counts.sum()
                if size >= FILE_IDS:
                    yield file()
                    number, size, held = number + 1, 0, []
        if held:
            yield file()

    rows.mapInArrow(packed, "file binary").select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and its ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = np.array([np.frombuffer(x.as_py(), "<u8")[1:5] for x in batch.column(0)], np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([pa.array(heads[:, k]) for k in (0, 1, 3)], ["part", "number", "size"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "number", "doc_id", "begin", "n_tokens", "ids"]
        for batch in batches:
            for content in batch.column(0):
                file = IdFile(content.as_py())
                begins = np.concatenate([[0], file.ends[:-1]])
                at = 0
                while at < len(begins):
                    to = max(at + 1, int(np.searchsorted(file.ends, begins[at] + _CHUNK, "right")))
                    edges = np.concatenate([begins[at:to], file.ends[to - 1:to]]) - begins[at]
                    ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer(edges * 4), pa.py_buffer(
                        file.ids(int(begins[at]), int(file.ends[to - 1])).astype("<u4"))]).cast(pa.binary())
                    whole = [pa.array(np.full(to - at, k)) for k in file.order]
                    yield pa.RecordBatch.from_arrays([*whole, file.doc_ids[at:to], pa.array(begins[at:to]), pa.array(np.diff(edges)), ids], names)
                    at = to

    files = spark.read.format("binaryFile").load(path).select("content")
    # One small row per file: its place in the corpus needs the sizes of all files before it.
    heads = files.select(F.substring("content", 1, 56).alias("head")).mapInArrow(sizes, "part long, number long, size long")
    before = F.sum("size").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    heads = heads.select("part", "number", F.coalesce(before, F.lit(0)).alias("before"))
    found = files.mapInArrow(documents, "part long, number long, doc_id long, begin long, n_tokens long, ids binary")
    return found.join(F.broadcast(heads), ["part", "number"]).select("doc_id", (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids")
