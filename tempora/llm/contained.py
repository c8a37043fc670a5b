"""Short test items found inside long documents: MinHash containment search by size, then an exact check.

MinHash compares sets of like size, and a test item is tiny beside a long document. So items are put into
size classes (powers of two of their distinct word shingles), and for each class a document is read in
half-overlapping blocks of twice the class size. An item of the class that occurs in a document lies whole
in one of its blocks, whose set is at most a few times larger; enough of their MinHash values then agree. Every
document that shares a value with an item is checked against it by their exact word shingles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tempora.llm.words import cut, mix, run_hashes, slices, whole_runs, word_hashes

#: MinHash functions; a contained item shares no value with its block in fewer than one case in a thousand.
FUNCTIONS = 48
_FACTORS = (mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _lower(text: str) -> bytes:
    return text.encode().lower()


def _halves(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _in_pairs(x: np.ndarray) -> np.ndarray:
    """The smaller of each two neighbours; a last one without neighbour stays."""
    x = np.append(x, x[-1]) if len(x) % 2 else x
    return np.minimum(x[::2], x[1::2])


def _shingles(text: bytes, n: int) -> set[bytes]:
    words = text.split()
    return {b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)}


class ItemIndex:
    """MinHash values of one block of test items, by size class and hash function."""

    def __init__(self, items: list[tuple[object, str]], n: int, threshold: float):
        self.n, self.threshold = n, threshold
        self.items = [(i, found) for i, text in items if text and (found := _shingles(_lower(text), n))]
        classes = defaultdict(list)
        for k, (_, found) in enumerate(self.items):
            classes[1 << (len(found) - 1).bit_length()].append(k)
        self.classes = {}
        for size, members in sorted(classes.items()):
            values = np.array([self._values(self.items[k][1]) for k in members])
            order = np.argsort(values, axis=0, kind="stable")
            self.classes[size] = (np.array(members)[order], np.take_along_axis(values, order, axis=0))

    def _values(self, shingles: set[bytes]) -> np.ndarray:
        w = cut(pa.array([x.decode("utf-8", "surrogateescape") for x in sorted(shingles)]))
        hashes = _halves(run_hashes(word_hashes(w), self.n)[::self.n])
        return (hashes[:, None] * _FACTORS).min(axis=0)

    def candidates(self, texts: pa.Array) -> set[tuple[int, int]]:
        """(text, item) numbers whose MinHash values agree in some block."""
        w = cut(texts, lower=True)
        whole = whole_runs(w, self.n)
        if not self.classes or not whole.any():
            return set()
        hashes = _halves(run_hashes(word_hashes(w), self.n)[whole])
        text, found, base = w.text_of()[:len(whole)][whole], set(), min(self.classes)
        blocks = np.append(hashes, np.repeat(hashes[-1:], -len(hashes) % base)).reshape(-1, base).T.copy()
        for f, factor in enumerate(_FACTORS):
            least, length = (blocks * factor).min(axis=0), base
            for size, (members, values) in self.classes.items():
                while length < size:
                    least, length = _in_pairs(least), 2 * length
                double = np.minimum(least, np.append(least[1:], least[-1]))
                at = np.minimum(np.searchsorted(values[:, f], double), len(values) - 1)
                for block in np.flatnonzero(values[at, f] == double):
                    inside = text[block * size:(block + 2) * size]
                    same = members[values[:, f] == double[block], f]
                    found.update((t, m) for t in range(inside[0], inside[-1] + 1) for m in same)
        return found

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, object, int, int]]:
        """(text number, item id, shared shingles, the item's shingles) of each item contained enough."""
        by_text = defaultdict(list)
        for t, m in self.candidates(texts):
            by_text[t].append(m)
        for t, members in by_text.items():
            own = _shingles(_lower(texts[int(t)].as_py() or ""), self.n)
            for m in members:
                item, shingles = self.items[m]
                if (shared := len(shingles & own)) >= self.threshold * len(shingles):
                    yield t, item, shared, len(shingles)


def _indexes(items: DataFrame, item_id: str, item_text: str, shingle: int, threshold: float, block_bytes: int) -> Iterator[ItemIndex]:
    """The test items in blocks of about ``block_bytes``, so that any number of them can be sent to all tasks in turn."""
    tests = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("body")).where("body is not null")
    blocks = 1 + (tests.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // block_bytes
    for k in range(blocks):
        block = tests.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == k).collect()
        yield ItemIndex([(r["item"], r["body"]) for r in block], shingle, threshold)


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.75, shingle: int = 5, doc_id: str = "doc_id",
                    text: str = "text", item_id: str = "item_id", item_text: str = "text", block_bytes: int = 16 << 20) -> DataFrame:
    """One row per document row and test item of whose distinct shingles it holds ``threshold`` or more.

    Columns: the two ids, ``shared`` and ``item_shingles`` (counts of distinct shingles). Words are runs of
    anything but ASCII white space, A-Z in lower case. All items are held against all documents, where these lie.
    Items of fewer words than a shingle, NULL and empty texts match nothing; repeated rows each give their own;
    other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("body"))
    kinds = f"doc {rows.schema['doc'].dataType.simpleString()}, item {items.schema[item_id].dataType.simpleString()}"
    item_type = to_arrow_type(items.schema[item_id].dataType)

    def search(index: ItemIndex):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, to in slices(batch.column(1)):
                    text_at, item, shared, size = [*zip(*index.matches(batch.column(1)[at:to]))] or [()] * 4
                    ids = batch.column(0)[at:to].take(pa.array([int(t) for t in text_at], pa.int64()))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(item, item_type), pa.array(shared, pa.int64()), pa.array(size, pa.int64())],
                                                     ["doc", "item", "shared", "item_shingles"])
        return found

    parts = [rows.mapInArrow(search(index), f"{kinds}, shared bigint, item_shingles bigint")
             for index in _indexes(items, item_id, item_text, shingle, threshold, block_bytes)]
    return reduce(DataFrame.unionAll, parts).select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "shared", "item_shingles")


def without_items(docs: DataFrame, items: DataFrame, threshold: float = 0.75, shingle: int = 5, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", block_bytes: int = 16 << 20) -> DataFrame:
    """The rows of ``docs`` that hold no test item by the measure of ``contained_items``, with all their columns."""
    place = docs.columns.index(text)

    def clean(index: ItemIndex):
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, to in slices(batch.column(place)):
                    part = batch.slice(at, to - at)
                    keep = np.ones(len(part), bool)
                    keep[[int(t) for t, *_ in index.matches(part.column(place))]] = False
                    yield part.filter(pa.array(keep))
        return kept

    for index in _indexes(items, item_id, item_text, shingle, threshold, block_bytes):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
