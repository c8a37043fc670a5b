"""Groups of near-duplicate texts: an exact Jaccard join on word n-grams by rare-first prefixes.

Two sets that share three quarters of their n-grams must share one among the first quarter of either, whatever
the order. Ordering n-grams from rare to common makes these prefixes hold what few other texts have, so unlike
texts hardly meet. The order comes from counts of all n-grams in a table of fixed size.

Texts that share a prefix n-gram are candidates. They are first compared with one of them only, which settles
groups of near copies in as many comparisons as there are texts. Pairs that are still in different components
follow, if their sizes, the shared n-gram's places and small sketches of both sets leave them a chance (length,
positional and bitmap filter). The join itself applies these filters, so that unlike texts with a common n-gram
never become rows, and passes over a pair that has just met at the n-grams before. Each pair is compared once, by
its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.llm.components import components
from tempora.llm.shared import text_key, written
from tempora.llm.words import cut, mix, run_hashes, slices, whole_runs, word_hashes

#: Least and most counters of the n-gram statistics, which n-grams share by hash. Within these bounds there is one for
#: every few n-grams; the most take 4 MB where they are used. They only order n-grams: results never depend on them.
COUNTERS = 1 << 20, 1 << 22
_PART = 1 << 18
#: Bits of a set's sketch. Unlike sets of up to nearly twice as many n-grams are told apart by it.
SKETCH = 512
#: An n-gram counted this often is spread over tasks; it surely occurs in several texts.
FREQUENT = 20000
#: Size of the bitmap that keeps unneeded texts from moving.
BITS = 1 << 21
#: Rounds that compare each group of candidates with one of its texts, before all pairs left are compared.
STAR_ROUNDS = 2
#: Pairs per candidate, counted at each n-gram they share, that are few enough to end these rounds. Most never meet.
FEW_PAIRS = 200
#: N-grams before the shared one at which a pair that shares one of them is known to have met.
LOOK_BACK = 4


def grams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each n-gram; of the whole sequence where a text has fewer words."""
    w = cut(texts, lower=True)
    hashes = word_hashes(w)
    runs, whole = run_hashes(hashes, n), whole_runs(w, n)
    text, found = [w.text_of()[:len(runs)][whole]], [runs[whole]]
    count = np.diff(w.first)
    for k in range(1, n):
        few = np.flatnonzero(count == k)
        if len(few):
            text.append(few)
            found.append(mix(run_hashes(hashes, k)[w.first[few]] + np.uint64(k)))
    return np.concatenate(text), np.concatenate(found)


def _distinct(text: np.ndarray, found: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """Places of each text's distinct n-grams, ordered by text, then by ``more``, then by hash."""
    order = np.lexsort((found, *more, text))
    new = np.ones(len(order), bool)
    new[1:] = (text[order[1:]] != text[order[:-1]]) | (found[order[1:]] != found[order[:-1]])
    return order[new]


def _sketches(text: np.ndarray, found: np.ndarray, texts: int) -> np.ndarray:
    """Per text, for each class of n-grams by hash, whether their number is odd, as bits of 64-bit integers."""
    odd = np.bincount(text * SKETCH + (found >> np.uint64(32)).astype(np.int64) % SKETCH, minlength=texts * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(texts, -1)


def _measured(n: int, counters: int):
    """Each text's set size and sketch, and at the end of each task its n-gram counts in parts.

    The counts include a text's repetitions, and stop at what 16 bits hold.
    """
    names = ["key", "body", "size", "sketch", "part", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            total = np.zeros(counters, np.uint32) if total is None else total
            for a, b in slices(batch.column(1)):
                text, found = grams(batch.column(1)[a:b], n)
                kept = _distinct(text, found)
                text, found = text[kept], found[kept]
                copies = batch.column(2)[a:b].to_numpy()
                np.add.at(total, (found % counters).astype(np.int64), copies[text].astype(np.uint32))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], batch.column(1)[a:b], pa.array(np.bincount(text, minlength=b - a), pa.int64()),
                                                  pa.array(list(_sketches(text, found, b - a)), pa.list_(pa.int64())), pa.nulls(b - a, pa.int32()), pa.nulls(b - a, pa.binary())], names)
        if total is not None:
            total = np.minimum(total, 65535).astype(np.uint16)
            parts = [total[i:i + _PART].tobytes() for i in range(0, counters, _PART)]
            k = len(parts)
            yield pa.RecordBatch.from_arrays([pa.nulls(k, pa.binary()), pa.nulls(k, pa.string()), pa.nulls(k, pa.int64()), pa.nulls(k, pa.list_(pa.int64())),
                                              pa.array(range(k), pa.int32()), pa.array(parts, pa.binary())], names)
    return run


def _level(counts: np.ndarray | float) -> np.ndarray:
    """Half steps of the binary logarithm: one byte per counter is all that leaves the executors."""
    return np.round(2 * np.log2(np.asarray(counts, np.float32) + 1)).astype(np.uint8)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
            total[part] = total.get(part, 0) + np.frombuffer(counts, np.uint16).astype(np.uint32)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([_level(x).tobytes() for x in total.values()], pa.binary())], ["part", "counts"])


def _prefixes(n: int, percent: int, levels: np.ndarray, frequent: int):
    """The rarest n-grams of each text: as many as a partner must share at least one of."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                text, found = grams(batch.column(1)[a:b], n)
                counter = (found % len(levels)).astype(np.int64)
                order = _distinct(text, found, levels[counter])
                text, found, counter = text[order], found[order], counter[order]
                size = np.bincount(text, minlength=b - a)
                place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
                first = place <= size[text] - -(-percent * size[text] // 100)
                text, found, place, often = text[first], found[first], place[first], levels[counter[first]] > frequent
                keys = batch.column(0)[a:b].take(pa.array(text))
                spread = np.where(often, 1 + text % 64, 0)
                yield pa.RecordBatch.from_arrays([keys, pa.array(found.view(np.int64)), pa.array(place.astype(np.int32)), pa.array(spread.astype(np.int32))],
                                                 ["key", "gram", "place", "spread"])
    return run


@lru_cache(maxsize=64)
def _words(text: str, n: int) -> frozenset[bytes]:
    """The text's n-grams as words; kept for a while, since one text is compared with many."""
    words = text.encode().lower().split()
    return frozenset(b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def _compared(n: int, percent: int):
    """Pairs of texts with whether they are linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = _words(x.as_py(), n), _words(y.as_py(), n)
                shared = len(x & y)
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], ["a", "b", "linked"])
    return run


def _needed(percent: int, size: Column, other: Column) -> Column:
    """How many n-grams linked sets of these sizes share at least."""
    return F.ceil(percent * (size + other) / (100 + percent))


def _may_link(percent: int, x: str, y: str) -> Column:
    """Length and positional filter for two sides' size and place of a shared n-gram."""
    size, other = F.col(f"{x}.size"), F.col(f"{y}.size")
    after = F.least(size - F.col(f"{x}.place"), other - F.col(f"{y}.place"))
    return (100 * F.least(size, other) >= percent * F.greatest(size, other)) & (after >= _needed(percent, size, other))


def _alike(percent: int, x: str, y: str) -> Column:
    """Bitmap filter: where sketches differ, one set has an n-gram that the other lacks, and linked sets have few of these."""
    differing = reduce(add, (F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i])) for i in range(SKETCH // 64)))
    return (100 + percent) * differing <= (100 - percent) * (F.col(f"{x}.size") + F.col(f"{y}.size"))


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most of those whose key is not wanted, by a bitmap of fixed size.

    It only saves moving texts that a join would drop anyway; with very many wanted keys it lets all pass.
    """
    bit = F.pmod(F.xxhash64("key"), F.lit(BITS))
    found = wanted.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 32).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits")).collect()
    bitmap = np.zeros(BITS // 32, np.uint32)
    bitmap[[r["place"] for r in found]] = [r["bits"] for r in found]

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            yield batch.filter(pa.array((bitmap[at // 32] >> (at % 32).astype(np.uint32) & 1).astype(bool)))

    return texts.select("key", "body", bit.alias("bit")).mapInArrow(passing, "key binary, body string, bit bigint").drop("bit")


def near_duplicates(docs: DataFrame, percent: int = 75, n: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``n_shingles`` (set size), ``component_id``, ``text_key`` and the ``component``'s smallest key.

    Texts are linked if they share ``percent`` of the distinct word n-grams that either has; the component's id is
    the smallest id that links reach. Words are runs of anything but ASCII white space, A-Z in lower case. A text
    with fewer than ``n`` words has one n-gram, its whole sequence. Texts without words have none and link with
    nothing, each row being its own component. Rows that repeat a text belong together. NULL ids are never the
    smallest; a component of only such rows has id NULL. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("id"), text_key(text).alias("key"), F.coalesce(text, F.lit("")).alias("body"))
    ids = written(rows.select("id", "key", F.length("body").alias("length")), "rows")
    characters = ids.agg(F.sum("length")).first()[0] or 0
    counters = min(max(COUNTERS[0], 1 << (characters // 8).bit_length()), COUNTERS[1])
    # Each different text moves once, here; later steps read it from the shared folder.
    known = written(rows.groupBy("key").agg(F.first("body").alias("body"), F.count("*").alias("copies")).mapInArrow(
        _measured(n, counters), "key binary, body string, size bigint, sketch array<bigint>, part int, counts binary"), "texts")
    texts = known.where("part is null")
    levels = np.zeros(counters, np.uint8)
    for part, counts in known.where("part is not null").select("part", "counts").repartition("part").mapInArrow(_summed, "part int, counts binary").collect():
        levels[part * _PART:(part + 1) * _PART] = np.frombuffer(counts, np.uint8)
    frequent = int(_level(FREQUENT + 2 * 2 ** (np.median(levels) / 2)))

    prefixes = texts.select("key", "body").mapInArrow(_prefixes(n, percent, levels, frequent), "key binary, gram bigint, place int, spread int")
    shared = prefixes.withColumn("rows", F.count("*").over(Window.partitionBy("gram", "spread"))).where("rows > 1 or spread > 0")
    shared = shared.groupBy("key").agg(F.collect_list(F.struct("gram", "place")).alias("grams"), F.sum("rows").alias("rows"))
    marked = written(shared.hint("merge").join(texts.select("key", "size", "sketch"), "key"), "candidates")

    def compared(pairs: DataFrame) -> DataFrame:
        # Pairs and texts both grow with the input: merge joins at every size, never a broadcast of either.
        for k in ("a", "b"):
            pairs = pairs.join(marked.select(F.col("key").alias(k), F.struct("size", "sketch").alias(f"set_{k}")).hint("merge"), k)
        pairs = written(pairs.where(_alike(percent, "set_a", "set_b")).select("a", "b"), "pairs")
        bodies = _likely(texts, pairs.select(F.explode(F.array("a", "b")).alias("key")))
        side = lambda k: bodies.select(F.col("key").alias(k), F.col("body").alias(f"text_{k}")).hint("merge")
        both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
        return written(both.mapInArrow(_compared(n, percent), "a binary, b binary, linked boolean"), "links")

    # A text whose rare n-grams many others have is the likely original of its copies: the best one to compare with.
    groups = marked.select("key", "size", (F.col("rows") / F.col("size")).alias("typical"), F.inline("grams"))
    size, turn = marked.count(), 0
    done = found = None
    while True:
        last = turn == STAR_ROUNDS
        if found is None:
            members = groups.withColumn("component", F.col("key"))
        else:
            # Written, since several steps read it. N-grams whose texts are all in one component are done for good.
            known = groups.hint("merge").join(found.withColumnRenamed("node", "key"), "key", "left")
            members = written(known.withColumn("component", F.coalesce("component", "key")), "members")
            parts = members.groupBy("gram", "component").agg(F.count("*").cast("double").alias("n"), F.min("size").alias("least"))
            apart = parts.groupBy("gram").agg(((F.sum("n") ** 2 - F.sum(F.col("n") ** 2)) / 2).alias("pairs"), F.min("least").alias("least")).where("pairs > 0")
            apart = written(apart, "apart")
            left = apart.agg(F.sum("pairs")).first()[0] or 0
            if left == 0:
                break
            last = last or left <= FEW_PAIRS * size
            # A text whose n-gram comes too late for even the smallest set there has met its partners before.
            smallest = F.greatest("least", F.ceil(percent * F.col("size") / 100))
            members = members.join(apart.select("gram", "least"), "gram").where(F.col("size") - F.col("place") >= _needed(percent, F.col("size"), smallest)).drop("least")
            groups = members.drop("component")
        if last:
            # The first n-gram that two texts share has no shared one before it, so every pair still meets there.
            recent = Window.partitionBy("key").orderBy("place").rowsBetween(-LOOK_BACK, -1)
            members = members.join(marked.select("key", "sketch").hint("merge"), "key").withColumn("recent", F.collect_list("gram").over(recent))
            both = members.alias("x").join(members.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.key") < F.col("y.key"))
                                           & (F.col("x.component") != F.col("y.component")) & _may_link(percent, "x", "y") & _alike(percent, "x", "y")
                                           & ~F.arrays_overlap("x.recent", "y.recent"))
        else:
            rank = F.col("typical") if turn == 0 else F.xxhash64("key", F.lit(turn))
            centres = members.groupBy("gram").agg(F.max(F.struct(rank.alias("rank"), "key", "component", "size", "place")).alias("y"))
            both = members.alias("x").join(centres, "gram").where((F.col("x.component") != F.col("y.component")) & _may_link(percent, "x", "y"))
        pairs = both.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b"))
        pairs = pairs.distinct() if done is None else pairs.distinct().join(done.select("a", "b"), ["a", "b"], "left_anti")
        new = compared(pairs)
        done = new if done is None else done.unionAll(new)
        found = components(done.where("linked"))
        if last:
            break
        turn += 1

    placed = texts.select("key", "size").join(found.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    # Written first, so that the join with all rows can split a text that very many of them repeat.
    named = ids.join(written(placed, "components"), "key")
    least = named.where("size > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    out = named.join(least, "component", "left")
    return out.select(F.col("id").alias(doc_id), F.col("size").alias("n_shingles"),
                      F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"), F.col("key").alias("text_key"), "component")


def one_of_each(docs: DataFrame, percent: int = 75, n: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id, with all columns of ``docs``.

    Rows without words are alike only if their texts are equal; one of each such text stays.
    """
    found = near_duplicates(docs, percent, n, doc_id, text)
    first = F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"), "text_key")
    chosen = found.groupBy("component").agg(F.min(first)["text_key"].alias("_key")).drop("component")
    # Copies of a text are reduced to one row where they lie, before any of them moves.
    rows = docs.select(text_key(text).alias("_key"), F.struct(*docs.columns).alias("_row"))
    least = F.struct(F.col("_row")[doc_id].isNull().alias("none"), F.col("_row")[doc_id].alias("id"))
    return rows.groupBy("_key").agg(F.min_by("_row", least).alias("_row")).join(chosen, "_key").select("_row.*")
