"""How filters interact: what each removes in every order they could run in, kept up to date as files arrive.

Documents come as a stream. Whether one repeats an earlier text depends on ids that may arrive later, so a table keyed by
text remembers the smallest id so far. When a smaller one arrives, the documents counted as first are taken out of
their counter and counted as repeated. Counters hold documents per part, set of failed filters and labels: all 120
orders follow from these few rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.llm.native import words
from tempora.llm.shared import text_key, written
from tempora.streaming.versions import merge_stream

#: Filters by letter; each is one bit of a document's set of failures. The last is decided by the stored table.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
#: One table for both, so that they are committed together: rows with a key are first documents, rows without one counters.
STORE_SCHEMA = "key binary, part string, failed int, good boolean, toxic boolean, first_id long, n long"


def failures(text: Column) -> Column:
    """The set of failed filters that a text alone decides: short, repetitive, many capitals, symbols."""
    found, body = words(text), F.coalesce(text, F.lit(""))
    few = F.size(found) < 200
    alike = 100 * F.size(F.array_distinct(found)) < 50 * F.size(found)
    capitals = 100 * F.length(F.regexp_replace(body, "[^A-Z]+", "")) > 3 * F.length(body)
    symbols = F.regexp_like(body, F.lit(r"[#$%&*|]"))
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate((few, alike, capitals, symbols))), F.lit(0))


def _merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The next version of first documents and counters, for a batch of ``key, part, failed, good, toxic, id``."""
    group = ["key", "part", "failed", "good", "toxic"]
    # Copies are counted before their text's rows meet: what is left per text depends on parts and labels, not on copies.
    new = batch.groupBy(*group, "id").agg(F.count("*").alias("same"))
    new = new.groupBy(*group).agg(F.min(F.struct("id", "same")).alias("first"), F.sum("same").alias("n"))
    new = new.select(*group, F.col("first.id").alias("first_id"), F.col("first.same").alias("firsts"), "n")
    old = stored.where("key is not null").select(*group, "first_id", F.col("n").alias("firsts"), F.lit(None).cast("long").alias("n"))
    rows = new.unionByName(old).withColumn("least", F.min("first_id").over(Window.partitionBy("key")))
    rows = written(rows, "first-documents")

    is_first, is_new = F.col("first_id") == F.col("least"), F.col("n").isNotNull()
    change = lambda repeated, n: F.struct((F.col("failed") + repeated).alias("failed"), n.cast("long").alias("n"))
    moved = F.when(is_new & is_first, F.array(change(0, F.col("firsts")), change(REPEATED, F.col("n") - F.col("firsts")))).when(
        is_new, F.array(change(REPEATED, F.col("n")))).when(~is_first, F.array(change(0, -F.col("firsts")), change(REPEATED, F.col("firsts"))))
    moves = rows.select("part", "good", "toxic", F.inline(moved))
    counters = stored.where("key is null").select("part", "good", "toxic", "failed", "n").unionByName(moves)
    counters = counters.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n")).where("n != 0")
    first = rows.where(is_first).select(*group, "first_id", F.col("firsts").alias("n"))
    return first.unionByName(counters, allowMissingColumns=True).select("key", "part", "failed", "good", "toxic", "first_id", "n")


def interactions(counters: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed, and lost by what they are, from the counters."""
    orders = ["".join(p) for p in permutations(FILTERS)]
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    steps = F.array(*[F.struct(F.lit(o).alias("filter_order"), F.lit(k + 1).alias("step"), F.lit(bit[o[k]]).alias("own"),
                               F.lit(sum(bit[f] for f in o[:k])).alias("before")) for o in orders for k in range(5)])
    rows = counters.select("part", "failed", "good", "toxic", "n", F.inline(steps))
    fails, passed = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("before")) == 0
    count = lambda condition, n=F.col("n"): F.sum(F.when(condition, n).otherwise(0)).cast("long")
    # Of the orders, each of a document's failed filters comes first in an equal share.
    share = F.col("n") * F.floor(F.lit(len(orders)) / F.bit_count("failed"))
    return rows.groupBy("part", "filter_order", "step").agg(
        count(passed & ~fails).alias("kept"), count(passed & fails).alias("removed"), count(~passed & fails).alias("redundant"),
        count(F.col("failed") == F.col("own")).alias("unique_fails"), count(passed & fails & F.col("good")).alias("good_lost"),
        count(passed & fails & F.col("toxic")).alias("toxic_lost"), count(fails, share).alias("shapley"))


def audit_filters(spark: SparkSession, documents: str, labels: DataFrame, store: str, checkpoint: str, files_per_batch: int = 64) -> DataFrame:
    """Process the files below ``documents`` that ``checkpoint`` has not seen, and report on all documents so far.

    Files hold ``doc_id``, ``text`` and ``lang``, which names the part; NULL counts as an empty part or text. A NULL id is
    greater than any other. Rows that repeat the smallest id of their text are all first. ``labels`` (doc_id, quality,
    toxic) may repeat an id, one of whose rows is then enough; they are those known when a document arrives. Other
    columns are ignored. Without documents the report is empty.
    """
    stream = spark.readStream.schema(spark.read.parquet(documents).schema).option("maxFilesPerTrigger", files_per_batch).parquet(documents)
    rows = stream.select(F.col("doc_id").alias("id"), text_key("text").alias("key"), F.coalesce("lang", F.lit("")).alias("part"), failures(F.col("text")).alias("failed"))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                                           F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        told = batch.join(known, "id", "left")
        return _merge(stored, told.select(F.coalesce("id", F.lit(2**63 - 1)).alias("id"), "key", "part", "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))))

    return interactions(merge_stream(rows, store, STORE_SCHEMA, checkpoint, merge).where("key is null"))
