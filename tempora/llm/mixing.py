"""Mix sources to target weights: Sainte-Lague quotas of equal blocks of words, drawn by a seeded hash.

Each source is dealt into shards, and each shard's documents, laid end to end in a seeded order, are cut into
blocks of about equal length. A source buys blocks until their words reach its target. Its shards compete for them
with their size divided by 1, 3, 5, ...; the highest quotients win, and no shard sells a block more than ``repeats``
times. A document is taken as far as it lies in drawn blocks. Sources differ freely in size: a hot one has more shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.llm.shared import written

#: Blocks per source, at least; its taken words miss the target by half a block at most, apart from rounding.
BLOCKS = 2048
#: Blocks per shard, at least and on average, so that shards of any number sell shares of themselves.
SHARD_BLOCKS = 64
#: Documents per shard, on average.
SHARD_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: list[float], share: float, repeats: int) -> DataFrame:
    """Per source its ``source_size`` and ``target``, for a table ``source``, ``source_size``.

    ``share`` of all sizes is split by weight, given in turn to the sources by code point, NULL last. A target
    stops at ``repeats`` times the size, and the rest is split again among the others. Going through the sources
    from the first to reach its limit to the last gives the same as repeating that.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(every) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    rows = rows.withColumn("most", repeats * F.col("source_size").cast("double"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(Window.orderBy((F.col("most") / F.col("weight")).desc(), F.col("source").desc_nulls_first()))
    total = share * F.sum("source_size").over(Window.partitionBy())
    rows = rows.withColumn("level", (total - before) / after)
    # The level rises as long as a limit below it is taken out, and falls from the first limit above it.
    level = F.max("level").over(Window.partitionBy())
    return rows.withColumn("level", level).select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def _block(position: Column) -> Column:
    """The block that holds a word position; the number of blocks for the position behind the last word."""
    return F.ceil((position + 1) * F.col("blocks") / F.col("shard_size")) - 1


def mix_sources(docs: DataFrame, size: Column, weights: list[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                doc_id: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """Per row: its id, source, ``size``, ``source_size``, ``target`` (both of its source) and ``taken``.

    ``taken`` is how many of the row's words the mix uses, repeats counted, at most ``repeats`` times its size.
    NULL is a source like others. Rows of size 0 have nothing taken. Equal rows are told apart by nothing, so
    any of them may get the larger share, with the same total. Reruns agree. Other columns are ignored.
    """
    rows = written(docs.select(F.col(doc_id).alias("doc"), F.col(source).alias("source"), size.cast("long").alias("size")), "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    plan = source_targets(totals.drop("rows"), list(weights), share, repeats)
    plan = plan.join(totals.select(F.col("source").alias("s"), "rows"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = written(plan, "targets")
    dealt = rows.alias("r").join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    draw = F.xxhash64(F.lit(seed), "doc", "size")
    dealt = dealt.withColumn("shard", F.pmod(draw, F.ceil(F.col("rows") / SHARD_ROWS)).cast("int"))
    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc", "size"), "doc", "size").rowsBetween(Window.unboundedPreceding, 0)
    dealt = dealt.withColumn("end", F.sum("size").over(line))

    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                                                   F.first("rows").alias("rows"))
    length = F.greatest(F.lit(1.0), F.col("source_size") / F.greatest(F.lit(BLOCKS), SHARD_BLOCKS * F.ceil(F.col("rows") / SHARD_ROWS)))
    shards = written(shards.where("shard_size > 0").withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("shard_size") / length)).cast("long")), "shards")
    offers = shards.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), repeats * F.col("blocks") - 1)))
    best = Window.partitionBy("source").orderBy((F.col("shard_size") / (2 * F.col("k") + 1)).desc(), "shard").rowsBetween(Window.unboundedPreceding, 0)
    block = F.col("shard_size") / F.col("blocks")
    sold = offers.withColumn("reached", F.sum(block).over(best)).where(F.col("reached") - block / 2 <= F.col("target"))
    quotas = sold.groupBy("source", "shard", "shard_size", "blocks").agg(F.count("*").alias("quota"))

    drawn = quotas.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks"))))
    lot = Window.partitionBy("source", "shard").orderBy(F.col("block") == F.col("blocks"), F.xxhash64(F.lit(seed + 2), "shard", "block"), "block")
    extra = (F.row_number().over(lot) <= F.col("quota") % F.col("blocks")).cast("long")
    times = F.when(F.col("block") < F.col("blocks"), F.floor(F.col("quota") / F.col("blocks")) + extra).otherwise(0)
    begin = lambda k: F.floor(k * F.col("shard_size") / F.col("blocks"))
    drawn = drawn.withColumn("times", times).withColumn("begin", begin(F.col("block")))
    used = F.sum(F.col("times") * (begin(F.col("block") + 1) - F.col("begin"))).over(
        Window.partitionBy("source", "shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    drawn = written(drawn.select(F.coalesce("source", F.lit("")).alias("s"), F.col("source").isNull().alias("s_null"), F.col("shard").alias("in_shard"), "block", "begin",
                                 "times", F.coalesce(used, F.lit(0)).alias("used")), "blocks")

    dealt = dealt.join(shards.select(F.col("source").alias("t"), F.col("shard").alias("u"), "shard_size", "blocks"),
                       F.col("source").eqNullSafe(F.col("t")) & (F.col("shard") == F.col("u")), "left").drop("t", "u")
    for edge, position in (("from", F.col("end") - F.col("size")), ("to", F.col("end"))):
        at = drawn.select(*[F.col(c).alias(f"{edge}_{c}") for c in drawn.columns])
        dealt = dealt.withColumn("at", _block(position)).join(
            at, (F.coalesce("source", F.lit("")) == F.col(f"{edge}_s")) & (F.col("source").isNull() == F.col(f"{edge}_s_null"))
            & (F.col("shard") == F.col(f"{edge}_in_shard")) & (F.col("at") == F.col(f"{edge}_block")), "left")
        dealt = dealt.withColumn(edge, F.col(f"{edge}_used") + F.col(f"{edge}_times") * (position - F.col(f"{edge}_begin")))
    taken = F.when(F.col("size") > 0, F.coalesce(F.col("to") - F.col("from"), F.lit(0))).otherwise(0)
    return dealt.select(F.col("doc").alias(doc_id), F.col("source").alias(source), "size", "source_size", "target", taken.cast("long").alias("taken"))
