"""Connected components of a graph that is kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.shared import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of the edges ``a``, ``b``.

    Alternates the large-star and small-star steps: each replaces every node's edges by edges to its smallest
    neighbour, first for larger, then for smaller neighbours, until all edges point at a component's smallest
    node. Rounds grow with the logarithm of the size. Each is written to the shared folder, so lineage stays
    short. A node with very many edges only ever meets them in sums and in joins that Spark can split.
    """
    edges = written(edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).where("low < high").distinct(), "edges")
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high") % 1000003)).first()) != before:
        before = state
        ends = edges.select(F.col("low").alias("u"), F.col("high").alias("v"))
        both = ends.unionAll(ends.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("m").alias("low"), F.col("v").alias("high")).where("low < high").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high")
        small = small.select(F.col("m").alias("low"), "high").unionAll(small.select(F.col("m").alias("low"), F.col("low").alias("high")))
        edges = written(small.where("low < high").distinct(), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
