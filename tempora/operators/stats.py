"""Grouped statistics: moments per group, density histograms, scores and scalers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def conditional_stats(df: DataFrame, by: list[str], measure: str, prefix: str = "") -> DataFrame:
    """Count, mean and sample deviation of ``measure`` per group (deviation NULL when n < 2)."""
    return df.groupBy(*by).agg(F.count(measure).alias("n"),
                               F.avg(measure).alias(f"mean{prefix}"),
                               F.stddev_samp(measure).alias(f"std{prefix}"))


def density_histogram(df: DataFrame, by: list[str], x: str, bins: int = 50,
                      with_moments: bool = False) -> DataFrame:
    """Equal-width density histogram per group over the group's own range.

    Bin edges are lo + i * width; the maximum falls in the last bin; a constant
    group widens to [lo - 0.5, hi + 0.5]. Every bin is emitted, empty ones with
    count 0. density = count / (n * width). Two aggregations and a join of the
    bounded bin spine: no group is ever collected.
    """
    v = df.where(F.col(x).isNotNull())
    stats = v.groupBy(*by).agg(F.min(x).alias("_lo0"), F.max(x).alias("_hi0"), F.count(x).alias("n"),
                               *([F.avg(x).alias("mean_return"), F.stddev_samp(x).alias("std_return")]
                                 if with_moments else []))
    const = F.col("_lo0") == F.col("_hi0")
    stats = (stats.withColumn("_lo", F.when(const, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")))
             .withColumn("_hi", F.when(const, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")))
             .withColumn("_width", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
             .drop("_lo0", "_hi0"))
    b = F.least(F.floor((F.col(x) - F.col("_lo")) / F.col("_width")).cast("int") + 1, F.lit(bins))
    counts = (v.join(stats.select(*by, "_lo", "_width"), by, "inner")
              .groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    spine = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = (spine.join(counts, [*by, "bin"], "left")
           .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
           .withColumn("bin_lo", F.col("_lo") + (F.col("bin") - 1) * F.col("_width"))
           .withColumn("bin_hi", F.col("_lo") + F.col("bin") * F.col("_width"))
           .withColumn("density", F.col("count") / (F.col("n") * F.col("_width"))))
    return out.drop("_lo", "_hi", "_width")


def zscore(df: DataFrame, by: list[str], x: str, out: str = "z") -> DataFrame:
    """(x - mean) / sample deviation within the group, over non-null values.

    NULL when x is NULL, the group has fewer than two values or deviation 0.
    """
    w = Window.partitionBy(*by)
    sd = F.stddev_samp(x).over(w)
    return df.withColumn(out, F.when((F.count(x).over(w) >= 2) & (sd != 0),
                                     (F.col(x) - F.avg(x).over(w)) / sd))


def demean(df: DataFrame, by: list[str], x: str, out: str = "dm") -> DataFrame:
    return df.withColumn(out, F.col(x) - F.avg(x).over(Window.partitionBy(*by)))


def fit_minmax(df: DataFrame, by: list[str], x: str, train: F.Column) -> DataFrame:
    """Per-group bounds (mn, mx) learnt on training rows only."""
    t = df.where(train)
    return t.groupBy(*by).agg(F.min(x).alias("mn"), F.max(x).alias("mx"))


def minmax_scale(df: DataFrame, by: list[str], x: str, train: F.Column, lo: float = 0.0, hi: float = 1.0,
                 out: str = "scaled") -> DataFrame:
    """lo + (x - mn)(hi - lo)/(mx - mn) with bounds from training rows; lo when mx = mn."""
    bounds = fit_minmax(df, by, x, train)
    d = df.join(bounds, by, "left")
    scaled = F.when(F.col(x).isNull() | F.col("mn").isNull(), F.lit(None).cast("double")) \
        .when(F.col("mx") == F.col("mn"), F.lit(float(lo))) \
        .otherwise(F.lit(float(lo)) + (F.col(x) - F.col("mn")) * F.lit(float(hi - lo)) / (F.col("mx") - F.col("mn")))
    return d.withColumn(out, scaled)


def inverse_minmax(scaled: F.Column, mn: F.Column, mx: F.Column, lo: float = 0.0, hi: float = 1.0) -> F.Column:
    return mn + (scaled - F.lit(float(lo))) * (mx - mn) / F.lit(float(hi - lo))


def standard_scale(df: DataFrame, by: list[str], x: str, train: F.Column, out: str = "scaled") -> DataFrame:
    """(x - mu) / sd with mean and population deviation of training rows; 0 when sd = 0."""
    stats = df.where(train).groupBy(*by).agg(F.avg(x).alias("mu"), F.stddev_pop(x).alias("sd"))
    d = df.join(stats, by, "left")
    scaled = F.when(F.col(x).isNull() | F.col("sd").isNull(), F.lit(None).cast("double")) \
        .when(F.col("sd") == 0, F.lit(0.0)) \
        .otherwise((F.col(x) - F.col("mu")) / F.col("sd"))
    return d.withColumn(out, scaled)
