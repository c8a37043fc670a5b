"""Demeaned log growth per country: Gaussian-process forecasts and a rolling-origin model comparison."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.operators import evaluate as ev
from tempora.operators import kernel as kn
from tempora.plans import cube


def _panel(spark, base):
    dm = cube.demean(spark, base).where(F.col("dm").isNotNull())
    members = sorted(r["country_id"] for r in dm.select("country_id").distinct().collect())
    return dm, kn.year_vectors(dm, "country_id", "year", "dm", members), members


def kernel_forecast(spark, base):
    _, rows, members = _panel(spark, base)
    return kn.kernel_forecast(rows, members).select("country_id", "year", "actual", "forecast")


def country_growth_backtest(spark, base):
    """Naive, VAR(1) and kernel forecasts from ten rolling origins, one row per country, year and model."""
    dm, rows, members = _panel(spark, base)
    naive = ev.rolling_origin_naive(dm, ["country_id"], "year", "dm").select(
        "country_id", F.col("year").cast("int").alias("year"), F.lit("naive").alias("model"), "actual", "predicted")
    var = kn.var1_forecast(rows, members).select("country_id", "year", F.lit("var").alias("model"), "actual",
                                                  "predicted")
    gp = kn.kernel_forecast(rows, members).select("country_id", "year", F.lit("kernel").alias("model"), "actual",
                                                   F.col("forecast").alias("predicted"))
    return naive.unionByName(var).unionByName(gp)


def backtest_errors(spark, base):
    """RMSE and MAE per model, pooled over countries and origins."""
    e = F.col("actual") - F.col("predicted")
    return (country_growth_backtest(spark, base).groupBy("model")
            .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae")))


def kernel_tuning(spark, base, indicator="gdp.nominal.lcu"):
    """The kernel width that past growth favours before each of the last ten years, and whether it beats the fixed width.

    Every country has a value in every year: growth without two positive levels counts as none.
    """
    flat = cube.indicator_flatten(spark, base).where((F.col("indicator") == indicator) & F.col("country_id").isNotNull())
    first, last = flat.agg(F.min("year"), F.max("year")).first()
    years = F.explode(F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int"))).alias("year")
    grid = flat.select("country_id").distinct().select("country_id", years)
    level = F.when(F.col("value") > 0, F.ln("value"))
    growth = level - F.lag(level).over(Window.partitionBy("country_id").orderBy("year"))
    rows = grid.join(flat.select("country_id", "year", "value"), ["country_id", "year"], "left").withColumn("g", F.coalesce(growth, F.lit(0.0)))
    rows = rows.where(F.col("year") > F.lit(first)).withColumn("dm", F.col("g") - F.avg("g").over(Window.partitionBy("country_id")))
    vectors = rows.groupBy("year").agg(F.sort_array(F.collect_list(F.struct("country_id", "dm")))["dm"].alias("vec"))
    return kn.length_scales(vectors.withColumn("pos", F.col("year") - F.lit(first)))
