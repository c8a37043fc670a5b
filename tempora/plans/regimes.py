"""Growth and inflation regimes, and asset returns conditioned on them.

The regime table has one row per quarter, a calendar-bounded table, so it is
joined to asset rows by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.operators import reshape as rs
from tempora.operators import signals as sg
from tempora.operators import stats as st
from tempora.operators import windows as wn
from tempora.operators.joins import asof_join as asof
from tempora.plans import market, params, series



def direction(spark, base):
    """Direction of every quarterly-mean series."""
    return sg.direction(series.quarterly_mean(spark, base), ["series_id"], "ts", "value").select("series_id", "ts", "dir")


def regime_table(spark, base, growth: str | None = None, inflation: str | None = None) -> DataFrame:
    """Quarters where both series' quarterly means exist, with directions and regimes."""
    g = growth or params.growth_code(spark, base)
    i = inflation or params.inflation_code(spark, base)
    q = series.quarterly_mean(spark, base).where(F.col("series_id").isin(g, i) & F.col("value").isNotNull())
    return regimes_of(q, [], g, i)


def regimes_of(quarters: DataFrame, keys: list[str], growth: str, inflation: str) -> DataFrame:
    """Regimes per key from quarterly values (keys, series_id, ts, value), over quarters in which both series have one."""
    both = (quarters.groupBy(*keys, "ts").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") == (1 if growth == inflation else 2))
            .select(*keys, "ts"))
    d = sg.direction(quarters.join(both, [*keys, "ts"], "left_semi"), [*keys, "series_id"], "ts", "value")
    wide = d.groupBy(*keys, "ts").agg(F.max(F.when(F.col("series_id") == growth, F.col("dir"))).alias("growth_dir"),
                                      F.max(F.when(F.col("series_id") == inflation, F.col("dir"))).alias("inflation_dir"))
    return sg.classify_regime(wide, "growth_dir", "inflation_dir")


def classify_regime(spark, base):
    return regime_table(spark, base).select("ts", "growth_dir", "inflation_dir", "regime", "regime_v1", "score")


def signed_streak(spark, base):
    return sg.signed_streak(regime_table(spark, base), [], "ts", "growth_dir").select(
        "ts", "growth_dir", "streak", "changed")


def reversal_alert(spark, base):
    s = sg.signed_streak(regime_table(spark, base), [], "ts", "growth_dir")
    return sg.reversal_alert(s, [], "ts", 3).select("ts", "streak", "vol_watch", "danger")


def regime_returns(spark, base):
    """Mean and sample deviation of each ticker's quarterly return per regime of the same quarter."""
    # One row per quarter-end date: at most four rows per calendar year, so safe to broadcast.
    regimes = F.broadcast(regime_table(spark, base).select("ts", "regime"))
    joined = market.period_returns(spark, base).join(regimes, "ts", "inner")
    out = st.conditional_stats(joined, ["ticker", "regime"], "ret", "_return")
    return out.select("ticker", F.col("regime").cast("int").alias("regime"), F.col("n").cast("long").alias("n"),
                      "mean_return", "std_return")


def conditional_stats(spark, base):
    """Count, mean and deviation of quarterly returns per (ticker, regime)."""
    return regime_returns(spark, base)


def asof_join(spark, base, lag_days: int = 0):
    """Every daily close takes the latest quarterly regime dated at or before it."""
    left = market.closes(spark, base)
    right = regime_table(spark, base).select("ts", "regime")
    return asof(left, right, "ts", "ts", ("regime",), lag_days, "regime_ts").select(
        "ticker", "ts", "value", "regime", "regime_ts")


def regime_daily_distribution(spark, base, start=None, end=None, bins=50):
    """Daily returns under the regime of the last completed quarter: moments and density bins."""
    rets = market.daily_return_rows(spark, base)
    right = regime_table(spark, base).select("ts", "regime")
    d = asof(rets, right, "ts", "ts", ("regime",), 1, "regime_ts").where(F.col("regime").isNotNull())
    if start is not None:
        d = d.where(F.col("ts") >= F.lit(start).cast("date"))
    if end is not None:
        d = d.where(F.col("ts") <= F.lit(end).cast("date"))
    h = st.density_histogram(d, ["ticker", "regime"], "r", bins, with_moments=True)
    return h.select("ticker", F.col("regime").cast("int").alias("regime"), "bin", "bin_lo", "bin_hi", "density",
                    F.col("n").cast("long").alias("n"), "mean_return", "std_return")


def smoothed_levels(spark: SparkSession, base: str, newest: int = 80) -> DataFrame:
    """Each series' newest quarters with their direction, a two-quarter mean and an EWMA that both start there."""
    quarters = series.quarterly_mean(spark, base)
    told = sg.direction(quarters, ["series_id"], "ts", "value").select("series_id", "ts", "value", "dir").where("value is not null")
    shown = rs.last_rows(told, ["series_id"], "ts", newest)
    mean = (F.col("value") + F.lag("value").over(wn.ordered(["series_id"], "ts"))) / 2
    out = wn.ewma(shown.withColumn("mean_2", mean), ["series_id"], "ts", "value", "ewm_3", com=3)
    return out.select("series_id", "ts", "value", "dir", "mean_2", "ewm_3")
