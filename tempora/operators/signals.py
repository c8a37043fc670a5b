"""Regime classification and market signals built from window expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.operators import calendars
from tempora.operators.windows import (alpha_of, carry_nonzero, change_flag, ewma, ewmas, ordered, rolling_mean_col,
                                      rolling_std_col)


def direction(df: DataFrame, keys, ts, value, out="dir") -> DataFrame:
    """Sign of the percent change, carried through zero or missing changes.

    After a forward fill: raw = sign(x - prev), negated when prev < 0 (the sign
    of x / prev - 1, with a zero base judged by the difference); 0 on the first
    row or a NULL. dir = raw if non-zero, else the latest earlier non-zero dir, else 0.
    """
    w = ordered(keys, ts)
    past = w.rowsBetween(Window.unboundedPreceding, 0)
    d = df.withColumn("_x", F.last(value, ignorenulls=True).over(past))
    prev = F.lag("_x", 1).over(w)
    raw = F.coalesce(F.signum(F.col("_x") - prev) * F.when(prev < 0, -1.0).otherwise(1.0), F.lit(0.0)).cast("int")
    d = d.withColumn("_raw", raw)
    return d.withColumn(out, carry_nonzero("_raw", keys, ts).cast("int")).drop("_x", "_raw")


def regime_of(growth: F.Column, inflation: F.Column) -> F.Column:
    """Quadrant: 1 growth up / inflation down, 2 both up, 3 growth down / inflation up, else 4."""
    return (F.when((growth == 1) & (inflation == -1), 1)
            .when((growth == 1) & (inflation == 1), 2)
            .when((growth == -1) & (inflation == 1), 3)
            .otherwise(4))


def classify_regime(df: DataFrame, growth="growth_dir", inflation="inflation_dir") -> DataFrame:
    """Add regime, the alternative numbering regime_v1 (1 and 2 swapped) and the signed score."""
    reg = regime_of(F.col(growth), F.col(inflation))
    d = df.withColumn("regime", reg)
    v1 = F.when(F.col("regime") == 1, 2).when(F.col("regime") == 2, 1).otherwise(F.col("regime"))
    return d.withColumn("regime_v1", v1).withColumn("score", regime_score(F.col("regime")))


def regime_score(regime: F.Column) -> F.Column:
    """Signed form of the quadrant: 1 and 2 (growth up) score 1 and 2; 3 scores -1 and 4 scores -2."""
    return F.when(regime == 1, 1).when(regime == 2, 2).when(regime == 3, -1).otherwise(-2)


def signed_streak(df: DataFrame, keys, ts, col="growth_dir") -> DataFrame:
    """streak = direction * 1-based position in its run; changed marks the run starts."""
    w = ordered(keys, ts)
    d = df.withColumn("changed", change_flag(col, keys, ts))
    d = d.withColumn("_run", F.sum(F.col("changed").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pos = F.row_number().over(Window.partitionBy(*keys, "_run").orderBy(ts))
    return d.withColumn("streak", (F.col(col) * pos).cast("int")).drop("_run")


def reversal_alert(df: DataFrame, keys, ts, min_run=3) -> DataFrame:
    """vol_watch: the previous streak exceeds min_run - 1 (rising runs only); danger: that and a change."""
    w = ordered(keys, ts)
    watch = F.when(F.lag("streak", 1).over(w) > min_run - 1, 1).otherwise(0)
    d = df.withColumn("vol_watch", watch)
    return d.withColumn("danger", F.when((F.col("vol_watch") == 1) & F.col("changed"), 1).otherwise(0))


def period_returns(closes: DataFrame, keys, ts, value, freq="quarter_end", out="ret") -> DataFrame:
    """Plain sum of daily simple returns per period (not compounded), 0 for a period without returns.

    Closes are forward filled; r = close / previous close - 1, NULL on a first
    row or a NULL or zero base. Periods run from each key's first to last row.
    """
    d = daily_returns(closes, keys, ts, value, "_r")
    return calendars.resample(d, keys, ts, "_r", freq, "sum").withColumnRenamed("_r", out)


def daily_returns(closes: DataFrame, keys, ts, value, out="r") -> DataFrame:
    w = ordered(keys, ts)
    d = closes.withColumn("_c", F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return d.withColumn(out, F.try_divide(F.col("_c"), F.lag("_c", 1).over(w)) - F.lit(1.0)).drop("_c")


def true_range(bars: DataFrame, keys, ts, high="high", low="low", close="close", out="tr") -> DataFrame:
    """Widest of high - low and the gaps from the previous close; high - low on the first row."""
    pc = F.lag(close, 1).over(ordered(keys, ts))
    hl = F.col(high) - F.col(low)
    tr = F.when(pc.isNull(), hl).otherwise(F.greatest(hl, F.abs(F.col(high) - pc), F.abs(F.col(low) - pc)))
    return bars.withColumn(out, tr)


def average_true_range(bars: DataFrame, keys, ts, span=15, out="atr", **cols) -> DataFrame:
    d = true_range(bars, keys, ts, **cols) if "tr" not in bars.columns else bars
    return ewma(d, keys, ts, "tr", out=out, span=span)


def starc_bands(bars: DataFrame, keys, ts, span=5, k=1.05, atr_span=15) -> DataFrame:
    """mid = EWMA of close; bands mid +/- k * ATR; position of the close inside them in percent."""
    d = true_range(bars, keys, ts) if "tr" not in bars.columns else bars
    d = ewmas(d, keys, ts, {"atr": ("tr", alpha_of(span=atr_span)), "mid": ("close", alpha_of(span=span))})
    d = (d.withColumn("upper", F.col("mid") + F.lit(k) * F.col("atr"))
         .withColumn("lower", F.col("mid") - F.lit(k) * F.col("atr"))
         .withColumn("width", F.col("upper") - F.col("lower")))
    return d.withColumn("position", F.try_divide(F.lit(100.0) * (F.col("close") - F.col("lower")), F.col("width")))


def band_hit_rate(bands: DataFrame, keys) -> DataFrame:
    """Share of days closing strictly inside the bands, and of days whose range breaks out."""
    hit = (F.col("lower") < F.col("close")) & (F.col("close") < F.col("upper"))
    miss = (F.col("high") > F.col("upper")) | (F.col("low") < F.col("lower"))
    return bands.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_days"),
                                    F.avg(F.coalesce(hit, F.lit(False)).cast("double")).alias("hit_rate"),
                                    F.avg(F.coalesce(miss, F.lit(False)).cast("double")).alias("miss_rate"))


def trend_signals(bars: DataFrame, keys, ts, spans=(30, 50, 200), close="close") -> DataFrame:
    """Long when the close is above its EWMA of each span, else Short; distance in percent of the close."""
    d = ewmas(bars, keys, ts, {f"_e{s}": (close, alpha_of(span=s)) for s in spans})
    for s in spans:
        d = (d.withColumn(f"signal_{s}", F.when(F.col(close) > F.col(f"_e{s}"), "Long").otherwise("Short"))
             .withColumn(f"dist_{s}", F.try_divide(F.lit(100.0) * (F.col(close) - F.col(f"_e{s}")), F.col(close)))
             .drop(f"_e{s}"))
    return d


def latest_screen(bands: DataFrame, key="ticker", ts="ts", cols=("close", "position")) -> DataFrame:
    """Newest row per instrument, ranked by band position (descending, NULLs last, then key).

    The ranking window spans one row per instrument, a table bounded by the
    instrument list rather than by the data.
    """
    newest = bands.groupBy(key).agg(F.max_by(F.struct(ts, *cols), F.col(ts)).alias("_n"))
    flat = newest.select(key, *[F.col(f"_n.{c}").alias(c) for c in (ts, *cols)])
    w = Window.orderBy(F.col("position").desc_nulls_last(), F.col(key).asc())
    return flat.withColumn("rank", F.row_number().over(w))


def volatility_spikes(df: DataFrame, keys, ts, value, n=90, k=1.0) -> DataFrame:
    """Rows strictly above the rolling n-row mean plus k rolling sample deviations (row included)."""
    x = F.col(value)
    d = (df.withColumn("roll_mean", rolling_mean_col(x, n, keys, ts))
         .withColumn("roll_std", rolling_std_col(x, n, keys, ts)))
    return d.where(x > F.col("roll_mean") + F.lit(float(k)) * F.col("roll_std"))
