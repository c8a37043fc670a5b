"""Calendar alignment and gap filling for long series tables ``(keys..., ts, value)``.

Buckets are aggregated first with a partial (map-side) aggregation, then each
key's calendar spine is generated from its own first to last bucket and left
joined, so empty buckets appear. Windows run only after aggregation, on
calendars whose length per key is bounded by the number of periods rather than
by the number of raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.functions.columns import (business_day, month_end, month_start, quarter_end,
                                       quarter_start, shift_to_previous_month_start)

BUCKETS = {
    "month_end": month_end,
    "month_start": month_start,
    "quarter_end": quarter_end,
    "quarter_start": quarter_start,
    "business_day": business_day,
    "day": lambda c: F.col(c) if isinstance(c, str) else c,
}


def _spine(lo: Column, hi: Column, freq: str) -> Column:
    """Every bucket label from lo to hi inclusive, as an array of dates."""
    if freq in ("month_end", "quarter_end"):
        step = F.expr("INTERVAL 3 MONTHS") if freq == "quarter_end" else F.expr("INTERVAL 1 MONTH")
        starts = F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), step)
        return F.transform(starts, lambda d: F.last_day(d))
    if freq == "month_start":
        return F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))
    if freq == "quarter_start":
        return F.sequence(lo, hi, F.expr("INTERVAL 3 MONTHS"))
    days = F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))
    if freq == "business_day":
        return F.filter(days, lambda d: F.weekday(d) < 5)
    return days


def date_spine(bounds: DataFrame, keys: list[str], lo: str, hi: str, freq: str, ts: str = "ts") -> DataFrame:
    """One row per key and bucket between the key's ``lo`` and ``hi`` labels."""
    return bounds.select(*keys, F.explode(_spine(F.col(lo), F.col(hi), freq)).alias(ts))


def fill_gaps(df: DataFrame, keys: list[str], ts: str, value: str, freq: str) -> DataFrame:
    """``df`` with a row of NULL value for every bucket missing between two rows of a key.

    Each row adds the buckets up to the next one, so the input is read once and nothing is joined.
    """
    following = df.withColumn("_next", F.lead(ts).over(Window.partitionBy(*keys).orderBy(ts)))
    labels = F.filter(_spine(F.col(ts), F.coalesce("_next", ts), freq), lambda d: (d == F.col(ts)) | (d < F.col("_next")))
    out = following.select(*keys, F.explode(labels).alias("_label"), ts, value)
    return out.select(*keys, F.col("_label").alias(ts), F.when(F.col("_label") == F.col(ts), F.col(value)).alias(value))


def resample(df: DataFrame, keys: list[str], ts: str, value: str, freq: str, how: str,
             out_ts: str = "ts") -> DataFrame:
    """Bucket each key's rows by ``freq`` and aggregate with ``how``.

    how: 'last' (value of the greatest ts among non-null values), 'mean', 'sum'
    (0 for an empty bucket). Every bucket from the key's first to last is emitted.
    """
    label = BUCKETS[freq](ts)
    x = F.col(value)
    if how == "last":
        agg = F.max_by(x, F.when(x.isNotNull(), F.col(ts)))
    elif how == "mean":
        agg = F.avg(x)
    elif how == "sum":
        agg = F.sum(x)
    else:
        raise ValueError(f"unknown aggregate {how!r}")
    buckets = df.groupBy(*keys, label.alias(out_ts)).agg(agg.alias(value))
    out = fill_gaps(buckets.where(F.col(out_ts).isNotNull()), keys, out_ts, value, freq)
    if how == "sum":
        out = out.withColumn(value, F.coalesce(F.col(value), F.lit(0.0)))
    return out.select(*keys, out_ts, value)


def _past(keys, ts):
    return Window.partitionBy(*keys).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)


def forward_fill(df: DataFrame, keys: list[str], ts: str, cols: list[str]) -> DataFrame:
    """NULL takes the latest earlier non-null value of its key; leading NULLs stay."""
    w = _past(keys, ts)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def backward_fill(df: DataFrame, keys: list[str], ts: str, cols: list[str]) -> DataFrame:
    """NULL takes the nearest later non-null value; trailing NULLs stay. Looks ahead.

    Uses a descending running frame: a frame ending at unboundedFollowing would
    be re-evaluated per row.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def interpolate_linear(df: DataFrame, keys: list[str], ts: str, value: str) -> DataFrame:
    """Straight lines in row position between neighbouring non-null values.

    Leading NULLs stay NULL; trailing NULLs repeat the last value. Not causal:
    a filled value depends on the next observation.
    """
    x = F.col(value)
    pos_w = Window.partitionBy(*keys).orderBy(ts)
    d = df.withColumn("_pos", F.row_number().over(pos_w))
    known = F.when(x.isNotNull(), F.struct(F.col("_pos").alias("p"), x.alias("v")))
    prev_w = pos_w.rowsBetween(Window.unboundedPreceding, 0)
    next_w = Window.partitionBy(*keys).orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_prev", F.last(known, ignorenulls=True).over(prev_w))
    d = d.withColumn("_next", F.last(known, ignorenulls=True).over(next_w))
    line = F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * (
        (F.col("_pos") - F.col("_prev.p")) / (F.col("_next.p") - F.col("_prev.p")))
    filled = (F.when(x.isNotNull(), x)
              .when(F.col("_prev").isNull(), F.lit(None).cast("double"))
              .when(F.col("_next").isNull(), F.col("_prev.v"))
              .otherwise(line))
    return d.withColumn(value, filled).drop("_pos", "_prev", "_next")


def upsample_monthly(df: DataFrame, keys: list[str], ts: str, value: str, out_ts: str = "ts") -> DataFrame:
    """Place coarser observations on their month start, emit every month, interpolate."""
    monthly = resample(df, keys, ts, value, "month_start", "mean", out_ts)
    return interpolate_linear(monthly, keys, out_ts, value)


def fill_calendar(df: DataFrame, keys: list[str], ts: str, value: str) -> DataFrame:
    """A row for every calendar day between each key's first and last ts, forward filled."""
    days = fill_gaps(df.where(F.col(ts).isNotNull()).select(*keys, ts, value), keys, ts, value, "day")
    return forward_fill(days, keys, ts, [value])


def shift_month_start(df: DataFrame, ts: str, out: str = "shifted") -> DataFrame:
    """Label each row with the first day of the month holding the day before ``ts``."""
    return df.withColumn(out, shift_to_previous_month_start(ts))


def extend_future(df: DataFrame, keys: list[str], ts: str, value: str, periods: int = 3) -> DataFrame:
    """Append NULL rows at the next ``periods`` month ends after each key's last ts."""
    last = df.groupBy(*keys).agg(F.max(ts).alias("_m"))
    start = F.add_months(F.trunc("_m", "month"), 1)
    end = F.add_months(F.trunc("_m", "month"), periods)
    future = last.select(*keys, F.explode(F.transform(
        F.sequence(start, end, F.expr("INTERVAL 1 MONTH")), lambda d: F.last_day(d))).alias(ts))
    future = future.withColumn(value, F.lit(None).cast("double")).withColumn("future", F.lit(True))
    return (df.select(*keys, ts, value).withColumn("future", F.lit(False))
            .unionByName(future))
