"""Row-counting window features of long series ``(keys..., ts, value)``.

Offsets count rows, not calendar periods: regularise the calendar first
(``calendars.resample``). All expressions over one window spec share a sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ordered(keys: list[str], ts: str):
    return Window.partitionBy(*keys).orderBy(ts)


def trailing(keys: list[str], ts: str, n: int):
    """The row and the n - 1 rows before it."""
    return ordered(keys, ts).rowsBetween(-(n - 1), 0)


def lag_col(x: Column, k: int, keys, ts) -> Column:
    return F.lag(x, k).over(ordered(keys, ts))


def lags(df: DataFrame, keys, ts, value, periods=(1, 2, 3), prefix="lag_") -> DataFrame:
    w = ordered(keys, ts)
    return df.withColumns({f"{prefix}{k}": F.lag(value, k).over(w) for k in periods})


def lead_targets(df: DataFrame, keys, ts, value, horizons=range(1, 7), prefix="lead_") -> DataFrame:
    """Value h rows later. Looks ahead: use for labels only."""
    w = ordered(keys, ts)
    return df.withColumns({f"{prefix}{h}": F.lead(value, h).over(w) for h in horizons})


def difference_col(x: Column, k: int, keys, ts) -> Column:
    return x - F.lag(x, k).over(ordered(keys, ts))


def difference(df: DataFrame, keys, ts, value, k=12, out="diff") -> DataFrame:
    return df.withColumn(out, difference_col(F.col(value), k, keys, ts))


def difference_grid(df: DataFrame, keys, ts, cols, periods, name="{col}_d{k}") -> DataFrame:
    """Change of every column over every period in one select: all lags share one sort per key."""
    w = ordered(keys, ts)
    return df.withColumns({name.format(col=c, k=k): F.col(c) - F.lag(c, k).over(w) for c in cols for k in periods})


def undifference(level, change, k: int, keys, ts) -> Column:
    """Level rebuilt from a change over k rows: the actual level k rows earlier plus the change.

    The base is the observed level, not an earlier rebuilt one, so errors do not accumulate.
    """
    lv = F.col(level) if isinstance(level, str) else level
    ch = F.col(change) if isinstance(change, str) else change
    return F.lag(lv, k).over(ordered(keys, ts)) + ch


def change_flag(col, keys, ts) -> Column:
    """True where the value differs from the previous row's (NULL-safe); true on a key's first row."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.eqNullSafe(F.lag(c, 1).over(ordered(keys, ts)))


def carry_nonzero(col, keys, ts) -> Column:
    """Zeros and NULLs take the latest earlier non-zero value; leading ones become 0."""
    c = F.col(col) if isinstance(col, str) else col
    past = ordered(keys, ts).rowsBetween(Window.unboundedPreceding, 0)
    return F.coalesce(F.last(F.nullif(c, F.lit(0)), ignorenulls=True).over(past), F.lit(0))


def pct_change(df: DataFrame, keys, ts, value, k=12, scale=100.0, out="change") -> DataFrame:
    """scale * (x / x[k rows earlier] - 1) after forward filling; NULL on a zero or missing base."""
    filled = F.last(value, ignorenulls=True).over(ordered(keys, ts).rowsBetween(Window.unboundedPreceding, 0))
    d = df.withColumn("_ff", filled)
    ratio = F.try_divide(F.col("_ff"), F.lag("_ff", k).over(ordered(keys, ts)))
    return d.withColumn(out, F.lit(float(scale)) * (ratio - F.lit(1.0))).drop("_ff")


def log_difference(df: DataFrame, keys, ts, value, out="dlog") -> DataFrame:
    x = F.col(value)
    prev = F.lag(x, 1).over(ordered(keys, ts))
    return df.withColumn(out, F.when((x > 0) & (prev > 0), F.ln(x) - F.ln(prev)))


def rolling_mean_col(x: Column, n: int, keys, ts) -> Column:
    """Mean of the row and n - 1 before it; NULL unless all n exist and are non-null."""
    w = trailing(keys, ts, n)
    return F.when(F.count(x).over(w) == n, F.avg(x).over(w))


def rolling_std_col(x: Column, n: int, keys, ts) -> Column:
    """Sample deviation over the same frame and NULL rule."""
    w = trailing(keys, ts, n)
    return F.when(F.count(x).over(w) == n, F.stddev_samp(x).over(w))


def rolling_mean(df, keys, ts, value, n=3, out=None):
    return df.withColumn(out or f"mean_{n}", rolling_mean_col(F.col(value), n, keys, ts))


def rolling_std(df, keys, ts, value, n=12, out=None):
    return df.withColumn(out or f"std_{n}", rolling_std_col(F.col(value), n, keys, ts))


def alpha_of(com: float | None = None, span: float | None = None, alpha: float | None = None) -> float:
    if alpha is not None:
        return float(alpha)
    if com is not None:
        return 1.0 / (1.0 + com)
    if span is not None:
        return 2.0 / (span + 1.0)
    raise ValueError("give com, span or alpha")


def ewma(df: DataFrame, keys, ts, value, out="ewm", com=None, span=None, alpha=None) -> DataFrame:
    """Exponentially weighted mean with weights (1 - a)^(t - i) over positions that
    count NULL rows too; a NULL row repeats the previous result.

    Spark has no recursive window, so the recurrence S_t = b * S_{t-1} + x_t
    (b = 1 - a) is solved exactly in linear time with window sums; see
    ``ewma_by_position``.
    """
    a = alpha_of(com, span, alpha)
    d = df.withColumn("_pos", F.row_number().over(ordered(keys, ts)) - 1)
    return ewma_by_position(d, keys, "_pos", value, out, a).drop("_pos")


def ewmas(df: DataFrame, keys, ts, specs: dict[str, tuple[str, float]]) -> DataFrame:
    """Several EWMAs, ``{out: (value, alpha)}``, over one shared row position per key."""
    d = df.withColumn("_pos", F.row_number().over(ordered(keys, ts)) - 1)
    for out, (value, a) in specs.items():
        d = ewma_by_position(d, keys, "_pos", value, out, a)
    return d.drop("_pos")


def ewma_by_position(df: DataFrame, keys, pos: str, value: str, out: str, a: float) -> DataFrame:
    """EWMA of ``value`` given a dense 0-based row position ``pos`` per key.

    Rows are cut into blocks of B positions with b^B < e^-50. With r the offset
    in the block, U = running sum of b^-r * x inside the block (b^-r < e^50, so
    no overflow), and for a row t of block k

        S_t = b^r_t * (U_t + sum over m >= 1 of b^(mB) * Utotal(k - m)).

    The same holds for the weights with x replaced by 1, and b^r_t cancels in
    the ratio. Counting only non-empty terms, the third most recent one weighs
    below e^-50 / a relative to the first, so the two most recent non-empty
    terms give the result to double precision; normalising by the most recent
    one keeps long NULL gaps exact instead of underflowing. Every step is a
    built-in window function over the key's rows, evaluated in the JVM.
    """
    if not 0.0 < a <= 1.0:
        raise ValueError("alpha must lie in (0, 1]")
    if a == 1.0:
        w = Window.partitionBy(*keys).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out, F.last(value, ignorenulls=True).over(w))
    log_b = math.log1p(-a)  # ln(1 - a) < 0
    block = max(1, math.ceil(50.0 / -log_b))
    x = F.col(value)
    r = F.col(pos) % block
    grow = F.exp(-F.lit(log_b) * r)  # b^-r, at most e^50
    d = (df.withColumn("_blk", F.floor(F.col(pos) / block))
         .withColumn("_tx", F.when(x.isNotNull(), x * grow))
         .withColumn("_tw", F.when(x.isNotNull(), grow)))
    run = Window.partitionBy(*keys, "_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0.0)
    d = (d.withColumn("_ux", F.coalesce(F.sum("_tx").over(run), zero))
         .withColumn("_uw", F.coalesce(F.sum("_tw").over(run), zero)))

    def decay(blocks: Column) -> Column:
        return F.exp(F.lit(log_b * block) * blocks)  # b^(blocks * B); underflows to 0 harmlessly

    # Ordered by (block, position), which is position order, so this window reuses the sort above.
    before = Window.partitionBy(*keys).orderBy("_blk", pos).rowsBetween(Window.unboundedPreceding, -1)
    # A full block's last row carries the block total in its running sums; every block but the last is full.
    is_end = (r == block - 1) & (F.col("_uw") > 0)
    d = d.withColumn("_prev", F.last(F.when(is_end, F.struct(F.col("_blk").alias("b"), F.col("_ux").alias("x"),
                                                              F.col("_uw").alias("w"))), ignorenulls=True)
                     .over(before))
    f = F.coalesce(decay(F.col("_blk") - F.col("_prev.b")), zero)
    d = (d.withColumn("_cx", F.when(is_end, F.col("_ux") + f * F.coalesce(F.col("_prev.x"), zero)))
         .withColumn("_cw", F.when(is_end, F.col("_uw") + f * F.coalesce(F.col("_prev.w"), zero))))
    d = d.withColumn("_last", F.last(F.when(is_end, F.struct(F.col("_blk").alias("b"), F.col("_cx").alias("x"),
                                                              F.col("_cw").alias("w"))), ignorenulls=True)
                     .over(before))
    g = F.coalesce(decay(F.col("_blk") - F.col("_last.b")), zero)
    lx = F.coalesce(F.col("_last.x"), zero)
    lw = F.coalesce(F.col("_last.w"), zero)
    res = (F.when(F.col("_uw") > 0, (F.col("_ux") + g * lx) / (F.col("_uw") + g * lw))
           .when(lw > 0, lx / lw))
    d = d.withColumn(out, res)
    return d.drop("_blk", "_tx", "_tw", "_ux", "_uw", "_prev", "_cx", "_cw", "_last")


def window_vectors(df: DataFrame, keys, ts, value, n=5, out="vec") -> DataFrame:
    """Array of the n - 1 previous values and the row's own, oldest first.

    Built from n lag expressions (one sort, codegen); NULL elements stay; rows
    with fewer than n - 1 earlier rows are dropped.
    """
    w = ordered(keys, ts)
    elems = [F.lag(value, k).over(w) for k in range(n - 1, 0, -1)] + [F.col(value)]
    return (df.withColumn("_rn", F.row_number().over(w))
            .withColumn(out, F.array(*elems))
            .where(F.col("_rn") >= n)
            .select(*keys, ts, out))


# Preset bundles of autoregressive features: lags of x; means, EWMAs (by centre
# of mass) and differences of a base column, which is x lagged by one row or x.
AR_PRESETS = {
    8: dict(lags=(1, 2, 3), base="lag1", means=(3, 6, 12), ewms=(3, 6), diffs=()),
    11: dict(lags=(1, 2, 3), base="x", means=(3, 6), ewms=(3, 6, 12), diffs=(3, 6, 12)),
    13: dict(lags=(1, 2, 3), base="lag1", means=(3, 6, 12), ewms=(3, 6), diffs=(2, 3, 6, 9, 12)),
    38: dict(lags=tuple(range(1, 13)), base="lag1", means=tuple(range(3, 10)), ewms=tuple(range(3, 10)),
             diffs=tuple(range(1, 13))),
}


def autoregressive_columns(df: DataFrame, keys, ts, value, preset: int, prefix: str = "") -> tuple[DataFrame, list[str]]:
    """Add the preset's feature columns; returns the frame and the feature names in order."""
    spec = AR_PRESETS[preset]
    w = ordered(keys, ts)
    names: list[str] = []
    d = df.withColumn("_pos", F.row_number().over(w) - 1)
    cols = {}
    for k in spec["lags"]:
        cols[f"{prefix}lag_{k}"] = F.lag(value, k).over(w)
    d = d.withColumns(cols)
    names += list(cols)
    base = f"{prefix}lag_1" if spec["base"] == "lag1" else value
    if spec["base"] == "lag1" and f"{prefix}lag_1" not in cols:
        d = d.withColumn(f"{prefix}lag_1", F.lag(value, 1).over(w))
    bx = F.col(base)
    more = {f"{prefix}mean_{n}": rolling_mean_col(bx, n, keys, ts) for n in spec["means"]}
    more.update({f"{prefix}diff_{k}": bx - F.lag(bx, k).over(w) for k in spec["diffs"]})
    d = d.withColumns(more)
    for c in spec["ewms"]:
        d = ewma_by_position(d, keys, "_pos", base, f"{prefix}ewm_{c}", alpha_of(com=c))
    names += [f"{prefix}mean_{n}" for n in spec["means"]]
    names += [f"{prefix}ewm_{c}" for c in spec["ewms"]]
    names += [f"{prefix}diff_{k}" for k in spec["diffs"]]
    return d.drop("_pos"), names


def autoregressive_features(df: DataFrame, keys, ts, value, preset=13, out="features") -> DataFrame:
    """All preset features in one map column per row, NULL entries kept."""
    d, names = autoregressive_columns(df, keys, ts, value, preset)
    entries = []
    for n in names:
        entries += [F.lit(n), F.col(n).cast("double")]
    return d.select(*keys, ts, F.create_map(*entries).alias(out))


def make_stationary(df: DataFrame, flags: DataFrame, keys, ts, value, flag="non_stationary", k=12,
                    out="out") -> DataFrame:
    """12-row difference where the catalog flags the series, the value itself otherwise.

    ``flags`` is (key..., flag); only series present in it are kept.
    """
    d = df.join(flags.select(*keys, flag), list(keys), "inner")
    diff = difference_col(F.col(value), k, keys, ts)
    return d.withColumn(out, F.when(F.col(flag), diff).otherwise(F.col(value)))


def fill_mean(df: DataFrame, keys, value) -> DataFrame:
    """NULL takes the mean of the key's non-null values (NULL if it has none)."""
    return df.withColumn(value, F.coalesce(F.col(value), F.avg(value).over(Window.partitionBy(*keys))))
