"""Forecast evaluation: naive forecasts, error metrics, splits and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.operators.windows import ordered


def naive_forecast(df: DataFrame, keys, ts, value) -> DataFrame:
    """Previous row's value as the forecast; one row per row after the key's first."""
    w = ordered(keys, ts)
    return (df.withColumn("_rn", F.row_number().over(w))
            .withColumn("predicted", F.lag(value, 1).over(w))
            .where(F.col("_rn") > 1)
            .select(*keys, ts, F.col(value).alias("actual"), "predicted"))


def time_split(df: DataFrame, keys, ts, fraction: float | None = 0.7, rows: int | None = None,
               gap: int = 0) -> DataFrame:
    """Label rows 'train' (first floor(n * fraction) or ``rows``), 'gap' (next ``gap``), 'test'.

    The fraction is a double literal, so 90 rows at 0.7 give 62 training rows.
    """
    w = ordered(keys, ts)
    d = (df.withColumn("row_num", F.row_number().over(w).cast("long"))
         .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))
    t = F.lit(rows) if rows is not None else F.floor(F.col("_n").cast("double") * F.lit(float(fraction)))
    split = (F.when(F.col("row_num") <= t, "train")
             .when(F.col("row_num") <= t + F.lit(gap), "gap")
             .otherwise("test"))
    return d.withColumn("split", split).drop("_n")


def expanding_folds(df: DataFrame, keys, ts, k: int = 10) -> DataFrame:
    """Expanding-window folds: fold j tests the j-th of the last k blocks of b = n div (k + 1)
    rows and trains on every earlier row.

    Each row is exploded straight into the folds it belongs to, computed from
    its distance to the key's end, so no fold is built by a join.
    """
    w = ordered(keys, ts)
    d = (df.withColumn("_r", F.row_number().over(w))
         .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))
    b = F.floor(F.col("_n") / F.lit(k + 1))
    d = d.withColumn("_b", b).where(F.col("_b") > 0)
    q = F.floor((F.col("_n") - F.col("_r")) / F.col("_b")).cast("int")  # whole blocks after the row
    test_fold = F.when(q < k, F.array(F.struct((F.lit(k) - q).alias("fold"), F.lit("test").alias("role"))))
    train_from = F.greatest(F.lit(1), F.lit(k + 1) - q)
    train = F.when(q >= 1, F.transform(F.sequence(train_from, F.lit(k)),
                                       lambda j: F.struct(j.alias("fold"), F.lit("train").alias("role"))))
    parts = F.concat(F.coalesce(train, F.array().cast("array<struct<fold:int,role:string>>")),
                     F.coalesce(test_fold, F.array().cast("array<struct<fold:int,role:string>>")))
    return (d.select(*keys, ts, F.explode(parts).alias("_f"))
            .select(*keys, F.col("_f.fold").cast("int").alias("fold"), ts, F.col("_f.role").alias("role")))


def error_metrics(df: DataFrame, keys, split="split", actual="actual", pred="predicted") -> DataFrame:
    """n, MSE, RMSE, MAE and R^2 per key and split, plus 'full' over all rows.

    One rollup aggregation; R^2 uses n * population variance of the actuals as
    the total sum of squares (NULL when it is 0).
    """
    d = df.where(F.col(actual).isNotNull() & F.col(pred).isNotNull())
    e = F.col(actual) - F.col(pred)
    agg = (d.rollup(*keys, split)
           .agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                F.sum(e * e).alias("_sse"), F.var_pop(actual).alias("_var"),
                F.grouping(split).alias("_g"), *[F.grouping(k).alias(f"_g_{k}") for k in keys]))
    for k in keys:
        agg = agg.where(F.col(f"_g_{k}") == 0)
    sst = F.col("_var") * F.col("n")
    return agg.select(*keys, F.when(F.col("_g") == 1, F.lit("full")).otherwise(F.col(split)).alias("split"),
                      "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(sst != 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"))


def mape(df: DataFrame, keys, actual="actual", pred="predicted") -> DataFrame:
    """Mean |e| / actual (signed denominator) and mean |e| / |actual|; zero actuals skipped."""
    ok = F.col(actual).isNotNull() & F.col(pred).isNotNull() & (F.col(actual) != 0)
    ae = F.abs(F.col(actual) - F.col(pred))
    return df.groupBy(*keys).agg(F.count(F.when(ok, 1)).alias("n"),
                                 F.avg(F.when(ok, ae / F.col(actual))).alias("mape"),
                                 F.avg(F.when(ok, ae / F.abs(F.col(actual)))).alias("mape_abs"))


def horizon_metrics(df: DataFrame, keys, ts, value, horizons=range(1, 7)) -> DataFrame:
    """Naive multi-step errors per horizon (origin value vs the value h rows later), and pooled (horizon 0)."""
    w = ordered(keys, ts)
    leads = df.withColumns({f"_l{h}": F.lead(value, h).over(w) for h in horizons})
    pairs = F.array(*[F.struct(F.lit(h).alias("h"), F.col(f"_l{h}").alias("a")) for h in horizons])
    d = (leads.select(*keys, F.col(value).alias("_p"), F.explode(pairs).alias("_e"))
         .select(*keys, "_p", F.col("_e.h").alias("horizon"), F.col("_e.a").alias("_a"))
         .where(F.col("_p").isNotNull() & F.col("_a").isNotNull()))
    e = F.col("_a") - F.col("_p")
    agg = (d.rollup(*keys, "horizon")
           .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                F.avg(F.when(F.col("_a") != 0, F.abs(e) / F.col("_a"))).alias("mape"),
                F.sqrt(F.avg(e * e)).alias("rmse"), F.grouping("horizon").alias("_g"),
                *[F.grouping(k).alias(f"_g_{k}") for k in keys]))
    for k in keys:
        agg = agg.where(F.col(f"_g_{k}") == 0)
    return agg.select(*keys, F.when(F.col("_g") == 1, F.lit(0)).otherwise(F.col("horizon")).cast("int").alias("horizon"),
                      "n", "mae", "mape", "rmse")


def classification_metrics(df: DataFrame, label="recession", prob="probability", threshold=0.5,
                           by: list[str] | None = None) -> DataFrame:
    """Error rate at a threshold and binary log loss with p clipped to [1e-15, 1 - 1e-15]."""
    p = F.least(F.greatest(F.col(prob), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col(label).cast("double")
    wrong = (F.col(label) != F.when(F.col(prob) > threshold, 1).otherwise(0)).cast("double")
    loss = -(y * F.ln(p) + (F.lit(1.0) - y) * F.ln(F.lit(1.0) - p))
    g = df.groupBy(*(by or []))
    return g.agg(F.count(F.lit(1)).alias("n"), F.avg(wrong).alias("error_rate"), F.avg(loss).alias("log_loss"))


def cutoff_backtest(df: DataFrame, keys, ts, value, horizon=90, period=45, initial=270) -> DataFrame:
    """Naive forecasts from cutoffs spaced ``period`` days apart, scored up to ``horizon`` days ahead.

    Cutoffs are c1 = last ts - horizon, then c1 - j * period while at least
    first ts + initial. Each row is exploded to the few cutoffs it follows
    (at most horizon / period + 1), and each row's value is exploded to the
    cutoffs it is the newest value for; one equi-join on (key, cutoff) pairs
    them. Nothing is paired by a range join.
    """
    bounds = df.groupBy(*keys).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    d = df.join(bounds, list(keys), "inner")
    c1 = F.date_sub(F.col("_last"), horizon)
    floor_c = F.date_add(F.col("_first"), initial)
    jmax = F.floor(F.datediff(c1, floor_c) / F.lit(period))  # cutoffs j = 0..jmax
    # rows scored from cutoff j: c < ts <= c + horizon, with c = c1 - j * period
    dist = F.datediff(c1, F.col(ts))  # c1 - ts in days
    j_lo = F.greatest(F.lit(0), F.ceil((dist + F.lit(1)) / F.lit(period)))
    j_hi = F.least(jmax, F.floor((dist + F.lit(horizon)) / F.lit(period)))
    scored = (d.where(jmax >= 0)
              .select(*keys, ts, F.col(value).alias("y"), c1.alias("_c1"),
                      F.explode(F.when(j_hi >= j_lo, F.sequence(j_lo.cast("int"), j_hi.cast("int")))).alias("_j"))
              .withColumn("cutoff", F.date_sub("_c1", F.col("_j") * period)))
    # newest value at or before cutoff j: the row with ts <= c < next ts
    nxt = F.lead(ts, 1).over(ordered(keys, ts))
    anchor = d.where(jmax >= 0).withColumn("_next", nxt)
    a_lo = F.greatest(F.lit(0), F.ceil((F.datediff(c1, F.coalesce("_next", F.date_add(c1, 1))) + F.lit(1)) / F.lit(period)))
    a_hi = F.least(jmax, F.floor(F.datediff(c1, F.col(ts)) / F.lit(period)))
    anchors = anchor.select(*keys, F.col(value).alias("yhat"),
                            F.explode(F.when(a_hi >= a_lo, F.sequence(a_lo.cast("int"), a_hi.cast("int")))).alias("_j"))
    return (scored.join(anchors, [*keys, "_j"], "left")
            .select(*keys, "cutoff", ts, "y", "yhat"))


def backtest_metrics(df: DataFrame, keys, ts="ts", cutoff="cutoff", y="y", yhat="yhat", rolling=0.1) -> DataFrame:
    """Errors by horizon in days, each pooled with the next smaller horizons until a tenth of the rows."""
    e = F.col(y) - F.col(yhat)
    ok_ape = F.col(y) != 0
    per_h = (df.withColumn("horizon", F.datediff(ts, cutoff))
             .groupBy(*keys, "horizon")
             .agg(F.count(F.lit(1)).alias("c"), F.sum(e * e).alias("se"), F.sum(F.abs(e)).alias("ae"),
                  F.sum(F.when(ok_ape, F.abs(e) / F.abs(F.col(y)))).alias("ape"),
                  F.count(F.when(ok_ape, 1)).alias("ca")))
    res = pool_horizons(per_h, keys, ("c", "se", "ae", "ape", "ca"), rolling)
    return res.select(*keys, "horizon", (F.col("se") / F.col("c")).alias("mse"), F.sqrt(F.col("se") / F.col("c")).alias("rmse"),
                      (F.col("ae") / F.col("c")).alias("mae"), F.try_divide("ape", "ca").alias("mape"))


def pool_horizons(per_h: DataFrame, keys, sums: tuple[str, ...], rolling=0.1) -> DataFrame:
    """Sums per horizon, each pooled with those of the next smaller horizons until a share ``rolling`` of the key's rows.

    ``per_h`` has one row per key and ``horizon``; the first of ``sums`` is its number of rows. Each horizon finds where its
    pooled window starts by an as-of lookup over cumulative row counts (a tagged union and a running ``last``), and the
    window sums are differences of cumulative sums. Horizons with too few rows up to them are left out.
    """
    w = Window.partitionBy(*keys).orderBy("horizon")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = sums[0]
    cum = {f"cum_{m}": F.sum(F.coalesce(F.col(m), F.lit(0.0))).over(run) for m in sums}
    per_h = per_h.withColumns(cum).withColumn("_n", F.sum(rows).over(Window.partitionBy(*keys)))
    per_h = per_h.withColumn("_w", F.greatest(F.lit(1.0), F.floor(F.col("_n") * F.lit(rolling))))
    # start candidates: horizon h' with the cumulative count before it; targets: C(h) - w
    starts = per_h.select(*keys, (F.col(f"cum_{rows}") - F.col(rows)).alias("_key"), F.lit(0).alias("_tag"),
                          F.struct(*[(F.col(f"cum_{m}") - F.coalesce(F.col(m), F.lit(0.0))).alias(m)
                                     for m in sums]).alias("_base"),
                          F.lit(None).cast("int").alias("horizon"))
    cur = F.struct(*[F.col(f"cum_{m}").alias(m) for m in sums], "_w")
    starts = starts.withColumn("_cur", F.lit(None).cast(per_h.select(cur.alias("x")).schema["x"].dataType))
    targets = per_h.select(*keys, (F.col(f"cum_{rows}") - F.col("_w")).alias("_key"), F.lit(1).alias("_tag"),
                           F.lit(None).cast(starts.schema["_base"].dataType).alias("_base"), "horizon",
                           cur.alias("_cur"))
    u = starts.unionByName(targets)
    uw = (Window.partitionBy(*keys).orderBy("_key", "_tag")
          .rowsBetween(Window.unboundedPreceding, 0))
    res = (u.withColumn("_start", F.last("_base", ignorenulls=True).over(uw))
           .where((F.col("_tag") == 1) & (F.col(f"_cur.{rows}") >= F.col("_cur._w")) & F.col("_start").isNotNull()))
    return res.select(*keys, F.col("horizon").cast("int").alias("horizon"),
                      *[(F.col(f"_cur.{m}") - F.col(f"_start.{m}")).alias(m) for m in sums])


def rolling_origin_naive(df: DataFrame, keys, ts_int: str, value: str, window: int | None = None,
                         origins: int = 10) -> DataFrame:
    """Naive one-step forecasts from the last ``origins`` rows that have ``window`` rows behind them.

    Origin rows are n - origins .. n - 1; the forecast of row o + 1 is the
    origin's value. Returns (keys, year, origin_year, actual, predicted).
    """
    w = ordered(keys, ts_int)
    d = (df.withColumn("_r", F.row_number().over(w))
         .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
         .withColumn("actual", F.lead(value, 1).over(w))
         .withColumn("_target", F.lead(ts_int, 1).over(w)))
    win = F.lit(window) if window is not None else F.col("_n") - F.lit(origins)
    origin = (F.col("_r") >= F.col("_n") - F.lit(origins)) & (F.col("_r") <= F.col("_n") - 1) & (F.col("_r") >= win)
    return d.where(origin).select(*keys, F.col("_target").alias("year"), F.col(ts_int).alias("origin_year"),
                                  "actual", F.col(value).alias("predicted"))
