"""Augmented Dickey-Fuller unit-root statistic for every series, lag chosen by AIC."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.operators.linalg import ols_from_gram, unpack


def critical_value(nobs: str) -> Column:
    """5% critical value of the statistic with a constant term, for a finite number of rows."""
    t = F.col(nobs)
    return F.lit(-2.86154) - 2.8903 / t - 4.234 / t**2 - 40.04 / t**3


def adf_test(df: DataFrame, keys: list[str], ts: str, value: str, spare: int = 1) -> DataFrame:
    """Regress dx_t on a constant, x_{t-1} and dx_{t-1..p} per series.

    max_lag = floor(12 (n / 100)^(1/4)). Orders 0..max_lag are compared by AIC
    on the common sample usable at max_lag (ties to the smaller order); the
    chosen order is refitted on all its usable rows. Returns (keys, lag, nobs,
    stat, p_value); p_value is NULL (its response-surface tables are not part
    of this library). ``stat`` is NULL if the regression has no unique solution, as
    for a constant series. Series with fewer than 2 max_lag + 4 + ``spare`` rows are left out.

    One aggregation per series carries the data: the Gram sums of the common
    sample, plus the at most max_lag earlier rows that only the refit uses
    (max_lag grows with the fourth root of the series length). The order
    choice and the refit then run per series on the executors.
    """
    d = df.where(F.col(value).isNotNull())
    top = (d.groupBy(*keys).count()
           .agg(F.max(F.floor(F.lit(12.0) * F.pow(F.col("count") / 100.0, 0.25))).cast("int")).first()[0])
    if top is None:
        return df.sparkSession.createDataFrame([], _schema(df, keys))
    w = Window.partitionBy(*keys).orderBy(ts)
    # The statistic doesn't depend on level and scale, but sums of squares of large levels lose the changes.
    each = Window.partitionBy(*keys)
    spread = F.stddev_pop(value).over(each)
    # A spread within rounding of the level is none.
    varies = spread > 1e-12 * F.max(F.abs(value)).over(each)
    d = d.withColumn(value, F.when(varies, (F.col(value) - F.avg(value).over(each)) / spread).otherwise(0.0))
    d = (d.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
         .withColumn("_r", F.row_number().over(w))
         .withColumn("_maxlag", F.floor(F.lit(12.0) * F.pow(F.col("_n") / 100.0, 0.25)).cast("int"))
         .withColumn("dx", F.col(value) - F.lag(value, 1).over(w)).withColumn("x1", F.lag(value, 1).over(w)))
    # Lags past a series' own max_lag, or before its first row, are zero: they fall outside every solve.
    d = d.withColumns({f"dl{j}": F.coalesce(F.when(F.col("_maxlag") >= j, F.lag("dx", j).over(w)), F.lit(0.0))
                       for j in range(1, top + 1)}).withColumn("const", F.lit(1.0))
    xs = ["const", "x1"] + [f"dl{j}" for j in range(1, top + 1)]
    cols = xs + ["dx"]
    m = len(xs)
    eligible = F.col("_n") >= 2 * F.col("_maxlag") + 4 + spare
    common = F.col("_r") >= F.col("_maxlag") + 2
    head = (F.col("_r") >= 2) & ~common
    sums = [F.sum(F.when(common, F.col(a) * F.col(b))) for i, a in enumerate(cols) for b in cols[i:]]
    per_key = (d.where(eligible).groupBy(*keys, "_maxlag")
               .agg(F.count(F.when(common, F.lit(1))).alias("n"), F.array(*sums).alias("upper"),
                    F.collect_list(F.when(head, F.struct(F.col("_r").alias("r"),
                                                         F.array(*[F.col(c) for c in cols]).alias("v"))))
                    .alias("head")))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in pdf.to_dict("records"):
            g = unpack(r["upper"], m + 1)
            t, best, lag = int(r["n"]), None, 0
            for p in range(0, int(r["_maxlag"]) + 1):
                idx = list(range(2 + p)) + [m]
                _, ete, _ = ols_from_gram(g[np.ix_(idx, idx)], 2 + p, t)
                sse = max(float(ete[0, 0]), 1e-300)
                llf = -t / 2.0 * (1.0 + math.log(2 * math.pi) + math.log(sse / t))
                aic = -2.0 * llf + 2.0 * (2 + p)
                if best is None or aic < best - 1e-12:
                    best, lag = aic, p
            for row in r["head"]:
                if row["r"] >= lag + 2:
                    v = np.asarray(row["v"], dtype=float)
                    g = g + np.outer(v, v)
                    t += 1
            idx = list(range(2 + lag)) + [m]
            b, ete, inv = ols_from_gram(g[np.ix_(idx, idx)], 2 + lag, t)
            s2 = float(ete[0, 0]) / max(t - (2 + lag), 1)
            size = np.sqrt(np.diag(g)[:2 + lag])
            unique = size.min() > 0 and np.linalg.eigvalsh(g[:2 + lag, :2 + lag] / np.outer(size, size))[0] > 1e-12
            se = math.sqrt(max(inv[1, 1] * s2, 0.0))
            out.append(tuple(r[k] for k in keys) + (lag, t, float(b[1, 0]) / se if se > 0 and unique else None, None))
        return pd.DataFrame(out, columns=[*keys, "lag", "nobs", "stat", "p_value"])

    return per_key.groupBy(*keys).applyInPandas(solve, _schema(df, keys))


def _schema(df, keys) -> str:
    ks = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    return f"{ks}, lag int, nobs bigint, stat double, p_value double"
