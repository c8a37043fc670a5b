"""Decomposable trend-and-season forecasts per key, after Taylor and Letham, "Forecasting at Scale" (2018).

y(t) = k t + m + sum_j delta_j (t - s_j)+ + yearly Fourier terms. Changepoints
s_j sit at evenly spaced row positions within the first 80% of each key's
history. Design columns are Spark expressions; their cross products, summed per
batch and key, feed a ridge solve (a Gaussian stand-in for the Laplace prior on delta) in
``applyInPandas``; scoring is a join of coefficients and a dot product.
Intervals are residual based: yhat +/- z * residual deviation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.operators.linalg import ols_from_gram

YEAR_DAYS = 365.25
WEEK_DAYS = 7.0


def _z(width: float) -> float:
    """Two-sided normal quantile for a central interval of ``width`` (bisection on erf)."""
    target = 0.5 + width / 2.0
    lo, hi = 0.0, 10.0
    for _ in range(100):
        mid = (lo + hi) / 2.0
        if 0.5 * (1.0 + math.erf(mid / math.sqrt(2.0))) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def fit_trend_season(hist: DataFrame, keys: list[str], ts: str, y: str, n_changepoints: int = 25,
                     cp_range: float = 0.8, yearly_order: int = 10, weekly_order: int = 0,
                     prior_scale: float = 0.05, width: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """(model table, scored history). The model table has one row per key: start, span, scale,
    changepoint times and dates, coefficients and residual deviation. A key with one or two rows gets their mean."""
    w = Window.partitionBy(*keys).orderBy(ts)
    whole = Window.partitionBy(*keys)
    d = (hist.withColumn("_pos", F.row_number().over(w) - 1)
         .withColumn("_n", F.count(F.lit(1)).over(whole))
         .withColumn("_t0", F.min(ts).over(whole))
         .withColumn("_span", F.greatest(F.datediff(F.max(ts).over(whole), F.min(ts).over(whole)), F.lit(1)))
         .withColumn("_scale", F.coalesce(F.nullif(F.max(F.abs(F.col(y))).over(whole), F.lit(0.0)), F.lit(1.0))))
    # Changepoints: row positions round(j (m - 1) / C), j = 1..C, m = rows in the first cp_range of history.
    m_rows = F.greatest(F.floor(F.col("_n") * F.lit(cp_range)).cast("int"), F.lit(1))
    d = d.withColumn("_m", m_rows)
    cps = (d.withColumn("_j", F.explode(F.sequence(F.lit(1), F.lit(n_changepoints))))
           .where(F.col("_pos") == F.round(F.col("_j") * (F.col("_m") - 1) / F.lit(float(n_changepoints))).cast("int"))
           .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_j", F.col(ts).alias("d")))).alias("_cps")))
    d = d.join(cps, list(keys), "inner")
    model_rows = d.select(*keys, "_t0", "_span", "_scale", "_cps").dropDuplicates(list(keys))
    feats = design_columns(d, ts, n_changepoints, yearly_order, weekly_order)
    names, p = list(feats), len(feats)
    scaled = d.select(*keys, F.array(*feats.values()).alias("_x"), (F.col(y) / F.col("_scale")).alias("_ys")).where("_ys is not null")
    hinge = [i for i, nm in enumerate(names) if nm.startswith("_h")]
    key_types = ", ".join(f"{k} {hist.schema[k].dataType.simpleString()}" for k in keys)

    def cross_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each batch's part of [X y]'[X y] per key, so that long histories are summed where they lie."""
        for batch in batches:
            parts = []
            for key, rows in batch.groupby(list(keys), dropna=False):
                m = np.column_stack([np.stack(rows["_x"]), rows["_ys"]])
                parts.append((*key, len(m), (m.T @ m).ravel()))
            yield pd.DataFrame(parts, columns=[*keys, "n", "products"])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for key, parts in pdf.groupby(list(keys), dropna=False):
            g, n = np.stack(parts["products"]).sum(axis=0).reshape(p + 1, p + 1), int(parts["n"].sum())
            reg = np.full(p, 1e-8 * n)
            reg[hinge] = n * (1.0 / (2.0 * prior_scale ** 2)) * 1e-4
            g2 = g.copy()
            g2[:p, :p] += np.diag(reg)
            xtx, xty, yty = g[:p, :p], g[:p, p:], g[p:, p:]
            if n < 3:
                b = np.zeros((p, 1))
                b[0] = xty[0] / n
            else:
                b, _, _ = ols_from_gram(g2, p, n)
            sse = float((yty - 2 * b.T @ xty + b.T @ xtx @ b)[0, 0])
            sd = math.sqrt(max(sse, 0.0) / max(n - 1, 1))
            out.append((*key, [float(v) for v in b[:, 0]], sd))
        return pd.DataFrame(out, columns=[*keys, "beta", "resid_sd"])

    sums = scaled.mapInPandas(cross_products, f"{key_types}, n long, products array<double>")
    coefs = sums.groupBy(*keys).applyInPandas(solve, f"{key_types}, beta array<double>, resid_sd double")
    model = model_rows.join(coefs, list(keys))
    return model, d.select(*keys, ts, y)


def design_columns(d: DataFrame, ts: str, n_cp: int, yearly: int, weekly: int) -> dict[str, F.Column]:
    """Column expressions of the design, given _t0, _span and _cps on each row."""
    t = F.datediff(F.col(ts), F.col("_t0")) / F.col("_span")
    cols = {"_c": F.lit(1.0), "_k": t}
    for j in range(n_cp):
        sj = F.datediff(F.col("_cps")[j]["d"], F.col("_t0")) / F.col("_span")
        cols[f"_h{j + 1}"] = F.greatest(t - sj, F.lit(0.0))
    days = F.datediff(F.col(ts), F.lit("1970-01-01").cast("date")).cast("double")
    for n in range(1, yearly + 1):
        cols[f"_ys{n}"] = F.sin(F.lit(2 * math.pi * n / YEAR_DAYS) * days)
        cols[f"_yc{n}"] = F.cos(F.lit(2 * math.pi * n / YEAR_DAYS) * days)
    for n in range(1, weekly + 1):
        cols[f"_ws{n}"] = F.sin(F.lit(2 * math.pi * n / WEEK_DAYS) * days)
        cols[f"_wc{n}"] = F.cos(F.lit(2 * math.pi * n / WEEK_DAYS) * days)
    return cols


def score(rows: DataFrame, model: DataFrame, keys: list[str], ts: str, n_cp: int = 25, yearly: int = 10,
          weekly: int = 0, width: float = 0.8) -> DataFrame:
    """yhat, interval and components (trend, yearly, weekly) for rows joined to their key's model."""
    d = rows.join(model, list(keys))
    feats = design_columns(d, ts, n_cp, yearly, weekly)
    names = list(feats)
    for name, expr in feats.items():
        d = d.withColumn(name, expr)

    def part(prefixes):
        terms = [F.col(nm) * F.col("beta")[i] for i, nm in enumerate(names) if nm.startswith(prefixes)]
        return (sum(terms, F.lit(0.0)) if terms else F.lit(0.0)) * F.col("_scale")

    z = _z(width)
    d = (d.withColumn("trend", part(("_c", "_k", "_h"))).withColumn("yearly", part(("_ys", "_yc")))
         .withColumn("weekly", part(("_ws", "_wc"))))
    d = d.withColumn("yhat", F.col("trend") + F.col("yearly") + F.col("weekly"))
    band = F.lit(z) * F.col("resid_sd") * F.col("_scale")
    return d.withColumn("yhat_lower", F.col("yhat") - band).withColumn("yhat_upper", F.col("yhat") + band)


def changepoint_deltas(model: DataFrame, keys: list[str], n_cp: int = 25) -> DataFrame:
    """Slope change at each changepoint, in units of y per day."""
    per_day = F.col("_scale") / F.col("_span")
    return model.select(*keys, F.posexplode("_cps").alias("_i", "_cp"), "beta", "_scale", "_span").select(
        *keys, (F.col("_i") + 1).cast("int").alias("changepoint"), F.col("_cp.d").alias("ts"),
        (F.col("beta")[F.col("_i") + 2] * per_day).alias("delta"))
