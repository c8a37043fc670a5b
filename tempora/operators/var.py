"""Vector autoregressions of a panel of series: fit, order selection, forecasts and residual checks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.operators.linalg import gram, ols_from_gram, unpack

PANEL = "_panel"


def design(panel: DataFrame, ts: str, codes: list[str], p: int) -> tuple[DataFrame, list[str], list[str]]:
    """Add a row number and lags 1..p of every series column; returns (frame, regressors, targets).

    Columns are named x0..x{k-1} for the series in ``codes`` order. The panel is
    one key, and its rows are bounded by the calendar.
    """
    ys = [f"x{i}" for i in range(len(codes))]
    w = Window.partitionBy(PANEL).orderBy(ts)
    d = panel.withColumn(PANEL, F.lit(1)).withColumn("_t", F.row_number().over(w))
    lagged = {f"L{l}_{y}": F.lag(y, l).over(w) for l in range(1, p + 1) for y in ys}
    means = {f"mean_{y}": F.avg(y).over(Window.partitionBy(PANEL)) for y in ys}
    d = d.withColumns(lagged | means).withColumn("const", F.lit(1.0))
    return d, ["const"] + list(lagged), ys


def centred_gram(rows: DataFrame, xs: list[str], ys: list[str]) -> DataFrame:
    """Cross products of the series and their lags less the series' means, and those means.

    Large levels would otherwise leave the sums of squares no digits for the changes. With a constant among the
    regressors, all coefficients but its own stay the same.
    """
    means = [f"mean_{y}" for y in ys]
    centred = {c: F.col(c) - F.col(f"mean_{c.rpartition('_')[2]}") for c in xs[1:] + ys}
    return gram(rows.withColumns(centred), [PANEL, *means], xs, ys)


def complete_panel(values: DataFrame, ts: str, codes: list[str], values_col: str = "values") -> DataFrame:
    """Rows of a wide panel (ts, map) where every listed code is non-null, with x0.. columns."""
    cols = [F.col(values_col)[c].alias(f"x{i}") for i, c in enumerate(codes)]
    return values.select(ts, *cols).na.drop()


def var_fit(panel: DataFrame, ts: str, codes: list[str], p: int = 2) -> tuple[DataFrame, DataFrame]:
    """(coefficients, residuals). OLS with a constant, equation by equation, on t = p+1..n.

    Coefficient rows: (equation, term, coef, std_err) with terms 'const',
    'L{lag}.{code}' and 'sigma.{code}' (residual covariance, divisor T - kp - 1).
    """
    d, xs, ys = design(panel, ts, codes, p)
    rows = d.where(F.col("_t") > p)
    k, m = len(codes), len(xs)
    names = ["const"] + [f"L{l}.{c}" for l in range(1, p + 1) for c in codes]
    sums = centred_gram(rows, xs, ys)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        g = unpack(r["upper"], m + k)
        b, ete, inv = ols_from_gram(g, m, int(r["n"]))
        # The constant at the series' own levels.
        means = r[[f"mean_{y}" for y in ys]].to_numpy(float)
        back = np.eye(m)
        back[0, 1:] = -np.tile(means, p)
        b, inv = back @ b, back @ inv @ back.T
        b[0] += means
        dof = int(r["n"]) - m
        sigma = ete / dof
        out = []
        for j, eq in enumerate(codes):
            se = np.sqrt(np.maximum(np.diag(inv) * sigma[j, j], 0.0))
            out += [(eq, names[i], float(b[i, j]), float(se[i])) for i in range(m)]
            out += [(eq, f"sigma.{c}", float(sigma[j, l]), None) for l, c in enumerate(codes)]
        return pd.DataFrame(out, columns=["equation", "term", "coef", "std_err"])

    coefs = sums.groupBy(PANEL).applyInPandas(solve, "equation string, term string, coef double, std_err double")
    return coefs, residuals(rows, coefs, xs, ys, codes, names, ts)


def residuals(rows: DataFrame, coefs: DataFrame, xs, ys, codes, names, ts) -> DataFrame:
    """Long residuals (ts, series_id, resid) of each equation, by joining its coefficients."""
    long = rows.select(ts, *xs, F.explode(F.array(*[F.struct(F.lit(c).alias("eq"), F.col(y).alias("y"))
                                                     for c, y in zip(codes, ys)])).alias("_e"))
    cw = (coefs.where(~F.col("term").startswith("sigma."))
          .groupBy("equation").pivot("term", names).agg(F.first("coef")))
    cw = cw.select("equation", *[F.col(f"`{nm}`").alias(f"_b{i}") for i, nm in enumerate(names)])
    j = long.join(F.broadcast(cw), F.col("_e.eq") == F.col("equation"))
    fitted = sum((F.col(x) * F.col(f"_b{i}") for i, x in enumerate(xs)), F.lit(0.0))
    return j.select(ts, F.col("_e.eq").alias("series_id"), (F.col("_e.y") - fitted).alias("resid"))


def var_order_selection(panel: DataFrame, ts: str, codes: list[str], max_lag: int = 15) -> DataFrame:
    """AIC, BIC, HQIC and FPE of orders 0..max_lag on the common sample t = max_lag+1..n.

    One Gram matrix at max_lag; every order is a sub-block of it, solved in one
    executor task.
    """
    d, xs, ys = design(panel, ts, codes, max_lag)
    rows = d.where(F.col("_t") > max_lag)
    k, m = len(codes), len(xs)
    sums = centred_gram(rows, xs, ys)

    def select(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        g = unpack(r["upper"], m + k)
        t = int(r["n"])
        out = []
        for p in range(0, max_lag + 1):
            idx = list(range(1 + k * p)) + list(range(m, m + k))
            sub = g[np.ix_(idx, idx)]
            _, ete, _ = ols_from_gram(sub, 1 + k * p, t)
            sigma = ete / t
            sign, ld = np.linalg.slogdet(sigma)
            ld = ld if sign > 0 else float("nan")
            free = k * k * p + k
            aic = ld + 2.0 * free / t
            bic = ld + free * math.log(t) / t
            hqic = ld + 2.0 * free * math.log(math.log(t)) / t
            fpe = ((t + k * p + 1) / (t - k * p - 1)) ** k * math.exp(ld) if t - k * p - 1 > 0 else float("nan")
            out.append((p, aic, bic, hqic, fpe))
        res = pd.DataFrame(out, columns=["p", "aic", "bic", "hqic", "fpe"])
        for c in ("aic", "bic", "hqic", "fpe"):
            best = res[c].idxmin() if res[c].notna().any() else -1
            res[f"best_{c}"] = [i == best for i in range(len(res))]
        return res

    schema = ("p int, aic double, bic double, hqic double, fpe double, best_aic boolean, best_bic boolean, "
              "best_hqic boolean, best_fpe boolean")
    return sums.groupBy(PANEL).applyInPandas(select, schema)


def var_forecast(panel: DataFrame, ts: str, codes: list[str], coefs: DataFrame, p: int = 2,
                 steps: int = 5, z: float = 1.959964) -> DataFrame:
    """Iterated forecasts for ``steps`` steps with bands from the moving-average form of the errors."""
    k = len(codes)
    w = Window.partitionBy(PANEL).orderBy(F.col(ts).desc())
    last = (panel.withColumn(PANEL, F.lit(1)).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= p)
            .select(PANEL, F.col("_r").alias("age"), F.array(*[F.col(f"x{i}") for i in range(k)]).alias("vals")))
    cw = coefs.select(F.lit(1).alias(PANEL), "equation", "term", "coef")
    both = (last.select(PANEL, F.lit("row").alias("kind"), F.col("age"), F.col("vals"), F.lit(None).cast("string").alias("equation"),
                        F.lit(None).cast("string").alias("term"), F.lit(None).cast("double").alias("coef"))
            .unionByName(cw.select(PANEL, F.lit("coef").alias("kind"), F.lit(None).cast("int").alias("age"),
                                   F.lit(None).cast("array<double>").alias("vals"), "equation", "term", "coef")))

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf[pdf["kind"] == "row"].sort_values("age")
        cf = pdf[pdf["kind"] == "coef"]
        get = {(e, t): v for e, t, v in zip(cf["equation"], cf["term"], cf["coef"])}
        c = np.array([get[(e, "const")] for e in codes])
        a = [np.array([[get[(e, f"L{l}.{x}")] for x in codes] for e in codes]) for l in range(1, p + 1)]
        sigma = np.array([[get[(e, f"sigma.{x}")] for x in codes] for e in codes])
        hist = [np.array(v, dtype=float) for v in rows["vals"]]  # newest first
        psi = [np.eye(k)]
        for h in range(1, steps):
            psi.append(sum(psi[h - l] @ a[l - 1] for l in range(1, min(h, p) + 1)))
        out, cov = [], np.zeros((k, k))
        for h in range(1, steps + 1):
            f = c + sum(a[l - 1] @ hist[l - 1] for l in range(1, p + 1))
            hist.insert(0, f)
            cov = cov + psi[h - 1] @ sigma @ psi[h - 1].T
            se = np.sqrt(np.maximum(np.diag(cov), 0.0))
            out += [(h, codes[i], float(f[i]), float(f[i] - z * se[i]), float(f[i] + z * se[i])) for i in range(k)]
        return pd.DataFrame(out, columns=["step", "series_id", "forecast", "lower", "upper"])

    return both.groupBy(PANEL).applyInPandas(forecast, "step int, series_id string, forecast double, lower double, upper double")


def residual_autocorrelation(resid: DataFrame, ts: str, max_lag: int = 10) -> DataFrame:
    """corr(a_t, b_{t-k}) for every pair of series and k = 0..max_lag, normalised by n and population deviations."""
    w = Window.partitionBy("series_id").orderBy(ts)
    r = resid.withColumn("_t", F.row_number().over(w))
    stats = r.groupBy("series_id").agg(F.avg("resid").alias("mu"), F.stddev_pop("resid").alias("sd"),
                                       F.count(F.lit(1)).alias("n"))
    c = r.join(F.broadcast(stats), "series_id").withColumn("dev", F.col("resid") - F.col("mu"))
    a = c.select(F.col("series_id").alias("series_a"), "_t", F.col("dev").alias("da"), F.col("sd").alias("sda"), "n")
    b = (c.select(F.col("series_id").alias("series_b"), F.col("_t").alias("_tb"), F.col("dev").alias("db"),
                  F.col("sd").alias("sdb"))
         .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
         .withColumn("_t", F.col("_tb") + F.col("lag")))
    j = a.join(b, "_t")
    return (j.groupBy("series_a", "series_b", "lag")
            .agg((F.sum(F.col("da") * F.col("db")) / (F.first("n") * F.first("sda") * F.first("sdb"))).alias("corr"))
            .select("series_a", "series_b", F.col("lag").cast("int").alias("lag"), "corr"))
