"""Rolling-origin forecasts of a small panel of yearly series: Gaussian-process and VAR(1) one-step forecasts.

Rows are year vectors of a panel (one value per country). Each row is
exploded to the forecast origins it serves, so each origin is one group whose
size is bounded by the number of years; the per-origin solve runs in
``applyInPandas`` on the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def year_vectors(long: DataFrame, key: str, year: str, value: str, members: list[str]) -> DataFrame:
    """(year, vec, pos): one row per year where every member has a value, vec in member order."""
    wide = long.groupBy(year).pivot(key, members).agg(F.first(value))
    wide = wide.na.drop(subset=members)
    w = Window.partitionBy(F.lit(1)).orderBy(year)  # one row per year: bounded by the calendar
    return wide.select(year, F.array(*[F.col(f"`{m}`") for m in members]).alias("vec")).withColumn(
        "pos", F.row_number().over(w))


def _origins(rows: DataFrame, origins: int) -> DataFrame:
    n = rows.agg(F.max("pos")).first()[0] or 0
    first = max(1, n - origins + 1)
    # a row at position s serves every origin t in [first, n] with t >= s
    return rows.withColumn("origin", F.explode(F.sequence(F.greatest(F.col("pos"), F.lit(first)), F.lit(n)))) \
        .where(F.col("origin") >= F.col("pos"))


def _pairs(rows: DataFrame, lags: int, origins: int) -> DataFrame:
    """Each year's vector with those of the ``lags`` years before it, flattened as ``x``, once per origin that it serves."""
    w = Window.partitionBy(F.lit(1)).orderBy("pos")
    x = F.flatten(F.array(*[F.lag("vec", l).over(w) for l in range(lags, 0, -1)]))
    return _origins(rows.withColumn("x", F.when(F.col("pos") > lags, x)).where(F.col("x").isNotNull()), origins)


def kernel_forecast(rows: DataFrame, members: list[str], year: str = "year", lags: int = 5, origins: int = 10,
                    length: float = 0.1, noise: float = 0.1) -> DataFrame:
    """GP mean forecast of each of the last ``origins`` years from the ``lags`` years before it.

    Training pairs use only years before the forecast year: input = the flattened
    vectors of the ``lags`` previous years, output = that year's vector. RBF
    kernel exp(-|a - b|^2 / (2 l^2)); forecast = k*' (K + noise I)^-1 Y.
    """
    d = _pairs(rows, lags, origins)
    k = len(members)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["origin"].iloc[0])
        train = pdf[pdf["pos"] < t]
        query = pdf[pdf["pos"] == t]
        if query.empty or train.empty:
            return pd.DataFrame(columns=["country_id", "year", "actual", "forecast"])
        X = np.vstack(train["x"].map(np.asarray).to_list())
        Y = np.vstack(train["vec"].map(np.asarray).to_list())
        q = np.asarray(query["x"].iloc[0], dtype=float)
        d2 = ((X[:, None, :] - X[None, :, :]) ** 2).sum(-1)
        K = np.exp(-d2 / (2 * length ** 2)) + noise * np.eye(len(X))
        ks = np.exp(-((X - q) ** 2).sum(-1) / (2 * length ** 2))
        f = ks @ np.linalg.solve(K, Y)
        actual = np.asarray(query["vec"].iloc[0], dtype=float)
        yr = int(query[year].iloc[0])
        return pd.DataFrame({"country_id": members, "year": [yr] * k, "actual": actual, "forecast": f})

    return d.groupBy("origin").applyInPandas(solve, "country_id string, year int, actual double, forecast double")


def var1_forecast(rows: DataFrame, members: list[str], year: str = "year", window: int | None = None,
                  origins: int = 10) -> DataFrame:
    """VAR(1) with a constant fitted on the ``window`` rows up to each origin, forecasting the next row."""
    n = rows.agg(F.max("pos")).first()[0] or 0
    win = window or max(n - origins, 2)
    first = max(win, n - origins)
    # origin o (the last fitted row) for o in [first, n - 1]; rows o - win + 1 .. o + 1 belong to it
    d = rows.withColumn("origin", F.explode(F.sequence(F.greatest(F.col("pos") - 1, F.lit(first)),
                                                       F.least(F.col("pos") + win - 1, F.lit(n - 1)))))
    d = d.where((F.col("origin") >= first) & (F.col("origin") <= n - 1) &
                (F.col("pos") >= F.col("origin") - win + 1) & (F.col("pos") <= F.col("origin") + 1))
    k = len(members)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        o = int(pdf["origin"].iloc[0])
        p = pdf.sort_values("pos")
        fit = p[p["pos"] <= o]
        nxt = p[p["pos"] == o + 1]
        if nxt.empty or len(fit) < 3:
            return pd.DataFrame(columns=["country_id", "year", "origin_year", "actual", "predicted"])
        Y = np.vstack(fit["vec"].map(np.asarray).to_list())
        X = np.hstack([np.ones((len(Y) - 1, 1)), Y[:-1]])
        B, *_ = np.linalg.lstsq(X, Y[1:], rcond=None)
        f = np.concatenate([[1.0], Y[-1]]) @ B
        return pd.DataFrame({"country_id": members, "year": [int(nxt[year].iloc[0])] * k,
                             "origin_year": [int(fit[year].iloc[-1])] * k,
                             "actual": np.asarray(nxt["vec"].iloc[0], dtype=float), "predicted": f})

    return d.groupBy("origin").applyInPandas(
        solve, "country_id string, year int, origin_year int, actual double, predicted double")


# Candidate length scales: four per power of ten, from 1e-5 to 1e5.
LENGTHS = tuple(10 ** (j / 4) for j in range(-20, 21))


def length_scales(rows: DataFrame, lags: int = 5, origins: int = 10, fixed: float = 0.1, noise: float = 0.1) -> DataFrame:
    """The length scale of greatest marginal likelihood before each of the last ``origins`` years, against a ``fixed`` one.

    All members of the year vectors share the kernel matrix, so one decomposition serves them all. Years without an earlier
    pair to learn from are left out. Both root mean squared errors are over the members, in the forecast year.
    """
    names = ["year", "n", "length_scale", "loglik", "loglik_fixed", "rmse", "rmse_fixed"]

    def tune(pdf: pd.DataFrame) -> pd.DataFrame:
        past, now = pdf[pdf["pos"] < pdf["origin"]], pdf[pdf["pos"] == pdf["origin"]]
        if past.empty or now.empty:
            return pd.DataFrame(columns=names)
        x, y = np.vstack(past["x"].to_list()), np.vstack(past["vec"].to_list())
        query, actual = np.asarray(now["x"].iloc[0]), np.asarray(now["vec"].iloc[0])
        apart = np.stack([((x - row) ** 2).sum(-1) for row in x])
        n, members = y.shape

        def judge(length: float) -> tuple[float, float]:
            a = np.exp(-apart / (2 * length ** 2)) + noise * np.eye(n)
            solved = np.linalg.solve(a, y)
            likelihood = -0.5 * (np.sum(y * solved) + members * (np.linalg.slogdet(a)[1] + n * np.log(2 * np.pi)))
            forecast = np.exp(-((x - query) ** 2).sum(-1) / (2 * length ** 2)) @ solved
            return float(likelihood), float(np.sqrt(np.mean((forecast - actual) ** 2)))

        tried = {length: judge(length) for length in LENGTHS}
        best = max(tried, key=lambda length: tried[length][0])
        likelihood, rmse = judge(fixed)
        return pd.DataFrame([(int(now["year"].iloc[0]), n, best, tried[best][0], likelihood, tried[best][1], rmse)], columns=names)

    return _pairs(rows, lags, origins).groupBy("origin").applyInPandas(
        tune, "year int, n long, length_scale double, loglik double, loglik_fixed double, rmse double, rmse_fixed double")
