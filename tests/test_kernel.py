"""Rolling-origin kernel and VAR(1) forecasts against a brute-force NumPy version."""

from __future__ import annotations

import numpy as np
import pytest

from tempora.operators import kernel as kn


@pytest.fixture(scope="module")
def panel():
    rng = np.random.default_rng(11)
    years = list(range(1970, 2012))
    data = rng.normal(0, 0.05, size=(len(years), 3))
    return years, data


def _rows(spark, years, data, members):
    long = [(m, y, float(data[i, j])) for i, y in enumerate(years) for j, m in enumerate(members)]
    long.append(("c", 1969, None))  # an incomplete year drops out of the panel
    df = spark.createDataFrame(long, "country_id string, year int, dm double")
    return kn.year_vectors(df.where("dm IS NOT NULL OR year <> 1969"), "country_id", "year", "dm", members)


def test_kernel_matches_numpy(spark, panel):
    years, data = panel
    members = ["a", "b", "c"]
    got = {(r["country_id"], r["year"]): r["forecast"]
           for r in kn.kernel_forecast(_rows(spark, years, data, members), members).collect()}
    n = len(years)
    assert len(got) == 10 * 3
    for t in range(n - 10, n):
        X = np.array([data[s - 5:s].ravel() for s in range(5, t)])
        Y = data[5:t]
        q = data[t - 5:t].ravel()
        K = np.exp(-((X[:, None] - X[None]) ** 2).sum(-1) / 0.02) + 0.1 * np.eye(len(X))
        f = np.exp(-((X - q) ** 2).sum(-1) / 0.02) @ np.linalg.solve(K, Y)
        for j, m in enumerate(members):
            assert got[(m, years[t])] == pytest.approx(f[j], rel=1e-9, abs=1e-12)


def test_var1_matches_numpy(spark, panel):
    years, data = panel
    members = ["a", "b", "c"]
    got = {(r["country_id"], r["year"]): r for r in kn.var1_forecast(_rows(spark, years, data, members), members).collect()}
    n, win = len(years), len(years) - 10
    assert len(got) == 10 * 3
    for o in range(n - 10, n):  # 1-based origin row o fits rows o - win + 1 .. o
        fit = data[o - win:o]
        X = np.hstack([np.ones((win - 1, 1)), fit[:-1]])
        B, *_ = np.linalg.lstsq(X, fit[1:], rcond=None)
        f = np.concatenate([[1.0], fit[-1]]) @ B
        for j, m in enumerate(members):
            r = got[(m, years[o])]
            assert r["predicted"] == pytest.approx(f[j], rel=1e-9, abs=1e-12)
            assert r["origin_year"] == years[o - 1]
