"""Vector autoregression and unit-root operators on planted data, checked against NumPy least squares."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tempora.operators import adf, var


def _panel(spark, data: np.ndarray):
    start = dt.date(1900, 1, 1)
    rows = [(start + dt.timedelta(days=i), *map(float, r)) for i, r in enumerate(data)]
    cols = ", ".join(f"x{i} double" for i in range(data.shape[1]))
    return spark.createDataFrame(rows, f"ts date, {cols}")


@pytest.fixture(scope="module")
def planted():
    rng = np.random.default_rng(7)
    a1 = np.array([[0.5, 0.1, 0.0], [0.0, 0.4, 0.1], [0.1, 0.0, 0.3]])
    a2 = np.array([[-0.2, 0.0, 0.05], [0.05, -0.1, 0.0], [0.0, 0.1, -0.15]])
    c = np.array([1.0, -0.5, 0.2])
    y = np.zeros((2000, 3))
    for t in range(2, 2000):
        y[t] = c + a1 @ y[t - 1] + a2 @ y[t - 2] + rng.normal(0, 1, 3)
    return y, a1, a2, c


def test_var_fit_matches_lstsq_and_recovers(spark, planted):
    y, a1, a2, c = planted
    codes = ["a", "b", "c"]
    coefs, resid = var.var_fit(_panel(spark, y), "ts", codes, 2)
    got = {(r["equation"], r["term"]): r for r in coefs.collect()}
    x = np.hstack([np.ones((1998, 1)), y[1:-1], y[:-2]])
    b, *_ = np.linalg.lstsq(x, y[2:], rcond=None)
    e = y[2:] - x @ b
    sigma = e.T @ e / (1998 - 7)
    se = np.sqrt(np.outer(np.diag(np.linalg.inv(x.T @ x)), np.diag(sigma)))
    names = ["const"] + [f"L{l}.{k}" for l in (1, 2) for k in codes]
    for j, eq in enumerate(codes):
        for i, nm in enumerate(names):
            assert got[(eq, nm)]["coef"] == pytest.approx(b[i, j], rel=1e-8, abs=1e-10)
            assert got[(eq, nm)]["std_err"] == pytest.approx(se[i, j], rel=1e-8)
        for l, k in enumerate(codes):
            assert got[(eq, f"sigma.{k}")]["coef"] == pytest.approx(sigma[j, l], rel=1e-8)
    assert np.allclose(b[1:4].T, a1, atol=0.08) and np.allclose(b[4:7].T, a2, atol=0.08)
    assert resid.count() == 3 * 1998


def test_var_fit_keeps_its_digits_at_large_levels(spark, planted):
    y = planted[0]
    x = np.hstack([np.ones((1998, 1)), y[1:-1], y[:-2]])
    b, *_ = np.linalg.lstsq(x, y[2:], rcond=None)
    coefs, _ = var.var_fit(_panel(spark, y + 1e9), "ts", ["a", "b", "c"], 2)
    got = {(r["equation"], r["term"]): r["coef"] for r in coefs.collect()}
    for j, eq in enumerate("abc"):
        for i, term in enumerate(f"L{l}.{k}" for l in (1, 2) for k in "abc"):
            assert got[(eq, term)] == pytest.approx(b[i + 1, j], abs=1e-5)
        const = b[0, j] + 1e9 * (1 - b[1:, j].sum())
        assert got[(eq, "const")] == pytest.approx(const, rel=1e-5)


def test_order_selection_picks_two_by_bic(spark, planted):
    y = planted[0]
    sel = {r["p"]: r for r in var.var_order_selection(_panel(spark, y), "ts", ["a", "b", "c"], 15).collect()}
    assert sel[2]["best_bic"] and sum(r["best_bic"] for r in sel.values()) == 1
    t = 2000 - 15
    x = np.hstack([np.ones((t, 1))] + [y[15 - l:2000 - l] for l in (1, 2)])
    b, *_ = np.linalg.lstsq(x, y[15:], rcond=None)
    e = y[15:] - x @ b
    ld = np.linalg.slogdet(e.T @ e / t)[1]
    assert sel[2]["aic"] == pytest.approx(ld + 2 * (9 * 2 + 3) / t, rel=1e-9)


def test_forecast_first_step_is_the_fitted_equation(spark, planted):
    y = planted[0][:300]
    codes = ["a", "b", "c"]
    panel = _panel(spark, y)
    coefs, _ = var.var_fit(panel, "ts", codes, 2)
    fc = {(r["step"], r["series_id"]): r for r in var.var_forecast(panel, "ts", codes, coefs, 2, 5).collect()}
    x = np.hstack([np.ones((298, 1)), y[1:-1], y[:-2]])
    b, *_ = np.linalg.lstsq(x, y[2:], rcond=None)
    f1 = np.concatenate([[1.0], y[-1], y[-2]]) @ b
    for j, k in enumerate(codes):
        assert fc[(1, k)]["forecast"] == pytest.approx(f1[j], rel=1e-8)
        assert fc[(1, k)]["lower"] < fc[(1, k)]["forecast"] < fc[(1, k)]["upper"]
        assert fc[(5, k)]["upper"] - fc[(5, k)]["lower"] > fc[(1, k)]["upper"] - fc[(1, k)]["lower"]


def test_residual_autocorrelation_is_one_at_lag_zero(spark, planted):
    y = planted[0][:400]
    _, resid = var.var_fit(_panel(spark, y), "ts", ["a", "b", "c"], 2)
    acf = {(r["series_a"], r["series_b"], r["lag"]): r["corr"]
           for r in var.residual_autocorrelation(resid, "ts", 10).collect()}
    assert len(acf) == 9 * 11
    for k in "abc":
        assert acf[(k, k, 0)] == pytest.approx(1.0, rel=1e-9)


def _adf_numpy(x: np.ndarray):
    n = len(x)
    maxlag = int(np.floor(12 * (n / 100) ** 0.25))
    dx = np.diff(x)

    def design(p, start):
        rows = range(start, n)
        X = [[1.0, x[t - 1]] + [dx[t - 1 - j] for j in range(1, p + 1)] for t in rows]
        return np.array(X), np.array([dx[t - 1] for t in rows])

    best = None
    for p in range(maxlag + 1):
        X, yy = design(p, maxlag + 1)
        b, *_ = np.linalg.lstsq(X, yy, rcond=None)
        sse = float(((yy - X @ b) ** 2).sum())
        t = len(yy)
        aic = t * (1 + np.log(2 * np.pi) + np.log(sse / t)) + 2 * (2 + p)
        if best is None or aic < best[0] - 1e-12:
            best = (aic, p)
    p = best[1]
    X, yy = design(p, p + 1)
    b, *_ = np.linalg.lstsq(X, yy, rcond=None)
    e = yy - X @ b
    s2 = e @ e / (len(yy) - X.shape[1])
    return p, len(yy), b[1] / np.sqrt(s2 * np.linalg.inv(X.T @ X)[1, 1])


def test_adf_matches_numpy_and_separates_unit_root(spark):
    rng = np.random.default_rng(3)
    walk = np.cumsum(rng.normal(size=400))
    ar = np.zeros(400)
    for t in range(1, 400):
        ar[t] = 0.3 * ar[t - 1] + rng.normal()
    start = dt.date(2000, 1, 1)
    rows = [("walk", start + dt.timedelta(days=i), float(v)) for i, v in enumerate(walk)]
    rows += [("ar", start + dt.timedelta(days=i), float(v)) for i, v in enumerate(ar)]
    rows += [("short", start, 1.0), ("short", start + dt.timedelta(days=1), None)]  # too short: omitted
    df = spark.createDataFrame(rows, "series_id string, ts date, value double")
    got = {r["series_id"]: r for r in adf.adf_test(df, ["series_id"], "ts", "value").collect()}
    assert set(got) == {"walk", "ar"}
    for name, x in (("walk", walk), ("ar", ar)):
        p, nobs, stat = _adf_numpy(x)
        assert got[name]["lag"] == p and got[name]["nobs"] == nobs
        assert got[name]["stat"] == pytest.approx(stat, rel=1e-7)
    assert got["ar"]["stat"] < -3.5 < -2.5 < got["walk"]["stat"]
