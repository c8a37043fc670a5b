"""The joint model, the kernel's length scale and the forecast scorecard against plain versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tempora.operators import joint
from tempora.operators import kernel as kn


def test_row_products_match_numpy(spark):
    rng = np.random.default_rng(1)
    x, training = rng.normal(5, 3, (12, 40)), list(range(8))
    x[:, 3] = 2.0
    x[9, 3] = 8.0  # changes only after training
    cells = [(f"f{j}", i, float(x[i, j])) for i in range(12) for j in range(40) if (i, j) != (10, 5)] + [("empty", 0, None), ("late", 11, 1.0)]
    got = joint.row_products(spark.createDataFrame(cells, "name string, row int, value double").repartition(5), 12, training).orderBy("row").toPandas()
    known = np.delete(x, 3, axis=1)
    known = np.clip(known, known[:8].min(axis=0), known[:8].max(axis=0))
    z = (known - known[:8].mean(axis=0)) / known[:8].std(axis=0)
    z[10, 4] = 0.0
    assert np.stack(got["products"]) == pytest.approx(z @ z.T)


def test_outputs_equal_separate_fits():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(80, 5))
    y = x @ rng.normal(size=(5, 3)) + rng.normal(0, 0.01, (80, 3))
    training = np.arange(60)
    both = joint.joint_ridge(x @ x.T, y, training)
    assert np.abs(both[60:] - y[60:]).max() < 0.2
    changed = y.copy()
    changed[60:] = 1e6
    assert (joint.joint_ridge(x @ x.T, changed, training) == both).all()
    repeated = joint.joint_ridge(x @ x.T, np.repeat(y[:, :1], 3, axis=1), training)
    assert repeated[:, 2] == pytest.approx(joint.joint_ridge(x @ x.T, y[:, :1], training)[:, 0])


def test_length_scale_has_greatest_likelihood(spark):
    rng = np.random.default_rng(7)
    data = rng.normal(0, 0.3, (30, 2)).cumsum(axis=0) * 0.3
    rows = spark.createDataFrame([(1990 + i, i + 1, v.tolist()) for i, v in enumerate(data)], "year int, pos int, vec array<double>")
    got = {r["year"]: r for r in kn.length_scales(rows).collect()}
    assert sorted(got) == list(range(2010, 2020))
    for t in range(20, 30):
        x, y, query = np.array([data[s - 5:s].ravel() for s in range(5, t)]), data[5:t], data[t - 5:t].ravel()

        def judge(length):
            a = np.exp(-((x[:, None] - x) ** 2).sum(-1) / (2 * length ** 2)) + 0.1 * np.eye(len(x))
            inverse = np.linalg.inv(a)
            density = sum(-0.5 * (c @ inverse @ c + np.log(np.linalg.det(2 * np.pi * a))) for c in y.T)
            miss = np.exp(-((x - query) ** 2).sum(-1) / (2 * length ** 2)) @ inverse @ y - data[t]
            return density, np.sqrt(np.mean(miss ** 2))

        r = got[1990 + t]
        assert r["n"] == t - 5 and r["loglik"] == pytest.approx(max(judge(10 ** (j / 4))[0] for j in range(-20, 21)))
        assert (r["loglik"], r["rmse"]) == pytest.approx(judge(r["length_scale"]))
        assert (r["loglik_fixed"], r["rmse_fixed"]) == pytest.approx(judge(0.1))
