"""Forest search: trees against brute force, folds and scores against a direct computation, and the nowcast's reports."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tempora.operators import forests as fo
from tempora.operators import models as md


def test_best_split_equals_trying_all():
    rng = np.random.default_rng(3)
    for min_leaf in (1, 2, 4):
        x, y = rng.integers(0, 6, (12, 3)).astype(float), rng.normal(size=12)
        error = lambda f, t: sum(((s - s.mean()) ** 2).sum() for s in (y[x[:, f] <= t], y[x[:, f] > t]))
        tried = [error(f, t) for f in range(3) for t in np.unique(x[:, f])[:-1] if min((x[:, f] <= t).sum(), (x[:, f] > t).sum()) >= min_leaf]
        assert error(*fo.best_split(x, y, min_leaf)) == pytest.approx(min(tried))


def test_no_split_without_spread_or_rows():
    assert fo.best_split(np.ones((5, 2)), np.arange(5.0), 1) is None
    assert fo.best_split(np.arange(5.0)[:, None], np.ones(5), 1) is None
    assert fo.best_split(np.arange(5.0)[:, None], np.arange(5.0), 3) is None


def test_full_tree_returns_its_training_labels():
    x, y = np.arange(20.0)[:, None], np.random.default_rng(1).normal(size=20)
    assert fo.tree_predictions(x, y, x, 1) == pytest.approx(y)


def test_blocks_make_up_every_forest_size():
    blocks = fo.tree_blocks((10, 25, 120))
    assert blocks == [(0, 10), (10, 25), (25, 50), (50, 100), (100, 120)]


def test_scores_equal_forests_grown_one_by_one(spark):
    rows = [(i, float(i % 5), float(i % 7), float((i % 5) * 3 + i % 2)) for i in range(35)]
    df = md.assemble(spark.createDataFrame(rows, "ts int, a double, b double, target double"), ["a", "b"])
    found = {(r["trees"], r["min_leaf"]): r["mean_r2"] for r in fo.forest_scores(df, "ts", "target", (2, 5), (1, 3), k=3).collect()}
    x, y = np.array([r[1:3] for r in rows]), np.array([r[3] for r in rows])
    for (trees, leaf), score in found.items():
        each = []
        for fold, start in ((1, 11), (2, 19), (3, 27)):
            grown = []
            for tree in range(trees):
                drawn = np.random.default_rng([fo.SEED, fold, tree]).integers(0, start, start)
                grown.append(fo.tree_predictions(x[drawn], y[drawn], x[start:start + 8], leaf))
            test = y[start:start + 8]
            each.append(1 - ((test - np.mean(grown, axis=0)) ** 2).sum() / ((test - test.mean()) ** 2).sum())
        assert score == pytest.approx(np.mean(each))
    assert len(found) == 4


def test_too_few_rows_have_no_scores(spark):
    df = md.assemble(spark.createDataFrame([(1, 1.0, 2.0)], "ts int, a double, target double"), ["a"])
    assert fo.forest_scores(df, "ts", "target", (2,), (1,), k=3).count() == 0


def test_trees_grown_together_equal_trees_grown_alone():
    rng = np.random.default_rng(8)
    x, y, new, leaves = rng.integers(0, 9, (60, 4)).astype(float), rng.normal(size=60), rng.integers(0, 9, (20, 4)).astype(float), [1, 5, 10, 40]
    together, _ = fo.grow_trees(x, y, new, leaves)
    assert (together == [fo.tree_predictions(x, y, new, leaf) for leaf in leaves]).all()


def test_fitted_forest_is_the_mean_of_its_trees(spark):
    rows = [(i, float(i % 5), 1.0, float(i % 5 * 3), "train" if i < 30 else "test") for i in range(40)]
    df = md.assemble(spark.createDataFrame(rows, "ts int, a double, b double, target double, split string"), ["a", "b"])
    found, shares = fo.fit_forest(df, "ts", "target", "split = 'train'", 12, 2)
    x, y = np.array([r[1:3] for r in rows]), np.array([r[3] for r in rows])
    drawn = [np.random.default_rng([fo.SEED, 0, tree]).integers(0, 30, 30) for tree in range(12)]
    expected = np.mean([fo.tree_predictions(x[d], y[d], x, 2) for d in drawn], axis=0)
    assert [r["prediction"] for r in found.orderBy("ts").collect()] == pytest.approx(expected)
    assert {r["place"]: r["importance"] for r in shares.collect()} == pytest.approx({0: 1.0, 1: 0.0})
