"""Search for forest settings: thousands of small trees, grown side by side in Spark tasks.

A model panel has one row per date, so each fold fits one task many times over, while the search needs thousands
of trees. Spark deals out blocks of trees; each task grows its block on one fold and returns the block's summed
predictions, from which Spark computes the scores of all settings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEED = 1
#: Most trees that one task grows at a time.
BLOCK = 50


def best_splits(ranked: np.ndarray, order: np.ndarray, y: np.ndarray, min_leaf: list[int]) -> list[tuple[int, float] | None]:
    """For each of ``min_leaf``, the feature and threshold that lower the squared error most with so many rows on both sides.

    ``ranked`` and ``order`` hold each feature's values in ascending order and the places of their labels in ``y``.
    """
    n = len(y)
    if n < 2 * min(min_leaf) or n < 2 or (y == y[0]).all():
        return [None] * len(min_leaf)
    gain = np.cumsum((y - y.mean())[order], axis=1)[:, :-1]
    count = np.arange(1, n)
    gain **= 2
    gain *= n / (count * (n - count))
    gain[ranked[:, 1:] == ranked[:, :-1]] = -1
    most, found = gain.max(axis=0), []
    for leaf in (max(m, 1) for m in min_leaf):
        if n < 2 * leaf or most[leaf - 1:n - leaf].max() <= 0:
            found.append(None)
            continue
        at = leaf - 1 + int(np.argmax(most[leaf - 1:n - leaf]))
        feature = int(np.argmax(gain[:, at]))
        below, above = ranked[feature, at], ranked[feature, at + 1]
        middle = below + (above - below) / 2
        found.append((feature, float(middle if middle < above else below)))
    return found


def best_split(x: np.ndarray, y: np.ndarray, min_leaf: int) -> tuple[int, float] | None:
    """Feature and threshold that lower the squared error most, leaving ``min_leaf`` rows on both sides."""
    order = np.argsort(x.T, axis=1, kind="stable")
    return best_splits(np.take_along_axis(x.T, order, axis=1), order, y, [min_leaf])[0]


def grow_trees(x: np.ndarray, y: np.ndarray, new: np.ndarray, min_leaf: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Predictions for ``new`` of one regression tree of unlimited depth per ``min_leaf``, and each feature's drop in squared error.

    Only branches that ``new`` reaches are grown. Rows are ranked once; nodes keep that order, and trees share the nodes
    that they have in common.
    """
    out, drops = np.empty((len(min_leaf), len(new))), np.zeros((len(min_leaf), x.shape[1]))
    order = np.argsort(x.T, axis=1, kind="stable")
    open_nodes = [(np.arange(len(y)), np.take_along_axis(x.T, order, axis=1), order.astype(np.int32), np.arange(len(new)), list(range(len(min_leaf))))]
    while open_nodes:
        rows, ranked, order, asked, trees = open_nodes.pop()
        own = y[rows]
        shared: dict = {}
        for tree, split in zip(trees, best_splits(ranked, order, own, [min_leaf[t] for t in trees])):
            shared.setdefault(split, []).append(tree)
        for split, same in shared.items():
            if split is None:
                out[np.ix_(same, asked)] = own.mean()
                continue
            feature, threshold = split
            left, asked_left = x[rows, feature] <= threshold, new[asked, feature] <= threshold
            drops[same, feature] += len(own) * own.var() - sum(own[side].var() * side.sum() for side in (left, ~left))
            for side, those in ((left, asked[asked_left]), (~left, asked[~asked_left])):
                if len(those):
                    inside, place = side[order], np.cumsum(side, dtype=np.int32) - 1
                    shape = len(order), -1
                    open_nodes.append((rows[side], ranked[inside].reshape(shape), place[order[inside]].reshape(shape), those, same))
    return out, drops


def tree_predictions(x: np.ndarray, y: np.ndarray, new: np.ndarray, min_leaf: int) -> np.ndarray:
    """Predictions for ``new`` of one regression tree of unlimited depth; only branches they reach are grown."""
    return grow_trees(x, y, new, [min_leaf])[0][0]


def _grown(x: np.ndarray, y: np.ndarray, new: np.ndarray, min_leaf: list[int], fold: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Summed predictions, and summed shares of each feature in the drop of error, of a block of trees on bootstrap samples."""
    total, shares = np.zeros((len(min_leaf), len(new))), np.zeros((len(min_leaf), x.shape[1]))
    for tree in range(first, last):
        drawn = np.random.default_rng([SEED, fold, tree]).integers(0, len(y), len(y))
        predicted, drops = grow_trees(x[drawn], y[drawn], new, min_leaf)
        total += predicted
        shares += drops / np.maximum(drops.sum(axis=1, keepdims=True), 1e-300)
    return total, shares


def tree_blocks(trees: tuple[int, ...]) -> list[tuple[int, int]]:
    """Ranges of trees such that each forest size is made of whole ranges."""
    ends = sorted({*trees, *range(BLOCK, max(trees), BLOCK)})
    return list(zip([0, *ends], ends))


def _dealt(rows: DataFrame, keys: list[str], blocks: list[tuple[int, int]], groups: int):
    """The rows once per block of trees, grouped by ``keys`` and block."""
    ranges = F.array(*[F.struct(F.lit(a).alias("first"), F.lit(b).alias("last")) for a, b in blocks])
    group = [*keys, "first", "last"]
    # The rows are few but the work on them is not: without a number of its own, Spark would merge the partitions.
    # With several partitions per group, few groups have to share one.
    return rows.select("*", F.inline(ranges)).repartition(4 * groups * len(blocks), *group).groupBy(*group)


def forest_scores(df: DataFrame, ts: str, label: str, trees=(10, 25, 50, 100, 500), min_leaf=(1, 5, 10, 25, 50, 100), k: int = 10) -> DataFrame:
    """``trees``, ``min_leaf`` and ``mean_r2`` over ``k`` expanding folds of the rows in ``ts`` order.

    ``df`` has a vector column ``features`` and one row per date. Every tree sees a bootstrap sample of the fold's
    training rows and all features at each split. A forest's trees don't depend on each other, so its first trees
    are the smaller forests. The mean is NaN where a fold's test labels don't vary, and there are no rows if
    ``df`` has too few for ``k`` folds.
    """
    rows = df.select(F.col(label).cast("double").alias("y"), vector_to_array("features").alias("x"), F.row_number().over(Window.orderBy(ts)).alias("row"),
                     F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    size = F.floor(F.col("n") / (k + 1))
    end = F.col("n") - (k - F.col("fold") + 1) * size
    folds = (rows.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k)))).where((size > 0) & (F.col("row") <= end + size))
             .select("fold", "row", "x", "y", (F.col("row") <= end).alias("train")))

    def block(group: pd.DataFrame) -> pd.DataFrame:
        """Summed predictions of a block's trees for the fold's test rows, for every ``min_leaf``."""
        fold, first, last = (int(group[c].iloc[0]) for c in ("fold", "first", "last"))
        train, test = (group[group["train"] == side].sort_values("row") for side in (True, False))
        totals, _ = _grown(np.stack(train["x"]), train["y"].to_numpy(), np.stack(test["x"]), list(min_leaf), fold, first, last)
        return pd.concat([pd.DataFrame({"fold": fold, "min_leaf": leaf, "last": last, "row": test["row"], "y": test["y"], "total": total})
                          for leaf, total in zip(min_leaf, totals)])

    sums = _dealt(folds, ["fold"], tree_blocks(trees), k).applyInPandas(block, "fold int, min_leaf int, last int, row int, y double, total double")
    predicted = (sums.withColumn("trees", F.explode(F.array(*map(F.lit, trees)))).where("last <= trees")
                 .groupBy("trees", "min_leaf", "fold", "row", "y").agg((F.sum("total") / F.col("trees")).alias("p")))
    spread = F.var_pop("y") * F.count("y")
    r2 = F.when(spread > 0, 1 - F.try_divide(F.sum((F.col("y") - F.col("p")) ** 2), spread)).otherwise(F.lit(float("nan")))
    return predicted.groupBy("trees", "min_leaf", "fold").agg(r2.alias("r2")).groupBy("trees", "min_leaf").agg(F.avg("r2").alias("mean_r2"))


def fit_forest(df: DataFrame, ts: str, label: str, train: str, trees: int, min_leaf: int) -> tuple[DataFrame, DataFrame]:
    """``df`` with a ``prediction`` of a random forest fitted to the rows where ``train`` holds, and the features' importances.

    ``df`` has a vector column ``features`` and one row per date. The trees are those that ``forest_scores`` compares. An
    importance (``place`` in the vector, ``importance``) is the mean share of a feature in a tree's drop in squared error.
    """
    numbered = df.withColumn("_row", F.row_number().over(Window.orderBy(ts)))
    rows = numbered.select(F.col(label).cast("double").alias("y"), vector_to_array("features").alias("x"), F.col("_row").alias("row"),
                           F.coalesce(F.expr(train), F.lit(False)).alias("train"))

    def block(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row")
        x, known = np.stack(group["x"]), group["train"].to_numpy(bool)
        first, last = (int(group[c].iloc[0]) for c in ("first", "last"))
        totals, shares = _grown(x[known], group["y"].to_numpy()[known], x, [min_leaf], 0, first, last)
        return pd.DataFrame({"totals": [totals[0]], "shares": [shares[0]]})

    blocks = [(a, min(a + BLOCK // 5, trees)) for a in range(0, trees, BLOCK // 5)]
    sums = _dealt(rows, [], blocks, 1).applyInPandas(block, "totals array<double>, shares array<double>").checkpoint()
    predicted = sums.select(F.posexplode("totals").alias("_at", "_sum")).groupBy((F.col("_at") + 1).alias("_row")).agg((F.sum("_sum") / trees).alias("prediction"))
    shares = sums.select(F.posexplode("shares").alias("place", "_share")).groupBy("place").agg((F.sum("_share") / trees).alias("importance"))
    return numbered.join(predicted, "_row").drop("_row"), shares
