"""MLlib model jobs: time-ordered splits, tree ensembles, curves, importances and persistence.

Training rows are one pooled table; only parameters, metrics and importances
reach the Spark driver.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEED = 1


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(df)


def split_by_time(df: DataFrame, ts: str, fraction: float, keys: list[str] | None = None) -> DataFrame:
    """Label the first floor(n * fraction) rows of each key 'train' and the rest 'test'."""
    keys = keys or []
    w = Window.partitionBy(*keys).orderBy(ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return (df.withColumn("_rn", F.row_number().over(w)).withColumn("_n", n)
            .withColumn("split", F.when(F.col("_rn") <= F.floor(F.col("_n").cast("double") * F.lit(fraction)),
                                        "train").otherwise("test"))
            .drop("_rn", "_n"))


def boosted_classifier(label: str, max_iter: int = 100, step: float = 0.05, depth: int = 4,
                       feature_fraction: float = 0.9, row_fraction: float = 0.8) -> GBTClassifier:
    """Gradient-boosted trees with log loss; depth 4 keeps every tree to 16 leaves, within the usual limit of 31."""
    return GBTClassifier(featuresCol="features", labelCol=label, maxIter=max_iter, stepSize=step, maxDepth=depth,
                         featureSubsetStrategy=str(feature_fraction), subsamplingRate=row_fraction, seed=SEED,
                         lossType="logistic")


def boosted_regressor(label: str, max_iter: int = 100, step: float = 0.05, depth: int = 4,
                      feature_fraction: float = 0.9, row_fraction: float = 0.8) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol=label, maxIter=max_iter, stepSize=step, maxDepth=depth,
                        featureSubsetStrategy=str(feature_fraction), subsamplingRate=row_fraction, seed=SEED,
                        lossType="squared")


def probability_of_one(df: DataFrame, out: str = "probability") -> DataFrame:
    return df.withColumn(out, vector_to_array("probability")[1])


def boosting_curve(model, test: DataFrame) -> list[float]:
    """Mean binary log loss on ``test`` after each boosting round, in one distributed pass.

    MLlib's logistic loss is 2 * log(1 + exp(-2 y F)), twice the binary log loss
    of p = 1 / (1 + exp(-2F)); halving it gives the log loss per round.
    """
    return [v / 2.0 for v in model.evaluateEachIteration(test)]


def top_features(importances, names: list[str], k: int = 10) -> list[tuple[str, float, int]]:
    """Features with non-zero importance, largest first, ties by name; at most k."""
    vals = importances.toArray()
    pairs = sorted(((n, float(v)) for n, v in zip(names, vals) if v > 0), key=lambda t: (-t[1], t[0]))
    return [(n, v, i + 1) for i, (n, v) in enumerate(pairs[:k])]


def split_counts(tree_nodes: DataFrame, names: list[str]) -> DataFrame:
    """Number of nodes splitting on each feature, from the saved model's node table."""
    counts = (tree_nodes.where(F.col("nodeData.split.featureIndex") >= 0)
              .groupBy(F.col("nodeData.split.featureIndex").alias("idx")).count())
    lookup = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("idx") + 1)
    return counts.select(lookup.alias("feature"), F.col("count").cast("double").alias("importance"))
