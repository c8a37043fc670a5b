"""Batch scoring of a small feed-forward network on assembled feature columns.

Weights come from outside Spark (a file, another trainer, or the random-feature
fit below); scoring runs in a pandas UDF over Arrow batches, one matrix
product per batch, so no row passes through Python alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf


def network_udf(w1: np.ndarray, b1: np.ndarray, w2: np.ndarray, b2: float):
    """A pandas UDF computing tanh(x W1 + b1) W2 + b2 for an array<double> input column."""
    w1, b1, w2 = np.asarray(w1, float), np.asarray(b1, float), np.asarray(w2, float)

    @pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        m = np.vstack(x.to_numpy()) if len(x) else np.zeros((0, w1.shape[0]))
        return pd.Series(np.tanh(m @ w1 + b1) @ w2 + b2)

    return score


def hidden_weights(n_in: int, n_hidden: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Fixed random first layer of a random-feature network."""
    rng = np.random.default_rng(seed)
    return rng.normal(0, 1.0 / np.sqrt(n_in), (n_in, n_hidden)), rng.normal(0, 0.1, n_hidden)


def hidden_udf(w1: np.ndarray, b1: np.ndarray):
    """A pandas UDF computing the hidden layer tanh(x W1 + b1), for fitting the output layer in Spark."""

    @pandas_udf("array<double>")
    def layer(x: pd.Series) -> pd.Series:
        return pd.Series(list(np.tanh(np.vstack(x.to_numpy()) @ w1 + b1)) if len(x) else [], dtype=object)

    return layer
