"""One linear model with several outputs over panels that may have far more features than rows.

Ridge regression needs only the products between rows, summed over the features. Spark sums them feature by feature, so the
features may number millions; the rows, one per date, are bounded by the calendar. One decomposition then serves all outputs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRENGTHS = tuple(10.0 ** (j / 2) for j in range(-6, 9))  # shrinkage tried, in units of a row's mean square


def row_products(cells: DataFrame, rows: int, training: list[int]) -> DataFrame:
    """(row, products): products of each row with all ``rows``, over all features standardised on the ``training`` rows.

    ``cells`` holds (name, row, value) with rows counted from 0. Missing cells count as the training mean, values beyond
    those of training as the nearest of them, and features that don't change in training for nothing.
    """
    features = cells.where("value is not null").groupBy("name").agg(F.collect_list(F.struct("row", "value")).alias("cells"))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((rows, rows))
        for batch in batches:
            x = np.full((len(batch), rows), np.nan)
            for i, own in enumerate(batch["cells"]):
                x[i, [c["row"] for c in own]] = [c["value"] for c in own]
            x = x[np.isfinite(x[:, training]).any(axis=1)]
            x = np.clip(x, np.nanmin(x[:, training], axis=1, keepdims=True), np.nanmax(x[:, training], axis=1, keepdims=True))
            x -= np.nanmean(x[:, training], axis=1, keepdims=True)
            size = np.sqrt(np.nanmean(x[:, training] ** 2, axis=1, keepdims=True))
            changing = size[:, 0] > 1e-12 * np.nanmax(np.abs(x), axis=1, initial=0.0)
            x = np.nan_to_num(x[changing] / size[changing])
            total += x.T @ x
        yield pd.DataFrame({"row": np.arange(rows), "products": list(total)})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": parts["row"].iloc[:1], "products": [np.stack(parts["products"]).sum(axis=0)]})

    schema = "row int, products array<double>"
    return features.select("cells").mapInPandas(add, schema).groupBy("row").applyInPandas(merge, schema)


def joint_ridge(products: np.ndarray, outputs: np.ndarray, training: np.ndarray) -> np.ndarray:
    """All outputs of all rows, from one model of the ``training`` rows (given in order of time).

    The shrinkage is the one that best forecasts each later fifth of the training rows from those before; a model that knows
    only the mean is among the choices.
    """
    def predict(known: np.ndarray, wanted: np.ndarray, strength: float) -> np.ndarray:
        mean = outputs[known].mean(axis=0)
        own, across = products[np.ix_(known, known)], products[np.ix_(wanted, known)]
        # As if every feature had the mean 0 over the known rows.
        centre = own.mean(axis=0) - own.mean() / 2
        own, across = own - centre - centre[:, None], across - across.mean(axis=1, keepdims=True) - own.mean(axis=0) + own.mean()
        penalty = strength * max(float(np.trace(own)) / len(known), 1e-12)
        solved = np.linalg.solve(own + penalty * np.eye(len(known)), outputs[known] - mean)
        return mean + across @ solved

    everything = np.arange(len(products))
    blocks = [b for b in np.array_split(training, 5) if len(b)]
    misses = dict.fromkeys((*STRENGTHS, 1e12), 0.0)
    for k in range(1, len(blocks)):
        early = np.concatenate(blocks[:k])
        for strength in misses:
            misses[strength] += float(np.sum((predict(early, blocks[k], strength) - outputs[blocks[k]]) ** 2))
    return predict(training, everything, min(reversed(misses), key=misses.get))
