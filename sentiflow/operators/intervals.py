"""How sure a difference between two classifiers is.

Both models' answers to the same comments are counted by what was true and what
each said: 27 numbers. Drawing as many comments again with replacement changes
only these numbers, so thousands of draws cost no further pass over the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = 3
METRICS = ["accuracy", "macro_f1"]


def metrics_of(counts: np.ndarray) -> np.ndarray:
    """Accuracy and macro F1 for each of the last two axes' matrices of truth by prediction; 0 for 0 / 0."""
    right, true, said = counts.diagonal(axis1=-2, axis2=-1), counts.sum(axis=-1), counts.sum(axis=-2)
    # 2PR / (P + R) is twice the right ones over all that are true or said.
    f1 = 2 * right / np.maximum(1, true + said)
    return np.stack([right.sum(axis=-1) / np.maximum(1, true.sum(axis=-1)), f1.mean(axis=-1)], axis=-1)


def difference_interval(predictions: DataFrame, first: str, second: str, draws: int = 200_000, seed: int = 42,
                        level: float = 0.95) -> DataFrame:
    """Each metric of both models, the second's lead over the first, and its interval.

    ``predictions`` has a row per comment with its ``truth`` and a column of
    class ids for each model. Returns ``metric``, ``comments``, both metrics,
    ``difference``, ``lower`` and ``upper``; without comments, nulls and 0.
    """
    spark = predictions.sparkSession
    counts = np.zeros((CLASSES,) * 3, np.int64)
    for row in predictions.groupBy("truth", first, second).count().collect():
        counts[row["truth"], row[first], row[second]] += row["count"]
    n = int(counts.sum())
    schema = f"metric string, comments long, `{first}` double, `{second}` double, difference double, lower double, upper double"
    if not n:
        return spark.createDataFrame([(m, 0, *[None] * 5) for m in METRICS], schema)
    values = [metrics_of(counts.sum(axis=axis)) for axis in (2, 1)]
    random, leads = np.random.default_rng(seed), []
    for _ in range(0, draws, 10_000):
        drawn = random.multinomial(n, counts.ravel() / n, 10_000).reshape(-1, *counts.shape)
        leads.append(metrics_of(drawn.sum(axis=2)) - metrics_of(drawn.sum(axis=3)))
    lower, upper = np.quantile(np.concatenate(leads), [(1 - level) / 2, (1 + level) / 2], axis=0)
    return spark.createDataFrame([(m, n, *(float(x[i]) for x in (*values, values[1] - values[0], lower, upper)))
                                  for i, m in enumerate(METRICS)], schema)
