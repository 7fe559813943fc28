"""Measured chances of being right in place of a model's own confidence.

The measure is the never-falling function of confidence that is closest to what
turned out right. Outcomes are counted per confidence, pooled side by side
within ranges of confidence, and pooled again over the ranges; pooling pools
gives the same function as pooling everything at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.labels import argmax_class

#: Ranges of confidence that are pooled on their own first.
RANGES = 256
POOL = "model string, low double, high double, n long, good long"


def pooled(points: pd.DataFrame) -> pd.DataFrame:
    """Neighbouring rows merged until the share of good ones rises from each to the next."""
    low, high, n, good = [], [], [], []
    for a, b, count, right in points.sort_values("low")[["low", "high", "n", "good"]].itertuples(index=False):
        # Shares are compared as whole numbers.
        while n and good[-1] * count >= right * n[-1]:
            a, count, right = low.pop(), count + n.pop(), right + good.pop()
            high.pop()
        for values, value in zip((low, high, n, good), (a, b, count, right)):
            values.append(value)
    return pd.DataFrame({"model": points["model"].iloc[0], "low": low, "high": high, "n": n, "good": good})


def fit_calibration(outcomes: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each model, confidences and the chance of being right there.

    ``outcomes`` has ``model``, ``confidence`` and ``right`` (true or false).
    The driver gets one row per step of the function. Steps are rising
    fractions whose denominators add up to the number of rows, so n rows have
    fewer than 1.5 n^(2/3) steps, and in practice a few hundred.
    """
    counts = (outcomes.groupBy("model", "confidence").agg(F.count(F.lit(1)).alias("n"), F.count_if("right").alias("good"))
              .select("model", F.col("confidence").alias("low"), F.col("confidence").alias("high"), "n", "good",
                      F.floor(F.col("confidence") * RANGES).alias("range")))
    ranges = counts.groupBy("model", "range").applyInPandas(pooled, POOL)
    steps = ranges.groupBy("model").applyInPandas(pooled, POOL).toPandas()
    out = {}
    for model, rows in steps.groupby("model"):
        rows = rows.sort_values("low")
        share = (rows["good"] / rows["n"]).to_numpy()
        ends = np.column_stack([rows["low"], rows["high"]]).ravel()
        # A step of a single confidence has one end.
        distinct = np.append(True, ends[1:] != ends[:-1])
        out[model] = ends[distinct], np.repeat(share, 2)[distinct]
    return out


def calibrated(fitted: dict[str, tuple[np.ndarray, np.ndarray]], model: str, confidence: str) -> Column:
    """The measured chance at a confidence; between known confidences a straight line, null for unknown models."""
    @F.arrow_udf("double")
    def measure(models: pa.Array, confidences: pa.Array) -> pa.Array:
        names, values = np.array(models.to_pylist(), object), confidences.to_numpy(zero_copy_only=False).astype(float)
        out = np.full(len(values), np.nan)
        for name, (known, chance) in fitted.items():
            rows = names == name
            out[rows] = np.interp(values[rows], known, chance)
        return pa.array(out, pa.float64(), from_pandas=True)

    return measure(model, confidence)


def calibrate_predictions(outputs: DataFrame, threshold: float = 0.70, unsure: int = 2) -> DataFrame:
    """Add ``confidence``, ``calibrated`` and ``pred`` to model outputs with their ``truth``.

    Outputs without a truth are calibrated but not learned from. ``pred`` is
    the most probable class, or ``unsure`` where its measured chance is below
    the threshold.
    """
    top = argmax_class("probs")
    rows = outputs.withColumn("confidence", F.array_max("probs"))
    fitted = fit_calibration(rows.where("truth IS NOT NULL AND confidence IS NOT NULL")
                             .select("model", "confidence", (top == F.col("truth")).alias("right")))
    chance = F.col("calibrated")
    return (rows.withColumn("calibrated", calibrated(fitted, "model", "confidence"))
            .withColumn("pred", F.when(chance < threshold, F.lit(unsure)).when(chance.isNotNull(), top).cast("int")))
