"""Classifier evaluation: confusion matrices and per-class reports.

Everything after the first aggregation works on tables of at most
(groups x 9) rows, so the reports cost one pass over the predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.labels import argmax_class, encode_label, threshold_class
from sentiflow.schemas import CLASS_NAMES

CLASSES = [0, 1, 2]


def attach_truth(outputs: DataFrame, corpus: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Join predictions to the true class of their comment.

    Repeated corpus ids carry identical rows, so one row per id is kept
    before the join; each prediction row then counts once. Rows without a
    probability or a valid truth are dropped.
    """
    truth = (corpus.select("comment_id", label_col).dropDuplicates(["comment_id"])
             .select("comment_id", encode_label(label_col).alias("truth")))
    return (outputs.where(F.col("probs").isNotNull())
            .join(truth, "comment_id")
            .where(F.col("truth").isNotNull()))


def confusion_matrix(df: DataFrame, truth: str = "truth", pred: str = "pred",
                     group: list[str] | tuple = ("model",)) -> DataFrame:
    """Counts per group, true class and predicted class, all nine cells included."""
    ids = range(len(CLASSES))
    cells = [F.count_if((F.col(truth) == CLASSES[i]) & (F.col(pred) == CLASSES[j])).alias(f"_{i}{j}")
             for i in ids for j in ids]
    listed = F.array(*[F.struct(F.lit(CLASSES[i]).alias(truth), F.lit(CLASSES[j]).alias(pred),
                                F.col(f"_{i}{j}").alias("n")) for i in ids for j in ids])
    return df.groupBy(*group).agg(*cells).select(*group, F.inline(listed))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(confusion: DataFrame, truth: str = "truth", pred: str = "pred",
                          group: list[str] | tuple = ("model",)) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    Division by zero gives 0. Classes are named NEGATIVE, POSITIVE, NEUTRAL.
    """
    ids = range(len(CLASSES))
    cells = [F.sum(F.when((F.col(truth) == CLASSES[i]) & (F.col(pred) == CLASSES[j]), F.col("n")).otherwise(0))
             .alias(f"_{i}{j}") for i in ids for j in ids]
    n = {(i, j): F.col(f"_{i}{j}") for i in ids for j in ids}
    counts = confusion.groupBy(*group).agg(*cells)
    support = [sum(n[i, j] for j in ids) for i in ids]
    precision = [_ratio(n[i, i], sum(n[j, i] for j in ids)) for i in ids]
    recall = [_ratio(n[i, i], support[i]) for i in ids]
    f1 = [_ratio(2 * p * r, p + r) for p, r in zip(precision, recall)]
    total = sum(support)

    def row(name: str, *metrics) -> Column:
        p, r, f, s = metrics
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support"))

    def weighted(values: list[Column]) -> Column:
        return _ratio(sum(v * s for v, s in zip(values, support)), total)

    none = F.lit(None).cast("double")
    rows = [*(row(CLASS_NAMES[i], precision[i], recall[i], f1[i], support[i]) for i in ids),
            row("accuracy", none, none, _ratio(sum(n[i, i] for i in ids), total), total),
            row("macro avg", *(sum(m) / len(ids) for m in (precision, recall, f1)), total),
            row("weighted avg", weighted(precision), weighted(recall), weighted(f1), total)]
    return counts.select(*group, F.inline(F.array(*rows)))


def predictions_by_mode(df: DataFrame, probs: str = "probs", threshold: float = 0.70) -> DataFrame:
    """Both decision rules side by side, unpivoted into a ``mode`` column."""
    both = df.withColumn("raw", argmax_class(probs)).withColumn("threshold", threshold_class(probs, threshold))
    keep = [c for c in both.columns if c not in ("raw", "threshold")]
    return both.unpivot(keep, ["raw", "threshold"], "mode", "pred")


def compare_models(df: DataFrame, probs: str = "probs", threshold: float = 0.70,
                   group: list[str] | tuple = ("model",)) -> DataFrame:
    """Reports for every model and decision rule over the same rows."""
    modes = predictions_by_mode(df, probs, threshold)
    keys = [*group, "mode"]
    return classification_report(confusion_matrix(modes, group=keys), group=keys)
