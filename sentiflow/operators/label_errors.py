"""Training labels that the rest of the corpus contradicts.

Comments are dealt into folds by their id. Word counts per fold and class are
taken in one pass, and the model that judges a fold is all counts less the
fold's own, so a comment's label has no part in its own judgement. A label is
suspect if another class is likely: one whose probability reaches the mean
probability that comments labelled with that class get. This makes up for
classes that the model favours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.lookup import list_column, list_parts, positions, row_sums
from sentiflow.operators.features import ngram_tokens

CLASSES = ["negative", "positive", "neutral"]


def fold_of(id_col: str, folds: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(folds)).cast("int")


def out_of_fold_probabilities(rows: DataFrame, id_col: str = "comment_id", text_col: str = "cleaned_comment",
                              label_col: str = "label", folds: int = 5, max_words: int = 20_000) -> DataFrame:
    """Add ``probs`` in the order of CLASSES, from a model that wasn't trained on the row's id.

    The model is Naive Bayes on which of the ``max_words`` most frequent words
    a text has, with each text weighted alike whatever its length. Texts
    without such words get the class shares.
    """
    words = rows.select("*", fold_of(id_col, folds).alias("_fold"),
                        F.array_distinct(ngram_tokens(F.col(text_col), [])).alias("_words"))
    cells = [(F.col("_fold") == f) & (F.col(label_col) == c) for f in range(folds) for c in CLASSES]
    names = [f"_{i}" for i in range(len(cells))]
    sizes = words.agg(*[F.count_if(c).alias(n) for c, n in zip(cells, names)]).first()
    # One row for each word of the dictionary.
    found = (words.select("_fold", label_col, F.explode_outer("_words").alias("_word")).where("_word IS NOT NULL")
             .groupBy("_word").agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(c).alias(n) for c, n in zip(cells, names)])
             .orderBy(F.desc("_n"), "_word").limit(max_words).collect())
    dictionary = [r["_word"] for r in found]

    def others(counts: np.ndarray) -> np.ndarray:
        """Counts by class of all folds but each one."""
        by_fold = counts.reshape(*counts.shape[:-1], folds, len(CLASSES))
        return by_fold.sum(axis=-2, keepdims=True) - by_fold

    of_words = others(np.array([[r[n] for n in names] for r in found], float).reshape(-1, len(names)))
    of_rows = others(np.array([sizes[n] or 0 for n in names], float))
    share = np.log((of_rows + 1) / (of_rows + 1).sum(axis=1, keepdims=True))
    weight = np.log((of_words + 1) / (of_words.sum(axis=0) + len(found)))

    @F.arrow_udf("array<double>")
    def judge(listed: pa.Array, fold: pa.Array) -> pa.Array:
        bounds, values = list_parts(listed)
        known, own = positions(values, dictionary), fold.to_numpy(zero_copy_only=False)
        each = np.where(known[:, None] >= 0, weight[known, np.repeat(own, np.diff(bounds))], 0) if len(dictionary) else \
            np.zeros((len(known), len(CLASSES)))
        n = np.maximum(1, row_sums((known >= 0).astype(float), bounds))
        score = share[own] + row_sums(each, bounds) / np.sqrt(n)[:, None]
        chance = np.exp(score - score.max(axis=1, keepdims=True)) if len(score) else score
        return list_column(chance / chance.sum(axis=1, keepdims=True))

    return words.withColumn("probs", judge("_words", "_fold")).drop("_words", "_fold")


def find_label_errors(rows: DataFrame, id_col: str = "comment_id", text_col: str = "cleaned_comment",
                      label_col: str = "label", folds: int = 5) -> DataFrame:
    """Add ``probs``, the ``likely`` class and whether the label is ``suspect``.

    Rows carry one of CLASSES as their label, and each id has one row. Without
    a likely class, ``likely`` is null and the label isn't suspect.
    """
    judged = out_of_fold_probabilities(rows, id_col, text_col, label_col, folds).checkpoint()
    means = judged.agg(*[F.avg(F.when(F.col(label_col) == c, F.col("probs")[i])).alias(c)
                         for i, c in enumerate(CLASSES)]).first()
    likely = [F.when(F.col("probs")[i] >= F.lit(means[c]).cast("double"), F.col("probs")[i]) for i, c in enumerate(CLASSES)]
    top = F.greatest(*likely)
    name = F.coalesce(*[F.when(p == top, F.lit(c)) for p, c in zip(likely, CLASSES)])
    return (judged.withColumn("likely", name)
            .withColumn("suspect", F.coalesce(F.col("likely") != F.col(label_col), F.lit(False))))
