"""Multinomial Naive Bayes on TF-IDF weights of unigrams and bigrams.

Fitting is a few aggregations over the training rows; the resulting model
is bounded by the vocabulary size (``max_features`` terms x 3 classes) and
is kept on the driver, saved as Parquet plus JSON metadata, and broadcast
for scoring.

    idf(t)     = ln((1 + N) / (1 + df(t))) + 1
    x(d, t)    = count(d, t) * idf(t) / ||x(d)||_2
    theta(c,t) = (sum_c x(t) + alpha) / (sum_c sum_t x(t) + alpha * V)
    score(d,c) = ln(N_c / N) + sum_t x(d, t) * ln theta(c, t)

Probabilities are the softmax of the scores over the classes seen in
training, in class-id order; classes never seen get probability 0.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.lookup import list_column, row_sums
from sentiflow.operators.features import add_ngram_terms, fit_vocabulary, smoothed_idf, term_weights, tfidf

CLASSES = [0, 1, 2]


@dataclass
class NaiveBayesModel:
    """A fitted model: vocabulary with idf, class priors and log theta."""

    terms: list[str]
    idf: list[float]
    classes: list[int]
    log_prior: dict[int, float]
    log_theta: dict[int, list[float]]
    stop_words: list[str] = field(default_factory=list)
    alpha: float = 1.0
    metadata: dict = field(default_factory=dict)

    def scoring_table(self, spark: SparkSession) -> DataFrame:
        """``(term, idf, lp_0, lp_1, lp_2)``; columns of unseen classes are null."""
        rows = [(t, self.idf[i], *[self.log_theta[c][i] if c in self.log_theta else None for c in CLASSES])
                for i, t in enumerate(self.terms)]
        return spark.createDataFrame(rows, "term string, idf double, lp_0 double, lp_1 double, lp_2 double")

    def log_prob_table(self, spark: SparkSession) -> DataFrame:
        """``(label, term, log_prob)``: a null-term row per class holds the log prior."""
        rows = []
        for c in self.classes:
            rows.append((c, None, self.log_prior[c]))
            rows.extend((c, t, self.log_theta[c][i]) for i, t in enumerate(self.terms))
        return spark.createDataFrame(rows, "label int, term string, log_prob double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the term table as Parquet and the rest as JSON metadata."""
        self.scoring_table(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/terms")
        meta = {"classes": self.classes, "log_prior": {str(k): v for k, v in self.log_prior.items()},
                "stop_words": self.stop_words, "alpha": self.alpha, "metadata": self.metadata}
        spark.createDataFrame([(json.dumps(meta),)], "json string").coalesce(1).write.mode("overwrite").text(
            f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayesModel":
        """Read a model written by ``save``."""
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        rows = spark.read.parquet(f"{path}/terms").orderBy("term").collect()
        classes = [int(c) for c in meta["classes"]]
        return cls(terms=[r.term for r in rows], idf=[r.idf for r in rows], classes=classes,
                   log_prior={int(k): v for k, v in meta["log_prior"].items()},
                   log_theta={c: [r[f"lp_{c}"] for r in rows] for c in classes},
                   stop_words=meta["stop_words"], alpha=meta["alpha"], metadata=meta.get("metadata", {}))


def fit_naive_bayes(train: DataFrame, stop_words: list[str], text_col: str = "cleaned_comment",
                    label_col: str = "label", max_features: int = 5000, alpha: float = 1.0) -> NaiveBayesModel:
    """Fit on rows with a non-null label; repeated rows count each time."""
    rows = add_ngram_terms(train.where(F.col(label_col).isNotNull()).select(label_col, text_col),
                           text_col, stop_words).persist()
    try:
        counts = {r[label_col]: r["count"] for r in rows.groupBy(label_col).count().collect()}
        n = sum(counts.values())
        vocab = smoothed_idf(fit_vocabulary(rows, "terms", max_features), n).select("term", "idf").collect()
        terms = sorted(r.term for r in vocab)
        idf_of = {r.term: r.idf for r in vocab}
        vocab_df = rows.sparkSession.createDataFrame([(t, idf_of[t]) for t in terms], "term string, idf double")
        weights = tfidf(rows, vocab_df, "terms", keep=[label_col])
        sums = weights.groupBy(label_col, "term").agg(F.sum("weight").alias("s")).collect()
    finally:
        rows.unpersist()
    per_class: dict[int, dict[str, float]] = {c: {} for c in counts}
    for r in sums:
        per_class[r[label_col]][r.term] = r.s
    v = len(terms)
    classes = sorted(counts)
    log_theta = {}
    for c in classes:
        total = sum(per_class[c].values())
        log_theta[c] = [math.log((per_class[c].get(t, 0.0) + alpha) / (total + alpha * v)) for t in terms]
    log_prior = {c: math.log(counts[c] / n) for c in classes}
    return NaiveBayesModel(terms, [idf_of[t] for t in terms], classes, log_prior, log_theta,
                           sorted(set(stop_words)), alpha, {"max_features": max_features, "n_train": n})


def predict_naive_bayes(df: DataFrame, model: NaiveBayesModel, text_col: str = "cleaned_comment",
                        keep: list[str] | tuple = ("comment_id",)) -> DataFrame:
    """Add class probabilities ``probs`` (order 0, 1, 2) and the argmax ``pred``.

    A row without a vocabulary term receives the priors. The model travels with
    the function, so each row is scored where it is.
    """
    log_theta = np.array([model.log_theta[c] for c in model.classes]).reshape(len(model.classes), -1).T
    prior = np.array([model.log_prior[c] for c in model.classes])
    terms, idf, classes = model.terms, np.array(model.idf, float), [CLASSES.index(c) for c in model.classes]

    @F.arrow_udf("array<double>")
    def score(listed: pa.Array) -> pa.Array:
        row, term, weight, bounds = term_weights(listed, terms, idf)
        sums = prior + row_sums(weight[:, None] * log_theta[term], bounds)
        chance = np.exp(sums - sums.max(axis=1, keepdims=True))
        out = np.zeros((len(listed), len(CLASSES)))
        out[:, classes] = chance / chance.sum(axis=1, keepdims=True)
        return list_column(out)

    keep = list(keep)
    found = add_ngram_terms(df.select(*keep, *([] if text_col in keep else [text_col])), text_col, model.stop_words)
    return (found.select(*keep, score("terms").alias("probs"))
            .withColumn("pred", (F.array_position("probs", F.array_max("probs")) - 1).cast("int")))
