"""Training flow: split, fit both classifiers, evaluate, save artifacts."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.labels import encode_label
from sentiflow.operators.evaluation import compare_models, confusion_matrix, predictions_by_mode
from sentiflow.operators.features import fit_word_index
from sentiflow.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes, predict_naive_bayes
from sentiflow.operators.neural import NeuralNetwork, NeuralSettings, fit_neural, predict_neural, with_padded_ids
from sentiflow.operators.sampling import stratified_split, validation_split
from sentiflow.schemas import CLASS_IDS

log = logging.getLogger(__name__)


def labelled_rows(corpus: DataFrame) -> DataFrame:
    """Rows whose label is exactly one of the three classes, with ``label`` ids."""
    return corpus.where(F.col("sentiment").isin(list(CLASS_IDS))).withColumn("label", encode_label("sentiment"))


def fit_neural_classifier(rows: DataFrame, word_index: DataFrame, settings: NeuralSettings | None = None,
                          fraction: float = 0.1) -> tuple[NeuralNetwork, DataFrame]:
    """Fit the sequence classifier, holding out the last ``fraction`` of a seeded shuffle.

    ``rows`` are labelled rows; returns the model and a one-row report
    ``(rows_fit, rows_validation, val_accuracy)``.
    """
    s = settings or NeuralSettings()
    roles = validation_split(rows.select("comment_id", "cleaned_comment", "sentiment"), fraction, s.seed)
    data = with_padded_ids(roles.withColumn("label", encode_label("sentiment")), word_index, s,
                           "cleaned_comment", ["comment_id", "label", "role"]).checkpoint()
    model = fit_neural(data.where(F.col("role") == "fit"), s)
    held = predict_neural(model, data.where(F.col("role") == "validation"))
    fit_rows = data.where(F.col("role") == "fit").count()
    report = held.agg(F.lit(fit_rows).cast("long").alias("rows_fit"),
                      F.count(F.lit(1)).cast("long").alias("rows_validation"),
                      F.coalesce(F.avg((F.col("pred") == F.col("label")).cast("double")),
                                 F.lit(0.0)).alias("val_accuracy"))
    return model, report


def save_sequence_artifacts(spark: SparkSession, model: NeuralNetwork, word_index: DataFrame, path: str,
                            cleaner: str = "clean_corpus_text") -> None:
    """Save the neural model with its word index, settings (sequence length included) and cleaner name."""
    model.save(spark, path, word_index)
    spark.createDataFrame([(cleaner,)], "name string").coalesce(1).write.mode("overwrite").text(f"{path}/cleaner")


def load_sequence_artifacts(spark: SparkSession, path: str) -> tuple[NeuralNetwork, DataFrame, str]:
    """Load what ``save_sequence_artifacts`` wrote."""
    return *NeuralNetwork.load(spark, path), spark.read.text(f"{path}/cleaner").first()[0]


def train_and_report(corpus: DataFrame, stop_words: list[str], artifacts: str, test_size: float = 0.20,
                     seed: int = 42, threshold: float = 0.70) -> DataFrame:
    """Split, fit Naive Bayes and the neural classifier, and report on the test rows.

    Returns the report rows ``(model, mode, class, precision, recall, f1,
    support)`` for raw and thresholded predictions of both models. Models,
    the word index, train and test sizes and both thresholded confusion
    matrices are written under ``artifacts``.
    """
    spark = corpus.sparkSession
    split = labelled_rows(stratified_split(labelled_rows(corpus).drop("label"), test_size, seed)).checkpoint()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    sizes = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    log.info("train size %s, test size %s", sizes.get("train", 0), sizes.get("test", 0))

    nb = fit_naive_bayes(train, stop_words)
    nb.save(spark, f"{artifacts}/naive_bayes")
    nb_pred = predict_naive_bayes(test, nb, keep=["comment_id", "label"]).select(
        F.lit("naive_bayes").alias("model"), "label", "probs")

    settings = NeuralSettings(seed=seed)
    word_index = fit_word_index(train).checkpoint()
    neural, val_report = fit_neural_classifier(train, word_index, settings)
    log.info("neural validation: %s", val_report.first().asDict())
    save_sequence_artifacts(spark, neural, word_index, f"{artifacts}/neural")
    padded = with_padded_ids(test, word_index, settings, "cleaned_comment", ["comment_id", "label"])
    nn_pred = predict_neural(neural, padded).select(F.lit("neural").alias("model"), "label", "probs")

    preds = nb_pred.unionByName(nn_pred).withColumnRenamed("label", "truth").checkpoint()
    thresholded = predictions_by_mode(preds, "probs", threshold).where(F.col("mode") == "threshold")
    confusion_matrix(thresholded).write.mode("overwrite").parquet(f"{artifacts}/confusion")
    spark.createDataFrame([(json.dumps(sizes),)], "json string").coalesce(1).write.mode("overwrite").text(
        f"{artifacts}/sizes")
    return compare_models(preds, "probs", threshold)


def load_naive_bayes(spark: SparkSession, path: str) -> NaiveBayesModel:
    """Load a saved Naive Bayes model."""
    return NaiveBayesModel.load(spark, path)
