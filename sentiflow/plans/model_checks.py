"""Jobs that check training labels and trained classifiers, over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.labels import encode_label, threshold_class
from sentiflow.operators.calibration import calibrate_predictions
from sentiflow.operators.evaluation import attach_truth
from sentiflow.operators.intervals import difference_interval
from sentiflow.session import load_table


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model output with the measured chance that its top class is right, and the class if that is 0.70."""
    truth = (load_table(spark, data_dir, "training_corpus").groupBy("comment_id")
             .agg(F.first("sentiment").alias("sentiment")).select("comment_id", encode_label("sentiment").alias("truth")))
    outputs = load_table(spark, data_dir, "model_outputs").where("probs IS NOT NULL").join(truth, "comment_id", "left")
    return calibrate_predictions(outputs).select("comment_id", "model", "confidence", "calibrated", "pred")


def model_difference_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better the sequence model is than Naive Bayes, with a 95% interval."""
    rows = attach_truth(load_table(spark, data_dir, "model_outputs"), load_table(spark, data_dir, "training_corpus"))
    by_model = [F.max(F.when(F.col("model") == m, threshold_class("probs", 0.70, 2))).alias(m) for m in ("naive_bayes", "bilstm")]
    both = (rows.groupBy("comment_id").agg(F.first("truth").alias("truth"), *by_model)
            .where("naive_bayes IS NOT NULL AND bilstm IS NOT NULL"))
    return difference_interval(both, "naive_bayes", "bilstm")
