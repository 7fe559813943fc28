"""Label streamed comments with a trained Naive Bayes model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.functions.labels import decode_label, threshold_class
from sentiflow.functions.text import clean_stream_text
from sentiflow.operators.naive_bayes import NaiveBayesModel, predict_naive_bayes
from sentiflow.schemas import COMMENT_FIELDS
from sentiflow.sources.index import IndexSink
from sentiflow.sources.messages import decode_messages
from sentiflow.streaming.scoring import write_scored_batch


def classify_messages(decoded: DataFrame, model: NaiveBayesModel, threshold: float = 0.70) -> DataFrame:
    """Add ``probs`` and ``sentiment`` to decoded messages with a ``clean_comment``.

    Text under two characters has no probabilities and is NEUTRAL, as is text
    whose most probable class stays below ``threshold``.
    """
    keep = ["partition", "offset", *COMMENT_FIELDS, "clean_comment"]
    scored = predict_naive_bayes(decoded, model, "clean_comment", keep)
    probs = F.when(F.length("clean_comment") >= 2, F.col("probs"))
    label = F.coalesce(decode_label(threshold_class("probs", threshold)), F.lit("NEUTRAL"))
    return scored.select(*keep, probs.alias("probs")).withColumn("sentiment", label)


def start_classifier_stream(messages: DataFrame, model: NaiveBayesModel, index: IndexSink, checkpoint: str,
                            threshold: float = 0.70, trigger: dict | None = None) -> StreamingQuery:
    """Append every message with the model's answer to an index; a restart resumes from ``checkpoint``."""
    decoded = decode_messages(messages).withColumn("clean_comment", clean_stream_text(F.col("comment_body")))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_scored_batch(classify_messages(batch, model, threshold), batch_id, index)

    writer = decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
