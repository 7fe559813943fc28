"""Streamed comments scored by a user-supplied sequence model.

Encoding needs a lookup of every token in the word index, an aggregation
that append-mode streams do not allow, so each micro-batch is encoded,
padded and scored inside ``foreachBatch`` and written idempotently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.functions.labels import binary_sentiment, threshold_class, decode_label
from sentiflow.functions.text import clean_stream_text
from sentiflow.functions.udfs import score_sequences
from sentiflow.operators.features import encode_sequences, pad_sequences
from sentiflow.schemas import COMMENT_FIELDS
from sentiflow.sources.index import IndexSink, write_batch
from sentiflow.sources.messages import decode_messages


def start_sequence_stream(messages: DataFrame, word_index: DataFrame, loader, sink: IndexSink, checkpoint: str,
                          length: int = 150, threshold: float = 0.70, trigger: dict | None = None
                          ) -> StreamingQuery:
    """Clean, encode, pad and score each message; labels follow the three-class rule.

    ``sentiment`` is NEUTRAL for cleaned text under two characters, ERROR
    when the model failed on the row, and otherwise the thresholded class
    name. ``binary_sentiment`` keeps the single-output rule on the first
    probability for comparison.
    """
    decoded = decode_messages(messages).withColumn("clean_comment", clean_stream_text(F.col("comment_body")))

    def write(batch: DataFrame, batch_id: int) -> None:
        keep = ["partition", "offset", *COMMENT_FIELDS, "clean_comment"]
        enc = encode_sequences(batch.select(*keep), word_index, "clean_comment", keep=keep)
        probs = score_sequences(pad_sequences("ids", length), loader)
        scored = enc.withColumn("probs", probs)
        short = F.length("clean_comment") < 2
        label = (F.when(short, F.lit("NEUTRAL")).when(F.col("probs").isNull(), F.lit("ERROR"))
                 .otherwise(decode_label(threshold_class("probs", threshold))))
        out = scored.select(*keep, "probs", label.alias("sentiment"),
                            binary_sentiment("clean_comment", F.get("probs", 0)).alias("binary_sentiment"))
        write_batch(out, batch_id, sink)

    writer = decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
