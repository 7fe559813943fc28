"""Dashboard panels kept current while scored comments stream in.

The stream keeps one count per (community, sentiment, score). That state
grows with the number of distinct combinations, not with the number of
comments, and every panel (totals, top values, score histogram with
distinct scores) can be derived from it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.operators.dashboard import dashboard_panels
from sentiflow.operators.lexicon import Lexicon
from sentiflow.sources.index import IndexSink, read_latest, write_batch
from sentiflow.streaming.scoring import score_messages

PANEL_KEYS = ["community", "sentiment", "comment_score"]


def start_dashboard_stream(messages: DataFrame, lexicon: Lexicon, state_sink: IndexSink, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Maintain panel counts from a message stream; changed counts go to ``state_sink``."""
    scored = score_messages(messages, lexicon, keep=["partition", "offset"], with_community=True)
    counts = (scored.withColumn("sentiment", F.lower("sentiment"))
              .groupBy(*PANEL_KEYS).agg(F.count(F.lit(1)).alias("n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        if state_sink.format != "parquet":
            # A changed count overwrites the document of its keys.
            batch = batch.withColumn("doc_id", F.sha2(F.to_json(F.struct(*PANEL_KEYS)), 256))
        write_batch(batch, batch_id, state_sink, "doc_id")

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_panels(spark: SparkSession, state_sink: IndexSink) -> DataFrame:
    """Panels from the latest counts written by ``start_dashboard_stream``."""
    counts = read_latest(spark, state_sink, PANEL_KEYS)
    return dashboard_panels(counts, weight_col="n")
