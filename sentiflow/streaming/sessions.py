"""Bursts of discussion under each post, followed while comment messages stream in.

The stream stores one small row per comment and micro-batch, without state of its
own: what a message says about its comment, or, if it comes too late, the message
in a table of late ones. A comment's first message counts, whichever micro-batch
it came in, so redeliveries, edits and restarts change nothing.

Sessions are read from these rows. Comments within the same stretch of gap
length always belong together, so each post is first reduced to one row per
stretch; only these few rows are put in order, also for a post that holds a
large part of all comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.operators.lexicon import Lexicon
from sentiflow.schemas import SENTIMENTS
from sentiflow.session import path_exists
from sentiflow.sources.index import IndexSink, read_index, write_batch
from sentiflow.streaming.scoring import INDEX_COLUMNS, score_messages

GAP_SECONDS = 3600
LATE_SECONDS = 24 * 3600


def start_session_stream(messages: DataFrame, lexicon: Lexicon, comments: IndexSink, late: IndexSink, checkpoint: str,
                         trigger: dict | None = None, late_seconds: int = LATE_SECONDS) -> StreamingQuery:
    """Store each micro-batch's comments in the folder ``comments`` and late messages in ``late``.

    A message is late if it arrives more than ``late_seconds`` after its
    comment was written. Messages without a post, a comment id or a time are
    in neither table.
    """
    scored = score_messages(messages, lexicon, keep=["partition", "offset", "timestamp"])
    usable = scored.where("post_id IS NOT NULL AND comment_id IS NOT NULL AND created_utc IS NOT NULL")
    is_late = F.unix_micros("timestamp") > (F.col("created_utc") + late_seconds) * 1_000_000

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.where("late").select(*INDEX_COLUMNS, "timestamp"), batch_id, late)
            write_batch(first_messages(batch.where("NOT late")), batch_id, comments)
        finally:
            batch.unpersist()

    writer = usable.withColumn("late", is_late).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def first_messages(rows: DataFrame) -> DataFrame:
    """What the first message of each comment says: by time, then partition, then offset."""
    kept = F.struct("timestamp", "partition", "offset", "post_id", "created_utc", F.lower("sentiment").alias("sentiment"))
    return rows.groupBy("comment_id").agg(F.min(kept).alias("_first")).select("comment_id", "_first.*")


def sessions(comments: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Longest runs of a post's comments in which each follows the one before within the gap.

    ``comments`` has one row per comment with ``post_id``, ``created_utc`` and
    ``sentiment``. Start and end are rounded down to the second.
    """
    stretches = (comments.groupBy("post_id", F.floor(F.col("created_utc") / gap_seconds).alias("_stretch"))
                 .agg(F.min("created_utc").alias("_from"), F.max("created_utc").alias("_to"), F.count(F.lit(1)).alias("comments"),
                      *[F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS]))
    order = Window.partitionBy("post_id").orderBy("_stretch")
    opens = F.coalesce(F.col("_from") - F.lag("_to").over(order) > gap_seconds, F.lit(True)).cast("int")
    numbered = stretches.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(order))
    return (numbered.groupBy("post_id", "_session")
            .agg(F.timestamp_seconds(F.floor(F.min("_from"))).alias("session_start"),
                 F.timestamp_seconds(F.floor(F.max("_to"))).alias("session_end"),
                 *[F.sum(c).alias(c) for c in ("comments", *SENTIMENTS)]).drop("_session"))


def current_sessions(spark: SparkSession, comments: IndexSink, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """All sessions of the comments stored so far, open ones included."""
    if path_exists(spark, comments.location()):
        rows = first_messages(read_index(spark, comments))
    else:
        rows = spark.createDataFrame([], "post_id string, created_utc double, sentiment string")
    return sessions(rows, gap_seconds)
