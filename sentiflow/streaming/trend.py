"""Hourly sentiment counts kept current while comment messages stream in.

The stream's state holds the current version of each comment. A newer version
moves the comment from one count to another, a redelivered or older one changes
nothing, and a late comment counts in its own hour. Comments are kept on shelves,
a fixed number of them, so that a call handles all comments of a shelf. Each
micro-batch adds its changes to the stored counts and writes them anew; there is
one row per hour.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from sentiflow.operators.lexicon import Lexicon
from sentiflow.schemas import SENTIMENTS
from sentiflow.session import path_exists
from sentiflow.streaming.scoring import score_messages

# A micro-batch rewrites the shelves that it touches: more shelves make small batches cheaper, fewer make large ones so.
SHELVES = 1 << 13

# What a shelf keeps of its comments: the order of their versions, then the count they are in.
VERSION = ["time", "partition", "offset", "hour", "label"]
STATE = ("comment_id array<string>, time array<long>, partition array<long>, offset array<long>, hour array<long>, "
         "label array<string>")
CHANGE = "hour long, label string, change long"


def _move(key, batches, state):
    """Take comments out of their old counts and into their new ones."""
    current = {i: version for i, *version in zip(*state.get, strict=True)} if state.exists else {}
    changes, moved = Counter(), False
    for rows in batches:
        for i, *new in zip(*(rows[c].tolist() for c in ["comment_id", *VERSION]), strict=True):
            old = current.get(i)
            if old is not None and new[:3] <= old[:3]:
                continue
            current[i], moved = new, True
            changes[tuple(new[3:])] += 1
            if old is not None:
                changes[tuple(old[3:])] -= 1
    if moved:
        state.update(tuple(map(list, zip(*((i, *version) for i, version in current.items()), strict=True))))
    found = [(hour, label, n) for (hour, label), n in changes.items() if n and label]
    if found:
        yield pd.DataFrame(found, columns=["hour", "label", "change"])


def start_trend_stream(messages: DataFrame, lexicon: Lexicon, counts_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the counts under ``counts_path`` current with a message stream.

    Comments without a time are in no count. Each micro-batch starts from the
    counts of the one before it, so a replayed batch writes the same counts again.
    """
    scored = score_messages(messages, lexicon, keep=["partition", "offset", "timestamp"])
    timed = F.col("created_utc").isNotNull()
    versions = scored.where("comment_id IS NOT NULL").select(
        "comment_id", F.unix_micros("timestamp").alias("time"), F.col("partition").cast("long"), "offset",
        F.when(timed, F.floor(F.col("created_utc") / 3600)).otherwise(0).cast("long").alias("hour"),
        F.when(timed, F.lower("sentiment")).otherwise("").alias("label"))
    shelf = F.pmod(F.xxhash64("comment_id"), F.lit(SHELVES))
    changes = versions.withColumn("shelf", shelf).groupBy("shelf").applyInPandasWithState(
        _move, CHANGE, STATE, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour").agg(
            *[F.sum(F.when(F.col("label") == s, F.col("change")).otherwise(0)).alias(s) for s in SENTIMENTS])
        before = f"{counts_path}/batch_id={batch_id - 1}"
        if batch_id > 0:
            counts = (counts.unionByName(batch.sparkSession.read.parquet(before))
                      .groupBy("hour").agg(*[F.sum(s).alias(s) for s in SENTIMENTS]))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}")

    writer = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_trend(spark: SparkSession, counts_path: str) -> DataFrame:
    """Comments and sentiment counts per UTC hour after the latest micro-batch."""
    if not path_exists(spark, counts_path):
        return spark.createDataFrame([], "hour timestamp, comments long, " + ", ".join(f"{s} long" for s in SENTIMENTS))
    counts = spark.read.parquet(counts_path)
    latest = counts.agg(F.max("batch_id")).first()[0]
    comments = sum((F.col(s) for s in SENTIMENTS), F.lit(0))
    return (counts.where(F.col("batch_id") == latest).where(comments > 0)
            .select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
                    comments.cast("long").alias("comments"), *SENTIMENTS))
