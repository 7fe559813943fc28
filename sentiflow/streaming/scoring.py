"""Score comment messages as they arrive and keep the comment index current.

The scoring transform is a pure projection (decode, clean, lexicon label),
so it runs unchanged on a stream or a table. Streams are written through
``foreachBatch`` so that one read of each message feeds the index and the
raw and cleaned taps, and every write is idempotent per batch id: a batch
replayed after a failure or a restart overwrites what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.functions.text import clean_stream_text
from sentiflow.operators.lexicon import Lexicon, lexicon_scores
from sentiflow.functions.labels import polarity_label
from sentiflow.sources.index import IndexSink, read_index, write_batch
from sentiflow.sources.messages import decode_messages
from sentiflow.schemas import COMMENT, COMMENT_FIELDS, RAW_COMMENT
from sentiflow.session import ensure_parallelism

INDEX_COLUMNS = ["partition", "offset", *COMMENT_FIELDS, "clean_comment", "sentiment"]


def score_messages(messages: DataFrame, lexicon: Lexicon, keep: list[str] | tuple = ("partition", "offset"),
                   with_community: bool = False) -> DataFrame:
    """Decode, clean and label each message; one output row per message.

    ``clean_comment`` is the stream cleaner's output ("" for a null body).
    ``sentiment`` is NEUTRAL for cleaned text under two characters and
    otherwise the upper-cased lexicon label. Malformed messages become rows
    with null fields and a NEUTRAL label; nothing is dropped.
    """
    keep = list(keep)
    decoded = decode_messages(messages, RAW_COMMENT if with_community else COMMENT, keep)
    cleaned = decoded.withColumn("clean_comment", clean_stream_text(F.col("comment_body")))
    scored = lexicon_scores(cleaned, lexicon, "clean_comment")
    label = F.upper(polarity_label("score_sum", "matches"))
    return (scored.withColumn("sentiment", F.when(F.length("clean_comment") < 2, F.lit("NEUTRAL")).otherwise(label))
            .drop("score_sum", "matches"))


def raw_tap(messages: DataFrame) -> DataFrame:
    """The raw message text, as the console tap prints it."""
    return messages.select("partition", "offset", F.col("value").cast("string").alias("value_text"))


def clean_tap(scored: DataFrame) -> DataFrame:
    """Parsed and cleaned rows before labelling."""
    return scored.select("partition", "offset", *COMMENT_FIELDS, "clean_comment")


def _with_doc_id(df: DataFrame, sink: IndexSink) -> DataFrame:
    if sink.format == "parquet":
        return df
    return df.withColumn("doc_id", F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string")))


def write_scored_batch(scored: DataFrame, batch_id: int, sink: IndexSink) -> None:
    """Write one micro-batch of messages, each under its own document id."""
    write_batch(_with_doc_id(scored, sink), batch_id, sink, "doc_id")


def _write_tap(tap: DataFrame, batch_id: int, sink) -> None:
    if sink == "console":
        print(f"-- batch {batch_id}")
        tap.show(20, truncate=False)
    else:
        write_scored_batch(tap, batch_id, sink)


def start_scoring_stream(messages: DataFrame, lexicon: Lexicon, index: IndexSink, checkpoint: str,
                         raw_sink: "IndexSink | str | None" = None, clean_sink: "IndexSink | str | None" = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start the scoring stream: every message to the index, plus optional taps.

    A tap goes to its own sink, or to the driver's console when given
    ``"console"`` (the first rows of each batch, for watching a stream).

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}``); without it the query runs continuously.
    Progress is checkpointed, so a restart resumes after the last committed
    batch. A batch that arrives in few parts, such as one file, is spread over
    all cores before it is scored.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = score_messages(ensure_parallelism(batch), lexicon, keep=["partition", "offset", "value"]).persist()
        try:
            for tap, sink in ((raw_tap, raw_sink), (clean_tap, clean_sink)):
                if sink is not None:
                    _write_tap(tap(scored), batch_id, sink)
            write_scored_batch(scored.select(*INDEX_COLUMNS), batch_id, index)
        finally:
            scored.unpersist()

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_upsert_stream(messages: DataFrame, lexicon: Lexicon, index: IndexSink, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep one current document per comment id, without streaming state.

    The current version of a comment is its latest message: greatest
    timestamp, then partition, then offset, whatever order messages arrive
    in. Each micro-batch keeps its own latest version per comment id and
    writes it with that ordering key; the index keeps the greatest key per
    id. A search index does this itself (document id = comment id, external
    version from the timestamp); a folder index resolves it when read
    (``read_upserted``). Nothing per comment is held in the stream's state,
    so the job does not grow with the number of comments ever seen.
    """
    scored = score_messages(messages, lexicon, keep=["partition", "offset", "timestamp"])
    fields = [*COMMENT_FIELDS, "clean_comment", "sentiment"]
    payload = [c for c in fields if c != "comment_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = (batch.where(F.col("comment_id").isNotNull())
                  .groupBy("comment_id")
                  .agg(F.max_by(F.struct(*payload), F.struct("timestamp", "partition", "offset")).alias("_doc"),
                       F.max(F.struct("timestamp", "partition", "offset")).alias("_version"))
                  .select("comment_id", "_doc.*", "_version"))
        if index.format != "parquet":
            latest = latest.withColumn("_es_version", F.unix_micros(F.col("_version.timestamp")))
            opts = {"es.mapping.version": "_es_version", "es.mapping.version.type": "external_gte",
                    "es.mapping.exclude": "_version,_es_version"}
            latest.write.format(index.format).options(**index.es_options("comment_id"), **opts).mode("append").save()
        else:
            write_batch(latest, batch_id, index)

    writer = scored.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_upserted(spark, index: IndexSink) -> DataFrame:
    """Current document per comment id of an index written by ``start_upsert_stream``."""
    docs = read_index(spark, index)
    if index.format != "parquet":
        return docs
    fields = [c for c in docs.columns if c not in ("comment_id", "_version", "batch_id")]
    latest = docs.groupBy("comment_id").agg(F.max_by(F.struct(*fields), F.col("_version")).alias("_doc"))
    return latest.select("comment_id", "_doc.*")


def write_index_stream(stream: DataFrame, sink: IndexSink, checkpoint: str, id_col: str | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append a streaming frame to an index, idempotently per micro-batch.

    A replayed batch overwrites its own folder (folder index) or its own
    documents (search index with ``id_col`` as document id).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, sink, id_col)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def run_stream(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Block until the query ends (or the timeout passes), re-raising its failure.

    A query started with ``availableNow`` ends once caught up; a continuous
    one runs until stopped, and a later start on the same checkpoint resumes
    after the last committed batch.
    """
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_seconds)
    return query
