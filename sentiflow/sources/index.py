"""Search-index sinks: static writes, bulk loads and idempotent stream writes.

An index is either an Elasticsearch resource, written with the
elasticsearch-spark connector, or a Parquet folder standing in for it.
``IndexSink`` names both; every writer accepts either.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.sources.messages import parse_json

ES_FORMAT = "org.elasticsearch.spark.sql"


@dataclass(frozen=True)
class IndexSink:
    """A named index on a search cluster (``nodes``, ``port``) or in a folder (``path``)."""

    resource: str
    nodes: str | None = None
    port: str | int | None = None
    path: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def format(self) -> str:
        return ES_FORMAT if self.nodes else "parquet"

    def es_options(self, id_col: str | None = None) -> dict:
        """Connector options; ``id_col`` makes writes overwrite by document id."""
        opts = {"es.nodes": self.nodes, "es.port": str(self.port), "es.resource": self.resource,
                **self.options}
        if id_col:
            opts["es.mapping.id"] = id_col
        return opts

    def location(self) -> str:
        return f"{self.path.rstrip('/')}/{self.resource}"


def write_index(df: DataFrame, sink: IndexSink, id_col: str | None = None, mode: str = "append") -> None:
    """Write a static table to the index, one document per row."""
    if sink.format == ES_FORMAT:
        df.write.format(ES_FORMAT).options(**sink.es_options(id_col)).mode(mode).save()
    else:
        df.write.mode(mode).parquet(sink.location())


def read_index(spark: SparkSession, sink: IndexSink) -> DataFrame:
    """Read back the documents of an index."""
    if sink.format == ES_FORMAT:
        return spark.read.format(ES_FORMAT).options(**sink.es_options()).load()
    return spark.read.parquet(sink.location())


def write_batch(batch: DataFrame, batch_id: int, sink: IndexSink, id_col: str | None = None) -> None:
    """Write one micro-batch so that a replay of the same batch changes nothing.

    With a search cluster, documents carry ``id_col`` as their id and a
    replay overwrites them. A folder index keeps one sub-folder per batch id
    and overwrites it on replay.
    """
    if sink.format == ES_FORMAT:
        batch.write.format(ES_FORMAT).options(**sink.es_options(id_col)).mode("append").save()
    else:
        batch.write.mode("overwrite").parquet(f"{sink.location()}/batch_id={batch_id}")


def read_latest(spark: SparkSession, sink: IndexSink, key_cols: list[str]) -> DataFrame:
    """Current version of each key in a folder index written batch by batch.

    The document written by the latest batch wins, so the result equals what
    a search index holds after overwriting documents by id.
    """
    df = read_index(spark, sink)
    if sink.format == ES_FORMAT:
        return df
    value_cols = [c for c in df.columns if c not in key_cols and c != "batch_id"]
    latest = df.groupBy(*key_cols).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_doc"))
    return latest.select(*key_cols, "_doc.*")


def bulk_actions(lines: DataFrame, index: str, line_col: str = "value") -> DataFrame:
    """Split JSON lines into bulk actions and skipped lines.

    A line holding one complete JSON value becomes an action
    ``{"_index": index, "_source": <the line>}``; any other line (blank,
    truncated, not JSON) is skipped. Adds ``action`` (null when skipped).
    """
    ok = F.col("_json").isNotNull()
    head = json.dumps({"_index": index})[:-1]
    action = F.concat(F.lit(head + ', "_source": '), F.col(line_col), F.lit("}"))
    return parse_json(lines, F.col(line_col)).withColumn("action", F.when(ok, action)).drop("_json")


class FolderBulkSender:
    """Bulk sender that writes each chunk of actions as one file in a folder.

    The folder is a URI that Arrow's file systems understand (``file:`` for a
    shared mount, ``hdfs://``, ``s3://``; ``session.qualified`` gives one), since chunks are written from the
    executors. Files are named by task partition and chunk number, so a
    retried task rewrites the same files instead of adding new ones. A
    search cluster client with the same call signature can be passed
    instead.
    """

    def __init__(self, folder: str):
        if ":" not in folder:
            raise ValueError("the folder needs a scheme, so that all executors write to the same place")
        self.folder = folder.rstrip("/")

    def __call__(self, partition: int, chunk_no: int, actions: list[str]) -> int:
        from pyarrow import fs

        uri = self.folder
        if uri.startswith("file:") and not uri.startswith("file://"):
            uri = "file://" + uri[len("file:"):]
        filesystem, base = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(base, recursive=True)
        data = "".join(a + "\n" for a in actions).encode("utf-8")
        with filesystem.open_output_stream(f"{base}/part-{partition:05d}-{chunk_no:06d}.ndjson") as out:
            out.write(data)
        return len(actions)


def bulk_load(lines: DataFrame, index: str, send, chunk: int = 500, line_col: str = "value") -> DataFrame:
    """Send JSON lines to an index in chunks and report what happened.

    ``send(partition, chunk_no, actions) -> int`` runs on the executors and
    returns how many documents of the chunk were accepted; an exception
    marks the whole chunk failed and later chunks are still sent. Returns one
    row: ``index_name``, ``documents`` (lines sent), ``skipped`` (lines that
    were not JSON) and ``failed`` (documents in rejected chunks). The lines are
    sent once, before this returns.
    """
    actions = bulk_actions(lines, index, line_col).select("action")

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        sent = skipped = failed = 0
        buf: list[str] = []
        chunk_no = 0

        def flush():
            nonlocal sent, failed, chunk_no, buf
            if not buf:
                return
            try:
                accepted = send(part, chunk_no, buf)
                failed += len(buf) - int(accepted)
            except Exception:
                failed += len(buf)
            sent += len(buf)
            chunk_no += 1
            buf = []

        for batch in batches:
            for a in batch.column("action").to_pylist():
                if a is None:
                    skipped += 1
                    continue
                buf.append(a)
                if len(buf) >= chunk:
                    flush()
        flush()
        yield pa.RecordBatch.from_pydict({"documents": [sent], "skipped": [skipped], "failed": [failed]})

    counts = actions.mapInArrow(run, "documents long, skipped long, failed long")
    names = ("documents", "skipped", "failed")
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]).first()
    return lines.sparkSession.range(1).select(F.lit(index).alias("index_name"),
                                              *[F.lit(total[c]).cast("long").alias(c) for c in names])


def index_csv_export(spark: SparkSession, csv_path: str, sink: IndexSink) -> DataFrame:
    """Load a headered CSV export with inferred types into an index; returns the index contents."""
    from sentiflow.sources.files import read_csv

    write_index(read_csv(spark, csv_path), sink)
    return read_index(spark, sink)
