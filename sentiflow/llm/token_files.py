"""Token ids as ORC files that readers can take apart by stripe and search by document.

ORC stores integers as runs, keeps the least and greatest value of each stripe
and row group, and a Bloom filter of the document ids. A reader takes any
stripe alone, and a search for a document skips all others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.tables import stored
from sentiflow.llm.tokens import TextEncoder, default_tokenizer


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1,
                      tokenizer: str | None = None, stripe_bytes: int = 16 << 20) -> None:
    """Write ``doc_id`` and ``token_ids`` of all documents, in ascending order over all files.

    A document is the ids of its text, then ``end_id``; null and empty texts
    are the end id alone. Rows without an id come first. Rows that repeat an id
    are ordered by their text. An empty table gives files without rows.
    """
    known = tokenizer or default_tokenizer()
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(known)
        for batch in batches:
            at = 0
            for ids, bounds in encoder.encode_column(batch.column("text"), end_id):
                part = batch.slice(at, len(bounds) - 1)
                at += len(part)
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(ids.view("<i4")))], names=["doc_id", "token_ids"])

    schema = T.StructType([rows.schema["doc_id"], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    (rows.mapInArrow(encode, schema).write.option("orc.create.index", "true").option("orc.compress", "ZSTD")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", stripe_bytes).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``token_ids``. A filter on ``doc_id`` skips files' stripes by their statistics and filters."""
    return spark.read.orc(path)


def token_positions(tokens: DataFrame) -> DataFrame:
    """For each document of token files: ``start``, the ids before it in the files' order, and ``n_tokens``.

    ``ids`` become ``ids_crc32``, a checksum of the document's little-endian
    unsigned 32-bit ids. Running sums are taken within each file; only the
    files' totals are summed in one place.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("token_ids")
            offsets, values = listed.offsets.to_numpy(), listed.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "file", "row")),
                                   pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())],
                                  names=["doc_id", "file", "row", "n_tokens", "ids_crc32"])

    rows = tokens.select("doc_id", "token_ids", F.col("_metadata.file_name").alias("file"),
                         F.monotonically_increasing_id().alias("row"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("file", T.StringType()),
                           *(T.StructField(c, T.LongType()) for c in ("row", "n_tokens", "ids_crc32"))])
    measured = stored(rows.mapInArrow(measure, schema), "positions")
    totals = measured.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (measured.join(totals, "file")
            .select("doc_id", (F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"),
                    "n_tokens", "ids_crc32"))
