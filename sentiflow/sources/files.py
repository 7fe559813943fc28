"""CSV and JSON Lines sources and sinks, and a fingerprinted stage cache."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.schemas import COMMENT
from sentiflow.session import path_exists
from sentiflow.sources.messages import json_object_fields, parse_json


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read headered CSV whose quoted fields may hold line breaks and quotes.

    Types are inferred only when no schema is given. A missing path is an
    error. Multi-line records cannot be split inside a file, so large inputs
    should be many files (which is how ``write_csv`` writes them).
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("quote", '"').option("mode", "PERMISSIVE"))
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with headered CSV, keeping leading and trailing spaces.

    ``single_file`` writes one part file; use it only for inputs already
    bounded in size.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("quote", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_jsonl(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines, writing nulls as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def csv_to_jsonl(spark: SparkSession, src: str, dst: str, schema=None) -> DataFrame:
    """Convert a headered CSV export to JSON Lines; returns the lines written."""
    write_jsonl(read_csv(spark, src, schema), dst)
    return spark.read.text(dst).withColumnRenamed("value", "json")


def parse_json_lines(lines: DataFrame, schema: T.StructType = COMMENT, line_col: str = "line") -> DataFrame:
    """Split text lines into parsed rows and rejects.

    A line is good if it parses as one JSON object. Its fields come from the
    same-named keys; a missing key, JSON null or a value of the wrong JSON
    type gives null for that field only. Any other line is rejected and keeps
    its text in ``line``. Adds ``status`` ("ok" or "rejected").
    """
    good, fields = json_object_fields("_json", schema)
    others = [c for c in lines.columns if c != line_col]
    return parse_json(lines, F.col(line_col), names=schema.names).select(
        *others,
        F.when(good, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(good, F.lit(None).cast("string")).otherwise(F.col(line_col)).alias("line"),
        *fields)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType = COMMENT) -> DataFrame:
    """Read JSON Lines into parsed rows and rejected lines (see ``parse_json_lines``)."""
    return parse_json_lines(spark.read.text(path).withColumnRenamed("value", "line"), schema)


def fingerprint(inputs: list[DataFrame], params: dict) -> str:
    """Stable digest of a job's parameters and the rows of its inputs.

    Rows are hashed in Spark, in any order, so filters and other steps on an
    input count, and a copy of the same rows does not.
    """
    parts = [json.dumps(params, sort_keys=True, default=str)]
    for df in inputs:
        row = (df.select(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)").alias("h"))
               .agg(F.count("*").alias("n"), F.sum("h").alias("s")).first())
        parts.append(f"{df.schema.simpleString()}:{row.n}:{row.s}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:24]


def cached_stage(spark: SparkSession, root: str, build, inputs: list[DataFrame], params: dict) -> tuple[DataFrame, bool]:
    """Reuse a stored intermediate table, or compute and store it.

    The table is kept under ``root/fp=<fingerprint of inputs and params>``
    and reused only if Spark's ``_SUCCESS`` marker shows the write finished,
    so a changed input or parameter, or an interrupted write, recomputes.
    Returns the table and whether it was reused.
    """
    path = f"{root.rstrip('/')}/fp={fingerprint(inputs, params)}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path), True
    build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), False
