"""Stored intermediate tables and helpers for tasks that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.session import fresh_dir


#: Carries the computed-on column through a task beside the table's own ones.
SOURCE = "__source"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once to the cluster's shared folder and read it back.

    What follows can use it several times, and a lost executor costs no more
    than the reading of its part. The files stay, because the returned table
    reads them whenever it is used.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """Tells documents apart, also where an id is missing or repeated with another text."""
    return F.concat_ws(":", F.coalesce(F.col(id_col).cast("string"), F.lit("")),
                       F.hex(F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))))


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal integer keys in batches of rows sorted by the key."""
    kept: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if kept and kept[0].column(key)[0].as_py() != keys[0]:
            yield pa.concat_tables(kept)
            kept = []
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            yield pa.concat_tables([*kept, table.slice(a, b - a)])
            kept = []
        kept.append(table.slice(cuts[-2]))
    if kept:
        yield pa.concat_tables(kept)


def append_columns(df: DataFrame, source: str | list[str], fields: list[T.StructField],
                   compute: Callable[[Iterator[pa.Array]], Iterator[list[pa.Array]]]) -> DataFrame:
    """Add columns computed from batches of one column; all other columns pass through.

    Several source columns are one array of structs. ``compute`` is called once
    for each task. Columns of the same names are replaced.
    """
    names = {f.name for f in fields}
    kept = [c for c in df.columns if c not in names]
    # A source that is kept crosses to Python once.
    own = source not in kept if isinstance(source, str) else True
    made = [(F.col(source) if isinstance(source, str) else F.struct(*source)).alias(SOURCE)] if own else []
    df = df.select(*made, *[F.col(f"`{c}`") for c in kept])
    schema = T.StructType([*df.schema.fields[len(made):], *fields])
    skipped, titles, at = len(made), schema.names, 0 if own else kept.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def texts() -> Iterator[pa.Array]:
            for batch in batches:
                waiting.append(batch)
                yield batch.column(at)

        for added in compute(texts()):
            yield pa.record_batch([*waiting.pop().columns[skipped:], *added], names=titles)

    return df.mapInArrow(run, schema)
