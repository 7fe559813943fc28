"""Row filters and column rewrites over comment tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_community(df: DataFrame, name: str = "movies", since: float | None = None,
                     community_col: str = "community") -> DataFrame:
    """Comments of one community (exact, case-sensitive), optionally newer than ``since``."""
    cond = F.col(community_col) == F.lit(name)
    if since is not None:
        cond = cond & (F.col("created_utc") > F.lit(float(since)))
    return df.where(cond)


def drop_short(df: DataFrame, col: str = "cleaned_comment", longer_than: int = 5) -> DataFrame:
    """Keep text strictly longer than ``longer_than`` code points; null is dropped."""
    return df.where(F.length(col) > longer_than)


def drop_empty(df: DataFrame, col: str = "cleaned_comment") -> DataFrame:
    """Drop null and empty text; whitespace-only text stays."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != ""))


def filter_class(df: DataFrame, label: str, col: str = "sentiment") -> DataFrame:
    """Keep one class by exact, case-sensitive equality."""
    return df.where(F.col(col) == F.lit(label))


def replace_label(df: DataFrame, value, col: str = "sentiment") -> DataFrame:
    """Drop ``col`` if present and append a computed or constant label."""
    value = value if isinstance(value, Column) else F.lit(value)
    return df.drop(col).withColumn(col, value)


def union_classes(*dfs: DataFrame) -> DataFrame:
    """Concatenate per-class samples by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def keep_where_computed(df: DataFrame, name: str, value: Column, predicate) -> DataFrame:
    """Add ``name = value`` and keep rows where ``predicate(name)`` holds.

    A plain filter on a computed column is rewritten by the optimizer into a
    filter on the expression itself, which evaluates expensive expressions
    (regex cleaners) twice for every kept row. Here the row and its value
    are packed into a one-element array that is emptied when the predicate
    fails, and unpacked by an outer generator (which yields an all-null row
    for an empty array); rows marked by a generated flag are kept. The flag
    only exists after the generator, so nothing is pushed back below it.
    """
    cols = df.columns
    packed = F.array(F.struct(*[F.col(c) for c in cols], value.alias(name), F.lit(True).alias("_kept")))
    return (df.select(F.inline_outer(F.filter(packed, lambda r: predicate(r[name]))))
            .where(F.col("_kept")).drop("_kept"))
