"""Exact, reproducible sampling, shuffling and splitting.

Draws are defined by the rows' content, never by their position or their
partition, so the same input and seed give the same result however the
input is split. Each row gets a seeded 64-bit hash; rows are ordered by
(hash, content), and the hash's top ``BUCKET_BITS`` bits cut that order into
buckets whose row counts form a small table.

* A draw or a split takes the first rows of each class. The counts tell in
  which bucket the cut falls. Rows of all other buckets are decided where
  they are read; only those of the bucket at the cut are shuffled and ranked.
* A shuffle needs every row's position: the running total of the counts gives
  each bucket's first position, and a window numbers the rows inside it.

Copies of one row share a hash and are ranked as one row with a count, so
a row repeated across a third of the table does not form a hot window.
When output needs many copies of a row they are emitted in chunks spread
over tasks.
"""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.schemas import CLASS_IDS, SENTIMENTS

BUCKET_BITS = 16
# Copies emitted by one generator call before the work is split over tasks.
COPY_CHUNK = 100_000


def seeded_hash(cols: list[str], seed: int, purpose: str) -> Column:
    """A 64-bit hash of the row content, keyed by purpose and seed.

    The purpose keeps successive draws (balance, shuffle, split) independent.
    """
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *[F.col(c) for c in cols])


def collapse_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies in ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def hash_bucket(cols: list[str], seed: int, purpose: str) -> Column:
    """The bucket of a row's place in the seeded order; buckets follow that order."""
    return F.shiftright(seeded_hash(cols, seed, purpose), 64 - BUCKET_BITS)


def ranked_copies(distinct: DataFrame, value_cols: list[str], seed: int, purpose: str) -> DataFrame:
    """Add ``_start``: the position of a distinct row's first copy.

    Positions count copies, so copies of a row occupy ``_start`` to
    ``_start + _copies - 1``.
    """
    d = (distinct.withColumn("_h", seeded_hash(value_cols, seed, purpose))
         .withColumn("_bucket", hash_bucket(value_cols, seed, purpose)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (d.groupBy("_bucket").agg(F.sum("_copies").alias("_in_bucket"))
               .withColumn("_before", F.coalesce(F.sum("_in_bucket").over(before), F.lit(0)))
               .select("_bucket", "_before"))
    inside = (Window.partitionBy("_bucket").orderBy("_h", *value_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (d.join(F.broadcast(buckets), "_bucket")
            .withColumn("_start", F.col("_before") + F.sum("_copies").over(inside) - F.col("_copies"))
            .drop("_before", "_bucket"))


def bucket_counts(df: DataFrame, group: Column, seed: int, purpose: str) -> pd.DataFrame:
    """Rows per group and bucket, in order: at most groups x 2^BUCKET_BITS numbers."""
    counts = df.groupBy(group.alias("group"), hash_bucket(df.columns, seed, purpose).alias("bucket")).count()
    return counts.toArrow().to_pandas().sort_values(["group", "bucket"])


def split_order(df: DataFrame, group: Column, counts: pd.DataFrame, quotas: dict[str, int], seed: int, purpose: str,
                role_col: str, first: str, rest: str | None) -> DataFrame:
    """Give the first ``quotas[g]`` rows of each group ``g`` the role ``first`` and the others ``rest``.

    ``counts`` are the ``bucket_counts`` of the same rows, seed and purpose.
    With ``rest`` None the other rows are left out.
    """
    cols = df.columns
    at, left = F.lit(None).cast("long"), F.lit(None).cast("long")
    for g, rows in counts.groupby("group"):
        before = rows["count"].cumsum() - rows["count"]
        # The last bucket that begins within the quota holds the cut.
        cut = int((before <= quotas[g]).sum()) - 1
        at = F.when(group == g, F.lit(int(rows["bucket"].iloc[cut])).cast("long")).otherwise(at)
        left = F.when(group == g, F.lit(quotas[g] - int(before.iloc[cut])).cast("long")).otherwise(left)
    bucket = hash_bucket(cols, seed, purpose)
    decided = df.where(bucket < at if rest is None else bucket != at)
    decided = decided.select(*cols, F.when(bucket < at, first).otherwise(rest).alias(role_col))

    inside = (Window.partitionBy(group).orderBy(seeded_hash(cols, seed, purpose), *cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    edge = (collapse_copies(df.where(bucket == at))
            .withColumn("_start", F.sum("_copies").over(inside) - F.col("_copies")))
    taken = F.greatest(F.lit(0), F.least(F.col("_copies"), left - F.col("_start")))
    roles = [(first, taken)] + ([] if rest is None else [(rest, F.col("_copies") - taken)])
    return decided.unionByName(_emit_roles(edge, cols, role_col, roles))


def emit_copies(df: DataFrame, count_col: str, index_col: str = "_k") -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies 0.. in ``index_col``.

    Rows needing more than ``COPY_CHUNK`` copies are first cut into chunks
    and redistributed, so one hot row does not generate everything in one
    task.
    """
    n = F.col(count_col)
    small = (df.where(n <= COPY_CHUNK)
             .select("*", F.posexplode(F.array_repeat(F.lit(0), n.cast("int"))).alias(index_col, "_z"))
             .drop("_z"))
    big = (df.where(n > COPY_CHUNK)
           .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                      F.ceil(n / COPY_CHUNK).cast("long") - 1)))
           .repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
           .withColumn("_in_chunk", F.least(F.lit(COPY_CHUNK).cast("long"), n - F.col("_chunk") * COPY_CHUNK))
           .select("*", F.posexplode(F.array_repeat(F.lit(0), F.col("_in_chunk").cast("int"))).alias("_j", "_z"))
           .withColumn(index_col, F.col("_chunk") * COPY_CHUNK + F.col("_j"))
           .drop("_chunk", "_in_chunk", "_j", "_z"))
    return small.unionByName(big)


def minority_size(df: DataFrame, class_col: str = "sentiment", classes: list[str] = SENTIMENTS) -> DataFrame:
    """One row: the present classes (sorted) and the size of the smallest one."""
    counts = df.where(F.col(class_col).isin(classes)).groupBy(class_col).count()
    return counts.agg(F.array_sort(F.collect_list(class_col)).alias("classes"),
                      F.min("count").alias("min_size"))


def balance_classes(df: DataFrame, seed: int = 42, class_col: str = "sentiment",
                    classes: list[str] = SENTIMENTS, fallback: str = "neutral") -> DataFrame:
    """Sample every present class down to exactly the smallest class's size.

    Sampling is without replacement (a row appears at most as often as in
    the input) and rows of other labels are dropped. If no valid class is
    present, all rows are returned labelled ``fallback``.
    """
    valid = df.where(F.col(class_col).isin(classes))
    counts = bucket_counts(valid, F.col(class_col), seed, "balance")
    sizes = _sizes(counts)
    if not sizes:
        return df.withColumn(class_col, F.lit(fallback))
    quotas = dict.fromkeys(sizes, min(sizes.values()))
    return split_order(valid, F.col(class_col), counts, quotas, seed, "balance", "_role", "drawn", None).drop("_role")


def shuffle_rows(df: DataFrame, seed: int = 42, position_col: str = "position") -> DataFrame:
    """A reproducible permutation: every row once per occurrence, numbered 0 to n - 1."""
    cols = df.columns
    ranked = ranked_copies(collapse_copies(df), cols, seed, "shuffle")
    return (emit_copies(ranked, "_copies")
            .select((F.col("_start") + F.col("_k")).cast("long").alias(position_col), *cols))


def _sizes(counts: pd.DataFrame) -> dict[str, int]:
    """Rows per group, from the counts of its buckets."""
    return {g: int(n) for g, n in counts.groupby("group")["count"].sum().items()}


def _largest_remainder(total: int, sizes: dict[str, int], order: dict[str, int]) -> dict[str, int]:
    n = sum(sizes.values())
    quotas = {c: (total * s) // n for c, s in sizes.items()}
    left = total - sum(quotas.values())
    by_remainder = sorted(sizes, key=lambda c: (-((total * sizes[c]) % n), order[c]))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, test_size: float = 0.20, seed: int = 42,
                     class_col: str = "sentiment", split_col: str = "split") -> DataFrame:
    """Disjoint train and test sets that keep class proportions.

    Only rows of the three valid classes take part. The test set has
    ``ceil(test_size * n)`` rows, computed exactly, shared among classes by
    largest remainder with ties to the smaller class id.
    """
    valid = df.where(F.col(class_col).isin(list(CLASS_IDS)))
    counts = bucket_counts(valid, F.col(class_col), seed, "split")
    sizes = _sizes(counts)
    if not sizes:
        return valid.withColumn(split_col, F.lit("train"))
    t = math.ceil(Fraction(str(test_size)) * sum(sizes.values()))
    quotas = _largest_remainder(t, sizes, CLASS_IDS)
    return split_order(valid, F.col(class_col), counts, quotas, seed, "split", split_col, "test", "train")


def _emit_roles(ranked: DataFrame, cols: list[str], role_col: str, roles: list[tuple[str, Column]]) -> DataFrame:
    """Emit each distinct row's copies split among roles, in one pass over ``ranked``."""
    parts = F.array(*[F.struct(F.lit(name).alias("_role"), n.cast("long").alias("_n")) for name, n in roles])
    split = ranked.select(*cols, "_copies", F.inline(parts)).where(F.col("_n") > 0)
    return emit_copies(split, "_n").select(*cols, F.col("_role").alias(role_col))


def validation_split(df: DataFrame, fraction: float = 0.1, seed: int = 42, class_col: str = "sentiment",
                     role_col: str = "role") -> DataFrame:
    """Hold out the last ``n - floor((1 - fraction) * n)`` rows of a seeded shuffle.

    Only the three valid classes take part; shares are not stratified.
    Roles are "fit" and "validation".
    """
    valid = df.where(F.col(class_col).isin(list(CLASS_IDS)))
    everything = F.lit("all")
    counts = bucket_counts(valid, everything, seed, "validation")
    if counts.empty:
        return valid.withColumn(role_col, F.lit("fit"))
    cut = math.floor((1 - Fraction(str(fraction))) * int(counts["count"].sum()))
    return split_order(valid, everything, counts, {"all": cut}, seed, "validation", role_col, "fit", "validation")


def first_rows_per_class(df: DataFrame, order: list[Column], n: int = 5, class_col: str = "sentiment",
                         classes: list[str] = SENTIMENTS, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each class in the given order, ranked from 1.

    A rank filter over a row-number window is planned with a per-partition
    group limit, so only ``n`` rows per class and partition are shuffled.
    """
    w = Window.partitionBy(class_col).orderBy(*order)
    return (df.where(F.col(class_col).isin(classes))
            .withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))
