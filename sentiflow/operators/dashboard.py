"""Aggregates behind the sentiment dashboard and the corpus profiles.

Panels use Lens-style terms semantics: values sorted by count descending
then value ascending, the top five shown, and the remaining rows folded into
an "Other" bucket that carries ``is_other = true`` so it can never collide
with a real value.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default number of bars of the score histogram panel.
MAX_BARS = Fraction(335, 2)


def _rows(weight_col: str | None):
    """Row count, or the sum of a count column when rows are pre-aggregated."""
    return F.count(F.lit(1)) if weight_col is None else F.coalesce(F.sum(weight_col), F.lit(0)).cast("long")


def total_comments(df: DataFrame, out_col: str = "total", weight_col: str | None = None) -> DataFrame:
    """One row with the row count, null when there are no rows (as the panel shows it)."""
    n = _rows(weight_col)
    return df.agg(F.when(n > 0, n).alias(out_col))


def class_counts(df: DataFrame, col: str = "sentiment") -> DataFrame:
    """Rows per distinct non-null value, compared exactly, largest first."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc(col)))


def class_shares(df: DataFrame, col: str = "sentiment") -> DataFrame:
    """Count and fraction of non-null rows per value; the shares sum to 1."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def top_values(df: DataFrame, col: str, n: int = 5, weight_col: str | None = None) -> DataFrame:
    """Top ``n`` values by count plus an Other row for the rest, with percentages.

    Columns: ``col``, ``is_other``, ``n``, ``pct``. Nulls are excluded
    everywhere. The per-value counts are aggregated once; the top rows are
    a bounded sort of that aggregate and Other is an anti join against them.
    """
    counts = (df.where(F.col(col).isNotNull()).groupBy(col).agg(_rows(weight_col).alias("n"))
              .where(F.col("n") > 0))
    top = counts.orderBy(F.desc("n"), F.asc(col)).limit(n)
    rest = (counts.join(F.broadcast(top.select(col)), col, "left_anti")
            .agg(F.sum("n").alias("n"))
            .where(F.col("n") > 0)
            .select(F.lit(None).cast(df.schema[col].dataType).alias(col), F.lit(True).alias("is_other"), "n"))
    rows = top.select(col, F.lit(False).alias("is_other"), "n").unionByName(rest)
    return rows.withColumn("pct", 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy()))


def sentiment_breakdown(df: DataFrame, col: str = "sentiment", n: int = 5, weight_col: str | None = None
                        ) -> DataFrame:
    """The sentiment panel: top labels and Other, as percentages."""
    return top_values(df, col, n, weight_col)


def top_communities(df: DataFrame, col: str = "community", n: int = 5, weight_col: str | None = None
                    ) -> DataFrame:
    """The community panels: the most active communities and Other."""
    return top_values(df, col, n, weight_col)


def histogram_width(lo: int, hi: int, max_bars: Fraction = MAX_BARS) -> int:
    """Smallest of 1, 2, 5, 10, 20, 50, ... at least ``(hi - lo) / max_bars``."""
    need = Fraction(hi - lo) / max_bars
    scale = 1
    while True:
        for step in (1, 2, 5):
            if step * scale >= need:
                return step * scale
        scale *= 10


def score_histogram(df: DataFrame, col: str = "comment_score", max_bars: Fraction = MAX_BARS,
                    approximate: bool = False, rsd: float = 0.01, weight_col: str | None = None) -> DataFrame:
    """Equal-width score buckets, empty ones included.

    Columns: ``bucket_start``, ``comments`` (rows in the bucket) and
    ``distinct_scores`` (distinct scores in it, null when empty). With
    ``approximate`` the distinct count is a HyperLogLog++ estimate with
    relative standard deviation ``rsd``. Only the minimum and maximum reach
    the driver, to choose the width.
    """
    spark = df.sparkSession
    weight = F.lit(1).cast("long") if weight_col is None else F.col(weight_col).cast("long")
    scores = (df.where(F.col(col).isNotNull()).select(F.col(col).cast("long").alias("s"), weight.alias("w"))
              .where(F.col("w") > 0))
    stats = scores.agg(F.min("s").alias("lo"), F.max("s").alias("hi")).first()
    dtype = T.DoubleType() if approximate else T.LongType()
    schema = T.StructType([T.StructField("bucket_start", T.LongType()),
                           T.StructField("comments", T.LongType()),
                           T.StructField("distinct_scores", dtype)])
    if stats.lo is None:
        return spark.createDataFrame([], schema)
    w = histogram_width(stats.lo, stats.hi, max_bars)
    start = F.col("s") - F.pmod(F.col("s"), F.lit(w))
    distinct = (F.approx_count_distinct("s", rsd).cast("double") if approximate
                else F.count_distinct("s"))
    counts = scores.groupBy(start.alias("bucket_start")).agg(
        F.sum("w").alias("comments"), distinct.alias("distinct_scores"))
    first = stats.lo - (stats.lo % w)
    last = stats.hi - (stats.hi % w)
    grid = spark.range(first, last + 1, w).select(F.col("id").alias("bucket_start"))
    return (grid.join(counts, "bucket_start", "left")
            .select("bucket_start", F.coalesce("comments", F.lit(0)).alias("comments"),
                    F.col("distinct_scores").cast(dtype)))


def dashboard_panels(df: DataFrame, sentiment_col: str = "sentiment", community_col: str = "community",
                     score_col: str = "comment_score", weight_col: str | None = None) -> DataFrame:
    """All panels of the dashboard as long rows ``(panel, bucket, is_other, value)``.

    Panels: total_comments, sentiment (percent), top_communities and
    comments_in_top_communities (counts), score_distribution (distinct
    scores per bucket, bucket given as decimal text).

    ``weight_col`` holds row counts when ``df`` is already aggregated.
    Otherwise the rows are first folded into counts per (community,
    sentiment, score): one pass over the input, and every panel is derived
    from that small table, which grows with distinct combinations only.
    """
    if weight_col is None:
        df = (df.groupBy(community_col, sentiment_col, score_col).agg(F.count(F.lit(1)).alias("_n"))
              .persist())
        weight_col = "_n"
    total = total_comments(df, weight_col=weight_col).select(
        F.lit("total_comments").alias("panel"), F.lit(None).cast("string").alias("bucket"),
        F.lit(False).alias("is_other"), F.col("total").cast("double").alias("value"))
    senti = sentiment_breakdown(df, sentiment_col, weight_col=weight_col).select(
        F.lit("sentiment").alias("panel"), F.col(sentiment_col).cast("string").alias("bucket"),
        "is_other", F.col("pct").cast("double").alias("value"))
    comm = top_communities(df, community_col, weight_col=weight_col)
    comm_rows = [comm.select(F.lit(name).alias("panel"), F.col(community_col).cast("string").alias("bucket"),
                             "is_other", F.col("n").cast("double").alias("value"))
                 for name in ("top_communities", "comments_in_top_communities")]
    hist = score_histogram(df, score_col, weight_col=weight_col).select(
        F.lit("score_distribution").alias("panel"), F.col("bucket_start").cast("string").alias("bucket"),
        F.lit(False).alias("is_other"), F.col("distinct_scores").cast("double").alias("value"))
    out = total
    for part in [senti, *comm_rows, hist]:
        out = out.unionByName(part)
    return out
