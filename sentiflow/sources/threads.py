"""Stored thread dumps: pick the hottest posts and flatten their comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_posts(threads: DataFrame, rank_col: str = "hot_rank", n: int = 10) -> DataFrame:
    """The ``n`` highest-ranked posts, ties broken by the smaller id.

    Posts without a rank are never chosen. Only ids and ranks are sorted, by a
    bounded top-k; the comments are then read for the chosen posts alone. Ids
    are unique, and the posts come in no order.
    """
    chosen = (threads.where(F.col(rank_col).isNotNull()).select("id", rank_col)
              .orderBy(F.desc(rank_col), F.asc("id")).limit(n))
    return threads.join(F.broadcast(chosen.select("id")), "id", "left_semi")


def flatten_threads(threads: DataFrame, extra: list[str] | tuple = ("community", "hot_rank")) -> DataFrame:
    """One row per comment of every post, carrying the post's id and title.

    A post whose comment array is null or empty gives no row; values are
    passed through unchanged.
    """
    return threads.select(F.col("id").alias("post_id"), F.col("title").alias("post_title"), *extra,
                          F.explode("comments").alias("c")).select(
        "post_id", "post_title", F.col("c.id").alias("comment_id"), F.col("c.body").alias("comment_body"),
        F.col("c.score").alias("comment_score"), F.col("c.created_utc").alias("created_utc"), *extra)
