"""Summaries of labelled comments: per community and day, per post, and per pair of labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.labels import normalize_model_label
from sentiflow.functions.text import clean_corpus_text
from sentiflow.operators.lexicon import Lexicon, label_by_lexicon
from sentiflow.schemas import SENTIMENTS


def utc_day(epoch_seconds: str) -> Column:
    """The UTC calendar day of epoch seconds, whatever the session's time zone."""
    days = F.floor(F.col(epoch_seconds) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def community_sentiment_trend(labelled: DataFrame) -> DataFrame:
    """Comments per community and UTC day, with the fraction of each sentiment.

    Rows without a community or a time are left out.
    """
    return (labelled.where("community IS NOT NULL AND created_utc IS NOT NULL")
            .groupBy("community", utc_day("created_utc").alias("day"))
            .agg(F.count("*").alias("comments"),
                 *[F.avg((F.col("sentiment") == s).cast("double")).alias(s) for s in SENTIMENTS]))


def label_agreement(labelled: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rows for each pair of lexicon label and star-rating model label, empty pairs included.

    A comment without a rating counts as neutral and also in ``unrated``.
    ``share`` is the fraction of all rows, null if there are none.
    """
    answers = ratings.groupBy("comment_id").agg(F.first("label").alias("_answer"), F.lit(True).alias("_rated"))
    counts = (labelled.join(answers, "comment_id", "left")
              .groupBy(F.col("sentiment").alias("lexicon_label"), normalize_model_label("_answer").alias("model_label"))
              .agg(F.count("*").alias("n"), F.count_if(F.col("_rated").isNull()).alias("unrated")))
    sides = [F.explode(F.array(*map(F.lit, SENTIMENTS))).alias(c) for c in ("lexicon_label", "model_label")]
    pairs = labelled.sparkSession.range(1).select(sides[0]).select("lexicon_label", sides[1])
    found = pairs.join(counts, ["lexicon_label", "model_label"], "left").fillna(0, ["n", "unrated"])
    total = found.agg(F.sum("n").alias("_total"))
    return found.join(F.broadcast(total)).select(
        "lexicon_label", "model_label", "n", "unrated",
        F.when(F.col("_total") > 0, F.col("n") / F.col("_total")).alias("share"))


def thread_sentiment_summary(threads: DataFrame, lexicon: Lexicon, min_chars: int = 5) -> DataFrame:
    """Sentiment counts of each post's comments, with its best positive and negative comment.

    Comments of ``min_chars`` characters or fewer after cleaning don't count; a post
    with none left keeps its row. The best comment has the highest score, then the
    smallest id, then the smallest body, nulls last. Each task first reduces its
    comments to one row per post, so a post with very many comments shuffles few rows.
    """
    comments = threads.select("id", "title", "community", F.explode_outer("comments").alias("c"))
    cleaned = comments.withColumn("_text", clean_corpus_text(F.col("c.body")))
    labelled = label_by_lexicon(cleaned, lexicon, "_text", "_label")
    label = F.when(F.length("_text") > min_chars, F.col("_label"))
    rank = F.struct(F.col("c.score").isNull(), -F.col("c.score").cast("long"),
                    F.col("c.id").isNull(), F.col("c.id"), F.col("c.body").alias("body"))
    return (labelled.groupBy(F.col("id").alias("post_id"))
            .agg(F.first("title").alias("post_title"), F.first("community").alias("community"),
                 F.count(label).alias("comments"),
                 *[F.count_if(label == s).alias(s) for s in SENTIMENTS],
                 *[F.min(F.when(label == s, rank))["body"].alias(f"top_{s}") for s in ("positive", "negative")]))
