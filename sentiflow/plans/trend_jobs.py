"""Jobs that follow comments over time, over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import clean_corpus_text
from sentiflow.operators.features import add_ngram_terms
from sentiflow.operators.lexicon import Lexicon
from sentiflow.operators.trends import rising_terms, rolling_quantiles, score_summaries, utc_day
from sentiflow.plans.stream_jobs import CAUGHT_UP, UPSERT_COMMENT_INDEX_SQL, stored_topic
from sentiflow.session import fresh_dir, load_table
from sentiflow.sources.index import IndexSink
from sentiflow.sources.messages import read_message_stream
from sentiflow.streaming.sessions import current_sessions, start_session_stream


def live_comment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of discussion under each post after the whole message stream, with the commenters' mood in each."""
    root = fresh_dir(spark, "session-stream")
    comments = IndexSink("session-comments", path=root)
    lexicon = Lexicon.from_table(load_table(spark, data_dir, "lexicon"))
    start_session_stream(read_message_stream(spark, stored_topic(data_dir)), lexicon, comments,
                         IndexSink("late-messages", path=root), f"{root}/_checkpoint", CAUGHT_UP).awaitTermination()
    return current_sessions(spark, comments)


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words or word pairs that rise most from each day to the next."""
    rows = (load_table(spark, data_dir, "raw_comments").where("created_utc IS NOT NULL")
            .select(utc_day("created_utc").alias("day"), "comment_id", clean_corpus_text(F.col("comment_body")).alias("text")))
    stops = [r.word for r in load_table(spark, data_dir, "stop_words").select("word").collect() if r.word is not None]
    # A comment scraped again is one row; an edited one has several texts on its day.
    texts = rows.groupBy("day", "comment_id").agg(F.collect_set("text").alias("texts"))
    one = texts.select("day", "comment_id", F.explode_outer("texts").alias("text"))
    terms = add_ngram_terms(one, "text", stops).select("day", "comment_id", "terms")
    edited = terms.groupBy("day", "comment_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    return rising_terms(edited)


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, middle and high comment scores per community for the 30 days up to each day.

    The daily summaries are stored first; any range of days and communities
    can be answered from them later.
    """
    scores = (load_table(spark, data_dir, "raw_comments")
              .where("community IS NOT NULL AND comment_score IS NOT NULL AND created_utc IS NOT NULL")
              .select("community", utc_day("created_utc").alias("day"), F.col("comment_score").alias("score")))
    path = f"{fresh_dir(spark, 'score-summaries')}/daily"
    score_summaries(scores, ["community", "day"]).write.parquet(path)
    return rolling_quantiles(spark.read.parquet(path), {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99})


# Reference SQL (DuckDB, tables registered as views under their names).
LIVE_COMMENT_SESSIONS_SQL = f"""
WITH {UPSERT_COMMENT_INDEX_SQL.partition("WITH ")[2].partition("ranked AS")[0]}
firsts AS (SELECT * FROM scored
           WHERE post_id IS NOT NULL AND comment_id IS NOT NULL AND created_utc IS NOT NULL
             AND epoch_us("timestamp") <= (created_utc + 86400) * 1000000
           QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY "timestamp", "partition", "offset") = 1),
marked AS (SELECT *, coalesce(created_utc - lag(created_utc) OVER w > 3600, true) AS opens
           FROM firsts WINDOW w AS (PARTITION BY post_id ORDER BY created_utc)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY post_id ORDER BY created_utc) AS session FROM marked)
SELECT post_id, make_timestamp(CAST(floor(min(created_utc)) AS BIGINT) * 1000000) AS session_start,
       make_timestamp(CAST(floor(max(created_utc)) AS BIGINT) * 1000000) AS session_end, count(*) AS comments,
       count(*) FILTER (sentiment = 'NEGATIVE') AS negative, count(*) FILTER (sentiment = 'NEUTRAL') AS neutral,
       count(*) FILTER (sentiment = 'POSITIVE') AS positive
FROM numbered GROUP BY post_id, session"""
