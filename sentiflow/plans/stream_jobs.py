"""Jobs over the comment message topic, batch and streaming.

The stored ``comment_messages`` table stands in for the topic: streaming
jobs read it through a file stream source from its earliest offset, run
until caught up, and return what their sinks hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import clean_corpus_text
from sentiflow.operators.lexicon import Lexicon, label_by_lexicon
from sentiflow.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from sentiflow.plans.train import labelled_rows
from sentiflow.schemas import COMMENT_FIELDS
from sentiflow.session import fresh_dir, load_table
from sentiflow.sources.files import parse_json_lines
from sentiflow.sources.index import IndexSink, read_index, read_latest, write_batch
from sentiflow.sources.messages import Topic, decode_messages as decode, read_message_stream
from sentiflow.streaming.classifier import start_classifier_stream
from sentiflow.streaming.dashboard import current_panels, start_dashboard_stream
from sentiflow.streaming.scoring import INDEX_COLUMNS, read_upserted, start_scoring_stream, start_upsert_stream
from sentiflow.streaming.trend import current_trend, start_trend_stream

CAUGHT_UP = {"availableNow": True}


def stored_topic(data_dir: str, table: str = "comment_messages") -> Topic:
    """The stored message table as a file topic.

    A file stream source watches a folder or a glob; the single stored file
    is matched by a one-file glob.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    return Topic("comment-stream", path=f"{path[:-1]}[{path[-1]}]")


def _lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon.from_table(load_table(spark, data_dir, "lexicon"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded against the six-field comment schema."""
    return decode(load_table(spark, data_dir, "comment_messages"))


def read_jsonl_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values read as JSON lines: parsed rows and rejected lines."""
    msgs = load_table(spark, data_dir, "comment_messages").where(F.col("value").isNotNull())
    lines = msgs.select("partition", "offset", F.col("value").cast("string").alias("line"))
    return parse_json_lines(lines)


def _run_scoring(spark: SparkSession, data_dir: str):
    root = fresh_dir(spark, "scoring-stream")
    index = IndexSink("comments", path=root)
    raw_sink = IndexSink("raw-tap", path=root)
    clean_sink = IndexSink("clean-tap", path=root)
    stream = read_message_stream(spark, stored_topic(data_dir))
    query = start_scoring_stream(stream, _lexicon(spark, data_dir), index, f"{root}/_checkpoint",
                                 raw_sink, clean_sink, CAUGHT_UP)
    query.awaitTermination()
    return index, raw_sink, clean_sink


def stream_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment index after scoring the whole message stream."""
    index, _, _ = _run_scoring(spark, data_dir)
    return read_index(spark, index).select(*INDEX_COLUMNS)


def stream_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw and cleaned taps of the scoring stream, together."""
    _, raw_sink, clean_sink = _run_scoring(spark, data_dir)
    fields = [F.lit(None).cast(t).alias(c) for c, t in
              zip(COMMENT_FIELDS, ["string", "string", "string", "string", "int", "double"])]
    raw = read_index(spark, raw_sink).select(F.lit("raw").alias("tap"), "partition", "offset", "value_text",
                                             *fields, F.lit(None).cast("string").alias("clean_comment"))
    clean = read_index(spark, clean_sink).select(F.lit("clean").alias("tap"), "partition", "offset",
                                                 F.lit(None).cast("string").alias("value_text"),
                                                 *COMMENT_FIELDS, "clean_comment")
    return raw.unionByName(clean)


def upsert_comment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current document per comment after the whole message stream."""
    root = fresh_dir(spark, "upsert-stream")
    index = IndexSink("comments", path=root)
    stream = read_message_stream(spark, stored_topic(data_dir))
    start_upsert_stream(stream, _lexicon(spark, data_dir), index, f"{root}/_checkpoint", CAUGHT_UP).awaitTermination()
    return read_upserted(spark, index).select(*COMMENT_FIELDS, "clean_comment", "sentiment")


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panels after the whole message stream has been scored."""
    root = fresh_dir(spark, "dashboard-stream")
    state = IndexSink("panel-counts", path=root)
    stream = read_message_stream(spark, stored_topic(data_dir))
    start_dashboard_stream(stream, _lexicon(spark, data_dir), state, f"{root}/_checkpoint", CAUGHT_UP
                           ).awaitTermination()
    return current_panels(spark, state)


def live_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sentiment counts of the current comments after the whole message stream."""
    root = fresh_dir(spark, "trend-stream")
    stream = read_message_stream(spark, stored_topic(data_dir))
    start_trend_stream(stream, _lexicon(spark, data_dir), f"{root}/counts", f"{root}/_checkpoint", CAUGHT_UP
                       ).awaitTermination()
    return current_trend(spark, f"{root}/counts")


def stream_score_with_trained_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages labelled by a Naive Bayes model that was fitted on the corpus, saved and loaded."""
    root = fresh_dir(spark, "classifier-stream")
    stops = [r.word for r in load_table(spark, data_dir, "stop_words").select("word").collect() if r.word is not None]
    fit_naive_bayes(labelled_rows(load_table(spark, data_dir, "training_corpus")), stops).save(spark, f"{root}/model")
    index = IndexSink("comments-classified", path=root)
    start_classifier_stream(read_message_stream(spark, stored_topic(data_dir)),
                            NaiveBayesModel.load(spark, f"{root}/model"), index, f"{root}/_checkpoint",
                            trigger=CAUGHT_UP).awaitTermination()
    return read_index(spark, index).drop("batch_id")


def build_dashboard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One index of archived and streamed comments, labelled alike, with the community of each one's post.

    A streamed comment replaces its archived rows; of those alone, the one with
    the highest score stays. Documents are written under their comment's id,
    so building the index again replaces them.
    """
    fields = ["comment_score", "comment_body", "created_utc", "post_id"]
    both = [df.select("comment_id", F.struct(F.lit(streamed).alias("streamed"), *fields).alias("_row"))
            for df, streamed in ((load_table(spark, data_dir, "raw_comments"), False), (upsert_comment_index(spark, data_dir), True))]
    taken = both[0].unionByName(both[1]).groupBy("comment_id").agg(F.max("_row").alias("_row")).select("comment_id", "_row.*")
    communities = load_table(spark, data_dir, "threads").select(F.col("id").alias("post_id"), "community")
    cleaned = taken.join(communities, "post_id", "left").withColumn("_text", clean_corpus_text(F.col("comment_body")))
    documents = label_by_lexicon(cleaned, _lexicon(spark, data_dir), "_text").select(
        "comment_id", "post_id", "community", "comment_body", "comment_score", "created_utc", "sentiment",
        F.when(F.col("streamed"), "stream").otherwise("archive").alias("source"))
    index = IndexSink("dashboard-comments", path=fresh_dir(spark, "dashboard-index"))
    write_batch(documents, 0, index, "comment_id")
    return read_latest(spark, index, ["comment_id"]).select(*documents.columns)


# Reference SQL (DuckDB, tables registered as views under their names) for
# the jobs above whose result SQL can state.
def _field_sql(obj: str, name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "string":
        return f"CASE WHEN json_type({obj}, {path}) = 'VARCHAR' THEN json_extract_string({obj}, {path}) END AS {name}"
    if kind == "int":
        return (f"CASE WHEN json_type({obj}, {path}) IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract_string({obj}, {path}) AS INTEGER) END AS {name}")
    return (f"CASE WHEN json_type({obj}, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string({obj}, {path}) AS DOUBLE) END AS {name}")


_FIELDS = [("post_id", "string"), ("post_title", "string"), ("comment_id", "string"), ("comment_body", "string"),
           ("comment_score", "int"), ("created_utc", "double")]
DECODED_FIELDS_SQL = ",\n       ".join(_field_sql("obj", n, k) for n, k in _FIELDS)

DECODE_MESSAGES_SQL = f"""
WITH m AS (SELECT "partition", "offset", decode(value) AS txt FROM comment_messages),
     j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM m)
SELECT "partition", "offset",
       {DECODED_FIELDS_SQL}
FROM j"""

READ_JSONL_WITH_REJECTS_SQL = f"""
WITH m AS (SELECT "partition", "offset", decode(value) AS txt FROM comment_messages WHERE value IS NOT NULL),
     j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM m)
SELECT "partition", "offset", CASE WHEN obj IS NULL THEN 'rejected' ELSE 'ok' END AS status,
       CASE WHEN obj IS NULL THEN txt END AS line,
       {DECODED_FIELDS_SQL}
FROM j"""


def _scored_sql(with_community: bool = False) -> str:
    from sentiflow.plans.comment_jobs import LABEL_EXPR_SQL, LEXICON_SCORES_SQL, STREAM_CLEAN_EXPR_SQL

    decoded = DECODE_MESSAGES_SQL.replace('"offset",', '"offset", "timestamp",')
    if with_community:
        decoded = decoded.replace("\nFROM j", ",\n       CASE WHEN json_type(obj, '$.community') = 'VARCHAR' "
                                  "THEN json_extract_string(obj, '$.community') END AS community\nFROM j")
    return f"""
decoded AS ({decoded}),
cleaned AS (SELECT row_number() OVER () AS rid, *,
                   {STREAM_CLEAN_EXPR_SQL.replace("{x}", "comment_body")} AS clean_comment FROM decoded),
rows AS (SELECT rid, clean_comment AS text FROM cleaned),
{LEXICON_SCORES_SQL},
scored AS (SELECT c.*, CASE WHEN length(clean_comment) < 2 THEN 'NEUTRAL' ELSE upper({LABEL_EXPR_SQL}) END
                      AS sentiment
           FROM cleaned c LEFT JOIN scores USING (rid))"""


STREAM_SCORE_COMMENTS_SQL = f"""
WITH {_scored_sql()}
SELECT "partition", "offset", post_id, post_title, comment_id, comment_body, comment_score, created_utc,
       clean_comment, sentiment FROM scored"""

UPSERT_COMMENT_INDEX_SQL = f"""
WITH {_scored_sql()},
ranked AS (SELECT *, row_number() OVER (PARTITION BY comment_id
                                        ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rk
           FROM scored WHERE comment_id IS NOT NULL)
SELECT post_id, post_title, comment_id, comment_body, comment_score, created_utc, clean_comment, sentiment
FROM ranked WHERE rk = 1"""

LIVE_SENTIMENT_TREND_SQL = f"""
SELECT make_timestamp(CAST(floor(created_utc / 3600) AS BIGINT) * 3600000000) AS hour, count(*) AS comments,
       count(*) FILTER (sentiment = 'NEGATIVE') AS negative, count(*) FILTER (sentiment = 'NEUTRAL') AS neutral,
       count(*) FILTER (sentiment = 'POSITIVE') AS positive
FROM ({UPSERT_COMMENT_INDEX_SQL}) WHERE created_utc IS NOT NULL GROUP BY 1"""

def _dashboard_index_sql() -> str:
    from sentiflow.plans.comment_jobs import CORPUS_CLEAN_EXPR_SQL, LABEL_EXPR_SQL, LEXICON_SCORES_SQL

    return f"""
WITH streamed AS ({UPSERT_COMMENT_INDEX_SQL}),
archived AS (SELECT * FROM raw_comments WHERE comment_id NOT IN (SELECT comment_id FROM streamed)
             QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY comment_score DESC NULLS LAST,
                 comment_body DESC NULLS LAST, created_utc DESC NULLS LAST, post_id DESC) = 1),
taken AS (SELECT comment_id, post_id, comment_body, comment_score, created_utc, 'stream' AS source FROM streamed
          UNION ALL SELECT comment_id, post_id, comment_body, comment_score, created_utc, 'archive' FROM archived),
numbered AS (SELECT row_number() OVER () AS rid, * FROM taken),
rows AS (SELECT rid, {CORPUS_CLEAN_EXPR_SQL.replace("{x}", "comment_body")} AS text FROM numbered),
{LEXICON_SCORES_SQL}
SELECT n.comment_id, post_id, t.community, comment_body, comment_score, created_utc, {LABEL_EXPR_SQL} AS sentiment, source
FROM numbered n LEFT JOIN scores USING (rid) LEFT JOIN threads t ON t.id = n.post_id"""


BUILD_DASHBOARD_INDEX_SQL = _dashboard_index_sql()

STREAM_TAPS_SQL = f"""
WITH {_scored_sql()}
SELECT 'raw' AS tap, "partition", "offset", decode(value) AS value_text, NULL AS post_id, NULL AS post_title,
       NULL AS comment_id, NULL AS comment_body, CAST(NULL AS INTEGER) AS comment_score,
       CAST(NULL AS DOUBLE) AS created_utc, NULL AS clean_comment
FROM comment_messages
UNION ALL
SELECT 'clean', "partition", "offset", NULL, post_id, post_title, comment_id, comment_body, comment_score,
       created_utc, clean_comment FROM scored"""

SQL_BY_JOB = {
    "decode_messages": DECODE_MESSAGES_SQL,
    "read_jsonl_with_rejects": READ_JSONL_WITH_REJECTS_SQL,
    "stream_score_comments": STREAM_SCORE_COMMENTS_SQL,
    "upsert_comment_index": UPSERT_COMMENT_INDEX_SQL,
    "stream_taps": STREAM_TAPS_SQL,
    "build_dashboard_index": BUILD_DASHBOARD_INDEX_SQL,
}


def _live_dashboard_sql() -> str:
    from sentiflow.plans.comment_jobs import PANELS_FROM_SRC_SQL

    return (f"WITH {_scored_sql(with_community=True)}, src AS (SELECT community, lower(sentiment) AS sentiment, "
            f"comment_score FROM scored), " + PANELS_FROM_SRC_SQL)


LIVE_DASHBOARD_SQL = _live_dashboard_sql()
SQL_BY_JOB["live_dashboard"] = LIVE_DASHBOARD_SQL
