"""Jobs over scraped comments, thread dumps, live events and ratings.

Each job takes a session and a data folder holding the tables as
``<name>.parquet`` and returns a DataFrame. Jobs that write (CSV exports,
topics, indexes) write into a fresh folder under the cluster's shared
checkpoint folder.
"""

from __future__ import annotations

import html

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions import labels as L
from sentiflow.functions import text as X
from sentiflow.functions.udfs import apply_text_function as apply_fn
from sentiflow.operators import dashboard as D
from sentiflow.operators.filters import select_community as community_filter
from sentiflow.operators import summaries as S
from sentiflow.operators.lexicon import Lexicon
from sentiflow.plans import prepare as P
from sentiflow.schemas import RAW_COMMENT
from sentiflow.session import ensure_parallelism, fresh_dir, load_table, stable_dir
from sentiflow.sources import files as IO
from sentiflow.sources.messages import Topic, project_comment_events as project_events
from sentiflow.sources.messages import publish_messages as publish
from sentiflow.sources.threads import flatten_threads as flatten, top_posts as hottest

# Parameters of the community filter: name and start time (2026-02-01 UTC).
COMMUNITY = "movies"
SINCE = 1769904000.0


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_comments")


def _lexicon(spark: SparkSession, data_dir: str):
    return Lexicon.from_table(load_table(spark, data_dir, "lexicon"))


def clean_corpus_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus cleaner applied to every comment body."""
    raw = ensure_parallelism(_raw(spark, data_dir))
    return raw.select("comment_id", "comment_body", X.clean_corpus_text("comment_body").alias("cleaned_comment"))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of three or more word characters of every comment body."""
    raw = _raw(spark, data_dir)
    return raw.select("comment_id", X.word_tokens("comment_body").alias("tokens"))


def clean_light_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light cleaner (for pretrained models) applied to every comment body."""
    raw = _raw(spark, data_dir)
    return raw.select("comment_id", "comment_body", X.clean_light_text("comment_body").alias("light_text"))


def clean_stream_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaner applied to every comment body."""
    raw = _raw(spark, data_dir)
    return raw.select("comment_id", "comment_body", X.clean_stream_text("comment_body").alias("stream_text"))


def truncate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment bodies cut to a 512-token model budget (510 words)."""
    raw = _raw(spark, data_dir)
    return raw.select("comment_id", X.truncate_tokens("comment_body", 512).alias("truncated"))


def select_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments of the movies community newer than 2026-02-01."""
    return community_filter(_raw(spark, data_dir), COMMUNITY, SINCE)


def total_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's total: every raw comment row."""
    return D.total_comments(_raw(spark, data_dir))


def top_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most active communities plus Other."""
    return D.top_communities(_raw(spark, data_dir), "community")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment-score buckets with exact distinct scores."""
    return D.score_histogram(_raw(spark, data_dir), "comment_score")


def approx_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment-score buckets with estimated distinct scores (1% standard error)."""
    return D.score_histogram(_raw(spark, data_dir), "comment_score", approximate=True, rsd=0.01)


def normalize_model_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every star-rating model answer."""
    ratings = load_table(spark, data_dir, "star_ratings")
    return ratings.select("comment_id", "label", L.normalize_model_label("label").alias("sentiment"))


def apply_text_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unescape HTML entities in comment bodies with Python's ``html.unescape``."""
    raw = _raw(spark, data_dir).select("comment_id", "comment_body")
    return apply_fn(raw, html.unescape, "comment_body", "unescaped_body")


def comment_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw comments written as headered CSV and read back with the declared schema."""
    path = f"{fresh_dir(spark, 'csv')}/raw_comments"
    IO.write_csv(_raw(spark, data_dir), path)
    return IO.read_csv(spark, path, RAW_COMMENT)


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw comments published as keyless JSON messages; returns the topic's values."""
    topic = Topic("comment-stream", path=f"{fresh_dir(spark, 'topic')}/comment-stream")
    publish(_raw(spark, data_dir), topic)
    return spark.read.parquet(topic.path).select("value")


def project_comment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live comment events mapped to the six flat comment fields."""
    return project_events(load_table(spark, data_dir, "comment_events"))


def publish_comment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live comment events projected and published as keyless JSON messages."""
    topic = Topic("comment-stream", path=f"{fresh_dir(spark, 'topic')}/comment-stream")
    publish(project_events(load_table(spark, data_dir, "comment_events")), topic)
    return spark.read.parquet(topic.path).select("value")


def flatten_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comment of every stored thread."""
    return flatten(load_table(spark, data_dir, "threads"))


def top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest posts, with their number of comments."""
    posts = hottest(load_table(spark, data_dir, "threads"), "hot_rank", 10)
    rank = F.row_number().over(Window.orderBy(F.desc("hot_rank"), F.asc("id"))).cast("int")
    return posts.select(rank.alias("rank"), "id", "title", "community", "hot_rank",
                        F.coalesce(F.size("comments"), F.lit(0)).cast("int").alias("comments"))


def collect_hot_thread_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments of the ten hottest movies posts, also written as one CSV file."""
    path = f"{fresh_dir(spark, 'hot-threads')}/comments"
    return P.collect_hot_thread_comments(load_table(spark, data_dir, "threads"), COMMUNITY, 10, path)


def label_comments_by_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, lexicon-labelled comments longer than five characters (also written as CSV)."""
    labelled = P.label_comments_by_lexicon(_raw(spark, data_dir), _lexicon(spark, data_dir))
    return P.write_sentiment_ready(labelled, f"{fresh_dir(spark, 'sentiment-ready')}/comments")


def profile_labelled_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class shares and example comments of the lexicon-labelled table."""
    labelled = P.label_comments_by_lexicon(_raw(spark, data_dir), _lexicon(spark, data_dir))
    return P.profile_labelled_classes(labelled)


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboard panels over the lexicon-labelled comments."""
    labelled = P.label_comments_by_lexicon(_raw(spark, data_dir), _lexicon(spark, data_dir))
    return D.dashboard_panels(labelled)


def relabel_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon-labelled comments relabelled from the star-rating model's answers."""
    labelled = P.label_comments_by_lexicon(_raw(spark, data_dir), _lexicon(spark, data_dir))
    return P.relabel_with_model(labelled, load_table(spark, data_dir, "star_ratings"))


def relabel_and_balance_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabelled comments balanced to equal class sizes, in shuffled order."""
    return P.run_prepare_flow(_raw(spark, data_dir), load_table(spark, data_dir, "lexicon"),
                              load_table(spark, data_dir, "star_ratings"), stable_dir(spark, "relabelled-stage"),
                              fresh_dir(spark, "prepare"))


def index_balanced_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balanced corpus exported as CSV, converted to JSON Lines and bulk-loaded; returns the index."""
    out = fresh_dir(spark, "balanced-index")
    P.run_prepare_flow(_raw(spark, data_dir), load_table(spark, data_dir, "lexicon"),
                       load_table(spark, data_dir, "star_ratings"), stable_dir(spark, "relabelled-stage"), out)
    return P.index_labelled_csv(spark, f"{out}/balanced", f"{out}/lines", "balanced-comments", f"{out}/index")


def community_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment shares per community."""
    return S.community_sentiment_trend(
        P.label_comments_by_lexicon(_raw(spark, data_dir), _lexicon(spark, data_dir)))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often lexicon labels and star-rating model labels agree on the same comments."""
    labelled = P.label_comments_by_lexicon(load_table(spark, data_dir, "opinion_comments"), _lexicon(spark, data_dir))
    return S.label_agreement(labelled, load_table(spark, data_dir, "opinion_ratings"))


def thread_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How commenters feel about each post, with its best positive and negative comment."""
    return S.thread_sentiment_summary(load_table(spark, data_dir, "threads"), _lexicon(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names) for
# the jobs above whose result SQL can state. Character classes as in
# sentiflow.functions.text: W is a word character, S a whitespace character.
# DuckDB lower-cases with the simple Unicode mapping, so the full mapping of
# capital I with dot above (to "i" and a combining dot) is spelled out.
_W = r"\p{L}\p{N}_"
_S = r"\t-\r\x1c-\x1f\x85\p{Z}"

CORPUS_CLEAN_EXPR_SQL = (
    f"CASE WHEN {{x}} IS NULL OR regexp_matches({{x}}, '^[{_S}]*$') THEN '' ELSE array_to_string("
    f"regexp_extract_all(lower(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace({{x}}, "
    f"'https?://[^{_S}]+', '', 'g'), '[^{_S}]+@[^{_S}]+', '', 'g'), '\\p{{Nd}}+', '', 'g'), "
    f"'[^{_W}{_S}#@/-]', '', 'g'), 'İ', 'i' || chr(775))), '[{_W}]{{3,}}'), ' ') END")

CLEAN_CORPUS_TEXT_SQL = (
    "SELECT comment_id, comment_body, " + CORPUS_CLEAN_EXPR_SQL.replace("{x}", "comment_body")
    + " AS cleaned_comment FROM raw_comments")

WORD_TOKENS_SQL = f"SELECT comment_id, regexp_extract_all(comment_body, '[{_W}]{{3,}}') AS tokens FROM raw_comments"

CLEAN_LIGHT_TEXT_SQL = (
    f"SELECT comment_id, comment_body, trim(regexp_replace(regexp_replace(comment_body, "
    f"'http[^{_S}]+', '', 'g'), '[{_S}]+', ' ', 'g')) AS light_text FROM raw_comments")

STREAM_CLEAN_EXPR_SQL = (
    f"coalesce(trim(regexp_replace(regexp_replace(regexp_replace(lower({{x}}), "
    f"'(?:https|www)[^{_S}]+', '', 'g'), '[^a-z0-9{_S}]', '', 'g'), '[{_S}]+', ' ', 'g')), '')")

CLEAN_STREAM_TEXT_SQL = (
    "SELECT comment_id, comment_body, " + STREAM_CLEAN_EXPR_SQL.replace("{x}", "comment_body")
    + " AS stream_text FROM raw_comments")

TRUNCATE_TOKENS_SQL = f"""
SELECT comment_id,
       CASE WHEN len(regexp_extract_all(comment_body, '[^{_S}]+')) > 510
            THEN array_to_string(regexp_extract_all(comment_body, '[^{_S}]+')[1:510], ' ')
            ELSE comment_body END AS truncated
FROM raw_comments"""

SELECT_COMMUNITY_SQL = """
SELECT * FROM raw_comments WHERE community = 'movies' AND created_utc > 1769904000.0"""

TOTAL_COMMENTS_SQL = "SELECT CASE WHEN count(*) > 0 THEN count(*) END AS total FROM raw_comments"

TOP_COMMUNITIES_SQL = """
WITH c AS (SELECT community, count(*) AS n FROM raw_comments WHERE community IS NOT NULL GROUP BY community),
     r AS (SELECT community, n, row_number() OVER (ORDER BY n DESC, community) AS rk FROM c),
     u AS (SELECT community, false AS is_other, n FROM r WHERE rk <= 5
           UNION ALL
           SELECT NULL, true, sum(n) FROM r WHERE rk > 5 HAVING count(*) > 0)
SELECT community, is_other, n, 100.0 * n / sum(n) OVER () AS pct FROM u"""

SCORE_HISTOGRAM_SQL = """
WITH s AS (SELECT CAST(comment_score AS BIGINT) AS s FROM raw_comments WHERE comment_score IS NOT NULL),
     st AS (SELECT min(s) AS lo, max(s) AS hi FROM s),
     widths AS (SELECT m * CAST(pow(10, k) AS BIGINT) AS w
                FROM (SELECT unnest([1, 2, 5]) AS m) a, range(0, 15) t(k)),
     w AS (SELECT min(w) AS w FROM widths, st WHERE w * 335 >= 2 * (hi - lo)),
     b AS (SELECT s - (((s % w) + w) % w) AS bucket_start, s FROM s, w),
     grid AS (SELECT unnest(generate_series(lo - (((lo % w) + w) % w), hi - (((hi % w) + w) % w), w)) AS bucket_start
              FROM st, w WHERE lo IS NOT NULL),
     c AS (SELECT bucket_start, count(*) AS comments, count(DISTINCT s) AS distinct_scores FROM b GROUP BY 1)
SELECT g.bucket_start, coalesce(c.comments, 0) AS comments, c.distinct_scores
FROM grid g LEFT JOIN c USING (bucket_start)"""

NORMALIZE_MODEL_LABEL_SQL = """
SELECT comment_id, label,
       CASE WHEN label IN ('1 star', '2 stars') THEN 'negative'
            WHEN label = '3 stars' THEN 'neutral'
            WHEN label IN ('4 stars', '5 stars') THEN 'positive'
            WHEN lower(label) IN ('p', 'pos', 'positive') THEN 'positive'
            WHEN lower(label) IN ('n', 'neg', 'negative') THEN 'negative'
            ELSE 'neutral' END AS sentiment
FROM star_ratings"""

COMMENT_CSV_ROUND_TRIP_SQL = """
SELECT nullif(post_id, '') AS post_id, nullif(post_title, '') AS post_title, nullif(comment_id, '') AS comment_id,
       nullif(comment_body, '') AS comment_body, comment_score, created_utc, nullif(community, '') AS community
FROM raw_comments"""

PROJECT_COMMENT_EVENTS_SQL = """
SELECT submission.id AS post_id, submission.title AS post_title, id AS comment_id, body AS comment_body,
       score AS comment_score, created_utc
FROM comment_events WHERE id IS NOT NULL AND submission IS NOT NULL"""

FLATTEN_THREADS_SQL = """
SELECT post_id, post_title, c.id AS comment_id, c.body AS comment_body, c.score AS comment_score,
       c.created_utc AS created_utc, community, hot_rank
FROM (SELECT id AS post_id, title AS post_title, community, hot_rank, unnest(comments) AS c FROM threads)"""

TOP_POSTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hot_rank DESC, id) AS INTEGER) AS rank, id, title, community, hot_rank,
       CAST(coalesce(len(comments), 0) AS INTEGER) AS comments
FROM (SELECT * FROM threads WHERE hot_rank IS NOT NULL ORDER BY hot_rank DESC, id LIMIT 10)"""

COLLECT_HOT_THREAD_COMMENTS_SQL = """
SELECT post_id, post_title, c.id AS comment_id, c.body AS comment_body, c.score AS comment_score,
       c.created_utc AS created_utc
FROM (SELECT id AS post_id, title AS post_title, unnest(comments) AS c
      FROM (SELECT * FROM threads WHERE community = 'movies' AND hot_rank IS NOT NULL
            ORDER BY hot_rank DESC, id LIMIT 10))"""

# Lexicon polarity of a table ``rows(rid, text)``: the sum S and the number
# of matches per row, by joining exploded tokens and their two predecessors
# to the lexicon.
LEXICON_SCORES_SQL = f"""
toks AS (SELECT rid, generate_subscripts(t, 1) AS pos, unnest(t) AS tok
         FROM (SELECT rid, regexp_extract_all(text, '[^{_S}]+') AS t FROM rows)),
hits AS (SELECT a.rid,
                greatest(-10000, least(10000, p.polarity * coalesce(i.intensity, 100))) AS b,
                coalesce(n1.negation, false) OR (i.intensity IS NOT NULL AND coalesce(n2.negation, false)) AS negated
         FROM toks a
         JOIN lexicon p ON p.word = a.tok AND p.intensity = 100 AND NOT p.negation
         LEFT JOIN toks b1 ON b1.rid = a.rid AND b1.pos = a.pos - 1
         LEFT JOIN lexicon i ON i.word = b1.tok AND i.intensity <> 100
         LEFT JOIN lexicon n1 ON n1.word = b1.tok AND n1.negation
         LEFT JOIN toks b2 ON b2.rid = a.rid AND b2.pos = a.pos - 2
         LEFT JOIN lexicon n2 ON n2.word = b2.tok AND n2.negation),
scores AS (SELECT rid, sum(CASE WHEN negated THEN -b ELSE 2 * b END) AS s, count(*) AS m FROM hits GROUP BY rid)"""

LABEL_EXPR_SQL = ("CASE WHEN coalesce(s, 0) > 2000 * coalesce(m, 0) THEN 'positive' "
                  "WHEN coalesce(s, 0) < -2000 * coalesce(m, 0) THEN 'negative' ELSE 'neutral' END")

LABEL_COMMENTS_BY_LEXICON_SQL = f"""
WITH cleaned AS (SELECT row_number() OVER () AS rid, *, {CORPUS_CLEAN_EXPR_SQL.replace("{x}", "comment_body")} AS cleaned_comment
                 FROM raw_comments),
rows AS (SELECT rid, cleaned_comment AS text FROM cleaned WHERE length(cleaned_comment) > 5),
{LEXICON_SCORES_SQL}
SELECT post_id, post_title, comment_id, comment_body, comment_score, created_utc, community, cleaned_comment,
       {LABEL_EXPR_SQL} AS sentiment
FROM cleaned c JOIN rows r USING (rid) LEFT JOIN scores USING (rid)"""

PROFILE_LABELLED_CLASSES_SQL = f"""
WITH labelled AS ({LABEL_COMMENTS_BY_LEXICON_SQL}),
counts AS (SELECT sentiment, count(*) AS n FROM labelled GROUP BY sentiment),
ranked AS (SELECT sentiment, cleaned_comment,
                  row_number() OVER (PARTITION BY sentiment ORDER BY comment_id, cleaned_comment) AS rk
           FROM labelled)
SELECT c.sentiment, c.n, c.n / sum(c.n) OVER () AS share,
       (SELECT list(cleaned_comment ORDER BY rk) FROM ranked r WHERE r.sentiment = c.sentiment AND rk <= 5)
           AS examples
FROM counts c"""

RELABEL_WITH_MODEL_SQL = f"""
WITH labelled AS ({LABEL_COMMENTS_BY_LEXICON_SQL}),
answers AS (SELECT comment_id, any_value(label) AS label FROM star_ratings GROUP BY comment_id),
light AS (SELECT *, trim(regexp_replace(regexp_replace(cleaned_comment, 'http[^{_S}]+', '', 'g'), '[{_S}]+', ' ', 'g'))
                 AS lt
          FROM labelled WHERE cleaned_comment IS NOT NULL AND cleaned_comment <> '')
SELECT post_id, post_title, l.comment_id, comment_body, comment_score, created_utc, community,
       CASE WHEN len(regexp_extract_all(lt, '[^{_S}]+')) > 510
            THEN array_to_string(regexp_extract_all(lt, '[^{_S}]+')[1:510], ' ') ELSE lt END AS cleaned_comment,
       CASE WHEN a.label IN ('1 star', '2 stars') THEN 'negative'
            WHEN a.label = '3 stars' THEN 'neutral'
            WHEN a.label IN ('4 stars', '5 stars') THEN 'positive'
            WHEN lower(a.label) IN ('p', 'pos', 'positive') THEN 'positive'
            WHEN lower(a.label) IN ('n', 'neg', 'negative') THEN 'negative'
            ELSE 'neutral' END AS sentiment
FROM light l LEFT JOIN answers a ON a.comment_id = l.comment_id"""

# Dashboard panels over a view ``src(community, sentiment, comment_score)``.
PANELS_FROM_SRC_SQL = """
tot AS (SELECT CAST(CASE WHEN count(*) > 0 THEN count(*) END AS DOUBLE) AS v FROM src),
sc AS (SELECT sentiment, count(*) AS n FROM src WHERE sentiment IS NOT NULL GROUP BY sentiment),
sr AS (SELECT sentiment, n, row_number() OVER (ORDER BY n DESC, sentiment) AS rk FROM sc),
su AS (SELECT sentiment AS bucket, false AS is_other, n FROM sr WHERE rk <= 5
       UNION ALL SELECT NULL, true, sum(n) FROM sr WHERE rk > 5 HAVING count(*) > 0),
cc AS (SELECT community, count(*) AS n FROM src WHERE community IS NOT NULL GROUP BY community),
cr AS (SELECT community, n, row_number() OVER (ORDER BY n DESC, community) AS rk FROM cc),
cu AS (SELECT community AS bucket, false AS is_other, n FROM cr WHERE rk <= 5
       UNION ALL SELECT NULL, true, sum(n) FROM cr WHERE rk > 5 HAVING count(*) > 0),
s AS (SELECT CAST(comment_score AS BIGINT) AS s FROM src WHERE comment_score IS NOT NULL),
st AS (SELECT min(s) AS lo, max(s) AS hi FROM s),
widths AS (SELECT m * CAST(pow(10, k) AS BIGINT) AS w FROM (SELECT unnest([1, 2, 5]) AS m) a, range(0, 15) t(k)),
w AS (SELECT min(w) AS w FROM widths, st WHERE w * 335 >= 2 * (hi - lo)),
b AS (SELECT s - (((s % w) + w) % w) AS bucket_start, s FROM s, w),
grid AS (SELECT unnest(generate_series(lo - (((lo % w) + w) % w), hi - (((hi % w) + w) % w), w)) AS bucket_start
         FROM st, w WHERE lo IS NOT NULL),
hc AS (SELECT bucket_start, count(DISTINCT s) AS d FROM b GROUP BY 1)
SELECT 'total_comments' AS panel, NULL AS bucket, false AS is_other, v AS value FROM tot
UNION ALL SELECT 'sentiment', bucket, is_other, 100.0 * n / sum(n) OVER () FROM su
UNION ALL SELECT 'top_communities', bucket, is_other, CAST(n AS DOUBLE) FROM cu
UNION ALL SELECT 'comments_in_top_communities', bucket, is_other, CAST(n AS DOUBLE) FROM cu
UNION ALL SELECT 'score_distribution', CAST(g.bucket_start AS VARCHAR), false, CAST(hc.d AS DOUBLE)
          FROM grid g LEFT JOIN hc USING (bucket_start)"""

DASHBOARD_PANELS_SQL = (f"WITH src AS (SELECT community, sentiment, comment_score FROM "
                        f"({LABEL_COMMENTS_BY_LEXICON_SQL})), " + PANELS_FROM_SRC_SQL)

COMMUNITY_SENTIMENT_TREND_SQL = f"""
SELECT community, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day, count(*) AS comments,
       count(*) FILTER (sentiment = 'negative') / count(*) AS negative,
       count(*) FILTER (sentiment = 'neutral') / count(*) AS neutral,
       count(*) FILTER (sentiment = 'positive') / count(*) AS positive
FROM ({LABEL_COMMENTS_BY_LEXICON_SQL}) WHERE community IS NOT NULL AND created_utc IS NOT NULL GROUP BY ALL"""

LABEL_AGREEMENT_SQL = f"""
WITH labelled AS ({LABEL_COMMENTS_BY_LEXICON_SQL.replace("raw_comments", "opinion_comments")}),
answers AS ({NORMALIZE_MODEL_LABEL_SQL.replace("star_ratings", "opinion_ratings")}),
pairs AS (SELECT l.sentiment AS lexicon_label, coalesce(a.sentiment, 'neutral') AS model_label,
                 a.comment_id IS NULL AS unrated
          FROM labelled l LEFT JOIN (SELECT DISTINCT comment_id, sentiment FROM answers) a USING (comment_id)),
names AS (SELECT unnest(['negative', 'neutral', 'positive']) AS s)
SELECT a.s AS lexicon_label, b.s AS model_label, count(p.unrated) AS n,
       count(*) FILTER (p.unrated) AS unrated, count(p.unrated) / nullif((SELECT count(*) FROM pairs), 0) AS share
FROM names a CROSS JOIN names b LEFT JOIN pairs p ON p.lexicon_label = a.s AND p.model_label = b.s
GROUP BY ALL"""

THREAD_SENTIMENT_SUMMARY_SQL = f"""
WITH raw AS (SELECT post_id, post_title, comment_id, comment_body, comment_score, created_utc, community
             FROM ({FLATTEN_THREADS_SQL})),
labelled AS ({LABEL_COMMENTS_BY_LEXICON_SQL.replace("raw_comments", "raw")}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY post_id, sentiment ORDER BY comment_score DESC NULLS LAST,
                                        comment_id NULLS LAST, comment_body) AS rk FROM labelled)
SELECT t.id AS post_id, t.title AS post_title, t.community, count(r.rk) AS comments,
       count(*) FILTER (r.sentiment = 'negative') AS negative, count(*) FILTER (r.sentiment = 'neutral') AS neutral,
       count(*) FILTER (r.sentiment = 'positive') AS positive,
       max(r.comment_body) FILTER (r.sentiment = 'positive' AND rk = 1) AS top_positive,
       max(r.comment_body) FILTER (r.sentiment = 'negative' AND rk = 1) AS top_negative
FROM threads t LEFT JOIN ranked r ON r.post_id = t.id GROUP BY t.id, t.title, t.community"""
