"""Jobs compared with independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from sentiflow.plans import comment_jobs as C
from sentiflow.plans import corpus_jobs as K
from sentiflow.plans import stream_jobs as M
from tests.conftest import assert_same_rows, duck_for

CASES = {
    "clean_corpus_text": (C.clean_corpus_text, C.CLEAN_CORPUS_TEXT_SQL),
    "word_tokens": (C.word_tokens, C.WORD_TOKENS_SQL),
    "clean_light_text": (C.clean_light_text, C.CLEAN_LIGHT_TEXT_SQL),
    "clean_stream_text": (C.clean_stream_text, C.CLEAN_STREAM_TEXT_SQL),
    "truncate_tokens": (C.truncate_tokens, C.TRUNCATE_TOKENS_SQL),
    "select_community": (C.select_community, C.SELECT_COMMUNITY_SQL),
    "total_comments": (C.total_comments, C.TOTAL_COMMENTS_SQL),
    "top_communities": (C.top_communities, C.TOP_COMMUNITIES_SQL),
    "score_histogram": (C.score_histogram, C.SCORE_HISTOGRAM_SQL),
    "normalize_model_label": (C.normalize_model_label, C.NORMALIZE_MODEL_LABEL_SQL),
    "comment_csv_round_trip": (C.comment_csv_round_trip, C.COMMENT_CSV_ROUND_TRIP_SQL),
    "project_comment_events": (C.project_comment_events, C.PROJECT_COMMENT_EVENTS_SQL),
    "flatten_threads": (C.flatten_threads, C.FLATTEN_THREADS_SQL),
    "top_posts": (C.top_posts, C.TOP_POSTS_SQL),
    "collect_hot_thread_comments": (C.collect_hot_thread_comments, C.COLLECT_HOT_THREAD_COMMENTS_SQL),
    "label_comments_by_lexicon": (C.label_comments_by_lexicon, C.LABEL_COMMENTS_BY_LEXICON_SQL),
    "profile_labelled_classes": (C.profile_labelled_classes, C.PROFILE_LABELLED_CLASSES_SQL),
    "relabel_with_model": (C.relabel_with_model, C.RELABEL_WITH_MODEL_SQL),
    "dashboard_panels": (C.dashboard_panels, C.DASHBOARD_PANELS_SQL),
    "community_sentiment_trend": (C.community_sentiment_trend, C.COMMUNITY_SENTIMENT_TREND_SQL),
    "label_agreement": (C.label_agreement, C.LABEL_AGREEMENT_SQL),
    "thread_sentiment_summary": (C.thread_sentiment_summary, C.THREAD_SENTIMENT_SUMMARY_SQL),
    "live_sentiment_trend": (M.live_sentiment_trend, M.LIVE_SENTIMENT_TREND_SQL),
}
CASES.update({name: (getattr(K, name), sql) for name, sql in getattr(K, "SQL_BY_JOB", {}).items()})
CASES.update({name: (getattr(M, name), sql) for name, sql in getattr(M, "SQL_BY_JOB", {}).items()})


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf01, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf01), duck_for(sf01), sql)


@pytest.mark.parametrize("name", ["clean_corpus_text", "label_comments_by_lexicon", "top_communities",
                                  "score_histogram", "relabel_with_model",
                                  "community_sentiment_trend", "label_agreement", "thread_sentiment_summary",
                                  "live_sentiment_trend"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duck_for(odd), sql)
