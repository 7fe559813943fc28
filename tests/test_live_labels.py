"""Live sentiment counts and live labels: edits, late and repeated messages, restarts."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from sentiflow.operators.lexicon import Lexicon
from sentiflow.operators.naive_bayes import predict_naive_bayes
from sentiflow.plans import comment_jobs, stream_jobs
from sentiflow.plans.train import labelled_rows
from sentiflow.operators.naive_bayes import fit_naive_bayes
from sentiflow.schemas import MESSAGE
from sentiflow.session import fresh_dir, load_table
from sentiflow.sources.messages import Topic, read_message_stream
from sentiflow.sources.index import IndexSink, read_index
from sentiflow.streaming import trend
from sentiflow.streaming.scoring import start_scoring_stream
from sentiflow.streaming.trend import current_trend, start_trend_stream

# A made-up lexicon for the test.
LEXICON = Lexicon({"great": 80, "awful": -80}, {}, frozenset())


def send(spark, topic, versions):
    """Append made-up comments ``(offset, second, id, body, created_utc)`` to a topic."""
    rows = [(None, bytearray(json.dumps({"comment_id": i, "comment_body": body, "created_utc": at}).encode()),
             "t", 0, offset, dt.datetime(2026, 1, 1, 0, 0, second), 0) for offset, second, i, body, at in versions]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(topic.path)


def test_trend_follows_edits_across_restarts(spark):
    root = fresh_dir(spark, "test-trend")
    topic = Topic("t", path=f"{root}/topic")

    def catch_up():
        stream = read_message_stream(spark, topic, max_files_per_trigger=1)
        start_trend_stream(stream, LEXICON, f"{root}/counts", f"{root}/_checkpoint",
                           {"availableNow": True}).awaitTermination()
        return {r.hour.hour: tuple(r)[1:] for r in current_trend(spark, f"{root}/counts").collect()}

    send(spark, topic, [(0, 5, "a", "great film", 60.0), (1, 5, "b", "awful film", 60.0), (2, 5, None, "great", 60.0)])
    assert catch_up() == {0: (2, 1, 0, 1)}
    # "a" turns negative an hour later, an old version of "b" arrives late, "c" has no time.
    send(spark, topic, [(3, 6, "a", "awful film", 3600.0), (4, 1, "b", "great film", 60.0), (5, 6, "c", "great", None)])
    assert catch_up() == {0: (1, 1, 0, 0), 1: (1, 1, 0, 0)}
    # "b" is delivered again, then loses its time.
    send(spark, topic, [(1, 5, "b", "awful film", 60.0)])
    assert catch_up() == {0: (1, 1, 0, 0), 1: (1, 1, 0, 0)}
    send(spark, topic, [(6, 9, "b", "awful film", None)])
    assert catch_up() == {1: (1, 1, 0, 0)}


def test_comments_share_shelves(spark, monkeypatch):
    """The state has a row per shelf, not per comment, and comments on one shelf don't mix."""
    monkeypatch.setattr(trend, "SHELVES", 2)
    root = fresh_dir(spark, "test-shelves")
    topic = Topic("t", path=f"{root}/topic")
    # Made-up comments: all great first, then every third one turns awful.
    for edit in (0, 1):
        send(spark, topic, [(i, edit, f"c{i}", "awful film" if edit else "great film", 60.0) for i in range(0, 30, 3 if edit else 1)])
        query = start_trend_stream(read_message_stream(spark, topic), LEXICON, f"{root}/counts", f"{root}/_checkpoint",
                                   {"availableNow": True})
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 2
        assert [tuple(r)[1:] for r in current_trend(spark, f"{root}/counts").collect()] == [(30, 10 * edit, 0, 30 - 10 * edit)]


def test_one_file_is_scored_by_all_cores(spark):
    root = fresh_dir(spark, "test-spread")
    topic, index = Topic("t", path=f"{root}/topic"), IndexSink("comments", path=root)
    # Made-up comments in a single file.
    send(spark, topic, [(i, 0, f"c{i}", "great film", 60.0) for i in range(200)])
    start_scoring_stream(read_message_stream(spark, topic), LEXICON, index, f"{root}/_checkpoint",
                         trigger={"availableNow": True}).awaitTermination()
    found = read_index(spark, index)
    assert found.count() == 200
    assert len(found.inputFiles()) == spark.sparkContext.defaultParallelism


def test_classifier_stream_labels_every_message_as_the_batch_model_does(spark, sf001):
    out = stream_jobs.stream_score_with_trained_classifier(spark, sf001).cache()
    messages = load_table(spark, sf001, "comment_messages")
    assert out.count() == messages.count() == out.select("partition", "offset").distinct().count()
    stops = [r.word for r in load_table(spark, sf001, "stop_words").collect()]
    model = fit_naive_bayes(labelled_rows(load_table(spark, sf001, "training_corpus")), stops)
    want = {r.clean_comment: r.probs for r in predict_naive_bayes(
        out.select("clean_comment").distinct(), model, "clean_comment", ["clean_comment"]).collect()}
    for r in out.collect():
        if len(r.clean_comment) < 2:
            assert (r.probs, r.sentiment) == (None, "NEUTRAL")
            continue
        assert max(abs(a - b) for a, b in zip(r.probs, want[r.clean_comment], strict=True)) < 1e-9
        top = max(r.probs)
        assert r.sentiment == ("NEUTRAL" if top < 0.7 else ["NEGATIVE", "POSITIVE", "NEUTRAL"][r.probs.index(top)])


def test_indexed_corpus_is_balanced_and_unchanged(spark, sf001):
    docs = comment_jobs.index_balanced_corpus(spark, sf001)
    source = comment_jobs.relabel_with_model(spark, sf001)
    source = source.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                             for c, t in source.dtypes])
    assert docs.dtypes == source.dtypes
    found, all_rows = Counter(map(tuple, docs.collect())), Counter(map(tuple, source.collect()))
    assert found and not found - all_rows
    smallest = min(Counter(r[-1] for r in all_rows.elements()).values())
    assert set(Counter(r[-1] for r in found.elements()).values()) == {smallest}
