"""Sources, sinks and streams: round trips, rejects, restarts and upserts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sentiflow.operators.lexicon import Lexicon
from sentiflow.plans import stream_jobs
from sentiflow.schemas import RAW_COMMENT
from sentiflow.session import fresh_dir, load_table, qualified
from sentiflow.sources import files as IO
from sentiflow.sources.files import cached_stage, parse_json_lines
from sentiflow.sources.index import FolderBulkSender, IndexSink, bulk_load, read_index
from sentiflow.sources.messages import Topic, message_json, publish_messages, read_message_stream
from sentiflow.streaming.scoring import (INDEX_COLUMNS, read_upserted, score_messages, start_scoring_stream,
                                         start_upsert_stream)


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows with line breaks, quotes, commas and edge spaces.
    rows = [("p1", "t, \"quoted\"", "c1", "line one\nline two", 3, 1767339544.4811647, " Movies "),
            ("p2", None, "c2", "  lead and trail  ", None, None, None),
            ("p3", "NA", "c3", "ünïcødé ❤️ ,\r\n", -5, 1.0, "movies")]
    df = spark.createDataFrame(rows, RAW_COMMENT)
    path = f"{fresh_dir(spark, 'test-csv')}/out"
    IO.write_csv(df, path)
    back = IO.read_csv(spark, path, RAW_COMMENT)
    assert sorted(back.collect()) == sorted(df.collect())


def test_read_missing_csv_fails(spark):
    with pytest.raises(Exception):
        IO.read_csv(spark, f"{fresh_dir(spark, 'missing')}/nothing.csv", RAW_COMMENT).collect()


def test_json_objects_that_repeat_a_key(spark):
    """Made-up lines. The last value wins, whatever the session allows; broken lines stay rejected."""
    lines = {'{"comment_id":"a","comment_id":"b","comment_score":5}': ("b", 5), '{"x":{"y":1,"y":2},"comment_id":"c"}': ("c", None),
             '{"comment_id":"a","comment_id":null,"comment_score":"5"}': (None, None), '{"comment_id":"a","comment_id":"b"} x': None,
             '{"comment_id":"a","comment_id":"b"': None, '{"x":1,"x":2},{"x":1}': None, '[{"x":1,"x":2}]': None,
             "{\"comment_id\":\"a\",\"comment_id\":'b'}": None}
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    for allowed in ("false", "true"):
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", allowed)
        try:
            rows = parse_json_lines(table.withColumns({"partition": F.lit(0), "offset": F.monotonically_increasing_id()})).collect()
            sent = bulk_load(table, "comments", lambda part, number, actions: len(actions), line_col="line").first()
        finally:
            spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
        good = [(r.comment_id, r.comment_score) for r in sorted(rows, key=lambda r: r.offset) if r.status == "ok"]
        assert good == [v for v in lines.values() if v] and sum(r.status == "rejected" for r in rows) == 5
        assert (sent.documents, sent.skipped) == (4, 4)


def test_json_lines_rejects(spark):
    # Made-up lines: one good object, non-JSON, blank, truncated, wrong types.
    lines = spark.createDataFrame([('{"comment_id": "a", "comment_score": 3, "created_utc": 5}',), ("not json",),
                                   ("",), ('{"comment_id": "b", "comm',),
                                   ('{"comment_id": 7, "comment_score": "4", "created_utc": 1.5}',)], "line string")
    out = IO.parse_json_lines(lines).collect()
    assert [r.status for r in out] == ["ok", "rejected", "rejected", "rejected", "ok"]
    assert (out[0].comment_score, out[0].created_utc) == (3, 5.0)
    assert (out[4].comment_id, out[4].comment_score, out[4].created_utc) == (None, None, 1.5)
    assert out[1].line == "not json"


def test_published_values_keep_nulls(spark):
    df = spark.createDataFrame([("p", None, "c", None, None, 1.25, "movies")], RAW_COMMENT)
    value = message_json(df).first().value
    assert json.loads(bytes(value).decode()) == {"post_id": "p", "post_title": None, "comment_id": "c",
                                                 "comment_body": None, "comment_score": None, "created_utc": 1.25}


def test_bulk_load_counts_and_continues_after_failures(spark):
    # Made-up lines; the sender rejects every second chunk.
    lines = spark.createDataFrame([('{"a": %d}' % i,) for i in range(12)] + [("bad",), ("",)], "value string")

    def flaky(partition, chunk_no, actions):
        if chunk_no % 2 == 1:
            raise RuntimeError("rejected")
        return len(actions)

    out = bulk_load(lines.coalesce(1), "comments", flaky, chunk=3).first()
    assert (out.documents, out.skipped, out.failed) == (12, 2, 6)
    folder = fresh_dir(spark, "bulk-test")
    ok = bulk_load(lines.coalesce(1), "comments", FolderBulkSender(qualified(spark, folder)), chunk=5).first()
    assert (ok.documents, ok.skipped, ok.failed) == (12, 2, 0)


def test_stream_equals_batch_and_survives_restart(spark, sf001):
    lexicon = Lexicon.from_table(load_table(spark, sf001, "lexicon"))
    msgs = load_table(spark, sf001, "comment_messages")
    root = fresh_dir(spark, "stream-test")
    topic = Topic("comment-stream", path=f"{root}/topic")
    msgs.repartition(4, "partition").write.parquet(topic.path)
    index = IndexSink("comments", path=root)
    q = start_scoring_stream(read_message_stream(spark, topic, max_files_per_trigger=1), lexicon, index,
                             f"{root}/cp", trigger={"processingTime": "1 second"})
    while len(q.recentProgress) < 1 and q.isActive:
        q.awaitTermination(0.2)
    q.stop()
    start_scoring_stream(read_message_stream(spark, topic, max_files_per_trigger=1), lexicon, index,
                         f"{root}/cp", trigger={"availableNow": True}).awaitTermination()
    streamed = read_index(spark, index).select(*INDEX_COLUMNS)
    batch = score_messages(msgs, lexicon).select(*INDEX_COLUMNS)
    assert streamed.count() == msgs.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_upsert_keeps_latest_version(spark, sf001):
    lexicon = Lexicon.from_table(load_table(spark, sf001, "lexicon"))
    root = fresh_dir(spark, "upsert-test")
    index = IndexSink("comments", path=root)
    stream = read_message_stream(spark, stream_jobs.stored_topic(sf001))
    start_upsert_stream(stream, lexicon, index, f"{root}/cp", {"availableNow": True}).awaitTermination()
    docs = read_upserted(spark, index)
    ids = score_messages(load_table(spark, sf001, "comment_messages"), lexicon).where(F.col("comment_id").isNotNull())
    assert docs.count() == ids.select("comment_id").distinct().count()


def test_stage_cache_reuses_only_complete_matching_results(spark):
    src = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    root = f"{fresh_dir(spark, 'stage-test')}/stage"
    calls = []

    def build():
        calls.append(1)
        return src.withColumn("v2", src.v * 2)

    _, reused = IO.cached_stage(spark, root, build, [src], {"p": 1})
    assert not reused
    _, reused = IO.cached_stage(spark, root, build, [src], {"p": 1})
    assert reused and len(calls) == 1
    _, reused = IO.cached_stage(spark, root, build, [src], {"p": 2})
    assert not reused and len(calls) == 2

    # A result written without its completion marker must not be reused.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = f"{root}/fp={IO.fingerprint([src], {'p': 3})}"
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        src.write.mode("overwrite").parquet(path)
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    out, reused = IO.cached_stage(spark, root, build, [src], {"p": 3})
    assert not reused and "v2" in out.columns


def test_console_taps(spark, sf001, capsys):
    lexicon = Lexicon.from_table(load_table(spark, sf001, "lexicon"))
    root = fresh_dir(spark, "console-test")
    index = IndexSink("comments", path=root)
    stream = read_message_stream(spark, stream_jobs.stored_topic(sf001))
    start_scoring_stream(stream, lexicon, index, f"{root}/cp", "console", "console",
                         {"availableNow": True}).awaitTermination()
    assert "-- batch 0" in capsys.readouterr().out
    assert read_index(spark, index).count() == load_table(spark, sf001, "comment_messages").count()


def test_only_one_complete_json_value_counts(spark):
    # Made-up lines: text after a value, two values, and text that tries to close the value itself.
    bad = ['{"comment_id":"a"} junk', '{"comment_id":"a"}{"comment_id":"b"}', "1 2", "1,2", '1],[2', '1,0],[5', "", " "]
    good = ['{"comment_id":"a"}', ' {"comment_id":"a"} ', '{"comment_id":"b","comment_id":"a"}']
    lines = spark.createDataFrame([(x,) for x in [*bad, *good, None]], "line string")
    rows = parse_json_lines(lines).collect()
    assert [r.comment_id for r in rows if r.status == "ok"] == ["a"] * 3
    assert [r.line for r in rows if r.status == "rejected"] == [*bad, None]
    sent = bulk_load(lines.withColumnRenamed("line", "value"), "comments", lambda part, no, actions: len(actions)).first()
    assert (sent.documents, sent.skipped) == (3, 9)


def test_published_comments_are_streamed_once_with_their_own_offsets(spark, sf001):
    root = fresh_dir(spark, "published")
    topic = Topic("comment-stream", path=f"{root}/topic")
    comments = load_table(spark, sf001, "raw_comments").limit(50)
    for _ in range(2):
        publish_messages(comments, topic)
    index = IndexSink("comments", path=root)
    lexicon = Lexicon.from_table(load_table(spark, sf001, "lexicon"))
    start_scoring_stream(read_message_stream(spark, topic), lexicon, index, f"{root}/checkpoint",
                         trigger={"availableNow": True}).awaitTermination()
    found = read_index(spark, index)
    assert found.count() == found.select("partition", "offset").distinct().dropna().count() == 100


def test_stage_is_recomputed_for_a_filtered_input(spark):
    root, rows = fresh_dir(spark, "stage-test"), spark.range(10)
    for df, reused, n in ((rows, False, 10), (rows, True, 10), (rows.where("id < 3"), False, 3)):
        out, found = cached_stage(spark, root, lambda df=df: df, [df], {})
        assert (found, out.count()) == (reused, n)
