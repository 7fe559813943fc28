"""Sessions, rising terms, rolling quantiles and steady periods, against plain versions of the same rules."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiflow.operators.lexicon import Lexicon
from sentiflow.operators.trends import cheapest_periods, rising_terms, steady_periods
from sentiflow.plans import trend_jobs
from sentiflow.session import fresh_dir
from sentiflow.sources.index import IndexSink, read_index
from sentiflow.sources.messages import Topic, read_message_stream
from sentiflow.streaming.sessions import current_sessions, sessions, start_session_stream
from tests.conftest import assert_same_rows, duck_for


def test_sessions_match_sql(spark, sf01, odd):
    for data_dir in (sf01, odd):
        assert_same_rows(trend_jobs.live_comment_sessions(spark, data_dir), duck_for(data_dir), trend_jobs.LIVE_COMMENT_SESSIONS_SQL)


def test_sessions_survive_a_restart(spark, sf001):
    """Messages in shuffled pieces, half of them before the stream is stopped and started again."""
    messages = spark.read.parquet(f"{sf001}/comment_messages.parquet")
    root = fresh_dir(spark, "session-test")
    lexicon = Lexicon.from_table(spark.read.parquet(f"{sf001}/lexicon.parquet"))
    comments, late = (IndexSink(n, path=root) for n in ("comments", "late"))
    for half in (0, 1):
        for piece in (2 * half, 2 * half + 1):
            part = messages.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(4)) == piece)
            part.coalesce(1).write.mode("append").parquet(f"{root}/topic")
        stream = read_message_stream(spark, Topic("comments", path=f"{root}/topic"), max_files_per_trigger=1)
        start_session_stream(stream, lexicon, comments, late, f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    assert read_index(spark, comments).select("batch_id").distinct().count() == 4
    assert_same_rows(current_sessions(spark, comments), duck_for(sf001), trend_jobs.LIVE_COMMENT_SESSIONS_SQL)
    assert read_index(spark, late).where("unix_micros(timestamp) / 1e6 - created_utc <= 86400").count() == 0
    assert read_index(spark, late).count() > 0


def test_gaps_at_the_limit(spark):
    times = [0.5, 3600.5, 7200.5, 10800.75, 10801.0, 20000.0]
    rows = spark.createDataFrame([("p", t, "neutral") for t in times] + [("q", 3601.0, "positive")],
                                 "post_id string, created_utc double, sentiment string")
    found = {tuple(r) for r in sessions(rows).select("post_id", F.unix_timestamp("session_start"), "comments").collect()}
    assert found == {("p", 0, 3), ("p", 10800, 2), ("p", 20000, 1), ("q", 3601, 1)}


def test_rising_terms_equal_plain_counts(spark):
    random_ = random.Random(2)
    first = dt.date(2026, 1, 30)
    rows = [(first + dt.timedelta(d), [random_.choice("abcdefghijklmnop") for _ in range(random_.randint(0, 5))])
            for d in (0, 1, 2, 5, 6) for _ in range(40)] + [(first, None)]
    of_day, having = Counter(d for d, _ in rows), defaultdict(Counter)
    for day, terms in rows:
        having[day].update(set(terms or []))
    want = set()
    for day in of_day:
        before = day - dt.timedelta(1)
        if before in of_day:
            rises = {t: Fraction(n, of_day[day]) - Fraction(having[before][t], of_day[before]) for t, n in having[day].items()}
            ordered = sorted((t for t in rises if rises[t] > 0), key=lambda t: (-rises[t], t))
            want |= {(day, k, t, having[day][t], having[before][t], round(float(rises[t]), 12)) for k, t in enumerate(ordered[:4], 1)}
    found = rising_terms(spark.createDataFrame(rows, "day date, terms array<string>"), top=4).collect()
    assert {(*r[:5], round(r.rise, 12)) for r in found} == want and len(want) > 8


def test_repeated_rows_do_not_change_trending_terms(spark, sf001):
    found = trend_jobs.trending_terms(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/raw_comments.parquet")
    path = fresh_dir(spark, "repeated")
    raw.unionByName(raw.withColumn("comment_body", F.col("comment_body"))).write.parquet(f"{path}/raw_comments.parquet")
    spark.read.parquet(f"{sf001}/stop_words.parquet").write.parquet(f"{path}/stop_words.parquet")
    assert Counter(found) == Counter(trend_jobs.trending_terms(spark, path).collect()) and found


def test_quantiles_are_within_the_promised_rank(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/raw_comments.parquet").toPandas().dropna(subset=["community", "comment_score", "created_utc"])
    days = np.floor(raw.created_utc / 86400).astype(int)
    found = {(r.community, (r.day - dt.date(1970, 1, 1)).days): r for r in trend_jobs.score_quantiles(spark, sf01).collect()}
    expected = 0
    for community, rows in raw.groupby("community"):
        own = days[rows.index]
        for day in range(own.min(), own.max() + 1):
            scores = rows.comment_score[(own <= day) & (own > day - 30)].to_numpy()
            if len(scores):
                expected += 1
                r = found[community, day]
                assert r.comments == len(scores) and r.p10 <= r.p50 <= r.p90 <= r.p99
                for value, q in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
                    assert value in scores and (scores < value).mean() <= q + 0.01 and (scores <= value).mean() >= q - 0.01
    assert expected == len(found)


def test_periods_equal_trying_all(spark):
    random_ = random.Random(6)
    for _ in range(40):
        days = [[random_.choice([-1, 0, 1]) for _ in range(random_.randint(1, 6))] for _ in range(random_.randint(1, 8))]
        penalty = random_.choice([0.0, 0.5, 1.0, 3.0])
        options = []
        for size in range(len(days)):
            for cuts in itertools.combinations(range(1, len(days)), size):
                starts = [0, *cuts]
                parts = [list(itertools.chain(*days[a:b])) for a, b in zip(starts, [*cuts, len(days)])]
                cost = sum(sum((x - Fraction(sum(p), len(p))) ** 2 for x in p) for p in parts) + Fraction(penalty) * len(parts)
                options.append((cost, len(starts), starts[::-1]))
        n, total, squares = (np.array([f(d) for d in days], float) for f in (len, sum, lambda d: sum(x * x for x in d)))
        assert cheapest_periods(n, total, squares, penalty) == min(options)[2][::-1]


def test_a_planted_shift_is_found(spark):
    day = dt.date(2026, 3, 1)
    rows = [("films", day + dt.timedelta(d), 1 if (k + d) % 5 else -1) if d < 20 else ("films", day + dt.timedelta(d), -1 if k % 5 else 1)
            for d in range(40) for k in range(10)] + [("calm", day, 0), ("calm", day + dt.timedelta(3), 0)]
    found = sorted(steady_periods(spark.createDataFrame(rows, "community string, day date, value int")).collect())
    assert [(r.community, r.first_day, r.last_day, r.comments) for r in found] == [
        ("calm", day, day + dt.timedelta(3), 2), ("films", day, day + dt.timedelta(19), 200),
        ("films", day + dt.timedelta(20), day + dt.timedelta(39), 200)]
    assert [r.mood for r in found] == pytest.approx([0, 0.6, -0.6]) and not math.isnan(found[0].mood)
