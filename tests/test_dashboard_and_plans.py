"""Dashboard panels against direct computations, and physical-plan checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from sentiflow.operators import dashboard as D
from sentiflow.operators.lexicon import Lexicon
from sentiflow.plans import comment_jobs, prepare, stream_jobs
from sentiflow.session import load_table
from sentiflow.streaming.scoring import score_messages
from tests.conftest import rows_of_spark


def direct_panels(df):
    """The panels computed one by one from the rows, without pre-aggregation."""
    total = D.total_comments(df).select(F.lit("total_comments").alias("panel"),
                                        F.lit(None).cast("string").alias("bucket"), F.lit(False).alias("is_other"),
                                        F.col("total").cast("double").alias("value"))
    senti = D.top_values(df, "sentiment").select(F.lit("sentiment").alias("panel"), F.col("sentiment").alias("bucket"),
                                                 "is_other", F.col("pct").alias("value"))
    comm = D.top_values(df, "community")
    parts = [comm.select(F.lit(p).alias("panel"), F.col("community").alias("bucket"), "is_other",
                         F.col("n").cast("double").alias("value"))
             for p in ("top_communities", "comments_in_top_communities")]
    hist = D.score_histogram(df).select(F.lit("score_distribution").alias("panel"),
                                        F.col("bucket_start").cast("string").alias("bucket"),
                                        F.lit(False).alias("is_other"),
                                        F.col("distinct_scores").cast("double").alias("value"))
    out = total.unionByName(senti)
    for p in parts + [hist]:
        out = out.unionByName(p)
    return out


def test_dashboard_panels_match_direct_computation(spark, sf01):
    labelled = prepare.label_comments_by_lexicon(load_table(spark, sf01, "raw_comments"),
                                                 Lexicon.from_table(load_table(spark, sf01, "lexicon")))
    assert rows_of_spark(D.dashboard_panels(labelled)) == rows_of_spark(direct_panels(labelled))


def test_live_dashboard_equals_batch(spark, sf001):
    lexicon = Lexicon.from_table(load_table(spark, sf001, "lexicon"))
    msgs = load_table(spark, sf001, "comment_messages")
    scored = score_messages(msgs, lexicon, with_community=True)
    batch = D.dashboard_panels(scored.withColumn("sentiment", F.lower("sentiment")))
    assert rows_of_spark(stream_jobs.live_dashboard(spark, sf001)) == rows_of_spark(batch)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_community_filter_reaches_the_scan(spark, sf01):
    plan = plan_of(comment_jobs.select_community(spark, sf01))
    assert "PushedFilters: [IsNotNull(community), IsNotNull(created_utc), EqualTo(community,movies)" in plan


def test_labelling_cleans_once_and_stays_in_the_jvm(spark, sf01):
    labelled = prepare.label_comments_by_lexicon(load_table(spark, sf01, "raw_comments"),
                                                 Lexicon.from_table(load_table(spark, sf01, "lexicon")))
    plan = plan_of(labelled)
    assert plan.count("https?://") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_approximate_histogram_within_five_percent(spark, sf01):
    exact = {r.bucket_start: r for r in comment_jobs.score_histogram(spark, sf01).collect()}
    approx = {r.bucket_start: r for r in comment_jobs.approx_score_histogram(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a.comments == e.comments
        if e.distinct_scores is None:
            assert a.distinct_scores is None
        else:
            assert abs(a.distinct_scores - e.distinct_scores) <= 0.05 * e.distinct_scores


def test_first_rows_per_class_limits_before_the_shuffle(spark, sf01):
    from sentiflow.plans import corpus_jobs

    plan = plan_of(corpus_jobs.class_examples(spark, sf01))
    assert "WindowGroupLimit" in plan
