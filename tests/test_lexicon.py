"""Lexicon scoring: the worked example, and inline lookups against the join plan."""

from __future__ import annotations

from pyspark.sql import functions as F

from sentiflow.operators.lexicon import Lexicon, lexicon_polarity, lexicon_scores
from sentiflow.session import load_table

# A small lexicon made up for the test, in hundredths.
LEXICON_ROWS = [("good", 70, 100, False), ("bad", -70, 100, False), ("awful", -100, 100, False),
                ("very", 0, 130, False), ("not", 0, 100, True), ("never", 0, 100, True),
                ("hardly", 0, 100, True), ("super", 0, 140, False), ("great", 80, 100, False)]


def small_lexicon(spark):
    return spark.createDataFrame(LEXICON_ROWS, "word string, polarity int, intensity int, negation boolean")


def test_worked_example(spark):
    lex = Lexicon.from_table(small_lexicon(spark))
    df = spark.createDataFrame([("not very good",), ("good",), ("",), (None,), ("super super awful",)], "t string")
    got = [(round(r.polarity, 6), r.matches) for r in lexicon_polarity(df, lex, "t").collect()]
    # super awful: -100 * 140 clamps to -10000, counted twice; not negated
    assert got == [(-0.455, 1), (0.7, 1), (0.0, 0), (0.0, 0), (-1.0, 1)]


def test_labels_do_not_depend_on_partitioning(spark, sf01):
    corpus = load_table(spark, sf01, "training_corpus").select("comment_id", "cleaned_comment")
    lex = Lexicon.from_table(load_table(spark, sf01, "lexicon"))
    plain, dealt = (lexicon_scores(df, lex, "cleaned_comment") for df in (corpus, corpus.repartition(4)))
    assert plain.exceptAll(dealt).count() == 0 and dealt.count() == plain.count()


def test_scoring_adds_no_shuffle(spark, sf01):
    lex = Lexicon.from_table(load_table(spark, sf01, "lexicon"))
    df = lexicon_scores(load_table(spark, sf01, "training_corpus"), lex, "cleaned_comment")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert df.where(F.col("matches") > 0).count() > 0
