"""Exact sampling, shuffling and splitting: sizes, multiplicities, repeatability."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sentiflow.operators import sampling as S
from sentiflow.session import load_table

COLS = ["comment_id", "cleaned_comment", "sentiment"]


def rows(df, cols=COLS):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_balance_exact_sizes_and_multiplicities(spark, odd):
    corpus = load_table(spark, odd, "training_corpus")
    out = S.balance_classes(corpus, 42)
    sizes = Counter(r.sentiment for r in out.collect())
    valid = Counter(r.sentiment for r in corpus.collect() if r.sentiment in ("negative", "neutral", "positive"))
    m = min(valid.values())
    assert sizes == {c: m for c in valid}
    have, got = rows(corpus), rows(out)
    assert all(got[k] <= have[k] for k in got)


def test_balance_ignores_partitioning(spark, odd):
    corpus = load_table(spark, odd, "training_corpus")
    a = rows(S.balance_classes(corpus, 42))
    b = rows(S.balance_classes(corpus.repartition(7, "comment_id"), 42))
    assert a == b
    assert rows(S.balance_classes(corpus, 7)) != a


def test_balance_small_cases(spark):
    df = spark.createDataFrame([(f"p{i}", "x", "positive") for i in range(5)]
                               + [("n1", "x", "negative"), ("n2", "x", "negative"), ("o", "x", "other")],
                               "comment_id string, cleaned_comment string, sentiment string")
    assert Counter(r.sentiment for r in S.balance_classes(df).collect()) == {"positive": 2, "negative": 2}
    other = spark.createDataFrame([("a", "x", "other")] * 3, "comment_id string, cleaned_comment string, "
                                                            "sentiment string")
    assert [r.sentiment for r in S.balance_classes(other).collect()] == ["neutral"] * 3


def test_balance_with_many_copies_of_one_row(spark, monkeypatch):
    monkeypatch.setattr(S, "COPY_CHUNK", 3)
    df = spark.createDataFrame([("hot", "same", "positive")] * 20 + [(f"n{i}", "x", "negative") for i in range(12)],
                               "comment_id string, cleaned_comment string, sentiment string")
    out = S.balance_classes(df)
    assert Counter(r.sentiment for r in out.collect()) == {"positive": 12, "negative": 12}
    shuffled = S.shuffle_rows(df)
    assert sorted(r.position for r in shuffled.collect()) == list(range(32))


def test_shuffle_positions_are_a_permutation(spark, odd):
    corpus = load_table(spark, odd, "training_corpus")
    out = S.shuffle_rows(corpus, 42)
    n = corpus.count()
    assert sorted(r.position for r in out.collect()) == list(range(n))
    assert rows(out) == rows(corpus)
    again = {r.position: tuple(r[c] for c in COLS) for r in S.shuffle_rows(corpus.repartition(5), 42).collect()}
    first = {r.position: tuple(r[c] for c in COLS) for r in out.collect()}
    assert again == first


def test_stratified_split_quotas(spark, odd):
    corpus = load_table(spark, odd, "training_corpus")
    out = S.stratified_split(corpus, 0.2, 42)
    valid = [r for r in corpus.collect() if r.sentiment in ("negative", "positive", "neutral")]
    n = len(valid)
    t = math.ceil(n / 5)
    test = [r for r in out.collect() if r.split == "test"]
    assert len(test) == t and out.count() == n
    by_class = Counter(r.sentiment for r in valid)
    got = Counter(r.sentiment for r in test)
    for c, nc in by_class.items():
        assert got[c] in (t * nc // n, t * nc // n + 1)
    assert rows(out.drop("split")) == rows(corpus.where(F.col("sentiment").isin(list(by_class))))


def first_in_order(df, seed, purpose, quota, by):
    """The first ``quota`` rows of each class by seeded hash and content, ranked in one window per class."""
    order = Window.partitionBy(by).orderBy(S.seeded_hash(df.columns, seed, purpose), *df.columns)
    return rows(df.withColumn("n", F.row_number().over(order)).where(F.col("n") <= quota))


@pytest.mark.parametrize("bits", [1, 3, 16])
def test_draws_equal_a_plain_ranking_of_all_rows(spark, monkeypatch, bits):
    monkeypatch.setattr(S, "BUCKET_BITS", bits)
    monkeypatch.setattr(S, "COPY_CHUNK", 4)
    df = spark.createDataFrame(
        [(f"p{i}", None if i % 7 == 0 else "x", "positive") for i in range(60)] + [("hot", "same", "positive")] * 45
        + [(f"n{i % 20}", "y", "negative") for i in range(50)] + [("u", "z", "neutral")] * 41 + [("o", "x", None)] * 3,
        "comment_id string, cleaned_comment string, sentiment string")
    valid = df.where("sentiment is not null")
    label = F.col("sentiment")
    assert rows(S.balance_classes(df, 3)) == first_in_order(valid, 3, "balance", 41, label)

    # 196 rows: 40 in the test set. The shares are 21.4, 10.2 and 8.4; the slot left over goes to the largest fraction.
    split = S.stratified_split(df, 0.2, 3)
    quota = F.when(label == "positive", 22).when(label == "negative", 10).otherwise(8)
    assert rows(split.where("split = 'test'")) == first_in_order(valid, 3, "split", quota, label)
    assert rows(split) == rows(valid)

    held = S.validation_split(df, 0.1, 3)
    assert rows(held.where("role = 'fit'")) == first_in_order(valid, 3, "validation", 176, F.lit(0))
    assert rows(held) == rows(valid)


def test_splits_without_valid_rows(spark):
    df = spark.createDataFrame([("a", "x", "other")], "comment_id string, cleaned_comment string, sentiment string")
    assert S.stratified_split(df).columns == [*COLS, "split"] and S.stratified_split(df).count() == 0
    assert S.validation_split(df).columns == [*COLS, "role"] and S.validation_split(df).count() == 0


def test_validation_split_sizes(spark, odd):
    corpus = load_table(spark, odd, "training_corpus")
    out = S.validation_split(corpus, 0.1, 42)
    n = out.count()
    held = out.where(F.col("role") == "validation").count()
    assert held == n - (9 * n) // 10


def test_minority_size(spark):
    df = spark.createDataFrame([("a", "x", "positive"), ("b", "x", "neutral"), ("c", "x", "neutral"),
                                ("d", "x", "Positive")], "comment_id string, cleaned_comment string, sentiment string")
    row = S.minority_size(df).first()
    assert row.classes == ["neutral", "positive"] and row.min_size == 1
    empty = S.minority_size(df.where(F.lit(False))).first()
    assert empty.classes == [] and empty.min_size is None
