"""Naive Bayes, word index and the neural classifier."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiflow.operators import features as FT
from sentiflow.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes, predict_naive_bayes
from sentiflow.operators.neural import NeuralNetwork, NeuralSettings, fit_neural, training_partitions
from sentiflow.plans import train as TR
from sentiflow.session import fresh_dir, load_table


def test_naive_bayes_by_hand(spark):
    # Made-up two-class corpus small enough to score by hand.
    train = spark.createDataFrame([("a", "good fun", 1), ("b", "good film", 1), ("c", "bad film", 0)],
                                  "comment_id string, cleaned_comment string, label int")
    model = fit_naive_bayes(train, stop_words=[], max_features=10)
    assert model.classes == [0, 1]
    assert math.isclose(model.log_prior[1], math.log(2 / 3))
    out = predict_naive_bayes(spark.createDataFrame([("x", "good"), ("y", "zzz")],
                                                    "comment_id string, cleaned_comment string"), model)
    got = {r.comment_id: r for r in out.collect()}
    assert got["x"].pred == 1 and got["x"].probs[2] == 0.0
    assert math.isclose(sum(got["x"].probs), 1.0)
    # no vocabulary term: the priors
    assert [round(p, 9) for p in got["y"].probs] == [round(1 / 3, 9), round(2 / 3, 9), 0.0]


def test_naive_bayes_save_and_load(spark, sf001):
    corpus = load_table(spark, sf001, "training_corpus")
    model = fit_naive_bayes(TR.labelled_rows(corpus), ["the", "a"])
    path = fresh_dir(spark, "nb-test")
    model.save(spark, path)
    loaded = NaiveBayesModel.load(spark.newSession(), path)
    a = predict_naive_bayes(corpus, model).withColumnRenamed("probs", "p1").withColumnRenamed("pred", "q1")
    b = predict_naive_bayes(corpus, loaded)
    assert a.select("comment_id", "p1", "q1").exceptAll(b.select("comment_id", "probs", "pred")).count() == 0


def test_word_index_order_and_encoding(spark):
    # Made-up texts: "b" three times, "c" twice, then "a" and "nan" once each, "a" first.
    df = spark.createDataFrame([("1", "a b, C!"), ("2", "b c b"), ("3", None)],
                               "comment_id string, cleaned_comment string")
    index = {r.word: r.idx for r in FT.fit_word_index(df).collect()}
    assert index == {"<OOV>": 1, "b": 2, "c": 3, "a": 4, "nan": 5}
    enc = {r.comment_id: r.ids for r in FT.encode_sequences(df, FT.fit_word_index(df), num_words=4).collect()}
    assert enc == {"1": [1, 2, 3], "2": [2, 3, 2], "3": [1]}


def test_vocabulary_counts_add_up_over_batches(spark):
    # Made-up terms; the empty and the missing list have none.
    lists = [["a", "b", "a"], [], None, ["b"], ["c", "b"]] * 3
    rows = spark.createDataFrame([(x,) for x in lists], "terms array<string>").repartition(4)
    got = [(r.term, r.n, r.df, r.rank) for r in FT.fit_vocabulary(rows, max_features=2).orderBy("rank").collect()]
    assert got == [("b", 9, 9, 1), ("a", 6, 3, 2)]


def test_more_rows_are_trained_on_in_more_parts():
    few, many, most = map(training_partitions, (10_000, 1_000_000, 6_000_000))
    assert few == 8 < many < most
    assert 1_000_000 / many < 6_000_000 / most


def test_neural_classifier_beats_majority(spark, sf01):
    corpus = load_table(spark, sf01, "training_corpus")
    index = FT.fit_word_index(corpus)
    _, report = TR.fit_neural_classifier(TR.labelled_rows(corpus), index)
    r = report.first()
    valid = TR.labelled_rows(corpus).count()
    assert r.rows_fit + r.rows_validation == valid
    assert r.rows_validation == valid - (9 * valid) // 10
    assert r.val_accuracy > 0.5


@pytest.mark.parametrize("encoder", ["embedding", "bag"])
def test_neural_gradients_equal_differences(encoder):
    network = NeuralNetwork.fresh(NeuralSettings(encoder=encoder, bag_size=5, embedding=4, hidden=5), 9)
    random = np.random.default_rng(1)
    ids, labels = random.integers(0, 9, (6, 7)), random.integers(0, 3, 6)
    ids[0] = 0

    def loss() -> float:
        return -np.log(network.read(ids)[0][np.arange(6), labels]).mean()

    for name, (rows, slope) in network.slopes(ids, labels).items():
        weights, dense = network.weights[name], np.zeros_like(network.weights[name])
        dense[rows] = slope
        for place in range(weights.size):
            kept = weights.flat[place]
            weights.flat[place] = kept + 1e-5
            above = loss()
            weights.flat[place] = kept - 1e-5
            below = loss()
            weights.flat[place] = kept
            assert dense.flat[place] == pytest.approx((above - below) / 2e-5, abs=1e-7)


def test_neural_training_reads_the_rows_few_times(spark):
    """Made-up texts of one word each; every job reads all of them."""
    rows = spark.createDataFrame([([0, 2 + k % 3], k % 3) for k in range(300)], "padded array<int>, label int")
    sc = spark.sparkContext
    sc.setJobGroup("neural-training", "")
    try:
        network = fit_neural(rows, NeuralSettings(num_words=5, length=2))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("neural-training")) < 60
    assert network.read(np.array([[0, 2], [0, 3], [0, 4]]))[0].argmax(axis=1).tolist() == [0, 1, 2]
    assert np.allclose(network.flat(), fit_neural(rows.repartition(3), network.settings).flat(), atol=1e-5)


def test_saved_neural_model_is_loaded_whole(spark):
    network = NeuralNetwork.fresh(NeuralSettings(num_words=9, embedding=4, hidden=5), 9)
    index = FT.fit_word_index(spark.createDataFrame([("1", "a b")], "comment_id string, cleaned_comment string"))
    path = fresh_dir(spark, "neural-test")
    TR.save_sequence_artifacts(spark, network, index, path, "clean_light_text")
    loaded, words, cleaner = TR.load_sequence_artifacts(spark, path)
    assert loaded.settings == network.settings and loaded.weights.keys() == network.weights.keys()
    assert all(np.array_equal(v, loaded.weights[k]) for k, v in network.weights.items())
    assert words.count() == 3 and cleaner == "clean_light_text"


def test_train_and_report(spark, sf01):
    corpus = load_table(spark, sf01, "training_corpus")
    stops = [r.word for r in load_table(spark, sf01, "stop_words").collect()]
    report = TR.train_and_report(corpus, stops, fresh_dir(spark, "train-test"))
    acc = {(r.model, r.mode): r.f1 for r in report.where(F.col("class") == "accuracy").collect()}
    support = report.where(F.col("class") == "accuracy").select("support").distinct().collect()
    assert set(acc) == {("naive_bayes", "raw"), ("naive_bayes", "threshold"), ("neural", "raw"),
                        ("neural", "threshold")}
    assert len(support) == 1
    assert acc[("naive_bayes", "raw")] > 0.55 and acc[("neural", "raw")] > 0.55
