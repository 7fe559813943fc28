"""Hand-derived cases for the cleaners, tokenizers and label rules."""

from __future__ import annotations

import pytest

from sentiflow.functions import labels as L
from sentiflow.functions import text as X
from sentiflow.operators.features import pad_sequences

# (input, corpus cleaner, light cleaner, stream cleaner)
CLEANER_CASES = [
    (None, "", None, ""),
    ("Great movie!!! 10/10 https://a.io/x?y=1", "great movie", "Great movie!!! 10/10", "great movie 1010"),
    ("see http://a.io/x", "see", "see", "see httpaiox"),
    ("HTTPS://Foo.com/bar", "https foocom bar", "HTTPS://Foo.com/bar", ""),
    ("awwww so cute", "awwww cute", "awwww so cute", "a so cute"),
    ("don't mail bob@x.org, @alice", "dont mail alice", "don't mail bob@x.org, @alice", "dont mail bobxorg alice"),
    ("sci-fi r/movies snake_case", "sci movies snake_case", "sci-fi r/movies snake_case", "scifi rmovies snakecase"),
    ("Café naïve ❤️", "café naïve", "Café naïve ❤️", "caf nave"),
    ("no, it is not ok", "not", "no, it is not ok", "no it is not ok"),
    ("good.bad\nR2D2", "goodbad", "good.bad R2D2", "goodbad r2d2"),
    ("[deleted]", "deleted", "[deleted]", "deleted"),
    ("   ", "", "", ""),
]


def test_cleaners_match_hand_derived_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEANER_CASES)], "i int, t string")
    out = {r.i: r for r in df.select("i", X.clean_corpus_text("t").alias("a"), X.clean_light_text("t").alias("b"),
                                     X.clean_stream_text("t").alias("c")).collect()}
    for i, (_, a, b, c) in enumerate(CLEANER_CASES):
        assert (out[i].a, out[i].b, out[i].c) == (a, b, c), CLEANER_CASES[i][0]


def test_word_tokens(spark):
    df = spark.createDataFrame([("don't",), ("sci-fi r/movies snake_case",), (None,), ("a b",)], "t string")
    got = [r[0] for r in df.select(X.word_tokens("t")).collect()]
    assert got == [["don"], ["sci", "movies", "snake_case"], None, []]


def test_truncate_tokens_keeps_short_text_and_cuts_long(spark):
    long = " ".join(f"w{i}" for i in range(600))
    df = spark.createDataFrame([("  keep  me\tas is ",), (long,), (None,)], "t string")
    got = [r[0] for r in df.select(X.truncate_tokens("t", 512)).collect()]
    assert got[0] == "  keep  me\tas is "
    assert got[1] == " ".join(f"w{i}" for i in range(510))
    assert got[2] is None


def test_polarity_label_bounds(spark):
    # score sums for one match: 0.1 is S = 2000
    df = spark.createDataFrame([(2000, 1), (-2000, 1), (2200, 1), (-2200, 1), (0, 0)], "s long, m int")
    got = [r[0] for r in df.select(L.polarity_label("s", "m")).collect()]
    assert got == ["neutral", "neutral", "positive", "negative", "neutral"]


def test_normalize_model_label(spark):
    labels = ["2 stars", "5 stars", "5 Stars", "POS", "n", None, "neu", "LABEL_2", ""]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    got = [r[0] for r in df.select(L.normalize_model_label("l")).collect()]
    assert got == ["negative", "positive", "neutral", "positive", "negative", "neutral", "neutral", "neutral",
                   "neutral"]


def test_encode_and_decode_label(spark):
    df = spark.createDataFrame([(x,) for x in ["negative", "positive", "neutral", "POSITIVE", " neutral", None]],
                               "s string")
    assert [r[0] for r in df.select(L.encode_label("s")).collect()] == [0, 1, 2, None, None, None]
    ids = spark.createDataFrame([(0,), (1,), (2,), (None,)], "c int")
    assert [r[0] for r in ids.select(L.decode_label("c")).collect()] == ["NEGATIVE", "POSITIVE", "NEUTRAL", None]


@pytest.mark.parametrize("probs,argmax,thresholded", [
    ([0.4, 0.4, 0.2], 0, 2), ([1 / 3, 1 / 3, 1 / 3], 0, 2), ([0.7, 0.2, 0.1], 0, 0),
    ([0.69, 0.21, 0.1], 0, 2), ([0.1, 0.1, 0.8], 2, 2), (None, None, None)])
def test_argmax_and_threshold(spark, probs, argmax, thresholded):
    df = spark.createDataFrame([(probs,)], "p array<double>")
    row = df.select(L.argmax_class("p"), L.threshold_class("p", 0.70, 2)).first()
    assert (row[0], row[1]) == (argmax, thresholded)


def test_binary_sentiment(spark):
    df = spark.createDataFrame([("a", 0.9), ("ok", 0.5), ("ok", 0.51), ("ok", None), (None, 0.9), (" x ", 0.9)],
                               "t string, p double")
    got = [r[0] for r in df.select(L.binary_sentiment("t", "p")).collect()]
    assert got == ["NEUTRAL", "NEGATIVE", "POSITIVE", "ERROR", "NEUTRAL", "NEUTRAL"]


def test_pad_sequences(spark):
    df = spark.createDataFrame([([7, 8],), ([1, 2, 3, 4, 5, 6],), ([],)], "ids array<int>")
    got = [r[0] for r in df.select(pad_sequences("ids", 4)).collect()]
    assert got == [[0, 0, 7, 8], [3, 4, 5, 6], [0, 0, 0, 0]]
