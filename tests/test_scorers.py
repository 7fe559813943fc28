"""User-supplied models on the workers: batching, alignment and failures."""

from __future__ import annotations

import numpy as np

from pyspark.sql.types import StringType, StructField, StructType

from sentiflow.functions.udfs import score_sequences, score_with_model
from sentiflow.plans.prepare import relabel_with_scorer
from sentiflow.schemas import RAW_COMMENT
from sentiflow.session import fresh_dir
from sentiflow.sources.index import IndexSink, read_index
from sentiflow.streaming.scoring import run_stream, write_index_stream


class LengthStars:
    """A stand-in model made up for the test: stars from text length; "boom" fails."""

    cache_key = "test-length-stars"

    def __call__(self):
        def model(texts):
            if any("boom" in t for t in texts):
                raise ValueError("cannot score")
            return [{"label": f"{1 + len(t) % 5} stars", "score": 0.5} for t in texts]

        return model


class SumModel:
    """A stand-in sequence model made up for the test: probability mass from the id sum."""

    cache_key = "test-sum-model"

    def __call__(self):
        def model(ids):
            s = np.asarray(ids).sum(axis=1).astype(float)
            return np.stack([s, s * 0 + 1, s * 0 + 1], axis=1) / (s + 2)[:, None]

        return model


def test_failed_rows_are_marked_not_fatal(spark):
    df = spark.createDataFrame([("a",), ("boom",), (None,), ("abcd",)], "t string").coalesce(1)
    out = df.select(score_with_model("t", LengthStars(), batch_size=2).alias("r")).collect()
    assert [r.r.label for r in out] == ["2 stars", None, None, "5 stars"]
    assert out[1].r.error == "ValueError" and out[2].r.error is None


def test_sequence_scores_align_with_rows(spark):
    df = spark.createDataFrame([([0, 1, 2],), ([0, 0, 4],)], "p array<int>")
    got = [r[0] for r in df.select(score_sequences("p", SumModel())).collect()]
    assert np.allclose(got[0], [3 / 5, 1 / 5, 1 / 5]) and np.allclose(got[1], [4 / 6, 1 / 6, 1 / 6])


def test_relabel_with_scorer(spark):
    rows = [("p", "t", "c1", "body", 1, 1.0, "movies", "good fun here", "positive"),
            ("p", "t", "c2", "body", 1, 1.0, "movies", "", "neutral")]
    schema = StructType(RAW_COMMENT.fields + [StructField("cleaned_comment", StringType()),
                                              StructField("sentiment", StringType())])
    df = spark.createDataFrame(rows, schema)
    out = relabel_with_scorer(df, LengthStars()).collect()
    assert [(r.comment_id, r.sentiment) for r in out] == [("c1", "positive")]


def test_write_index_stream_appends_once(spark, sf001):
    root = fresh_dir(spark, "index-stream-test")
    stream = spark.readStream.schema("comment_id string, cleaned_comment string, sentiment string").parquet(
        f"{sf001}/training_corpus.parque[t]")
    sink = IndexSink("corpus", path=root)
    run_stream(write_index_stream(stream, sink, f"{root}/cp", trigger={"availableNow": True}))
    run_stream(write_index_stream(stream, sink, f"{root}/cp", trigger={"availableNow": True}))
    assert read_index(spark, sink).count() == spark.read.parquet(f"{sf001}/training_corpus.parquet").count()


class WordTokenizer:
    """A word-level tokenizer built in memory for the test (no special tokens)."""

    cache_key = "test-word-tokenizer"

    def __call__(self):
        from tokenizers import Tokenizer
        from tokenizers.models import WordLevel
        from tokenizers.pre_tokenizers import Whitespace

        vocab = {"[UNK]": 0, **{f"w{i}": i + 1 for i in range(20)}}
        tok = Tokenizer(WordLevel(vocab, unk_token="[UNK]"))
        tok.pre_tokenizer = Whitespace()
        return tok


def test_truncate_with_tokenizer(spark):
    from sentiflow.functions.udfs import truncate_with_tokenizer

    text = " ".join(f"w{i}" for i in range(12))
    df = spark.createDataFrame([(text,), ("w1  w2",), (None,)], "t string").coalesce(1)
    got = [r[0] for r in df.select(truncate_with_tokenizer("t", WordTokenizer(), max_tokens=7)).collect()]
    assert got == ["w0 w1 w2 w3 w4", "w1  w2", None]


def test_an_odd_answer_marks_its_row_only(spark):
    class Loader:
        def __call__(self):
            return lambda texts: [None if t == "odd" else {"label": "1 star", "score": 0.5} for t in texts if t != "lost"]

    df = spark.createDataFrame([("fine",), ("odd",), ("lost",), ("good",)], "t string").coalesce(1)
    rows = df.select("t", score_with_model("t", Loader()).alias("r")).collect()
    assert {r.t: (r.r.label, r.r.error is not None) for r in rows} == {
        "fine": ("1 star", False), "good": ("1 star", False), "odd": (None, True), "lost": (None, True)}


def test_reports_read_the_predictions_once(spark, sf001):
    from sentiflow.plans.corpus_jobs import compare_models

    plan = compare_models(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("model_outputs") <= 1 and plan.count("probs") and plan.count("Relation [comment_id") <= 2
