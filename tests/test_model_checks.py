"""Label errors, calibration, intervals and the recurrent classifier, against plain versions or planted facts."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiflow.functions.labels import encode_label
from sentiflow.operators.calibration import calibrate_predictions
from sentiflow.operators.evaluation import attach_truth, compare_models
from sentiflow.operators.features import fit_word_index
from sentiflow.operators.intervals import difference_interval, metrics_of
from sentiflow.operators.label_errors import find_label_errors
from sentiflow.operators.recurrent import RecurrentNetwork, RecurrentSettings, _read, fit_recurrent_classifier
from sentiflow.plans import model_checks
from sentiflow.session import fresh_dir

WORDS = {"negative": "awful dull weak", "positive": "lovely sharp strong", "neutral": "seen shown heard"}


def labelled(n: int) -> list[tuple[str, str, str]]:
    """Made-up comments whose words follow their class."""
    random_ = random.Random(n)
    rows = []
    for i in range(n):
        label = random_.choice(list(WORDS))
        words = random_.choices(WORDS[label].split(), k=3) + random_.choices("the film plot cast scene".split(), k=4)
        rows.append((f"c{i}", " ".join(random_.sample(words, 7)), label))
    return rows


def test_planted_label_errors_are_found(spark):
    rows, wrong = labelled(600), {"negative": "positive", "positive": "neutral", "neutral": "negative"}
    planted = [(i, t, wrong[c] if k % 10 == 0 else c) for k, (i, t, c) in enumerate(rows)]
    found = find_label_errors(spark.createDataFrame(planted, "comment_id string, cleaned_comment string, label string"))
    by_id = {r.comment_id: r for r in found.collect()}
    suspect = {i for i, r in by_id.items() if r.suspect}
    errors = {f"c{k}" for k in range(0, 600, 10)}
    assert len(suspect & errors) > 0.9 * len(errors) and len(suspect - errors) < 0.1 * len(errors)
    assert all(by_id[i].likely == rows[int(i[1:])][2] for i in suspect & errors)


def test_own_label_has_no_part_in_the_judgement(spark):
    rows = [*labelled(80), ("empty", None, "neutral"), ("blank", "", "positive")]
    schema = "comment_id string, cleaned_comment string, label string"
    changed = [(i, t, "negative" if i == "empty" else c) for i, t, c in rows]
    before, after = ({r.comment_id: r.probs for r in find_label_errors(spark.createDataFrame(x, schema)).collect()}
                     for x in (rows, changed))
    assert before["empty"] == after["empty"] and before != after
    assert find_label_errors(spark.createDataFrame([], schema)).count() == 0


def never_falling(points: dict[float, tuple[int, int]]) -> dict[float, Fraction]:
    """The least-squares function by its definition: the greatest of the least mean of ranges around a place."""
    keys = sorted(points)

    def mean(a: int, b: int) -> Fraction:
        return Fraction(sum(points[k][1] for k in keys[a:b]), sum(points[k][0] for k in keys[a:b]))

    return {k: max(min(mean(a, b) for b in range(i + 1, len(keys) + 1)) for a in range(i + 1)) for i, k in enumerate(keys)}


def test_calibration_equals_the_definition(spark):
    random_ = random.Random(4)
    rows = []
    for i in range(400):
        top = random_.choice([0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.8, 0.9, 0.95])
        truth = random_.choice([0, 0, 1, 2]) if random_.random() > top / 2 else 0
        rows.append((f"c{i}", random_.choice("ab"), [top, (1 - top) / 2, (1 - top) / 2], truth if i % 9 else None))
    # Seven of ten right; a confidence between known ones; one beyond them; a model without any truth.
    rows += [(f"s{i}", "seven", [0.6, 0.2, 0.2], 0 if i < 7 else 1) for i in range(10)]
    rows += [("t0", "seven", [0.8, 0.1, 0.1], 0), ("t1", "seven", [0.7, 0.2, 0.1], None), ("t2", "seven", [0.99, 0.01, 0.0], None),
             ("u0", "untold", [0.9, 0.1, 0.0], None)]
    found = {r.comment_id: r for r in calibrate_predictions(spark.createDataFrame(
        rows, "comment_id string, model string, probs array<double>, truth int")).collect()}
    for model in "ab":
        points: dict[float, tuple[int, int]] = {}
        for i, m, probs, truth in rows:
            if m == model and truth is not None:
                n, right = points.get(probs[0], (0, 0))
                points[probs[0]] = n + 1, right + (truth == 0)
        want = never_falling(points)
        for i, m, probs, _ in rows:
            if m == model:
                assert found[i].calibrated == float(want[probs[0]]) and found[i].pred == (0 if want[probs[0]] >= Fraction(7, 10) else 2)
    assert (found["s0"].calibrated, found["s0"].pred) == (0.7, 0)
    assert found["t1"].calibrated == pytest.approx(0.85) and found["t2"].calibrated == 1.0
    assert found["u0"].calibrated is None and found["u0"].pred is None


def test_calibration_lowers_the_error_on_other_comments(spark, sf01):
    """Fitted on half of the comments, measured on the other half in tenths of confidence."""
    outputs = spark.read.parquet(f"{sf01}/model_outputs.parquet").where("probs IS NOT NULL")
    truth = spark.read.parquet(f"{sf01}/training_corpus.parquet").groupBy("comment_id").agg(F.first("sentiment").alias("s"))
    rows = outputs.join(truth.select("comment_id", encode_label("s").alias("known")), "comment_id").where("known IS NOT NULL")
    half = F.crc32("comment_id") % 2 == 0
    found = calibrate_predictions(rows.withColumn("truth", F.when(half, F.col("known")))).where("truth IS NULL").toPandas()
    right = np.array([int(np.argmax(p)) for p in found.probs]) == found.known

    def error(chance) -> float:
        return sum(abs((chance[b] - right[b]).sum()) for b in [np.floor(chance * 10) == k for k in range(11)]) / len(right)

    assert error(found.calibrated) < error(found.confidence)


def test_intervals_cover_the_difference(spark):
    """Samples with a known difference: about 95% of the intervals hold it."""
    random_ = np.random.default_rng(9)
    chances = random_.dirichlet(np.ones(27)).reshape(3, 3, 3)
    true = metrics_of(chances.sum(axis=1) * 1e9) - metrics_of(chances.sum(axis=2) * 1e9)
    inside, trials = np.zeros(2), 60
    for _ in range(trials):
        cells = random_.multinomial(400, chances.ravel()).reshape(3, 3, 3)
        rows = [tuple(map(int, c)) for c, n in np.ndenumerate(cells) for _ in range(n)]
        found = difference_interval(spark.createDataFrame(rows, "truth int, a int, b int"), "a", "b", draws=10_000).collect()
        inside += [r.lower <= t <= r.upper for r, t in zip(found, true)]
    assert (inside > 0.85 * trials).all()


def test_interval_metrics_equal_the_report(spark, sf01):
    found = {r.metric: r for r in model_checks.model_difference_interval(spark, sf01).collect()}
    assert found["accuracy"].lower < found["accuracy"].difference < found["accuracy"].upper
    assert found["accuracy"].comments > 0
    # On comments that both models judged, the metrics are those of the report.
    outputs = spark.read.parquet(f"{sf01}/model_outputs.parquet").where("probs IS NOT NULL")
    both = outputs.groupBy("comment_id").count().where("count = 2").select("comment_id")
    rows = attach_truth(outputs.join(both, "comment_id"), spark.read.parquet(f"{sf01}/training_corpus.parquet"))
    report = compare_models(rows).where("mode = 'threshold'").collect()
    for name, metric in (("accuracy", "accuracy"), ("macro avg", "macro_f1")):
        for row in report:
            if row["class"] == name:
                assert found[metric][row.model] == pytest.approx(row.f1)
    assert [tuple(r)[1:] for r in difference_interval(spark.createDataFrame([], "truth int, a int, b int"), "a", "b").collect()] \
        == [(0, *[None] * 5)] * 2


def test_gradients_equal_differences():
    network = RecurrentNetwork.fresh(RecurrentSettings(embedding=4, hidden=5), 9)
    random_ = np.random.default_rng(1)
    ids, labels = random_.integers(0, 9, (6, 7)), random_.integers(0, 3, 6)
    ids[:3, :3] = 0

    def loss() -> float:
        return -np.log(network.read(ids)[0][np.arange(6), labels]).mean()

    for name, (rows, slope) in network.slopes(ids, labels).items():
        weights, dense = network.weights[name], np.zeros_like(network.weights[name])
        dense[rows] = slope
        for place in random_.choice(weights.size, min(20, weights.size), replace=False):
            kept = weights.flat[place]
            weights.flat[place] = kept + 1e-5
            above = loss()
            weights.flat[place] = kept - 1e-5
            below = loss()
            weights.flat[place] = kept
            assert dense.flat[place] == pytest.approx((above - below) / 2e-5, abs=1e-7)


def test_learners_side_by_side_learn_as_alone():
    """Each of several learners takes the steps that it would take with its rows alone."""
    random_, settings = np.random.default_rng(2), RecurrentSettings(embedding=4, hidden=5, batch=4, hidden_words=0)
    ids, labels = random_.integers(1, 9, (6, 7)), random_.integers(0, 3, 6)
    ids[1, :5], ids[4] = 0, 0
    together = RecurrentNetwork.fresh(settings, 9)
    together.learn(ids, labels, [0], learners=4)
    alone, dealt = [], np.random.default_rng([0]).permutation(6)
    for k in range(4):
        one = RecurrentNetwork.fresh(settings, 9)
        one.learn(ids[dealt[k::4]], labels[dealt[k::4]], [0])
        alone.append(one.flat())
    assert np.allclose(together.flat(), np.mean(alone, axis=0), atol=1e-5)


def test_padding_costs_no_steps():
    """One long text among short ones doesn't make the short ones as long."""
    network = RecurrentNetwork.fresh(RecurrentSettings(embedding=4, hidden=5), 9)
    ids = np.zeros((1, 32, 60), int)
    ids[:, :, -2:], ids[:, 0] = 3, 4
    _, (_, steps, words, *_) = _read({k: v[None] for k, v in network.weights.items()}, ids)
    assert len(steps) == 60 and words.size == 60 + 31 * 2


def test_recurrent_classifier_reads_word_order(spark):
    """Made-up texts of equal words whose class only their order tells."""
    rows = [(f"{t} {end}", label) for _, t, _ in labelled(150) for end, label in (("great not bad", 1), ("bad not great", 0))]
    table = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], "comment_id string, cleaned_comment string, label int")
    index = fit_word_index(table).checkpoint()
    settings = RecurrentSettings(length=12, embedding=8, hidden=8, rounds=8, rate=0.02)
    network, report = fit_recurrent_classifier(table, index, settings)
    first = report.first()
    assert (first.rows_fit, first.rows_validation) == (270, 30) and first.val_accuracy >= 0.95
    again, _ = fit_recurrent_classifier(table.repartition(3), index, settings)
    assert np.allclose(network.flat(), again.flat(), atol=1e-5)
    path = fresh_dir(spark, "recurrent-test")
    network.save(spark, path, index)
    loaded, words = RecurrentNetwork.load(spark, path)
    assert loaded.settings == settings and words.count() == index.count()
    assert all(np.array_equal(loaded.weights[k], v) for k, v in network.weights.items())
