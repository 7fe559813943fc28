"""A sentiment classifier that reads words in order: a gated recurrent network.

Every word id has a vector. Reading a text word by word, the network decides how
much of what it remembers to keep and what to add; the classes follow from its
last and its mean state. It is trained in tasks that each hold their part of the
rows, see ``networks``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.operators.features import encode_sequences, pad_sequences
from sentiflow.operators.networks import WordNetwork, fit_in_rounds
from sentiflow.operators.sampling import shuffle_rows

#: A task has one learner for this many rows, up to a number whose weights fit a worker easily.
ROWS_PER_LEARNER = 1000
MAX_LEARNERS = 16


@dataclass(frozen=True)
class RecurrentSettings:
    """Shape and training settings of the network."""

    num_words: int = 20_000
    length: int = 60
    embedding: int = 32
    hidden: int = 32
    classes: int = 3
    rounds: int = 15
    batch: int = 32
    rate: float = 0.004
    decay: float = 1e-2
    hidden_words: float = 0.3
    seed: int = 42


def _by_gate(matrix: np.ndarray, size: int) -> np.ndarray:
    """Weights of several gates side by side, taken apart: the gate becomes the first axis."""
    return np.ascontiguousarray(np.moveaxis(matrix.reshape(*matrix.shape[:-1], -1, size), -2, 0))


def _side_by_side(gates: np.ndarray) -> np.ndarray:
    """What ``_by_gate`` took apart, put together."""
    return np.moveaxis(gates, 0, -2).reshape(*gates.shape[1:-1], -1)


def _read(w: dict[str, np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Class probabilities of sequences, and what the gradients need.

    Weights and ids have a first axis, the learner. Each learner's texts are
    ordered by length, and a step covers only those that have begun, so that
    padding costs nothing. The probabilities are in that order, too.
    """
    size, kind = w["candidate"].shape[-1], w["vectors"].dtype
    ids = np.take_along_axis(ids, np.argsort(ids > 0, axis=2, kind="stable"), axis=2)
    lengths = (ids > 0).sum(axis=2)
    order = np.argsort(-lengths, axis=1, kind="stable")
    ids, lengths = np.take_along_axis(ids, order[:, :, None], axis=1), np.take_along_axis(lengths, order, axis=1)
    learners, rows, length = ids.shape
    longest = int(lengths.max(initial=0))
    begun = (lengths[:, :, None] >= np.arange(longest, 0, -1)).sum(axis=1).max(axis=0)
    steps = list(pairwise([0, *np.cumsum(begun).tolist()]))
    words = ids[:, :, length - longest:].transpose(0, 2, 1)[:, np.arange(rows) < begun[:, None]]
    waiting = words == 0
    words = words + np.arange(learners)[:, None] * w["vectors"].shape[1]
    vectors = w["vectors"].reshape(-1, w["vectors"].shape[2])[words]
    # To keep, to recall, and the new state.
    heard = vectors @ _by_gate(w["word"], size)
    heard += _by_gate(w["bias"], size)[:, :, None]
    heard[0][waiting] = 100  # Keeps the state whole.
    from_state = _by_gate(w["gates"], size)
    state, total = np.zeros((2, learners, rows, size), kind)
    before = np.empty((learners, words.shape[1], size), kind)
    for a, b in steps:
        now, gates, new = state[:, :b - a], heard[:2, :, a:b], heard[2, :, a:b]
        before[:, a:b] = now
        gates += now @ from_state
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        new += (gates[1] * now) @ w["candidate"]
        np.tanh(new, out=new)
        now += (1 - gates[0]) * (new - now)
        total[:, :b - a] += now
    seen = np.maximum(1, lengths)[:, :, None].astype(kind)
    summary = np.concatenate([state, total / seen], axis=2)
    score = summary @ w["readout"] + w["shares"][:, None]
    chance = np.exp(score - score.max(axis=2, keepdims=True))
    return chance / chance.sum(axis=2, keepdims=True), (order, steps, words, vectors, heard, before, seen, summary)


def _slopes(w: dict[str, np.ndarray], ids: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of each learner's mean logarithmic loss, and the word vectors that have one.

    Vectors are numbered through all learners. A text with label -1 doesn't count.
    """
    size = w["candidate"].shape[-1]
    error, (order, steps, words, vectors, heard, before, seen, summary) = _read(w, ids)
    labels = np.take_along_axis(labels, order, axis=1)[:, :, None]
    error -= labels == np.arange(error.shape[2])
    error *= (labels >= 0) / np.maximum(1, (labels >= 0).sum(axis=1, keepdims=True)).astype(error.dtype)
    back = error @ w["readout"].transpose(0, 2, 1)
    later, each, slope = back[:, :, :size].copy(), back[:, :, size:] / seen, np.empty_like(heard)
    to_state = np.ascontiguousarray(_by_gate(w["gates"], size).swapaxes(2, 3))
    to_recalled = np.ascontiguousarray(w["candidate"].swapaxes(1, 2))
    for a, b in reversed(steps):
        old, (keep, recall, new), (to_keep, to_recall, to_new) = before[:, a:b], heard[:, :, a:b], slope[:, :, a:b]
        here = later[:, :b - a]
        here += each[:, :b - a]
        added = here * (1 - keep)
        here -= added
        np.multiply(added, 1 - new * new, out=to_new)
        through = (to_new @ to_recalled) * recall
        added *= keep
        np.multiply(added, old - new, out=to_keep)
        np.multiply(through * old, 1 - recall, out=to_recall)
        here += through
        here += to_keep @ to_state[0]
        here += to_recall @ to_state[1]
    spread = sum(slope @ _by_gate(w["word"], size).swapaxes(2, 3)).reshape(-1, vectors.shape[2])
    place = np.argsort(words, axis=None, kind="stable")
    used, first = np.unique(words.ravel()[place], return_index=True)
    return {"readout": summary.transpose(0, 2, 1) @ error, "shares": error.sum(axis=1),
            "gates": _side_by_side(before.transpose(0, 2, 1) @ slope[:2]),
            "candidate": (heard[1] * before).transpose(0, 2, 1) @ slope[2],
            "word": _side_by_side(vectors.transpose(0, 2, 1) @ slope), "bias": _side_by_side(slope.sum(axis=2)),
            "vectors": np.add.reduceat(spread[place], first, axis=0) if len(used) else spread}, used


@dataclass
class RecurrentNetwork(WordNetwork):
    """Weights by name: word vectors, gates and candidate (from the word, from the state), and the readout."""

    kind = RecurrentSettings
    forward = staticmethod(_read)
    backward = staticmethod(_slopes)

    @classmethod
    def fresh(cls, s: RecurrentSettings, words: int) -> RecurrentNetwork:
        random = np.random.default_rng(s.seed)

        def drawn(rows: int, columns: int) -> np.ndarray:
            return random.normal(0, 1 / math.sqrt(rows), (rows, columns))

        return cls(s, {"vectors": random.normal(0, 0.1, (words, s.embedding)), "word": drawn(s.embedding, 3 * s.hidden),
                       "bias": np.zeros(3 * s.hidden), "gates": drawn(s.hidden, 2 * s.hidden),
                       "candidate": drawn(s.hidden, s.hidden), "readout": drawn(2 * s.hidden, s.classes),
                       "shares": np.zeros(s.classes)})


def fit_recurrent(rows: DataFrame, words: int, settings: RecurrentSettings) -> RecurrentNetwork:
    """Train on rows with ``position`` (unique), ``padded`` ids below ``words``, and a ``label`` id.

    The same rows, settings and positions give the same network. Without rows
    the network stays as it is drawn.
    """
    network = RecurrentNetwork.fresh(settings, words)
    count = rows.count()
    if not count:
        return network
    return fit_in_rounds(network, rows, math.ceil(math.sqrt(count / 100)), ROWS_PER_LEARNER, MAX_LEARNERS)


def fit_recurrent_classifier(rows: DataFrame, word_index: DataFrame, settings: RecurrentSettings = RecurrentSettings(),
                             held_out: float = 0.1) -> tuple[RecurrentNetwork, DataFrame]:
    """Train on all but the last rows of a seeded shuffle, and report on those.

    ``rows`` have ``cleaned_comment`` and a ``label`` id; repeated rows count
    each time. The report has ``rows_fit``, ``rows_validation`` and
    ``val_accuracy`` (null without validation rows).
    """
    placed = shuffle_rows(rows.select("cleaned_comment", "label"), settings.seed)
    data = (encode_sequences(placed, word_index, num_words=settings.num_words, keep=["position", "label"])
            .withColumn("padded", pad_sequences("ids", settings.length)).checkpoint())
    cut = math.floor(data.count() * (1000 - round(1000 * held_out)) / 1000)
    words = min(settings.num_words, (word_index.agg(F.max("idx")).first()[0] or 1) + 1)
    network = fit_recurrent(data.where(F.col("position") < cut), words, settings)
    probs = data.where(F.col("position") >= cut).withColumn("probs", network.probabilities("padded"))
    right = F.array_position("probs", F.array_max("probs")) - 1 == F.col("label")
    return network, probs.agg(F.lit(cut).cast("long").alias("rows_fit"), F.count(F.lit(1)).alias("rows_validation"),
                              F.avg(right.cast("double")).alias("val_accuracy"))
