"""Neural word-sequence classifier.

The classifier reads padded word ids and gives three class probabilities. Each
id has a 100-dimensional vector, a text is the mean of its ids' vectors, and a
hidden layer of 64 units leads from there to the classes. Word order is lost;
``recurrent`` keeps it. With ``encoder="bag"`` a text is the sum of the vectors
of its ids among the ``bag_size`` most frequent ones, so that it is read by its
word counts. Vectors and layers are learned together, in tasks that each hold
their part of the rows, see ``networks``. A model trained elsewhere can be
scored with ``sentiflow.functions.udfs.score_sequences``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.lookup import row_sums
from sentiflow.operators.features import encode_sequences, pad_sequences
from sentiflow.operators.networks import WordNetwork, fit_in_rounds
from sentiflow.operators.sampling import shuffle_rows


def training_partitions(rows: int) -> int:
    """Parts of the rows that are trained on side by side.

    They follow from the number of rows alone, so that a seed gives one model
    on any cluster. More rows mean more parts as well as more rows in each.
    """
    return max(min(8, math.ceil(rows / 1000)), math.ceil(math.sqrt(rows / 1000)))


@dataclass(frozen=True)
class NeuralSettings:
    """Shape and training settings of the sequence classifier."""

    num_words: int = 20000
    length: int = 60
    encoder: str = "embedding"
    bag_size: int = 1000
    embedding: int = 100
    hidden: int = 64
    classes: int = 3
    rounds: int = 10
    batch: int = 32
    largest_batch: int = 256
    rate: float = 0.004
    decay: float = 1e-2
    hidden_words: float = 0.3
    seed: int = 42


@dataclass
class NeuralNetwork(WordNetwork):
    """Weights by name: word vectors, the hidden layer and the readout, each layer with its bias."""

    kind = NeuralSettings

    @classmethod
    def fresh(cls, s: NeuralSettings, words: int) -> NeuralNetwork:
        random = np.random.default_rng(s.seed)
        return cls(s, {"vectors": random.normal(0, 0.1, (words, s.embedding)),
                       "hidden": random.normal(0, 1 / math.sqrt(s.embedding), (s.embedding, s.hidden)),
                       "hidden_bias": np.zeros((1, s.hidden)),
                       "readout": random.normal(0, 1 / math.sqrt(s.hidden), (s.hidden, s.classes)),
                       "shares": np.zeros((1, s.classes))})

    def forward(self, weights: dict[str, np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, tuple]:
        learners, rows, _ = ids.shape
        bag = self.settings.encoder == "bag"
        there = (ids > 0) & (ids <= self.settings.bag_size) if bag else ids > 0
        words = (ids + np.arange(learners)[:, None, None] * weights["vectors"].shape[1])[there]
        lengths = there.sum(axis=2).ravel()
        vectors = weights["vectors"].reshape(-1, weights["vectors"].shape[2])
        share = (np.ones(len(lengths)) if bag else 1 / np.maximum(1, lengths))[:, None].astype(vectors.dtype)
        text = row_sums(vectors[words], np.concatenate([[0], np.cumsum(lengths)])).astype(vectors.dtype) * share
        text = text.reshape(learners, rows, -1)
        hidden = np.tanh(text @ weights["hidden"] + weights["hidden_bias"])
        score = hidden @ weights["readout"] + weights["shares"]
        chance = np.exp(score - score.max(axis=2, keepdims=True))
        order = np.broadcast_to(np.arange(rows), (learners, rows))
        return chance / chance.sum(axis=2, keepdims=True), (order, words, lengths, share, text, hidden)

    def backward(self, weights: dict[str, np.ndarray], ids: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        error, (_, words, lengths, share, text, hidden) = self.forward(weights, ids)
        error -= labels[:, :, None] == np.arange(error.shape[2])
        counted = labels >= 0
        error *= (counted / np.maximum(1, counted.sum(axis=1, keepdims=True)))[:, :, None].astype(error.dtype)
        back = error @ weights["readout"].transpose(0, 2, 1) * (1 - hidden * hidden)
        to_text = (back @ weights["hidden"].transpose(0, 2, 1)).reshape(len(lengths), -1) * share
        place = np.argsort(words, kind="stable")
        used, first = np.unique(words[place], return_index=True)
        to_words = to_text[np.repeat(np.arange(len(lengths)), lengths)[place]]
        return {"vectors": np.add.reduceat(to_words, first, axis=0) if len(used) else to_words,
                "hidden": text.transpose(0, 2, 1) @ back, "hidden_bias": back.sum(axis=1, keepdims=True),
                "readout": hidden.transpose(0, 2, 1) @ error, "shares": error.sum(axis=1, keepdims=True)}, used


def with_padded_ids(df: DataFrame, word_index: DataFrame, s: NeuralSettings, text_col: str,
                    keep: list[str]) -> DataFrame:
    """Encode and pad each text, keeping ``keep`` columns."""
    enc = encode_sequences(df, word_index, text_col, s.num_words, keep=keep)
    return enc.withColumn("padded", pad_sequences("ids", s.length))


def fit_neural(train: DataFrame, s: NeuralSettings, label_col: str = "label") -> NeuralNetwork:
    """Fit on rows with ``padded`` ids and a label (repeated rows count each time)."""
    network = NeuralNetwork.fresh(s, s.num_words)
    count = train.count()
    if not count:
        return network
    # Few rows are learned in small batches, so that there are steps enough.
    parts = training_partitions(count)
    network.settings = replace(s, batch=max(s.batch, min(s.largest_batch, count // parts // 64)))
    placed = shuffle_rows(train.select("padded", F.col(label_col).alias("label")), s.seed)
    return fit_in_rounds(network, placed, parts)


def predict_neural(network: NeuralNetwork, df: DataFrame) -> DataFrame:
    """Add ``probs`` (class order 0, 1, 2) and ``pred`` from ``padded`` ids."""
    return (df.withColumn("probs", network.probabilities("padded"))
            .withColumn("pred", (F.array_position("probs", F.array_max("probs")) - 1).cast("int")))
