"""Networks that read word ids, trained in tasks that each hold their part of the rows.

In every round, each task starts from the same weights and learns from its own
rows, and the weights they arrive at are averaged. More rows mean more tasks as
well as more rows in each. A task with many rows may share them out among several
learners, whose small batches are computed together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.lookup import list_column
from sentiflow.operators.features import OOV_INDEX

#: Weights travel in pieces of this many numbers.
PIECE = 1 << 16


@dataclass
class WordNetwork:
    """Weights by name, and how to learn them; ``vectors`` has one row per word id.

    A kind of network says how its settings are made (``kind``), how it starts
    (``fresh``), and how it reads texts and finds its gradients. In ``forward``
    and ``backward``, weights, ids and labels have a first axis, the learner.
    """

    settings: object
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    kind: ClassVar[type]

    def forward(self, weights: dict[str, np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Class probabilities of sequences, and first among the rest, in which order they are."""
        raise NotImplementedError

    def backward(self, weights: dict[str, np.ndarray], ids: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of each learner's mean logarithmic loss, and the word vectors that have one.

        Vectors are numbered through all learners. A text with label -1 doesn't count.
        """
        raise NotImplementedError

    def read(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class probabilities of padded sequences, and the order in which they were read."""
        chance, (order, *_) = self.forward({k: v[None] for k, v in self.weights.items()}, ids[None])
        out = np.empty_like(chance[0])
        out[order[0]] = chance[0]
        return out, order[0]

    def slopes(self, ids: np.ndarray, labels: np.ndarray) -> dict[str, tuple]:
        """Gradients of the mean logarithmic loss: which rows of the weights have one, and what it is."""
        out, used = self.backward({k: v[None] for k, v in self.weights.items()}, ids[None], labels[None])
        return {k: (used, v) if k == "vectors" else (slice(None), v[0]) for k, v in out.items()}

    def learn(self, ids: np.ndarray, labels: np.ndarray, seed: list[int], learners: int = 1) -> None:
        """One pass over the rows in small batches, with steps scaled to each weight's usual slope.

        Some words are hidden in each pass, so that no text is learned by heart.
        Several learners start from the same weights, share the rows out and
        take their steps at the same time; the weights become their mean.
        """
        s, random = self.settings, np.random.default_rng(seed)
        order = random.permutation(len(ids))
        ids = np.where((ids > 0) & (random.random(ids.shape) < s.hidden_words), OOV_INDEX, ids)
        weights = {k: np.repeat(v[None].astype(np.float32), learners, axis=0) for k, v in self.weights.items()}
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
        for step, at in enumerate(range(0, len(order), s.batch * learners), 1):
            part = order[at:at + s.batch * learners]
            # The last rows may not suffice for all learners; those without a row take no step.
            places = np.full((learners, -(-len(part) // learners)), -1)
            places.T.flat[:len(part)] = part
            took = places[:, 0] >= 0
            there = places >= 0
            slopes, used = self.backward(weights, ids[places] * there[:, :, None], np.where(there, labels[places], -1))
            for name, slope in slopes.items():
                values, mean, square = (x.reshape(-1, x.shape[2]) if name == "vectors" else x for x in (weights[name], *moments[name]))
                rows = used if name == "vectors" else took
                slope = slope if name == "vectors" else slope[took]
                usual, spread, now = mean[rows], square[rows], values[rows]
                usual += 0.1 * (slope - usual)
                spread += 0.01 * (slope ** 2 - spread)
                mean[rows], square[rows] = usual, spread
                change = usual / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
                values[rows] = now - s.rate * (change + s.decay * now)
        self.weights = {k: v.mean(axis=0, dtype=np.float64) for k, v in weights.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.weights.values()]).astype(np.float32)

    def with_weights(self, flat: np.ndarray) -> WordNetwork:
        """The same network with other weights, given in the order of ``flat``."""
        ends = np.cumsum([v.size for v in self.weights.values()])[:-1]
        parts = np.split(flat.astype(np.float64), ends)
        return replace(self, weights={k: p.reshape(v.shape) for (k, v), p in zip(self.weights.items(), parts)})

    def probabilities(self, padded: str) -> Column:
        """Class probabilities of a column of padded word ids."""
        @F.arrow_udf("array<double>")
        def judge(column: pa.Array) -> pa.Array:
            ids = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
            parts = [self.read(ids[at:at + 1024])[0] for at in range(0, len(ids), 1024)]
            return list_column(np.concatenate([np.zeros((0, self.settings.classes)), *parts]))

        return judge(padded)

    def save(self, spark: SparkSession, path: str, word_index: DataFrame) -> None:
        """Write the weights, the word index and the settings, sequence length included."""
        table = pa.table({"name": list(self.weights), "shape": pa.array([v.shape for v in self.weights.values()], pa.list_(pa.int32())),
                          "numbers": pa.array([v.ravel() for v in self.weights.values()], pa.list_(pa.float64()))})
        spark.createDataFrame(table).write.mode("overwrite").parquet(f"{path}/weights")
        word_index.write.mode("overwrite").parquet(f"{path}/word_index")
        spark.createDataFrame([(json.dumps(asdict(self.settings)),)], "json string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> tuple[WordNetwork, DataFrame]:
        """The network and word index that ``save`` wrote."""
        weights = {r.name: np.array(r.numbers).reshape(r["shape"]) for r in spark.read.parquet(f"{path}/weights").collect()}
        settings = cls.kind(**json.loads(spark.read.text(f"{path}/meta").first()[0]))
        return cls(settings, weights), spark.read.parquet(f"{path}/word_index")


def _averaged(group: pa.Table) -> pa.Table:
    """The mean of a piece of the weights over all tasks, each by its rows; the order of summing is fixed."""
    group = group.sort_by("task")
    rows = group.column("rows").to_numpy().astype(float)
    pieces = group.column("numbers").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    mean = (rows[:, None] * pieces).sum(axis=0) / rows.sum()
    return pa.table({"piece": group.column("piece")[:1], "numbers": list_column(mean[None, :])})


def fit_in_rounds(network: WordNetwork, rows: DataFrame, tasks: int, rows_per_learner: int | None = None,
                  most_learners: int = 1) -> WordNetwork:
    """Train on rows with ``position`` (unique), ``padded`` ids and a ``label`` id, for ``settings.rounds`` rounds.

    The same rows, settings, positions and number of tasks give the same network.
    With ``rows_per_learner``, a task has a learner for so many rows, up to ``most_learners``.
    """
    seed = network.settings.seed
    dealt = rows.select("position", "padded", "label").repartition(tasks, "position").sortWithinPartitions("position").checkpoint()
    for turn in range(network.settings.rounds):
        start = network.with_weights(network.flat())

        def learn(batches: Iterator[pa.RecordBatch], start: WordNetwork = start, turn: int = turn) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
            if table is None:
                return
            own = replace(start)
            ids = table.column("padded").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
            task = table.column("position")[0].as_py()
            learners = min(most_learners, max(1, table.num_rows // rows_per_learner)) if rows_per_learner else 1
            own.learn(ids, table.column("label").to_numpy(), seed=[seed, turn, task], learners=learners)
            flat = own.flat()
            for k in range(0, len(flat), PIECE):
                yield pa.record_batch([pa.array([k // PIECE]), pa.array([task]), pa.array([table.num_rows]),
                                       list_column(flat[None, k:k + PIECE])], names=["piece", "task", "rows", "numbers"])

        pieces = dealt.mapInArrow(learn, "piece long, task long, rows long, numbers array<float>")
        # The weights, once, whatever the number of tasks.
        means = pieces.groupBy("piece").applyInArrow(_averaged, "piece long, numbers array<double>").toArrow().sort_by("piece")
        network = network.with_weights(means.column("numbers").combine_chunks().flatten().to_numpy())
    return network
