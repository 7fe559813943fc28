"""Quality scores from a kernel model over statistics of each text.

A text becomes a short row of numbers: how long it and its words are, what its
characters are, how much it repeats. Random cosine features approximate a
Gaussian kernel over these rows, and ridge regression on them is fitted from
sums that partitions add up, so that every labelled document counts and none
is collected. An increasing step function then turns its answers into
probabilities; it is fitted on answers of models that did not see the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.tables import append_columns
from sentiflow.llm.words import LOWER, SPACED, text_blocks, word_hashes

FEATURES = 256
#: Width of the kernel, in standard deviations of a statistic.
KERNEL_WIDTH = 6.0
RIDGE = 1e-3
#: Parts of the labelled documents, each answered by a model of the others.
FOLDS = 4
#: Steps between 0 and 1 in which answers are counted for calibration.
STEPS = 1000

_BYTES = np.arange(256)
_LETTER = ((LOWER >= 0x61) & (LOWER <= 0x7A)) | (_BYTES >= 0xC0)  # one byte of every letter beyond ASCII
_KINDS = np.stack([
    _BYTES & 0xC0 != 0x80,  # characters
    _LETTER,
    (_BYTES >= 0x41) & (_BYTES <= 0x5A),
    (_BYTES >= 0x30) & (_BYTES <= 0x39),
    np.isin(_BYTES, [*b".,;:?'\"-()"]),
    (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_LETTER & ~((_BYTES >= 0x30) & (_BYTES <= 0x39)) & ~np.isin(_BYTES, [*b".,;:?'\"-()"]),
    _BYTES == 0x0A,
]).astype(np.int64)
STATISTICS = ["length", "letters", "capitals", "digits", "marks", "symbols", "lines", "words", "word_length",
              "distinct_words", "commonest_word", "repeated_words", "byte_entropy"]


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text; an empty one has zeros."""
    count = len(offsets) - 1
    text = np.repeat(np.arange(count), np.diff(offsets))
    bytes_of = np.bincount(text * 256 + data, minlength=256 * count).reshape(count, 256)
    chars, letters, capitals, digits, marks, symbols, lines = (bytes_of @ _KINDS.T).T
    words, among = word_hashes(data, offsets, SPACED)
    n = np.diff(among)
    owner = np.repeat(np.arange(count), n)
    # Equal words of a text lie side by side.
    order = np.lexsort((words, owner))
    new = np.append(True, (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1]))[:len(words)]
    begin = np.flatnonzero(new)
    times = np.diff(np.append(begin, len(words)))
    commonest = np.zeros(count, np.int64)
    np.maximum.at(commonest, owner[order][begin], times)
    same = np.append(False, (words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))[:len(words)]
    share = bytes_of / np.maximum(1, bytes_of.sum(axis=1, keepdims=True))
    some, whole = np.maximum(1, n), np.maximum(1, chars)
    return np.column_stack([
        np.log1p(chars), letters / whole, capitals / np.maximum(1, letters), digits / whole, marks / whole, symbols / whole,
        lines / whole, np.log1p(n), np.log1p(chars / some), np.bincount(owner[order][begin], minlength=count) / some,
        commonest / some, np.bincount(owner[same], minlength=count) / some,
        -(share * np.log(np.maximum(share, 1e-12))).sum(axis=1)])


def add_statistics(docs: DataFrame, text_col: str = "text", into: str = "statistics") -> DataFrame:
    """Add the statistics of every whole text as an array; null texts count as empty."""
    def compute(columns: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for column in columns:
            rows = np.concatenate([np.zeros((0, len(STATISTICS))),
                                   *(text_statistics(data, offsets) for _, data, offsets in text_blocks(column))])
            yield [pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))]

    return append_columns(docs, text_col, [T.StructField(into, T.ArrayType(T.DoubleType()))], compute)


@dataclass(frozen=True)
class QualityModel:
    """Scales of the statistics, weights of the cosine features, and what an answer means."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # a column for each fold's model, then one for all documents
    answers: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(13)
        waves = random.normal(0, 1 / KERNEL_WIDTH, (len(self.mean), FEATURES))
        shifts = random.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((statistics - self.mean) / self.spread, -10, 10)
        return np.column_stack([np.ones(len(scaled)), np.sqrt(2 / FEATURES) * np.cos(scaled @ waves + shifts)])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights[:, -1], self.answers, self.chances)


def matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def increasing(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest values, by weighted squares, that never fall: neighbours that do are merged to their mean."""
    merged: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        merged.append([value, weight, 1])
        while len(merged) > 1 and merged[-2][0] >= merged[-1][0]:
            value, weight, n = merged.pop()
            last = merged[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1], last[2] = last[1] + weight, last[2] + n
    return np.repeat([m[0] for m in merged], [m[2] for m in merged])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                statistics_col: str = "statistics") -> QualityModel | None:
    """A model of all labelled documents; None without any.

    ``docs`` has the statistics of its texts. Labels other than 0 and 1 and
    rows without an id are left out; an id with several labels has the lowest.
    """
    labels = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("double").alias("label")))
    fold = F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold")
    rows = (docs.select(F.col(id_col).alias("id"), F.col(statistics_col).alias("statistics"))
            .join(labels, "id").select(fold, "label", "statistics"))

    def each(summary) -> Column:
        return F.array(*[summary(F.col("statistics")[i]) for i in range(len(STATISTICS))])

    scales = rows.agg(F.count("*").alias("n"), each(F.mean).alias("mean"), each(F.stddev_pop).alias("spread")).first()
    if not scales.n:
        return None
    model = QualityModel(np.array(scales["mean"]), np.maximum(scales.spread, 1e-6), np.zeros((FEATURES + 1, FOLDS + 1)),
                         np.zeros(1), np.zeros(1))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if not batch.num_rows:
                continue
            found, folds = model.features(matrix_of(batch.column("statistics"))), batch.column("fold").to_numpy()
            both = np.column_stack([found, batch.column("label").to_numpy()])
            for k in range(FOLDS):
                sums[k] += found[folds == k].T @ both[folds == k]
        flat = sums.reshape(-1, FEATURES + 2)
        ends = pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32())
        yield pa.record_batch([pa.array(np.arange(len(flat))), pa.ListArray.from_arrays(ends, pa.array(flat.ravel()))],
                              names=["row", "sums"])

    def total(group: pa.Table) -> pa.Table:
        sums = matrix_of(group.column("sums").combine_chunks()).sum(axis=0)
        return pa.table({"row": group.column("row")[:1], "sums": pa.array([sums.tolist()])})

    # The driver gets one row of the equations at a time from each group, whatever the number of documents.
    parts = rows.mapInArrow(add_up, "row long, sums array<double>").groupBy("row").applyInArrow(total, "row long, sums array<double>")
    equations = np.zeros((FOLDS * (FEATURES + 1), FEATURES + 2))
    for row in parts.collect():
        equations[row.row] = row.sums
    equations = equations.reshape(FOLDS, FEATURES + 1, FEATURES + 2)
    for k in range(FOLDS + 1):
        known = equations.sum(axis=0) - (equations[k] if k < FOLDS else 0)
        penalty = RIDGE * max(1.0, known[0, 0]) * np.eye(FEATURES + 1) / FEATURES
        model.weights[:, k] = np.linalg.solve(known[:, :-1] + penalty, known[:, -1])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = model.features(matrix_of(batch.column("statistics"))) @ model.weights[:, :-1]
                own = found[np.arange(len(found)), batch.column("fold").to_numpy()]
                yield pa.record_batch([pa.array(np.clip(np.round(own * STEPS), -STEPS, 2 * STEPS).astype(np.int64)),
                                       batch.column("label")], names=["answer", "label"])

    counted = (rows.mapInArrow(answer, "answer long, label double").groupBy("answer")
               .agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy("answer").collect())
    n, good = (np.array([r[c] for r in counted], float) for c in ("n", "good"))
    return QualityModel(model.mean, model.spread, model.weights, np.array([r.answer for r in counted]) / STEPS,
                        np.clip(increasing(good / n, n), 0, 1))


def score_quality(docs: DataFrame, model: QualityModel | None, statistics_col: str = "statistics",
                  into: str = "quality") -> DataFrame:
    """Add the probability that a text is good, from its statistics; all columns and rows stay.

    Without a model every score is 0.
    """
    if model is None:
        return docs.withColumn(into, F.lit(0.0))

    def compute(columns: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for column in columns:
            yield [pa.array(model.score(matrix_of(column)) if len(column) else np.zeros(0), pa.float64())]

    return append_columns(docs, statistics_col, [T.StructField(into, T.DoubleType())], compute)
