"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's distinct words and their first four and five bytes, so that
inflected forms share what they have in common. Beside a weight for every
term, the model learns a short vector for each, whose products weigh pairs of
terms: an insult together with a group's name says more than the two alone.

The model is fitted with numpy in one task, on a sample of labelled documents
whose size is a parameter; the driver only gets the weights. Scoring is a pass
over the whole table without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sentiflow.llm.tables import append_columns
from sentiflow.llm.words import ALPHANUMERIC, text_blocks, word_hashes

#: Terms share this many weights.
SLOTS = 1 << 18
PREFIXES = (4, 5)
#: Length of a term's vector.
FACTORS = 4
#: A term counts if chance gives its texts such labels with at most the probability exp(-EVIDENCE).
EVIDENCE = 9.0
#: The same for pairs of terms, of which there are far more.
PAIR_EVIDENCE = 40.0
#: Terms whose pairs with all others are counted at once.
PAIR_BLOCK = 512
#: Labelled documents of each class, at most, that a model is fitted on.
SAMPLE_PER_CLASS = 6000


@dataclass(frozen=True)
class FactorizationMachine:
    """bias + sum of weights + sum over pairs of the products of their vectors."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text; offsets delimit its terms."""
        sums = segment_sums(np.column_stack([self.weights[terms], self.vectors[terms],
                                             (self.vectors[terms] ** 2).sum(axis=1)]), offsets)
        return 1 / (1 + np.exp(-np.clip(self.bias + sums[:, 0] + ((sums[:, 1:-1] ** 2).sum(axis=1) - sums[:, -1]) / 2,
                                        -30, 30)))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the rows between neighbouring offsets; empty segments are 0."""
    out = np.zeros((len(offsets) - 1, values.shape[1]))
    full = np.diff(offsets) > 0
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0, dtype=np.float64)
    return out


def text_terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of texts as the slots of their distinct terms, with offsets."""
    for _, data, offsets in text_blocks(column):
        words, ends = word_hashes(data, offsets, ALPHANUMERIC, PREFIXES)
        text = np.repeat(np.arange(len(ends) - 1), np.diff(ends)).astype(np.uint64)
        slots = (words & np.uint64(SLOTS - 1)) + text[:, None] * np.uint64(SLOTS)
        slots = np.unique(slots)
        yield ((slots % np.uint64(SLOTS)).astype(np.int32),
               np.searchsorted(slots, np.arange(len(ends), dtype=np.uint64) * np.uint64(SLOTS)))


def surprise(toxic: np.ndarray, n: np.ndarray, share: np.ndarray | float) -> np.ndarray:
    """Chernoff's bound, as -log: how unlikely so many toxic ones of n texts are if a share of all is toxic."""
    q, share = toxic / np.maximum(n, 1), np.clip(share, 1e-9, 1 - 1e-9)
    return n * (q * np.log(np.maximum(q, 1e-9) / share) + (1 - q) * np.log(np.maximum(1 - q, 1e-9) / (1 - share)))


def telling_terms(terms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Slots that tell the classes apart alone, or in a pair that says more than either of its terms."""
    sizes = [len(t) for t in terms]
    every, toxic_text = np.concatenate(terms), np.repeat(labels == 1, sizes)
    n, toxic = np.bincount(every, minlength=SLOTS), np.bincount(every[toxic_text], minlength=SLOTS)
    telling = surprise(toxic, n, np.mean(labels == 1)) > EVIDENCE
    # Only terms with enough texts of one class can be in such a pair.
    share = np.clip(toxic / np.maximum(n, 1), 1e-9, 1 - 1e-9)
    able = np.flatnonzero(np.maximum(-toxic * np.log(share), -(n - toxic) * np.log(1 - share)) > PAIR_EVIDENCE)
    place = np.full(SLOTS, -1)
    place[able] = np.arange(len(able))
    inside, text = place[every] >= 0, np.repeat(np.arange(len(terms)), sizes)
    has = np.zeros((len(terms), len(able)), np.uint8)
    has[text[inside], place[every[inside]]] = 1
    odds = np.log(share / (1 - share))[able].astype(np.float32)
    usual = np.log(np.mean(labels == 1) / np.mean(labels == 0))
    for at in range(0, len(able), PAIR_BLOCK):
        both = np.zeros((2, min(PAIR_BLOCK, len(able) - at), len(able) - at), np.float32)
        for label in (0, 1):
            rows = np.flatnonzero(labels == label)
            for k in range(0, len(rows), 1000):
                part = has[rows[k:k + 1000], at:].astype(np.float32)
                both[label] += part[:, :PAIR_BLOCK].T @ part
        for k in range(0, both.shape[1], 16):
            first, second = np.nonzero((both[:, k:k + 16] > PAIR_EVIDENCE / 10).any(axis=0))
            clean, bad = both[:, k + first, second]
            one, other, n = odds[at + k + first], odds[at + second], clean + bad
            # What the pair says if its terms add up is no news.
            expected = 1 / (1 + np.exp(-np.stack([one, other, one + other - usual])))
            more = surprise(bad, n, np.clip(bad / np.maximum(n, 1), expected.min(axis=0), expected.max(axis=0))) > PAIR_EVIDENCE
            telling[able[at + k + first[more]]] = telling[able[at + second[more]]] = True
    return telling


def fit(terms: list[np.ndarray], labels: np.ndarray, epochs: int = 12, rate: float = 0.2, decay: float = 1e-4,
        batch: int = 64, seed: int = 7) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss, in an order that only the seed decides."""
    random = np.random.default_rng(seed)
    bias, weights = 0.0, np.zeros(SLOTS)
    vectors = random.normal(0, 0.01, (SLOTS, FACTORS))
    # Other terms would only learn the sample by heart, and long texts have many of them.
    telling = telling_terms(terms, labels)
    vectors[~telling] = 0
    terms = [t[telling[t]] for t in terms]
    seen, steps = np.full((SLOTS, 1 + FACTORS), 1e-6), 1e-6
    for _ in range(epochs):
        order = random.permutation(len(terms))
        for at in range(0, len(order), batch):
            part = order[at:at + batch]
            offsets = np.cumsum([0, *(len(terms[i]) for i in part)])
            ids = np.concatenate([terms[i] for i in part])
            model = FactorizationMachine(bias, weights, vectors)
            error = model.score(ids, offsets) - labels[part]
            each = np.repeat(error, np.diff(offsets))
            sums = np.repeat(segment_sums(vectors[ids], offsets), np.diff(offsets), axis=0)
            used, place = np.unique(ids, return_inverse=True)
            slopes = np.column_stack([each, each[:, None] * (sums - vectors[ids])])
            slopes = np.column_stack([np.bincount(place, s, len(used)) for s in slopes.T]).astype(np.float64)
            slopes += decay * np.column_stack([weights[used], vectors[used]])
            seen[used] += slopes ** 2
            change = rate * slopes / np.sqrt(seen[used])
            weights[used] -= change[:, 0]
            vectors[used] -= change[:, 1:] / 4
            steps += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(steps)
    return FactorizationMachine(float(bias), weights.astype(np.float32), vectors.astype(np.float32))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_per_class: int = SAMPLE_PER_CLASS) -> FactorizationMachine | None:
    """A model of the labelled documents; None if one of the labels 0 and 1 has no document.

    An id with several labels counts as toxic if one of them says so. Where a
    class has more than ``sample_per_class`` ids, those with the smallest
    hashes are taken.
    """
    labels = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label")))
    sample = None
    for label in (0, 1):
        part = labels.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample_per_class)
        sample = part if sample is None else sample.unionByName(part)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for slots, offsets in text_terms(batch.column("text")):
                rows = batch.slice(start, len(offsets) - 1)
                start += len(rows)
                yield pa.record_batch([rows.column("id"), rows.column("label"),
                                       pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(slots))],
                                      names=["id", "label", "terms"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pa.Table.from_batches(batches, arrow).sort_by("id")
        known = found.column("label").to_numpy()
        if len(set(known.tolist())) == 2:
            listed = found.column("terms").combine_chunks()
            offsets, values = listed.offsets.to_numpy(), listed.values.to_numpy()
            model = fit([values[a:b] for a, b in zip(offsets[:-1], offsets[1:])], known)
            yield pa.record_batch([pa.array([model.bias]), pa.array([model.weights.tobytes()]), pa.array([model.vectors.tobytes()])],
                                  names=["bias", "weights", "vectors"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    schema = T.StructType([rows.schema["id"], rows.schema["label"], T.StructField("terms", T.ArrayType(T.IntegerType()))])
    arrow = to_arrow_schema(schema)
    found = rows.select("id", "label", "text").mapInArrow(terms, schema)
    model = found.repartition(1).mapInArrow(learn, "bias double, weights binary, vectors binary").first()
    return model and FactorizationMachine(model.bias, np.frombuffer(model.weights, np.float32),
                                          np.frombuffer(model.vectors, np.float32).reshape(SLOTS, FACTORS))


def score_toxicity(docs: DataFrame, model: FactorizationMachine | None, text_col: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic; all columns and rows stay.

    Null texts count as empty and get the model's score for a text without
    words. Without a model every score is 0.
    """
    if model is None:
        return docs.withColumn(into, F.lit(0.0))
    # Plain arrays, which any worker can load.
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights, model.vectors))

    def compute(columns: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        model = FactorizationMachine(*shared.value)
        for column in columns:
            scores = [model.score(*block) for block in text_terms(column)]
            yield [pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())]

    return append_columns(docs, text_col, [T.StructField(into, T.DoubleType())], compute)
