"""The language of texts, by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are
bound into one vector: the product of theirs, each permuted by its place. The
sum of a text's letter triples is its profile, the sum over a language's texts
is the prototype, and a text belongs to the prototype with the greatest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.tables import append_columns
from sentiflow.llm.words import mix

DIMENSIONS = 512
UNKNOWN = "und"
#: Characters whose texts are taken together.
BLOCK_CHARS = 1_000_000
_SPACE = ord(" ")


def letter_triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all triples of the texts' lower-cased letters, and the texts' offsets among them.

    Whatever lies between letters is one space, and so are both ends of a text.
    """
    texts = [f" {t.lower()} " for t in texts]
    marks = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    letter = np.zeros(0x110000, bool)
    letter[marks] = True
    known = np.flatnonzero(letter)
    letter[known] = [chr(c).isalpha() for c in known.tolist()]
    marks = np.where(letter[marks], marks, _SPACE).astype(np.uint64)
    kept = np.ones(len(marks), bool)
    kept[1:] = (marks[1:] != _SPACE) | (marks[:-1] != _SPACE) | (text[1:] != text[:-1])
    marks, text = marks[kept], text[kept]
    codes = marks[:-2] << np.uint64(42) | marks[1:-1] << np.uint64(21) | marks[2:]
    inside = text[2:] == text[:-2]
    return codes[inside], np.searchsorted(text[2:][inside], np.arange(len(texts) + 1))


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """Rows of +1 and -1 that depend on the letter alone."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = mix(mix(letters.astype(np.uint64) + np.uint64(1))[:, None] + words * np.uint64(0x9E3779B97F4A7C15))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def triple_vectors(codes: np.ndarray) -> np.ndarray:
    """The bound vector of each triple: its letters' vectors, permuted by place and multiplied."""
    letters, place = np.unique(np.concatenate([codes >> np.uint64(s) & np.uint64((1 << 21) - 1) for s in (42, 21, 0)]),
                               return_inverse=True)
    vectors, n = letter_vectors(letters), len(codes)
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    return (first[place[:n]] * second[place[n:2 * n]] * vectors[place[2 * n:]]).astype(np.float32)


def profiles(texts: list[str]) -> np.ndarray:
    """The sum of the triple vectors of each text."""
    codes, offsets = letter_triples(texts)
    codes, place = np.unique(codes, return_inverse=True)
    vectors, out = triple_vectors(codes), np.zeros((len(texts), DIMENSIONS), np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        counts = np.bincount(place[a:b], minlength=len(codes))
        used = np.flatnonzero(counts)
        out[i] = counts[used].astype(np.float32) @ vectors[used]
    return out


def text_parts(texts: list[str]) -> Iterator[slice]:
    """Neighbouring texts of about BLOCK_CHARS together."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_CHARS:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """A prototype for each language: the sum of the profiles of all its texts.

    Rows without language or letters teach nothing. Each task sends one vector
    per language.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = (batch.column(c).to_pylist() for c in ("lang", "text"))
            for part in text_parts(texts):
                for lang in set(langs[part]):
                    codes, _ = letter_triples([t for l, t in zip(langs[part], texts[part]) if l == lang])
                    codes, counts = np.unique(codes, return_counts=True)
                    sums[lang] = sums.get(lang, 0) + counts @ triple_vectors(codes).astype(np.float64)
        if sums:
            yield pa.record_batch([pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()])],
                                  names=["lang", "profile"])

    rows = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))
    parts = rows.mapInArrow(bundle, "lang string, profile array<double>")
    sums = (parts.select("lang", F.posexplode("profile").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "x"))).alias("profile")))
    return {r["lang"]: np.array([p["x"] for p in r["profile"]]) for r in sums.orderBy("lang").collect()}


def detect_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text",
                    into: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Add each text's language and its cosine with the prototype, at least 0; all columns and rows stay.

    Null texts, texts without letters, and all texts if nothing was learned,
    are ``und`` with score 0. Of equal cosines, the first language by name wins.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] / max(1e-9, np.linalg.norm(prototypes[n])) for n in names], np.float32).reshape(len(names), DIMENSIONS)

    def compute(columns: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for column in columns:
            found, scores = [], []
            texts = [t or "" for t in column.to_pylist()]
            for part in text_parts(texts):
                vectors = profiles(texts[part])
                norms = np.linalg.norm(vectors, axis=1)
                # Without letters there is no triple, or one of spaces.
                empty = np.array([not any(map(str.isalpha, t)) for t in texts[part]])
                if not names:
                    empty[:] = True
                cosines = vectors @ matrix.T / np.maximum(norms, 1e-9)[:, None] if names else np.zeros((len(norms), 1))
                found += [UNKNOWN if e else names[k] for e, k in zip(empty, cosines.argmax(axis=1))]
                scores += np.where(empty, 0, np.clip(cosines.max(axis=1), 0, 1)).tolist()
            yield [pa.array(found, pa.string()), pa.array(scores, pa.float64())]

    return append_columns(docs, text_col, [T.StructField(into, T.StringType()), T.StructField(score, T.DoubleType())],
                          compute)
