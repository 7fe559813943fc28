"""Fingerprints of texts that survive insertions, from content-defined chunks.

A gear hash runs over a text's bytes and ends a chunk wherever its upper bits
are zero, so the same passage is cut alike at any place. Cutting is normalised:
more bits must be zero before a chunk has the usual length, fewer after. A
fingerprint is the set of the chunks' digests with their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sentiflow.llm.tables import append_columns
from sentiflow.llm.words import mix, powers, text_blocks

#: Bytes of a chunk: at least, usually, at most.
LEAST, USUAL, MOST = 16, 32, 128
#: Zero bits that end a chunk before and after its usual length.
STRICT, LOOSE = 7, 3

_GEAR = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_BASE = 0x2545F4914F6CDD1D
_INVERSE = pow(_BASE, -1, 1 << 64)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """For every byte the gear hash of the LEAST bytes that end there."""
    out, width = _GEAR[data], 1
    while width < LEAST:
        out[width:] += out[:-width] << np.uint64(width)
        width *= 2
    return out


def _next(marks: np.ndarray, n: int) -> np.ndarray:
    """For every place the first marked one from there on, or n."""
    return np.minimum.accumulate(np.where(marks, np.arange(n), n)[::-1])[::-1]


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of all chunks of a block of texts."""
    n, hashes = len(data), gear_hashes(data)
    strict, loose = (np.append(_next(hashes >> np.uint64(64 - bits) == 0, n), n) for bits in (STRICT, LOOSE))
    text = np.flatnonzero(np.diff(offsets) > 0)
    start, stop = offsets[:-1][text], offsets[1:][text]
    found = []
    while len(text):
        end = strict[np.minimum(start + LEAST, n)] + 1
        late = end > start + USUAL
        end[late] = loose[np.minimum(start[late] + USUAL, n)] + 1
        end = np.minimum(np.minimum(end, start + MOST), stop)
        found.append((text, start, end))
        more = end < stop
        text, start, stop = text[more], end[more], stop[more]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (offsets[:0],) * 3


def fingerprint_sets(column: pa.Array) -> list[np.ndarray]:
    """The fingerprint of each text: sorted distinct numbers, the chunk's length less one in the lowest byte."""
    out = []
    for _, data, offsets in text_blocks(column):
        text, start, end = chunks(data, offsets)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_GEAR[data] * powers(_BASE, len(data)), out=sums[1:])
        digests = mix((sums[end] - sums[start]) * np.append(powers(_INVERSE, len(data)), np.uint64(0))[start])
        values = digests & np.uint64(0xFFFFFFFFFFFFFF00) | (end - start - 1).astype(np.uint64)
        order = np.argsort(text, kind="stable")
        bounds = np.searchsorted(text[order], np.arange(len(offsets)))
        out += [np.unique(values[order[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Bytes in common chunks as a share of the smaller fingerprint; 1 for two empty ones."""
    sizes = [int(np.sum((x & np.uint64(255)) + np.uint64(1))) for x in (a, b, np.intersect1d(a, b, True))]
    return sizes[2] / min(sizes[:2]) if min(sizes[:2]) else float(sizes[0] == sizes[1])


def add_fingerprints(docs: DataFrame, fingerprints: dict[str, str],
                     likenesses: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add columns: fingerprints of text columns, and how alike pairs of text columns are.

    Both are named by their keys. A fingerprint is 16 hexadecimal digits per
    distinct chunk; equal texts have equal ones. Null texts count as empty,
    whose fingerprint is the empty string. All columns and rows stay.
    """
    likenesses = likenesses or {}
    texts = sorted({*fingerprints.values(), *(c for pair in likenesses.values() for c in pair)})
    fields = [*(T.StructField(c, T.StringType()) for c in fingerprints),
              *(T.StructField(c, T.DoubleType()) for c in likenesses)]

    def compute(columns: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for column in columns:
            # A text that stands in several columns or rows is cut once.
            parts = {c: column.field(i).dictionary_encode() for i, c in enumerate(texts)}
            known: dict[str | None, np.ndarray] = {}
            for part in parts.values():
                new = part.dictionary.filter(pa.array([x not in known for x in part.dictionary.to_pylist()], pa.bool_()))
                known |= zip(new.to_pylist(), fingerprint_sets(new))
            known[None] = np.zeros(0, np.uint64)
            sets = {c: [known[x] for x in part.to_pylist()] for c, part in parts.items()}
            yield [*(pa.array([x.astype(">u8").tobytes().hex() for x in sets[c]], pa.string())
                     for c in fingerprints.values()),
                   *(pa.array([likeness(x, y) for x, y in zip(sets[a], sets[b])], pa.float64())
                     for a, b in likenesses.values())]

    return append_columns(docs, texts, fields, compute)
