"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop.

A column is taken in blocks of neighbouring texts, so that memory follows the
block and not the column. All rules work on UTF-8 bytes: the delimiters are
ASCII, and no byte of a longer character looks like an ASCII one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once. A longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: A-Z become a-z; every other byte stays.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words that white space separates.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words of digits, lower-case letters and all non-ASCII characters.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets of the texts in them); null texts are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray,
                prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every lower-cased word, and the offsets of the texts among the words.

    With ``prefixes``, a row for each word: its own hash, then those of its
    first so many bytes.
    """
    if not len(data):
        return np.zeros((0, 1 + len(prefixes)) if prefixes else 0, np.uint64), np.zeros(len(offsets), np.int64)
    low = LOWER[data]
    inside = np.concatenate([word_bytes[low], [False]])
    before = np.concatenate([[False], inside[:-1]])
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    # A word ends before a delimiter or where the next text begins.
    after = np.concatenate([inside[1:], [False]])
    cut = offsets[(offsets > 0)] - 1
    after[cut] = False
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[low] * powers(_BASE, len(data)), out=sums[1:])
    back = powers(_INVERSE, len(data))[starts]
    hashes = mix((sums[ends] - sums[starts]) * back)
    if prefixes:
        hashes = np.stack([hashes, *(mix((sums[np.minimum(starts + n, ends)] - sums[starts]) * back + np.uint64(n))
                                     for n in prefixes)], axis=1)
    return hashes, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``size`` words, sorted, and the texts' offsets.

    A text of fewer words is one run; a text without words has none.
    """
    out, ends = [], [0]
    weights = powers(0xD6E8FEB86659FD93, size)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += mix(words[k:k + len(runs)] + np.uint64(k)) * weights[k]
    runs = mix(runs)
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            out.append(mix(np.sum(mix(words[a:b] + np.arange(b - a, dtype=np.uint64)) * weights[:b - a],
                                  keepdims=True) + np.uint64(b - a)))
        else:
            out.append(runs[:0])
        ends.append(ends[-1] + len(out[-1]))
    return (np.concatenate(out) if out else runs[:0]), np.array(ends, np.int64)
