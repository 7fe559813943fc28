"""CRC-32 checksums of many overlapping spans of bytes at once.

A CRC is linear: each byte adds, by exclusive or, something that depends only
on its value and on how many bytes follow it, and the length adds a constant.
One table of these contributions therefore serves all spans, wherever they lie.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Distances from the end that the table covers; longer spans are folded from pieces of this size.
REACH = 256
#: Bytes looked up at once, counted in each span that holds them.
LOOKED_UP = 1 << 19


def _contributions() -> np.ndarray:
    """What a byte adds, by the number of bytes after it."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    table = [step]
    while len(table) < REACH:
        table.append(step[table[-1] & 0xFF] ^ table[-1] >> 8)
    return np.stack(table)


TABLE = _contributions()
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def _folded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes' contributions for spans of 1 to REACH bytes."""
    out, sizes, table = np.zeros(len(starts), np.uint32), ends - starts, TABLE.ravel()
    total = np.cumsum(sizes)
    a = 0
    while a < len(starts):
        b = int(np.searchsorted(total, total[a] - sizes[a] + LOOKED_UP, "right"))
        begin = total[a:b] - sizes[a:b] - (total[a] - sizes[a])
        byte = np.arange(begin[-1] + sizes[b - 1]) + np.repeat(starts[a:b] - begin, sizes[a:b])
        after = np.repeat(ends[a:b] - 1, sizes[a:b]) - byte
        out[a:b] = np.bitwise_xor.reduceat(table[after << 8 | data[byte]], begin)
        a = b
    return out


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of ``data[start:end]`` for each span; none may be empty."""
    sizes = ends - starts
    first = starts + (sizes - 1) % REACH + 1
    out = _folded(data, starts, first)
    long = np.flatnonzero(sizes > REACH)
    out[sizes <= REACH] ^= LENGTHS[sizes[sizes <= REACH]]
    at, left = first[long], long
    while len(left):
        # What came before acts on a piece as if it were added to its first four bytes.
        before, piece = out[left], _folded(data, at, at + REACH)
        for k in range(4):
            piece ^= TABLE[REACH - 1 - k][before >> np.uint32(8 * k) & np.uint32(0xFF)]
        out[left] = piece
        at = at + REACH
        at, left = at[at < ends[left]], left[at < ends[left]]
    distinct, place = np.unique(sizes[long], return_inverse=True)
    out[long] ^= np.array([zlib.crc32(bytes(n)) for n in distinct.tolist()], np.uint32)[place]
    return out
