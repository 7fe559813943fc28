"""Dictionary lookups inside a row, for functions over Arrow batches.

Dictionaries are bounded by a parameter (so many most frequent words) and
travel with the function, so rows are neither exploded nor regrouped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def list_parts(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each list begins and ends among the elements, and the elements; a null list is empty."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), lists.flatten()


def positions(words: pa.Array, dictionary: list[str]) -> np.ndarray:
    """Place of each word in the dictionary, -1 where it isn't."""
    if not len(words):
        return np.zeros(0, np.int64)
    found = pc.index_in(words, value_set=pa.array(dictionary, words.type))
    return pc.fill_null(found, -1).to_numpy(zero_copy_only=False).astype(np.int64)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the elements (or rows of a matrix) of each list; 0 for an empty one."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]))
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled], axis=0)
    return out


def list_column(rows: np.ndarray) -> pa.Array:
    """A matrix as a column of lists of equal length."""
    ends = np.arange(len(rows) + 1) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel()))
