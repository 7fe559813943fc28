"""Verbatim matches of benchmark items in training texts, from suffix arrays.

Each task sorts the suffixes of its block of training words and looks every
suffix of the benchmark up in them by binary search. A suffix is found if it
matches for a whole window of words; matches of neighbouring suffixes are
joined to the longest verbatim match with its place. The text is read once
for each part of the benchmark, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.tables import append_columns
from sentiflow.llm.words import ALPHANUMERIC, text_blocks, word_hashes

#: Benchmark words that tasks hold at once; a larger benchmark takes more parts.
PART_WORDS = 1_000_000
#: Suffixes of training texts that are sorted at once, and matches that are looked at together.
SHARD = 1 << 17


@dataclass(frozen=True)
class BenchmarkSuffixes:
    """The suffixes of benchmark items that begin a window."""

    window: int
    vocabulary: np.ndarray  # sorted hashes of all words
    low: np.ndarray  # first words of each suffix as one sortable key, the rest lowest
    high: np.ndarray  # the same, the rest highest
    item: np.ndarray  # number of the suffix's item
    at: np.ndarray  # its place in the item
    length: np.ndarray  # words of its window
    before: np.ndarray  # the item's word before the window, -1 for none
    after: np.ndarray  # the item's word after the window, -1 for none


def _keys(words: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings in the same order."""
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * words.shape[1]}").ravel()


def benchmark_suffixes(texts: pa.Array, window: int) -> BenchmarkSuffixes:
    words, sizes = [], []
    for _, data, offsets in text_blocks(texts):
        found, ends = word_hashes(data, offsets, ALPHANUMERIC)
        words.append(found)
        sizes.append(np.diff(ends))
    words = np.concatenate([*words, np.zeros(0, np.uint64)])
    sizes = np.concatenate([*sizes, np.zeros(0, np.int64)]).astype(np.int64)
    vocabulary = np.unique(words)
    numbers = np.concatenate([np.searchsorted(vocabulary, words) + 1, np.zeros(window, np.int64)])
    item = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    length = np.minimum(window, sizes)[item]
    start = np.flatnonzero(at + length <= sizes[item])
    rows = numbers[start[:, None] + np.arange(window)]
    beyond = np.arange(window) >= length[start][:, None]
    end = start + length[start]
    return BenchmarkSuffixes(window, vocabulary, _keys(np.where(beyond, 0, rows)),
                             _keys(np.where(beyond, 0xFFFFFFFF, rows)), item[start], at[start], length[start],
                             np.where(at[start] > 0, numbers[start - 1], -1),
                             np.where(at[start] + length[start] < sizes[item[start]], numbers[end], -1))


def _windows(keys: np.ndarray, suffixes: np.ndarray, tests: BenchmarkSuffixes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of matching suffixes, of the text and of the benchmark, so many at a time."""
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    low, high = np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right")
    hit = np.flatnonzero(high > low)
    low, count = low[hit], (high - low)[hit]
    total = np.cumsum(count)
    a = 0
    while a < len(hit):
        b = int(np.searchsorted(total, total[a] - count[a] + SHARD, "right"))
        b = max(b, a + 1)
        n = count[a:b]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[a:b], n)
        yield suffixes[place], np.repeat(hit[a:b], n)
        a = b


def verbatim_matches(words: np.ndarray, offsets: np.ndarray, tests: BenchmarkSuffixes) -> np.ndarray:
    """Longest matches in a block of texts: rows of text, start, item, start in the item and length."""
    none = np.zeros((0, 5), np.int64)
    if not len(words) or not len(tests.item):
        return none
    numbers = np.minimum(np.searchsorted(tests.vocabulary, words), len(tests.vocabulary) - 1)
    numbers = np.where(tests.vocabulary[numbers] == words, numbers + 1, 0)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    # Only suffixes that begin with enough words of the benchmark can match.
    last = np.where(numbers == 0, np.arange(len(numbers)), len(numbers))
    stop = np.minimum(np.minimum.accumulate(last[::-1])[::-1], offsets[1:][text])
    suffixes = np.flatnonzero(stop - np.arange(len(numbers)) >= tests.length.min())
    if not len(suffixes):
        return none
    # A match begins and ends with the windows that can't be moved on by a word on both sides. Only
    # these are kept, so that a repeated word, which matches everywhere, costs no more than its length.
    begins, ends = [], []
    for shard in np.array_split(suffixes, -(-len(suffixes) // SHARD)):
        places = shard[:, None] + np.arange(tests.window)
        keys = _keys(np.where(places < stop[shard][:, None], numbers[np.minimum(places, len(numbers) - 1)], 0))
        for start, test in _windows(keys, shard, tests):
            end, inside = start + tests.length[test], text[start]
            first = (start == offsets[inside]) | (numbers[start - 1] != tests.before[test])
            last = (end == offsets[inside + 1]) | (numbers[np.minimum(end, len(numbers) - 1)] != tests.after[test])
            for found, kept, at in ((begins, first, start), (ends, last, end)):
                found.append(np.column_stack([inside, tests.item[test], start - tests.at[test], at])[kept])
    # In this order the n-th beginning and the n-th end belong together.
    begins, ends = (x[np.lexsort(x.T[::-1])] for x in map(np.concatenate, (begins or [none[:, :4]], ends or [none[:, :4]])))
    inside, item, shift, start = begins.T
    return np.column_stack([inside, start - offsets[inside], item, start - shift, ends[:, 3] - start])


def _covered(matches: Column) -> Column:
    """Number of words that lie in any match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], (m["start"] + m["length"]).alias("end"))))
    begin = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(spans, begin, lambda s, m: F.struct(
        F.greatest(s["end"], m["end"]).alias("end"),
        (s["words"] + F.greatest(F.lit(0), m["end"] - F.greatest(s["end"], m["start"]))).alias("words")),
        lambda s: s["words"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``matches`` to the documents; all rows and other columns stay.

    Words consist of digits, letters and non-ASCII characters, without the case
    of A-Z. A match is a run of ``window`` words or more that an item has too;
    a shorter item must occur as a whole. ``matches`` lists them as (item_id,
    item_start, start, length), counted in words; ``n_hit`` is the number of
    words inside any of them. Null and empty texts, of documents or items,
    have no words and match nothing; an empty table of documents stays empty.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    words = items.select(F.sum(F.size(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    parts = max(1, -(-words // PART_WORDS))
    kind = items.schema["item_id"].dataType
    match = T.StructType([T.StructField("item_id", kind), *(T.StructField(c, T.LongType())
                                                            for c in ("item_start", "start", "length"))])
    added = [T.StructField("n_words", T.LongType()), T.StructField("__matches", T.ArrayType(match))]
    out = docs
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        texts, names = (pa.concat_arrays(rows.column(c).chunks or [pa.array([], rows.schema.field(c).type)])
                        for c in ("text", "item_id"))
        tests = benchmark_suffixes(texts, window)
        # Plain arrays, which any worker can load.
        shared = docs.sparkSession.sparkContext.broadcast(([getattr(tests, f.name) for f in fields(tests)], names))

        def compute(columns: Iterator[pa.Array], shared=shared) -> Iterator[list[pa.Array]]:
            parts, names = shared.value
            tests = BenchmarkSuffixes(*parts)
            for column in columns:
                counts, ends, found = [], [np.zeros(1, np.int64)], [np.zeros((0, 5), np.int64)]
                for first, data, offsets in text_blocks(column):
                    words, bounds = word_hashes(data, offsets, ALPHANUMERIC)
                    rows = verbatim_matches(words, bounds, tests)
                    counts.append(np.diff(bounds))
                    ends.append(sum(map(len, found)) + np.searchsorted(rows[:, 0], np.arange(1, len(bounds))))
                    found.append(rows)
                rows = np.concatenate(found)
                listed = pa.StructArray.from_arrays(
                    [names.take(pa.array(rows[:, 2])), *(pa.array(rows[:, k]) for k in (3, 1, 4))],
                    names=["item_id", "item_start", "start", "length"])
                yield [pa.array(np.concatenate([*counts, ends[0][:0]]), pa.int64()),
                       pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), listed)]

        out = append_columns(out, text_col, added, compute)
        out = (out.withColumn("matches", F.concat("matches", added[1].name) if part else F.col(added[1].name))
               .drop(added[1].name))
    return out.withColumn("n_hit", _covered(F.col("matches")))
