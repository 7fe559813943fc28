"""Documents drawn so that the sample reads like a target collection.

Texts are compared by their runs of one to three words, hashed into buckets. A
bucket gains weight by how much more often the target uses it than the
documents do, and a document's weight is the sum over its runs. Adding Gumbel
noise to the weights and taking the highest draws without replacement, with
chances in proportion to the exponential of the weights.

Both passes over the texts are maps; what tasks exchange is one count for each
bucket. Documents are ranked in ranges of their score, never in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.span_checksums import span_checksums
from sentiflow.llm.tables import append_columns, stored
from sentiflow.llm.words import ALPHANUMERIC, LOWER, text_blocks

#: Weights, scores and noise are whole thousandths.
UNIT = 1000
LONGEST_RUN = 3


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words with one space between them, where each begins and ends, and the texts' offsets among them."""
    low = LOWER[data]
    inside = ALPHANUMERIC[low]
    bounds = np.zeros(len(data) + 1, bool)
    bounds[offsets] = True
    before = np.append(False, inside[:-1])[:len(data)] & ~bounds[:-1]
    after = np.append(inside[1:], False)[:len(data)] & ~bounds[1:]
    kept = inside | before
    place = np.cumsum(kept) - 1
    first = inside & ~before
    return (np.where(inside, low, np.uint8(0x20))[kept], place[first], place[inside & ~after] + 1,
            np.searchsorted(np.flatnonzero(first), offsets))


def text_features(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: the bucket of each run of words, its text, and the texts' numbers of words."""
    for _, data, offsets in text_blocks(column, 1 << 18):
        words, starts, ends, among = word_spans(data, offsets)
        counts = np.diff(among)
        text = np.repeat(np.arange(len(counts)), counts)
        same = [np.flatnonzero(text[n:] == text[:len(text) - n]) for n in range(LONGEST_RUN)]
        sums = span_checksums(words, np.concatenate([starts[i] for i in same]),
                              np.concatenate([ends[i + n] for n, i in enumerate(same)]))
        yield (sums % np.uint32(buckets)).astype(np.int64), np.concatenate([text[i] for i in same]), counts


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = 10_000) -> np.ndarray:
    """How many runs of words of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found, _, _ in text_features(batch.column(0), buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    found = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in found.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the target's share of each bucket to the documents' own, with one more of each."""
    ratio = (target + 1.0) * (own.sum() + len(own)) / ((own + 1.0) * (target.sum() + len(own)))
    return np.floor(UNIT * np.log(ratio)).astype(np.int64)


def weigh_by_target(docs: DataFrame, target: DataFrame, text_col: str = "text", target_col: str = "text",
                    buckets: int = 10_000) -> DataFrame:
    """Add ``n_words``, ``n_features`` (runs of one to three words) and ``weight``; all rows stay.

    Words are digits, letters and all characters beyond ASCII, compared without
    the case of A-Z. Null texts and texts without words have weight 0. Columns
    of the same names are replaced. An empty target prefers rare words; an
    empty table of documents stays empty.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_col, buckets))

    def compute(columns: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for column in columns:
            parts = [[np.zeros(0, np.int64)] * 3]
            for found, text, words in text_features(column, buckets):
                features = np.bincount(text, minlength=len(words))
                # Sums of whole numbers far below 2^53 are exact.
                parts.append([words, features, np.bincount(text, gains[found], len(words)).astype(np.int64)])
            yield [pa.array(np.concatenate(x)) for x in zip(*parts)]

    return append_columns(docs, text_col, [T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")],
                          compute)


def draw_by_weight(weighted: DataFrame, percent: int, id_col: str = "doc_id", least_words: int = 0,
                   seed: int = 42) -> DataFrame:
    """Add ``score``, and ``rank`` from 1 for the drawn rows; all rows stay.

    ``percent`` of the rows with at least ``least_words`` words are drawn,
    rounded down. The noise depends on the seed and the id alone, so a draw can
    be repeated. Rows without an id share one noise. Equal scores are ordered
    by id. Columns of the same names are replaced.

    Rows are stored in ranges of the order, with all their columns: leave texts
    out before.
    """
    spark = weighted.sparkSession
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-float(UNIT) * F.log(-F.log(chance)))
    columns = [c for c in weighted.columns if c not in ("score", "rank")]
    able = F.col("n_words") >= least_words
    order = [F.desc("__able"), F.desc("score"), F.asc_nulls_last(id_col)]
    # Ranges are found by reading the rows twice, which must not weigh them twice.
    scored = stored(weighted.select(*[F.col(f"`{c}`") for c in columns], (F.col("weight") + noise).alias("score"),
                                    able.alias("__able")), "scored")
    ranged = stored(scored.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "ranked")
    # One row for each range.
    sizes = ranged.groupBy("__range").agg(F.count("*").alias("n"), F.count_if("__able").alias("able")).orderBy("__range").collect()
    drawn = percent * sum(r.able for r in sizes) // 100
    before = np.cumsum([0, *(r.n for r in sizes)]).tolist()
    starts = spark.createDataFrame([(r["__range"], b) for r, b in zip(sizes, before)], "__range int, __before long")
    place = F.col("__before") + F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return (ranged.join(F.broadcast(starts), "__range").withColumn("__place", place)
            .select(*[F.col(f"`{c}`") for c in columns], "score", F.when(F.col("__place") <= drawn, F.col("__place")).alias("rank")))
