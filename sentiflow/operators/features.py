"""Text features: n-gram terms, vocabulary, TF-IDF, word index and sequences.

Per-row work (tokenizing, padding) stays inside the row as native array
expressions. Arrays are exploded with the outer generators followed by a null
filter: a plain generator makes the optimizer add a non-empty check that
repeats the whole array expression. Dictionaries (at most ``max_features`` or
``num_words`` entries) are looked up inside the row as well, in Arrow batches,
so no row is taken apart and put together again.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.lookup import list_parts, positions
from sentiflow.functions.text import WORD, extract_all

# Characters the sequence tokenizer turns into spaces: tab, line breaks and
# ASCII punctuation except the apostrophe.
SEQUENCE_FILTERS = "\t\n\r" + string.punctuation.replace("'", "")
OOV_INDEX = 1


def ngram_tokens(text, stop_words: list[str]) -> Column:
    """Lower-cased runs of two or more word characters, stop words removed.

    Null text is read as the text "nan".
    """
    t = F.lower(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("nan")))
    tokens = extract_all(t, f"[{WORD}]{{2,}}")
    if not stop_words:
        return tokens
    stops = sorted(set(stop_words))
    return F.filter(tokens, lambda x: ~x.isin(stops))


def add_ngram_terms(df: DataFrame, text_col: str, stop_words: list[str], out_col: str = "terms") -> DataFrame:
    """Add the unigrams then the adjacent-pair bigrams of each text, in order.

    Repeated terms are kept. Tokens are bound to a column first so that the
    bigram expressions reuse them.
    """
    tok = df.withColumn("_tok", ngram_tokens(F.col(text_col), stop_words))
    t = F.col("_tok")
    n = F.size(t)
    bigrams = F.when(n > 1, F.zip_with(F.slice(t, 1, n - 1), F.slice(t, 2, n - 1),
                                       lambda a, b: F.concat_ws(" ", a, b))).otherwise(
        F.array().cast("array<string>"))
    return tok.withColumn(out_col, F.concat(t, bigrams)).drop("_tok")


def _batch_term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's terms, with their occurrences and the rows that contain them."""
    for batch in batches:
        bounds, values = list_parts(batch.column(0))
        coded = values.dictionary_encode()
        term = pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        row, size = np.repeat(np.arange(len(batch)), np.diff(bounds)), len(coded.dictionary)
        in_row = np.unique((row * size + term)[term >= 0]) % max(1, size)
        yield pa.record_batch([coded.dictionary, pa.array(np.bincount(term[term >= 0], minlength=size), pa.int64()),
                               pa.array(np.bincount(in_row, minlength=size), pa.int64())], names=["term", "n", "df"])


def fit_vocabulary(df: DataFrame, terms_col: str = "terms", max_features: int = 5000) -> DataFrame:
    """The ``max_features`` most frequent terms with document frequencies.

    Columns: term, n (occurrences), df (rows containing it), rank (1 for
    the most frequent; ties broken by term). Terms are counted in each batch
    of rows first, so a batch sends a term once.
    """
    counted = df.select(terms_col).mapInArrow(_batch_term_counts, "term string, n long, df long")
    stats = counted.groupBy("term").agg(F.sum("n").alias("n"), F.sum("df").alias("df"))
    top = stats.orderBy(F.desc("n"), F.asc("term")).limit(max_features)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("term"))).cast("int"))


def smoothed_idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    """Add ``idf = ln((1 + N) / (1 + df)) + 1``."""
    return vocab.withColumn("idf", F.log((F.lit(1.0 + n_docs)) / (1.0 + F.col("df"))) + 1.0)


def tfidf(df: DataFrame, vocab_idf: DataFrame, terms_col: str = "terms", keep: list[str] | tuple = ("comment_id",)
          ) -> DataFrame:
    """Long TF-IDF table: one row per input row and vocabulary term present.

    ``x = count * idf``, divided by the row's L2 norm over vocabulary terms.
    Rows without a vocabulary term give no output. ``vocab_idf`` holds
    (term, idf) and is bounded by the vocabulary size.
    """
    # The vocabulary, bounded by its number of terms.
    found = vocab_idf.select("term", "idf").collect()
    vocabulary, idf = [r.term for r in found], np.array([r.idf for r in found], float)

    @F.arrow_udf("array<struct<term: string, weight: double>>")
    def weigh(terms: pa.Array) -> pa.Array:
        row, term, weight, bounds = term_weights(terms, vocabulary, idf)
        names = pa.array(vocabulary, pa.string()).take(pa.array(term))
        listed = pa.StructArray.from_arrays([names, pa.array(weight)], names=["term", "weight"])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed)

    return df.withColumn("_weights", weigh(terms_col)).select(*keep, F.inline("_weights"))


def term_weights(terms: pa.Array, vocabulary: list[str], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each list's distinct vocabulary terms: number of the list, of the term, and its weight; and the lists' bounds.

    Weights are counts times ``idf``, scaled to unit length for each list.
    """
    bounds, values = list_parts(terms)
    place, row = positions(values, vocabulary), np.repeat(np.arange(len(terms)), np.diff(bounds))
    known, count = np.unique((row * len(vocabulary) + place)[place >= 0], return_counts=True)
    row, term = np.divmod(known, max(1, len(vocabulary)))
    x = count * idf[term]
    norm = np.sqrt(np.bincount(row, x * x, len(terms)))
    return row, term, x / norm[row], np.searchsorted(row, np.arange(len(terms) + 1))


def sequence_tokens(text) -> Column:
    """Word tokens of the sequence tokenizer.

    Lower-case; tab, line breaks and ASCII punctuation except the
    apostrophe become spaces; split on spaces, dropping empty tokens.
    Null text is read as "nan".
    """
    t = F.lower(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("nan")))
    spaced = F.translate(t, SEQUENCE_FILTERS, " " * len(SEQUENCE_FILTERS))
    return F.filter(F.split(spaced, " "), lambda x: x != "")


def fit_word_index(df: DataFrame, text_col: str = "cleaned_comment", id_col: str = "comment_id") -> DataFrame:
    """Every word ranked by count: ``(word, idx, n)``.

    Id 0 is padding and has no row, ``<OOV>`` is 1 with null ``n``, and
    words follow from 2 by count descending, ties by earliest occurrence
    (smallest id, then position). The dense numbering is a range-partitioned
    sort whose partition sizes are added up, not a single-partition window.
    """
    words = (df.select(id_col, F.posexplode_outer(sequence_tokens(F.col(text_col))).alias("pos", "word"))
             .where(F.col("word").isNotNull())
             .groupBy("word").agg(F.count(F.lit(1)).alias("n"),
                                  F.min(F.struct(F.col(id_col).alias("i"), F.col("pos").alias("p"))).alias("first")))
    ranked = global_row_number(words, [F.desc("n"), F.asc("first")], "idx")
    spark = df.sparkSession
    oov = spark.createDataFrame([("<OOV>", OOV_INDEX, None)], "word string, idx int, n long")
    return oov.unionByName(ranked.select("word", (F.col("idx") + OOV_INDEX).cast("int").alias("idx"),
                                         F.col("n").cast("long")))


def global_row_number(df: DataFrame, order: list[Column], out_col: str) -> DataFrame:
    """Number rows 1..n in the given order without a single-partition window.

    Rows are range-partitioned and sorted; each row's id within its
    partition comes from ``monotonically_increasing_id`` (partition index in
    the upper bits, row index in the lower 33) and is shifted by the sizes
    of the partitions before it. The sorted table is checkpointed so that
    the sizes and the ids come from the same partitioning.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_local", F.monotonically_increasing_id()
                             - F.shiftleft(F.spark_partition_id().cast("long"), 33))
                 .checkpoint())
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_offset", F.coalesce(
        F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (sorted_df.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(out_col, F.col("_offset") + F.col("_local") + 1)
            .drop("_pid", "_offset", "_local"))


def encode_sequences(df: DataFrame, word_index: DataFrame, text_col: str = "cleaned_comment",
                     num_words: int = 20000, keep: list[str] | tuple = ("comment_id",), out_col: str = "ids"
                     ) -> DataFrame:
    """Word ids in text order; unknown words and ids of ``num_words`` or more become 1.

    The lookup table holds the ``num_words - 2`` most frequent words, a
    bound independent of the corpus size, and travels with the function.
    """
    lookup = word_index.where((F.col("idx") < num_words) & (F.col("idx") > OOV_INDEX)).select("word", "idx").collect()
    words, ids = [r.word for r in lookup], np.array([*(r.idx for r in lookup), OOV_INDEX], np.int32)

    @F.arrow_udf("array<int>")
    def encode(tokens: pa.Array) -> pa.Array:
        bounds, values = list_parts(tokens)
        # An unknown word's place is -1, where the last id is.
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[positions(values, words)]))

    return df.select(*keep, encode(sequence_tokens(F.col(text_col))).alias(out_col))


def pad_sequences(ids, length: int = 60) -> Column:
    """Keep the last ``length`` ids and pad zeros on the left to exactly ``length``."""
    ids = ids if isinstance(ids, Column) else F.col(ids)
    return F.slice(F.concat(F.array_repeat(F.lit(0), length), ids), -length, length)
