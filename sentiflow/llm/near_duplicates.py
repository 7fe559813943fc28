"""Near-duplicate documents by an inverted join over MinHash coordinates.

Documents are compared by their sets of word shingles. Each set gets a MinHash
signature, and every coordinate of it is a term with its value: two sets agree
in a coordinate with the probability of their Jaccard similarity. The job then
is a join of postings with a count threshold:

* Equal sets are one class from the start, so that exact copies cost nothing.
* Terms that only one class has can match nothing. A class with fewer shared
  terms than a pair needs matches is skipped.
* Of the others, only the rarest terms are posted: so many that two classes
  with enough matches must meet in one of them. Terms of frequent passages are
  posted only by classes that consist of little else.
* The classes that meet are compared in tasks of bounded size. Collisions are
  counted for each pair, and pairs with enough of them are confirmed on their
  whole shingle sets. The members of a large group are compared with a
  few of them first. That links most near copies of one text, and only members
  that it leaves apart from the others are compared with the whole group.

Links found this way are exact. A link is missed only if its pair has too few
matching coordinates, for which ``MISS`` is the bound.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.components import connected_components
from sentiflow.llm.tables import row_key, sorted_groups, stored
from sentiflow.llm.words import SPACED, mix, powers, shingles, text_blocks, word_hashes

COORDINATES = 32
#: Greatest probability that a pair at the similarity asked for isn't compared.
MISS = 1e-6
#: Shingles and documents of one block. A task compares two blocks.
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 1024
#: Members of a large group that all others are compared with first.
PIVOTS = 4


def least_matches(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """Matching coordinates that a similar pair has with probability 1 - miss."""
    below = 0.0
    for k in range(coordinates + 1):
        below += math.comb(coordinates, k) * similarity**k * (1 - similarity) ** (coordinates - k)
        if below > miss:
            return max(1, k)
    return coordinates


def _sketches(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document the size, digest and MinHash terms of its shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                values, ends = shingles(*word_hashes(data, offsets, SPACED), words)
                n, full = np.diff(ends), np.diff(ends) > 0
                terms = np.zeros((len(n), COORDINATES), np.uint64)
                digests = np.zeros((len(n), 2), np.uint64)
                if full.any():
                    at = ends[:-1][full]
                    for k, seed in enumerate(seeds):
                        terms[full, k] = mix(np.minimum.reduceat(mix_once(values, seed), at) + np.uint64(k))
                    # A digest of a set: sums of two independent hashes of its members.
                    for k in range(2):
                        digests[full, k] = np.add.reduceat(mix(values + seeds[k]), at)
                rows = batch.slice(first, len(n))
                listed = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(full * COORDINATES)]), pa.int32()),
                    pa.array(terms[full].ravel().view(np.int64)))
                yield pa.record_batch(
                    [rows.column("id"), rows.column("row_key"), pa.array(n),
                     pa.array([d.tobytes() for d in digests], pa.binary()), listed],
                    names=["id", "row_key", "n", "digest", "terms"])
    return run


def mix_once(values: np.ndarray, seed: np.uint64) -> np.ndarray:
    """One cheap random order of hashes per seed."""
    x = values * seed
    return x ^ (x >> np.uint64(32))


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share."""
    n, sizes = len(sets), [len(s) for s in sets]
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = counts[column] > 1
    names = np.cumsum(counts > 1) - 1
    row, column = row[shared], names[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((n, 4096), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    return common.astype(np.int64)


def _colliding(terms: np.ndarray, side: np.ndarray, least: int) -> np.ndarray:
    """Which pairs agree in enough coordinates, of all pairs or of those on two sides."""
    out = _common(list(terms)) >= least
    np.fill_diagonal(out, False)
    if side.any() and not side.all():
        out &= side[:, None] != side[None]
    return out


def _similar(sets: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """Which pairs of sets are similar."""
    sizes, common = np.array([len(s) for s in sets]), _common(sets)
    union = sizes[:, None] + sizes[None] - common
    return common * similarity.denominator >= union * similarity.numerator


def _stars(similar: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what the given ones connect: each node to the first of its component."""
    free = np.ones(len(similar), bool)
    for start in range(len(similar)):
        if free[start]:
            free[start], edge = False, [start]
            while len(edge):
                edge = np.flatnonzero(similar[edge].any(axis=0) & free)
                free[edge] = False
                yield from ((start, int(x)) for x in edge)


def _links(words: int, similarity: Fraction,
           least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The links within each group of documents that share a posted term.

    Collisions are counted for each pair; only texts with a partner that
    reaches ``least`` are read, and only such pairs are linked.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[bytes, bytes]] = []
        for group in sorted_groups(batches, "task"):
            names = group.column("digest").to_pylist()
            _, once = np.unique(np.array(names, "S16"), return_index=True) if len(names) > 1 else (0, [0])
            group = group.take(pa.array(once)).combine_chunks()
            if len(group) < 2:
                continue
            terms = group.column("terms").combine_chunks().flatten().to_numpy().reshape(len(group), COORDINATES)
            pairs = _colliding(terms, group.column("second").to_numpy(), least)
            met = np.flatnonzero(pairs.any(axis=0))
            if not len(met):
                continue
            group, pairs = group.take(pa.array(met)).combine_chunks(), pairs[np.ix_(met, met)]
            names, sets = group.column("digest").to_pylist(), []
            for _, data, offsets in text_blocks(group.column("text").chunk(0)):
                values, ends = shingles(*word_hashes(data, offsets, SPACED), words)
                sets += [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
            found += [(names[a], names[b]) for a, b in _stars(pairs & _similar(sets, similarity))]
            if len(found) > 50_000:
                yield pa.record_batch([pa.array(x, pa.binary()) for x in zip(*found)], names=["a", "b"])
                found = []
        if found:
            yield pa.record_batch([pa.array(x, pa.binary()) for x in zip(*found)], names=["a", "b"])
    return run


def _blocks(members: Column, shingles: Column) -> Column:
    """Blocks that so many documents with so many shingles take."""
    return F.ceil(F.greatest(members / BLOCK_DOCUMENTS, shingles / BLOCK_SHINGLES)).cast("int")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("digest", F.lit(-1)), F.col(blocks)).cast("int")


def _compare(rows: DataFrame, classes: DataFrame, tasks: DataFrame, words: int, similarity: Fraction,
             least: int) -> DataFrame:
    """The links (a, b) between classes that share a task, or lie on its two sides."""
    wanted = stored(tasks.groupBy("digest").agg(F.collect_list(F.struct("task", "second")).alias("tasks"))
                    .join(classes.select("digest", "first", "terms"), "digest")
                    .select("digest", "tasks", "terms", "first.row_key"), "wanted")
    texts = (rows.join(wanted, "row_key").select("digest", "terms", "text", F.explode("tasks").alias("task"))
             .select("task.task", "task.second", "digest", "terms", "text"))
    return (texts.repartition("task").sortWithinPartitions("task")
            .mapInArrow(_links(words, similarity, least), "a binary, b binary"))


def _tasks_of_the_rest(grouped: DataFrame, roots: DataFrame) -> DataFrame:
    """Tasks that compare what isn't linked to most of its group with the whole group.

    What is linked already needs no comparison. The rest lies in the first
    blocks of a group, which meet one another and all that follow.
    """
    placed = (grouped.join(roots.withColumnRenamed("node", "digest"), "digest", "left")
              .select("digest", "n", "term", F.coalesce("root", "digest").alias("root")))
    parts = placed.groupBy("term", "root").agg(F.count("*").alias("members"), F.sum("n").alias("total"))
    split = (parts.groupBy("term").agg(F.max(F.struct("members", "total", "root")).alias("most"),
                                       F.sum("members").alias("members"), F.sum("total").alias("total"))
             .where("members > most.members")
             .select("term", F.col("most.root").alias("most"),
                     _blocks(F.col("members") - F.col("most.members"), F.col("total") - F.col("most.total")).alias("rest"),
                     _blocks(F.col("most.members"), F.col("most.total")).alias("others")))
    linked = F.col("root") == F.col("most")
    last = F.when(linked, F.col("rest")).otherwise(F.col("rest") + F.col("others")) - 1
    return (placed.join(split, "term")
            .withColumn("block", F.when(linked, F.col("rest") + _block("others")).otherwise(_block("rest")))
            .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
            .select("digest", F.xxhash64("term", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
                    (F.col("block") > F.col("other")).alias("second")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are similar.

    Returns a row per document: ``id``, ``row_key`` (see ``tables.row_key``),
    ``n_shingles``, ``component_id`` (the smallest id that links lead to, its
    own included) and ``kept`` (true for one document of each component).
    Words are separated by white space and compared without the case of A-Z; a
    shorter text is one shingle. Null texts and texts without words have no
    shingles, link to nothing and are kept. Rows that repeat id and text are
    one document to ``kept``. Null ids come after all others. Other columns
    are ignored.
    """
    least = least_matches(similarity)
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"),
                       F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("row_key", T.StringType()),
                           T.StructField("n", T.LongType()), T.StructField("digest", T.BinaryType()),
                           T.StructField("terms", T.ArrayType(T.LongType()))])
    sketches = stored(rows.mapInArrow(_sketches(words), schema), "sketches")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row_key"))
    classes = stored(sketches.where("n > 0").groupBy("digest").agg(
        first.alias("first"), F.first("n").alias("n"), F.first("terms").alias("terms")), "classes")

    postings = classes.select("digest", "n", F.explode("terms").alias("term"))
    frequent = postings.groupBy("term").agg(F.count("*").alias("df")).where("df > 1")
    # In order of rarity, as many terms that a class with `least` matches can't miss all of them.
    posted = (postings.join(frequent, "term").groupBy("digest", "n")
              .agg(F.array_sort(F.collect_list(F.struct("df", "term"))).alias("shared"))
              .where(F.size("shared") >= least)
              .select("digest", "n", F.explode(F.slice("shared", 1, F.size("shared") - least + 1)).alias("x"))
              .select("digest", "n", F.col("x.term").alias("term")))
    posted = stored(posted, "postings")
    order = [F.xxhash64("digest", F.lit(k)) for k in range(PIVOTS)]
    # Terms with the same documents are one group.
    groups = (posted.groupBy("term")
              .agg(F.count("*").alias("members"), F.sum("n").alias("total"), F.bit_xor(F.xxhash64("digest")).alias("mark"),
                   *[F.min(h).alias(f"pivot_{k}") for k, h in enumerate(order)])
              .where("members > 1").groupBy("members", "total", "mark")
              .agg(F.min("term").alias("term"), *[F.min(f"pivot_{k}").alias(f"pivot_{k}") for k in range(PIVOTS)])
              .withColumn("blocks", _blocks(F.col("members"), F.col("total"))).drop("members", "total", "mark"))
    is_pivot = reduce(or_, [h == F.col(f"pivot_{k}") for k, h in enumerate(order)])
    grouped = stored(posted.join(groups, "term").select(
        "digest", "n", "term", "blocks", ((F.col("blocks") > 1) & is_pivot).alias("second")), "groups")
    places = F.when(F.col("second"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(_block("blocks")))
    tasks = (grouped.withColumn("block", F.explode(places))
             .select("digest", F.xxhash64("term", "block").alias("task"), "second"))
    limit = Fraction(similarity).limit_denominator(10_000)
    roots = stored(connected_components(_compare(rows, classes, tasks, words, limit, least)), "roots")
    links = _compare(rows, classes, _tasks_of_the_rest(grouped.where("blocks > 1"), roots), words, limit, least)
    roots = connected_components(links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    members = classes.select("digest", "first").join(roots.withColumnRenamed("node", "digest"), "digest", "left")
    members = members.withColumn("root", F.coalesce("root", "digest"))
    heads = members.groupBy("root").agg(F.min("first").alias("head"))
    heads = members.select("digest", "root").join(heads, "root").select("digest", "head")
    head = F.coalesce("head", F.struct(F.col("id").isNull().alias("none"), "id", "row_key"))
    return (sketches.join(heads, "digest", "left").withColumn("head", head)
            .select("id", "row_key", F.col("n").alias("n_shingles"), F.col("head.id").alias("component_id"),
                    (F.col("head.row_key") == F.col("row_key")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                         similarity: float = 0.8) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns; see ``near_duplicates``.

    Of rows that repeat id and text, one stays.
    """
    kept = stored(near_duplicates(docs, id_col, text_col, words, similarity).where("kept")
                  .select(F.col("row_key").alias("__row")), "kept")
    return (docs.withColumn("__row", row_key(id_col, text_col)).join(kept, "__row", "left_semi")
            .withColumn("__copy", F.row_number().over(Window.partitionBy("__row").orderBy("__row")))
            .where("__copy = 1").drop("__row", "__copy"))
