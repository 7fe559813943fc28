"""Vectors grouped around centroids, in whole numbers, so that every run gives the same groups.

Each vector keeps its distances to a few fixed pivots. By Ptolemy's inequality,
these and a centroid's distances to the same pivots give a least distance
between vector and centroid. Only centroids that may be nearer than the best
one so far are compared component by component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.tables import stored

PIVOTS = 6
#: Vectors compared at once.
BLOCK = 4096
#: Bounds are lowered by this share, far more than rounding can add to them.
SLACK = 1e-6
#: Components beyond this count as it, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def choose_pivots(centroids: np.ndarray) -> np.ndarray:
    """Distinct centroids that lie far apart: each is the farthest from those before it."""
    chosen = [0]
    nearest = squared(centroids, centroids[0])
    while len(chosen) < PIVOTS and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(centroids, centroids[chosen[-1]]))
    return centroids[chosen]


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    difference = vectors - point
    return np.einsum("ij,ij->i", difference, difference)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.array([squared(vectors, p) for p in pivots]).reshape(len(pivots), len(vectors)).T)


class Assigner:
    """Finds each vector's nearest centroid; the smaller number wins a tie."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids
        apart = pivot_distances(pivots, pivots)
        to_pivots = pivot_distances(centroids, pivots)
        self.pairs = [(p, q, to_pivots[:, p] / apart[p, q], to_pivots[:, q] / apart[p, q])
                      for p in range(len(pivots)) for q in range(p)]

    def bounds(self, cached: np.ndarray) -> np.ndarray:
        """Least distance of each vector to each centroid: |xp cq - xq cp| / pq for the best pair of pivots p and q."""
        least = np.zeros((len(cached), len(self.centroids)))
        for p, q, centroid_p, centroid_q in self.pairs:
            far, near = np.outer(cached[:, p], centroid_q), np.outer(cached[:, q], centroid_p)
            # Rounding is in proportion to the products, not to their difference.
            np.maximum(least, np.abs(far - near) - SLACK * (far + near), out=least)
        return least

    def nearest(self, vectors: np.ndarray, cached: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the nearest centroids, and the squared distances."""
        least = self.bounds(cached)
        label = least.argmin(axis=1)
        difference = vectors - self.centroids[label]
        best = np.einsum("ij,ij->i", difference, difference)
        least *= least
        for number, centroid in enumerate(self.centroids):
            rows = np.flatnonzero((least[:, number] <= best) & (label != number))
            distance = squared(vectors[rows], centroid)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (number < label[rows]))
            label[rows[closer]], best[rows[closer]] = number, distance[closer]
        return label, best


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their vectors and pivot distances as matrices."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield (part, part.column("vector").flatten().to_numpy().reshape(-1, width).astype(np.int64),
                   part.column("cached").flatten().to_numpy().reshape(len(part), -1))


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, width: int, id_col: str = "vec_id",
                    vector_col: str = "embedding", scale: int = 256, seed: int = 2) -> DataFrame:
    """Group vectors by their nearest centroid after so many rounds of moving centroids to their groups' means.

    Returns a row for each usable vector: its id, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    group and over all), and ``centroid_sha256``, a digest of the final
    centroid's components. A vector is usable if it has ``width`` components,
    none null or non-finite. Components are multiplied by ``scale`` and rounded
    down; means are rounded down as well.

    The first centroids are the vectors whose ids have the smallest hashes with
    the seed, the first number to the smallest. Rows that repeat an id are each
    counted. With fewer vectors than ``clusters``, each is a centroid. A
    centroid that loses its vectors stays. An empty table gives no rows.
    """
    x = F.col(vector_col)
    usable = (F.size(x) == width) & F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda v: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(v.cast("double") * float(scale)))).cast("int"))
    kept = vectors.where(x.isNotNull() & usable).select(F.col(id_col).alias("id"), whole.alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(digest, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, width)
    pivots = choose_pivots(centroids) if len(centroids) else centroids

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("vector").flatten().to_numpy().reshape(-1, width).astype(np.int64)
            ends = pa.array(np.arange(len(found) + 1) * len(pivots), pa.int32())
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(pivot_distances(found, pivots).ravel()))],
                                  names=["id", "vector", "cached"])

    schema = T.StructType([*kept.schema, T.StructField("cached", T.ArrayType(T.DoubleType()))])
    rows = stored(kept.mapInArrow(measure, schema), "vectors")
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(rows, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigner = Assigner(centroids, pivots)
        for part, found, cached in blocks(batches, width):
            label, distance = assigner.nearest(found, cached)
            yield pa.record_batch([part.column("id"), pa.array(label, pa.int32()), pa.array(distance)],
                                  names=["id", "cluster", "distance"])

    schema = T.StructType([rows.schema["id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    assigned = stored(rows.mapInArrow(assign, schema), "clusters")
    # One row for each centroid.
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = [(k, sums[k], sum(sums.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for k, c in enumerate(centroids.tolist()) if k in sums]
    about = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(about), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def moved(rows: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids at the means of the vectors nearest to them, rounded down."""
    count, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigner, sizes, totals = Assigner(centroids, pivots), np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for _, found, cached in blocks(batches, width):
            label = assigner.nearest(found, cached)[0]
            order = np.argsort(label, kind="stable")
            used, begin, n = np.unique(label[order], return_index=True, return_counts=True)
            totals[used] += np.add.reduceat(found[order], begin, axis=0)
            sizes[used] += n
        ends = pa.array(np.arange(count + 1) * width, pa.int32())
        yield pa.record_batch([pa.array(np.arange(count)), pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array(totals.ravel()))],
                              names=["cluster", "n", "total"])

    parts = rows.mapInArrow(add_up, "cluster long, n long, total array<long>").where("n > 0")
    sums = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"))
    out = centroids.copy()
    for row in sums.collect():
        out[row.cluster] = np.array(row.total, np.int64) // row.n
    return out
