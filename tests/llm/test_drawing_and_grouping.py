"""Resampling, vector groups and quality scores on small made-up tables, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sentiflow.llm import queries
from sentiflow.llm.clustering import Assigner, choose_pivots, cluster_vectors, pivot_distances
from sentiflow.llm.quality import  increasing
from sentiflow.llm.span_checksums import REACH, span_checksums


def runs(text: str | None) -> tuple[int, list[str]]:
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(run: str) -> int:
    return zlib.crc32(run.encode()) % 10_000


@pytest.mark.parametrize("longest", [3, REACH, 5 * REACH])
def test_span_checksums_equal_zlib(longest):
    random_ = np.random.default_rng(longest)
    data = random_.integers(0, 256, 9 * REACH).astype(np.uint8)
    starts = random_.integers(0, len(data) - longest, 500)
    ends = starts + random_.integers(1, longest + 1, 500)
    want = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert span_checksums(data, starts, ends).tolist() == want
    assert len(span_checksums(data, starts[:0], ends[:0])) == 0


def vectors_table(spark):
    """Three loose groups, repeated vectors and ids, and rows that can't be used."""
    random_ = random.Random(3)
    rows = [(i, [random_.gauss(5 * (i % 3), 1) for _ in range(4)]) for i in range(300)]
    rows += [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(300, 420)] + [(5, [0.5, 0.5, 0.5, 0.5])]
    rows += [(900, None), (901, []), (902, [1.0, 2.0, 3.0]), (903, [1.0, None, 2.0, 3.0]), (904, [1.0, math.nan, 0.0, 0.0]),
             (905, [math.inf, 0.0, 0.0, 0.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), rows[:-6]


def test_groups_equal_comparing_all(spark):
    table, usable = vectors_table(spark)
    vectors = np.array([[math.floor(16 * x) for x in v] for _, v in usable])
    order = sorted(range(len(usable)), key=lambda i: (hashlib.sha256(f"2:{usable[i][0]}".encode()).hexdigest(), vectors[i].tolist()))
    centroids = vectors[order[:7]]
    for step in range(5):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        label = distances.argmin(axis=1)
        if step < 4:
            centroids = np.array([vectors[label == k].sum(axis=0) // (label == k).sum() if (label == k).any() else c
                                  for k, c in enumerate(centroids)])
    least = distances.min(axis=1)
    want = Counter((i, k, d, least[label == k].sum(), least.sum(), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                   for (i, _), k, d in zip(usable, label.tolist(), least.tolist()))
    found = cluster_vectors(table, clusters=7, rounds=4, width=4, scale=16)
    assert Counter(tuple(r) for r in found.collect()) == want


def test_few_or_no_vectors(spark):
    table, _ = vectors_table(spark)
    assert cluster_vectors(table.where("vec_id >= 900"), clusters=3, rounds=2, width=4).count() == 0
    few = cluster_vectors(table.where("vec_id in (1, 2)"), clusters=3, rounds=2, width=4).collect()
    assert sorted(r.cluster for r in few) == [0, 1] and {r.distance for r in few} == {0}
    same = cluster_vectors(table.where("vec_id between 300 and 419"), clusters=3, rounds=2, width=4).collect()
    assert {(r.cluster, r.distance) for r in same} == {(0, 0)}


def test_bounds_never_exceed_distances():
    random_ = np.random.default_rng(1)
    for spread in (3, 1 << 27):
        vectors, centroids = (random_.integers(-spread, spread + 1, (n, 64)) for n in (500, 12))
        pivots = choose_pivots(centroids)
        least = Assigner(centroids, pivots).bounds(pivot_distances(vectors, pivots))
        exact = np.sqrt(((vectors[:, None] - centroids) ** 2).sum(axis=2).astype(float))
        assert (least <= exact).all() and least.max() > 0


def test_increasing_values_equal_the_definition():
    random_ = random.Random(5)
    for _ in range(50):
        n = random_.randint(1, 12)
        values, weights = [random_.randint(0, 9) / 9 for _ in range(n)], [random_.randint(1, 5) for _ in range(n)]

        def mean(a: int, b: int) -> float:
            return sum(v * w for v, w in zip(values[a:b], weights[a:b])) / sum(weights[a:b])

        # The greatest of the least means of the ranges that hold a place.
        want = [max(min(mean(a, b) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i in range(n)]
        assert increasing(np.array(values), np.array(weights, float)) == pytest.approx(want)


def test_quality_of_documents_not_learned_from(spark):
    rows = queries.score_document_quality(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    found = rows.where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    assert len(found) > 50 and np.mean([r.predicted == r.quality for r in found]) > 0.95
