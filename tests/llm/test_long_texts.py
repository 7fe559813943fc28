"""Long and repetitive texts, against plain versions of the same rules. All rows are made up."""

from __future__ import annotations

import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sentiflow.llm import decontamination
from sentiflow.llm.decontamination import benchmark_suffixes, verbatim_matches
from sentiflow.llm.near_duplicates import _colliding
from sentiflow.llm.personal_data import SpanClassifier, find_personal_data, redact
from sentiflow.llm.running import running
from sentiflow.llm.words import ALPHANUMERIC, text_blocks, word_hashes


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 130, 1000])
def test_running_totals(spark, n):
    values = random.Random(n).choices(range(100), k=n)
    row = spark.createDataFrame([(values,)], "v array<int>").select(
        running(F.col("v"), lambda a, b: a + b).alias("sum"),
        running(F.col("v"), lambda a, b: F.greatest(a, b)).alias("most")).first()
    assert row["sum"] == np.cumsum(values).tolist()
    assert row["most"] == np.maximum.accumulate(np.array(values, int)).tolist()


def longest_matches(texts: list[list[str]], items: list[list[str]], window: int) -> set:
    """Every pair of places, moved on by a word as long as both agree."""
    out = set()
    for t, text in enumerate(texts):
        for k, item in enumerate(items):
            least = min(window, len(item))
            for i in range(len(text)):
                for j in range(len(item)):
                    if i and j and text[i - 1] == item[j - 1]:
                        continue
                    n = 0
                    while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]:
                        n += 1
                    if n >= least:
                        out.add((t, i, k, j, n))
    return out


def found_matches(texts: list[str], items: list[str], window: int) -> list[tuple]:
    tests = benchmark_suffixes(pa.array(items), window)
    (_, data, offsets), = text_blocks(pa.array(texts))
    return [tuple(r) for r in verbatim_matches(*word_hashes(data, offsets, ALPHANUMERIC), tests).tolist()]


@pytest.mark.parametrize("shard", [3, 1 << 17])
def test_matches_of_repeated_words(monkeypatch, shard):
    monkeypatch.setattr(decontamination, "SHARD", shard)
    for seed in range(30):
        draw = random.Random(seed)
        texts, items = ([draw.choices("aab" if seed % 2 else "abcd", k=draw.randrange(n)) for _ in range(6)]
                        for n in (40, 15))
        found = found_matches([" ".join(t) for t in texts], [" ".join(i) for i in items], 4)
        assert len(set(found)) == len(found)
        assert set(found) == longest_matches(texts, items, 4)


def test_memory_for_one_repeated_word():
    tracemalloc.start()
    found = found_matches(["word " * 200_000], ["word " * 100], 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 200_000 + 100 - 2 * 10 + 1
    assert peak < 300e6


def test_collisions_are_counted_for_each_pair():
    terms = np.array([[1, 2, 3, 4], [1, 2, 3, 9], [1, 2, 8, 7], [5, 6, 10, 11]])
    one_side = np.zeros(4, bool)
    assert np.argwhere(_colliding(terms, one_side, 3)).tolist() == [[0, 1], [1, 0]]
    assert np.argwhere(_colliding(terms, one_side, 2)).tolist() == [[0, 1], [0, 2], [1, 0], [1, 2], [2, 0], [2, 1]]
    assert np.argwhere(_colliding(terms, np.array([True, True, False, False]), 2)).tolist() == [[0, 2], [1, 2], [2, 0], [2, 1]]


def test_redaction_of_overlapping_spans(spark):
    draw = random.Random(5)
    text = "".join(draw.choices("abcdé😀", k=900))
    spans = sorted((a, min(900, a + draw.randrange(1, 12)), "x") for a in draw.choices(range(899), k=150))
    out, at = [], 0
    for a, b, kind in spans:
        if a >= at:
            out.append(text[at:a] + f"[{kind}]")
        at = max(at, b)
    rows = spark.createDataFrame([(text, spans), (text, []), ("", [])],
                                 "text string, spans array<struct<start:int,end:int,kind:string>>")
    assert [r[0] for r in rows.select(redact(F.col("text"), "spans")).collect()] == ["".join(out) + text[at:], text, ""]


def test_many_addresses_in_one_text(spark):
    def seconds(n: int) -> float:
        text = " ".join(f"user{k:06}x@mail{k % 7}.example.org, ref {k}-{k}-{k:05}" for k in range(n))
        docs = spark.createDataFrame([(text,)], "text string")
        begun = time.monotonic()
        row = (find_personal_data(docs, SpanClassifier(bias=1.0)).select("spans", redact(F.col("text"), "spans"))).first()
        taken = time.monotonic() - begun
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(s.start, s.end) for s in row[0] if s.kind == "email"] == emails
        assert row[1].count("[email]") == n
        return taken

    seconds(10)
    assert seconds(16_000) < 40
