"""Exact top-k search against all inner products."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tallyspace.llm import search


def expected(rows: dict, queries: list, k: int) -> list:
    out = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q)
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def found(spark, rows: dict, queries: list, k: int = 5) -> list:
    vectors = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows.items()], "id long, vector array<double>")
    return sorted(map(tuple, search.top_k(vectors, vectors.where(F.col("id").isin(queries)), k).collect()))


def test_search_equals_brute_force_over_many_rings(spark, monkeypatch):
    monkeypatch.setattr(search, "RING_ROWS", 5)
    monkeypatch.setattr(search, "TASK_ROWS", 7)
    rng = np.random.default_rng(4)
    centres = rng.integers(-200, 200, (6, 8))
    rows = {i: (centres[i % 6] + rng.integers(-9, 9, 8)).tolist() for i in range(700)}
    rows |= {i: [5] * 8 for i in range(700, 900)}  # one vector very often
    queries = [*range(0, 900, 50), 701]
    assert found(spark, rows, queries) == expected(rows, queries, 5)


def test_few_vectors_zero_vectors_and_very_long_ones(spark):
    rows = {1: [0, 0], 2: [0, 0], 50: [2**60, 3], 100: [1, 2], 150: [-(2**40), 2**41]}
    got = {(q, i): s for q, _, i, s in found(spark, rows, [50, 100])}
    assert got[50, 100] == 2**60 + 6 and got[100, 50] == 2**60 + 6 and len(got) == 8
    assert found(spark, {50: [1, 2]}, [50]) == []
    empty = spark.createDataFrame([], "id long, vector array<double>")
    assert search.top_k(empty, empty).count() == 0


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (1, [0.5, 0.5]), (None, [1.0]), (6, [])]
    table = spark.createDataFrame(rows, "key long, v array<float>")
    got = search.whole_vectors(table, "key", "v", 256).collect()
    assert sorted((r["id"], r["vector"]) for r in got) == [(1, [128.0, -1.0]), (6, [])]
