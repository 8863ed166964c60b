"""Clusters of vectors against a plain version on one machine."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tallyspace.llm import clustering


def expected(rows: list, k: int, rounds: int) -> list:
    rows = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in rows[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in rows]
        for i in set(own):
            mine = [v for (_, v), at in zip(rows, own) if at == i]
            centroids[i] = [sum(x) // len(mine) for x in zip(*mine)]
    found = [(i, *nearest(v)) for i, v in rows]
    inertia = Counter()
    for _, distance, cluster in found:
        inertia[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, c, d, inertia[c], inertia.total(), digests[c]) for i, d, c in found]


@pytest.mark.parametrize("width", [1, 5, 8])
def test_clusters_equal_a_plain_version(spark, monkeypatch, width):
    monkeypatch.setattr(clustering, "BLOCK_WIDTH", 3)
    monkeypatch.setattr(clustering, "GROUP_ROWS", 7)
    rng = np.random.default_rng(width)
    rows = [(i, rng.integers(-20, 20, width).tolist()) for i in range(150)]
    rows += [(i, [3] * width) for i in range(150, 200)] + [(5, [1] * width), (5, [1] * width), (None, [2] * width)]
    vectors = spark.createDataFrame(rows, "id long, vector array<int>").repartition(3)
    got = clustering.cluster_vectors(vectors, 6, 3).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows, 6, 3), key=str)


def test_few_vectors_and_none(spark):
    rows = [(1, [4, 5]), (2, [4, 5]), (3, [-1, 0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<int>")
    assert sorted(map(tuple, clustering.cluster_vectors(vectors, 16, 2).collect())) == sorted(expected(rows, 16, 2))
    assert clustering.cluster_vectors(vectors.limit(0)).count() == 0


def test_only_whole_vectors_of_the_right_width(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [1.0, math.inf]), (6, [1.0]), (7, [1e30, -1e30]), (8, [])]
    table = spark.createDataFrame(rows, "vec int, cluster array<float>")
    got = clustering.whole_vectors(table, "vec", "cluster", 64, 2).collect()
    assert sorted((r["id"], r["vector"]) for r in got) == [(1, [32, -1]), (7, [2**21, -(2**21)])]
