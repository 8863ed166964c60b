"""Tiles that leave out near pairs: the same results as all pairs, from far fewer of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tallyspace.operators import tiles
from tests import bruteforce as bf


def frame(spark, sets):
    rows = [(name, int(i), [float(c) for c in v]) for name, (ids, x) in sets.items() for i, v in zip(ids, x)]
    return spark.createDataFrame(rows, "dataset string, id long, v array<double>").repartition(3)


def point_sets(seed: int) -> dict:
    rng = np.random.default_rng(seed)
    flat = rng.normal(size=(260, 2))
    sets = {
        "flat": flat,
        "outliers": np.r_[flat[:200], rng.normal(size=(5, 2)) * 1e4],
        "grid": rng.integers(0, 5, (220, 2)),  # many ties and coincident points
        "sphere": (lambda v: v / np.linalg.norm(v, axis=1, keepdims=True))(rng.normal(size=(150, 16))),
        "same": np.full((40, 3), 0.1),
        "few": flat[:3],
    }
    return {name: (rng.permutation(len(x)) * 3 - 50, np.asarray(x, float)) for name, x in sets.items()}


def test_partners_within_one_block_are_mutual():
    rng = np.random.default_rng(4)
    ids, x = np.arange(900), rng.normal(size=(900, 2))
    table = pa.table({"blk": np.zeros(900, np.int32), "id": ids, "v": pa.array(x.tolist())})
    found = tiles.top_partners_kernel([], 8)((pa.scalar(0), pa.scalar(0)), table).to_pandas()
    d2 = bf.sq_matrix(x)
    farthest = np.argsort(-d2, axis=1)[:, :8]
    mutual = sorted((-d2[a, b], a, b) for a in ids for b in farthest[a] if a < b and a in farthest[b])
    assert {(a, b) for a, b in zip(found.id, found.other) if a < b} == {(a, b) for _, a, b in mutual[: 8 * 8 + 8]}
