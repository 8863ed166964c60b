"""Distances to the m-th nearest neighbor against all distances."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from tallyspace.plans import jobs
from tests import bruteforce as bf


def distances(x: np.ndarray, m: int) -> np.ndarray:
    d2 = bf.sq_matrix(x)
    np.fill_diagonal(d2, np.inf)
    return np.sqrt(np.sort(d2, axis=1)[:, m - 1])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    points = bf.valid_points(pd.read_parquet(os.path.join(tables, "point_vectors.parquet")))
    got = [tuple(r) for r in jobs.neighbor_distance_outliers(spark, tables).orderBy("dataset", "rank").collect()]
    expected = []
    for name, (ids, x) in sorted(points.items()):
        d = distances(x, 10)
        expected += [(name, rank, ids[i], d[i]) for rank, i in enumerate(np.lexsort((ids, -d))[: -(-len(ids) // 1000)], 1)]
    assert got == expected
