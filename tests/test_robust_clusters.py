"""Centers that ignore outliers, and k-means, against plain versions on one machine."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from tallyspace.plans import jobs
from tests import bruteforce as bf


def centers_with_outliers(ids: np.ndarray, x: np.ndarray, k: int, z: int):
    picked = [int(np.argmin(ids))]
    while True:
        d2 = np.min([[bf.sqd(p, x[c]) for p in x] for c in picked], axis=0)
        others = sorted((-d2[i], ids[i], i) for i in range(len(ids)) if i not in picked)
        if len(picked) == k or len(others) <= z:
            return picked, math.sqrt(-others[z][0]) if len(others) > z else 0.0
        picked.append(others[z][2])


def k_means(x: np.ndarray, centers: np.ndarray):
    before = None
    while True:
        d2 = np.array([[bf.sqd(p, c) for c in centers] for p in x])
        nearest = d2.argmin(axis=1)
        if before is not None and (nearest == before).all():
            return centers, nearest, d2.min(axis=1)
        before = nearest
        centers = np.array([[math.fsum(col) / (nearest == i).sum() for col in x[nearest == i].T] if (nearest == i).any() else c for i, c in enumerate(centers)])


def frame(spark, ids, x):
    return spark.createDataFrame([("a", int(i), [float(c) for c in v]) for i, v in zip(ids, x)], "dataset string, id long, v array<double>").repartition(3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    points = bf.valid_points(pd.read_parquet(os.path.join(tables, "point_vectors.parquet")))
    centers = jobs.k_center_with_outliers(spark, tables).toPandas()
    clusters = jobs.k_means_clustering(spark, tables).toPandas()
    assert set(centers.dataset) == set(clusters.dataset) == set(points)
    for name, (ids, x) in points.items():
        picked, radius = centers_with_outliers(ids, x, 8, -(-len(ids) // 1000))
        own = centers[centers.dataset == name].sort_values("rank")
        assert list(own.point_id) == list(ids[picked]) and set(own.radius) == {radius}
        final, nearest, d2 = k_means(x, x[picked])
        own = clusters[clusters.dataset == name].sort_values("rank")
        assert list(own.n_members) == np.bincount(nearest, minlength=len(picked)).tolist()
        assert np.allclose(np.stack(own.coords), final, rtol=1e-12, atol=1e-12)
        assert np.allclose(own.mean_sq_distance, [d2[nearest == i].mean() for i in range(len(picked))])
