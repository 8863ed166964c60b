"""Geometry jobs on whole test tables against the brute-force versions in tests.bruteforce."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from tallyspace.plans import jobs
from tests import bruteforce as bf


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    tables = os.path.join(data_root, request.param)
    points = bf.valid_points(pd.read_parquet(os.path.join(tables, "point_vectors.parquet")))
    return tables, points


def test_diameters_and_means(spark, case):
    tables, points = case
    exact = {r["dataset"]: r for r in jobs.exact_diameter(spark, tables).collect()}
    pairs = {r["dataset"]: r for r in jobs.farthest_pair(spark, tables).collect()}
    means = {r["dataset"]: r for r in jobs.average_pairwise_distance(spark, tables).collect()}
    approx = {r["dataset"]: r for r in jobs.approx_average_pairwise_distance(spark, tables).collect()}
    sampled = {r["dataset"]: r["approx_diameter"] for r in jobs.approx_diameter_sampled(spark, tables).collect()}
    assert set(exact) == set(points)
    for ds, (ids, x) in points.items():
        best = bf.farthest_pair(ids, x)
        assert exact[ds]["n_points"] == len(ids)
        assert _close(exact[ds]["diameter"], best[2] if best else 0.0)
        assert (pairs[ds]["id_a"], pairs[ds]["id_b"]) == best[:2]
        truth = bf.average_distance(x)
        assert _close(means[ds]["avg_distance"], truth)
        assert abs(approx[ds]["avg_distance"] / truth - 1) < 0.01
        assert best[2] / 2 - 1e-9 <= sampled[ds] <= best[2] + 1e-9


def test_farthest_first_family(spark, case):
    tables, points = case
    centers = jobs.k_center(spark, tables).toPandas()
    curve = jobs.k_center_radius_curve(spark, tables).toPandas()
    approx = {r["dataset"]: r["approx_diameter"] for r in jobs.approx_diameter_k_center(spark, tables).collect()}
    coreset = jobs.coreset(spark, tables).toPandas()
    for ds, (ids, x) in points.items():
        picks, gaps, radius = bf.farthest_first(ids, x, 8)
        got = centers[centers.dataset == ds].sort_values("rank")
        assert list(got.point_id) == picks
        assert all(_close(r, radius) for r in got.radius)
        p16, g16, r16 = bf.farthest_first(ids, x, 16)
        expected = [g16[j + 1] if j + 1 < len(p16) else r16 for j in range(len(p16))]
        got16 = curve[curve.dataset == ds].sort_values("k")
        assert list(got16.center_id) == p16
        assert all(_close(a, b) for a, b in zip(got16.radius, expected))
        index = np.array([np.flatnonzero(ids == p)[0] for p in picks])
        best = bf.farthest_pair(ids[index], x[index])
        assert _close(approx[ds], best[2] if best else 0.0)
        for b in range(4):
            mask = (ids % 4) == b
            if mask.any():
                part = coreset[(coreset.dataset == ds) & (coreset.bucket == b)].sort_values("rank")
                assert list(part.point_id) == bf.farthest_first(ids[mask], x[mask], 8)[0]


def test_greedy_and_two_rounds(spark, case):
    tables, points = case
    greedy = jobs.greedy_diverse_subset(spark, tables).toPandas()
    two = jobs.diversity_maximization(spark, tables).toPandas()
    for ds, (ids, x) in points.items():
        assert list(greedy[greedy.dataset == ds].sort_values("rank").point_id) == bf.greedy(ids, x, 8)
        union = []
        for b in range(4):
            mask = (ids % 4) == b
            if mask.any():
                union += bf.farthest_first(ids[mask], x[mask], 8)[0]
        index = np.array([np.flatnonzero(ids == u)[0] for u in union])
        assert list(two[two.dataset == ds].sort_values("rank").point_id) == bf.greedy(ids[index], x[index], 8)


def test_quality_comparison(spark, case):
    tables, points = case
    got = {r["dataset"]: r for r in jobs.diversity_quality_comparison(spark, tables).collect()}
    for ds, (ids, x) in points.items():
        full = bf.greedy(ids, x, 8)
        full_avg = bf.average_distance(x[np.array([np.flatnonzero(ids == u)[0] for u in full])])
        union = []
        for b in range(4):
            mask = (ids % 4) == b
            if mask.any():
                union += bf.farthest_first(ids[mask], x[mask], 8)[0]
        index = np.array([np.flatnonzero(ids == u)[0] for u in union])
        two = bf.greedy(ids[index], x[index], 8)
        two_avg = bf.average_distance(x[np.array([np.flatnonzero(ids == u)[0] for u in two])])
        assert _close(got[ds]["full_avg"], full_avg) and _close(got[ds]["coreset_avg"], two_avg)
        assert _close(got[ds]["ratio"], two_avg / full_avg)


def test_restarts(spark, case):
    tables, points = case
    got = jobs.k_center_restarts(spark, tables).toPandas()
    for ds, (ids, x) in points.items():
        rows = got[got.dataset == ds]
        firsts, radii = [], {}
        for start, own in rows.groupby("start"):
            own = own.sort_values("rank")
            firsts.append(own.point_id.iloc[0])
            index = np.array([np.flatnonzero(ids == p)[0] for p in own.point_id])
            near = np.sqrt(((x[:, None] - x[index]) ** 2).sum(axis=2))
            radii[start] = near.min(axis=1).max()
            assert np.allclose(own.radius, radii[start])
            for j in range(1, len(index)):  # each pick is as far from the earlier ones as any point
                gaps = near[:, :j].min(axis=1)
                assert math.isclose(gaps[index[j]], gaps.max(), rel_tol=1e-9)
        assert firsts[0] == ids.min() and len(set(firsts)) == len(firsts) == min(8, len(ids))
        assert len(set(rows[rows.is_best].start)) == 1
        assert math.isclose(radii[rows[rows.is_best].start.iloc[0]], min(radii.values()), rel_tol=1e-9)
        assert list(rows[rows.start == 1].sort_values("rank").point_id) == bf.farthest_first(ids, x, 8)[0]


def test_random_parts(spark, case):
    tables, points = case
    got = jobs.random_parts_diversity(spark, tables).toPandas()
    for ds, (ids, x) in points.items():
        rows = got[got.dataset == ds].set_index("point_id")
        assert sorted(rows.index) == sorted(ids)
        part, union = rows.part.loc[ids].to_numpy(), []
        for p in range(4):
            mask = part == p
            assert abs(mask.sum() - len(ids) / 4) <= 5 * math.sqrt(len(ids) / 4)
            if mask.any():
                picks = bf.farthest_first(ids[mask], x[mask], 8)[0]
                assert list(rows[(rows.part == p) & rows.coreset_rank.notna()].sort_values("coreset_rank").index) == picks
                union += picks
        index = np.array([np.flatnonzero(ids == u)[0] for u in union])
        assert list(rows[rows.solution_rank.notna()].sort_values("solution_rank").index) == bf.greedy(ids[index], x[index], 8)


def test_diversity_bound(spark, case):
    tables, points = case
    got = {r["dataset"]: r for r in jobs.diversity_remote_clique_bound(spark, tables).collect()}
    two = {r["dataset"]: r for r in jobs.diversity_quality_comparison(spark, tables).collect()}
    assert set(got) == set(points)
    for ds, (ids, x) in points.items():
        picks, _, radius = bf.farthest_first(ids, x, 8)
        best = bf.farthest_pair(ids[np.isin(ids, picks)], x[np.isin(ids, picks)])
        assert _close(got[ds]["diversity"], two[ds]["coreset_avg"])
        assert _close(got[ds]["upper_bound"], (best[2] if best else 0.0) + 2 * radius)
        assert got[ds]["ratio"] <= 1
