"""Properties on random point sets, small tiles, and plan checks for the counting jobs."""

from __future__ import annotations

import numpy as np
import pytest

from tallyspace.operators import classes, diversity, tiles, words
from tallyspace.plans import jobs
from tests import bruteforce as bf

POINTS_SCHEMA = "dataset string, id bigint, v array<double>"


def _random_sets(seed: int):
    """Made-up point sets: a continuous cloud, and an integer grid full of ties and copies."""
    rng = np.random.default_rng(seed)
    cloud = rng.normal(size=(37, 3))
    grid = rng.integers(0, 4, size=(29, 2)).astype(float)
    rows = [("cloud", int(i * 7 + 3), [float(t) for t in p]) for i, p in enumerate(cloud)]
    rows += [("grid", int(1000 - i * 5), [float(t) for t in p]) for i, p in enumerate(grid)]
    return rows


def _as_arrays(rows, name):
    sel = sorted((r[1], r[2]) for r in rows if r[0] == name)
    return np.array([s[0] for s in sel], dtype=np.int64), np.array([s[1] for s in sel])


@pytest.mark.parametrize(("seed", "slice_cells"), [(1, 4_000_000), (2, 4_000_000), (3, 7)])
def test_small_tiles_match_brute_force(spark, monkeypatch, seed, slice_cells):
    monkeypatch.setattr(tiles, "SLICE_CELLS", slice_cells)  # small: several slices in each tile
    rows = _random_sets(seed)
    pts = spark.createDataFrame(rows, POINTS_SCHEMA).repartition(3)
    schema = "dataset string, d2 double, id_a bigint, id_b bigint"
    per_tile = tiles.tiled(pts, ["dataset"], tiles.farthest_pair_kernel(["dataset"]), schema, block_size=5)
    best = {}
    for r in per_tile.collect():
        key = (-r["d2"], r["id_a"], r["id_b"])
        best[r["dataset"]] = min(best.get(r["dataset"], key), key)
    sums = tiles.tiled(
        pts, ["dataset"], tiles.distance_sum_kernel(["dataset"]), "dataset string, sum_distance double, n_pairs bigint", 5
    ).groupBy("dataset").sum().collect()
    sums = {r["dataset"]: (r["sum(sum_distance)"], r["sum(n_pairs)"]) for r in sums}
    for name in ("cloud", "grid"):
        ids, x = _as_arrays(rows, name)
        a, b, dist = bf.farthest_pair(ids, x)
        assert (best[name][1], best[name][2]) == (a, b)
        assert np.isclose(np.sqrt(-best[name][0]), dist)
        assert sums[name][1] == len(ids) * (len(ids) - 1) // 2
        assert np.isclose(sums[name][0] / sums[name][1], bf.average_distance(x))
        greedy = diversity.greedy_diverse_subset(pts.where(f"dataset = '{name}'"), 5, block_size=4)
        assert [r["id"] for r in greedy.orderBy("rank").collect()] == bf.greedy(ids, x, 5)


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: words.word_count(jobs.text_files(s, d)),
        lambda s, d: words.word_count_salted(jobs.text_files(s, d)),
        lambda s, d: words.word_count_partitioned(jobs.text_files(s, d)),
        lambda s, d: words.document_term_counts(jobs.text_files(s, d)),
        lambda s, d: words.average_word_length(jobs.text_files(s, d)),
        lambda s, d: words.file_word_profile(jobs.text_files(s, d)),
        lambda s, d: classes.class_counts(jobs.label_lines(s, d)),
        lambda s, d: classes.class_counts_partitioned(jobs.label_lines(s, d)),
        lambda s, d: classes.sqrt_bucket_class_counts(jobs.label_lines(s, d)),
        lambda s, d: classes.label_conflicts(jobs.label_lines(s, d)),
        lambda s, d: classes.bucket_load(jobs.label_lines(s, d)),
    ],
)
def test_counting_plans_stay_in_the_jvm(spark, sf001, build):
    plan = build(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "CartesianProduct" not in plan
