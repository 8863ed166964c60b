"""Point parsing and validation, and the geometry operators on hand-checkable sets."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tallyspace.operators import centers, diversity, kcenter, profile
from tallyspace.plans import jobs, reports
from tallyspace.sources.points import parse_point_lines, profile_point_vectors
from tests.compare import differences, duckdb_views

LINES_SCHEMA = "line_id bigint, dataset string, source_file string, line_no int, line string, arrived_at timestamp"
VECTORS_SCHEMA = "point_id bigint, dataset string, coords array<double>, ingested_at timestamp"

# A 3 x 4 rectangle and one inner point.
RECTANGLE = [(0, [0.0, 0.0]), (1, [3.0, 0.0]), (2, [3.0, 4.0]), (3, [0.0, 4.0]), (4, [1.0, 1.0])]


def _rect(spark):
    return spark.createDataFrame([("r", i, v) for i, v in RECTANGLE], "dataset string, id bigint, v array<double>")


@pytest.mark.parametrize(
    "line, reason",
    [
        ("1,2,", None),
        (" 1.5 , 2", None),
        ("1e3,2", None),
        ("1,2\r", None),
        (",1,2", "not_a_number"),
        ("1;2", "not_a_number"),
        ("NaN,1", "not_finite"),
        ("Infinity,1", "not_finite"),
        ("1e999,1", "not_finite"),
        ("n/a,1", "not_a_number"),
        ("", "not_a_number"),
        ("1,2,3", "wrong_dimension"),
        ("1", "wrong_dimension"),
    ],
)
def test_parse_lines(spark, line, reason):
    rows = [(i, "d", "f", i, "5,6", None) for i in range(3)] + [(9, "d", "f", 9, line, None)]
    parsed = {r["line_id"]: r for r in parse_point_lines(spark.createDataFrame(rows, LINES_SCHEMA)).collect()}
    assert parsed[9]["reason"] == reason


def test_profile_defects(spark):
    rows = [
        (1, "d", [1.0, 2.0], None),
        (2, "d", [3.0, 4.0], None),
        (3, "d", None, None),
        (4, "d", [], None),
        (5, "d", [1.0, None], None),
        (6, "d", [float("nan"), 1.0], None),
        (7, "d", [1.0], None),
    ]
    got = {r["point_id"]: r["defect"] for r in profile_point_vectors(spark.createDataFrame(rows, VECTORS_SCHEMA)).collect()}
    assert got == {1: None, 2: None, 3: "null", 4: "empty", 5: "null_element", 6: "non_finite", 7: "wrong_length"}


def test_few_candidates_still_exact(spark, sf001):
    pts = jobs.valid_point_vectors(spark, sf001)
    a, _ = kcenter.farthest_first(pts, 8, candidates=2)
    b, _ = kcenter.farthest_first(pts, 8)
    assert differences(a.select("dataset", "rank", "id").toPandas(), b.select("dataset", "rank", "id").toPandas()) is None


@pytest.mark.parametrize(
    "name, sql",
    [
        ("pairwise_distances", centers.PAIRWISE_DISTANCES_SQL),
        ("assign_to_centers", centers.ASSIGN_TO_CENTERS_SQL),
        ("farthest_from_centers", centers.FARTHEST_FROM_CENTERS_SQL),
        ("read_points", reports.READ_POINTS_SQL),
        ("quarantine_bad_points", reports.QUARANTINE_BAD_POINTS_SQL),
        ("load_point_vectors_table", reports.LOAD_POINT_VECTORS_TABLE_SQL),
        ("point_set_profile", profile.POINT_SET_PROFILE_SQL),
        ("distinct_point_count", profile.DISTINCT_POINT_COUNT_SQL),
        ("row_count", profile.ROW_COUNT_SQL),
        ("k_center", kcenter.K_CENTER_SQL),
        *sorted(kcenter.FARTHEST_FIRST_FAMILY_SQL.items()),
        ("greedy_diverse_subset", diversity.GREEDY_DIVERSE_SUBSET_SQL),
        ("diversity_maximization", diversity.DIVERSITY_MAXIMIZATION_SQL),
    ],
)
def test_against_duckdb(spark, odd, name, sql):
    con = duckdb.connect()
    duckdb_views(con, odd)
    got = getattr(jobs, name)(spark, odd).toPandas()
    assert differences(got, con.execute(sql).df()) is None


def test_validation_does_not_shuffle_points_by_set(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables beyond the limit
    try:
        plan = jobs.valid_point_vectors(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_distance_sums_of_near_and_far_points():
    from tallyspace.operators import tiles

    rng = np.random.default_rng(3)
    for dim in (1, 2, 12, 40):
        x = rng.normal(size=(1500, dim)) + 1e6
        x[:200] = x[0]  # copies
        x[200:400] = x[0] + rng.normal(size=(200, dim)) * 1e-7
        x[400:405] *= 1000
        for a, b in ((x, x), (x[:200], x[:200]), (x[:300], x[200:400])):
            expected = np.sqrt(tiles.sq_distances(a, b)).sum()
            assert tiles.distance_sum(a, b) == pytest.approx(expected, rel=1e-11, abs=0)


def test_distance_sums_use_small_arrays():
    import tracemalloc

    from tallyspace.operators import tiles

    x = np.random.default_rng(4).normal(size=(3000, 8))
    kernel = tiles.distance_sum_kernel(["dataset"])
    table = pa.table({"blk": np.zeros(3000, np.int32), "id": np.arange(3000), "v": pa.array(list(x))})
    tracemalloc.start()
    kernel((pa.scalar("a"), pa.scalar(0), pa.scalar(0)), table)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 8_000_000  # a core's cache, not the memory, holds the distances
