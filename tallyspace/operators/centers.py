"""Points against a small set of centers: distances, nearest-center assignment, radius.

The centers of each point set are packed into one row of arrays and joined to
the points on the group columns.  A center set holds a few rows per point set,
so after a size check it is broadcast and the points never move; beyond the
limit the join falls back to a shuffle on the group columns, where adaptive
execution splits a dominant point set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspace.functions.vectors import sqdist

# Largest number of center rows that is broadcast to every task.
BROADCAST_CENTER_ROWS = 100_000

# Distances from valid points to reference centers, in DuckDB, as reference SQL for tests.
DUCKDB_VALID_POINTS_CTE = """
WITH lens AS (SELECT dataset, len(coords) AS l, count(*) AS c FROM point_vectors
              WHERE coords IS NOT NULL AND len(coords) > 0 GROUP BY ALL),
dims AS (SELECT dataset, arg_min(l, (-c, l)) AS dim FROM lens GROUP BY dataset),
pts AS (SELECT p.point_id AS id, p.dataset, p.coords AS v FROM point_vectors p JOIN dims USING (dataset)
        WHERE coords IS NOT NULL AND len(coords) = dim
          AND len(list_filter(coords, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0),
"""
DUCKDB_SQDIST = "list_reduce(list_transform(list_zip({a}, {b}), lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda s, t: s + t)"

PAIRWISE_DISTANCES_SQL = (
    DUCKDB_VALID_POINTS_CTE
    + f"""d AS (SELECT p.id AS point_id, c.center_id, sqrt({DUCKDB_SQDIST.format(a='p.v', b='c.coords')}) AS distance
      FROM pts p JOIN reference_centers c USING (dataset))
SELECT * FROM d"""
)
ASSIGN_TO_CENTERS_SQL = (
    DUCKDB_VALID_POINTS_CTE
    + f"""d AS (SELECT p.id AS point_id, p.dataset, c.center_id, c.rank, {DUCKDB_SQDIST.format(a='p.v', b='c.coords')} AS d2
      FROM pts p JOIN reference_centers c USING (dataset))
SELECT point_id, dataset, arg_min(center_id, (d2, rank)) AS center_id, sqrt(min(d2)) AS distance
FROM d GROUP BY point_id, dataset"""
)
FARTHEST_FROM_CENTERS_SQL = (
    DUCKDB_VALID_POINTS_CTE
    + f"""d AS (SELECT p.id AS point_id, p.dataset, min({DUCKDB_SQDIST.format(a='p.v', b='c.coords')}) AS d2
      FROM pts p JOIN reference_centers c USING (dataset) GROUP BY ALL)
SELECT dataset, arg_min(point_id, (-d2, point_id)) AS point_id, sqrt(max(d2)) AS radius FROM d GROUP BY dataset"""
)


def pack_centers(
    centers: DataFrame,
    group_cols: Sequence[str],
    rank_col: str = "rank",
    id_col: str = "center_id",
    v_col: str = "v",
) -> DataFrame:
    """One row per group: group..., centers (array of struct rank, center_id, v) in rank order."""
    entry = F.struct(F.col(rank_col).alias("rank"), F.col(id_col).alias("center_id"), F.col(v_col).alias("v"))
    return centers.groupBy(*group_cols).agg(F.sort_array(F.collect_list(entry)).alias("centers"))


def attach_centers(points: DataFrame, packed: DataFrame, group_cols: Sequence[str], n_center_rows: int) -> DataFrame:
    """Join packed centers to the points, broadcasting them when ``n_center_rows`` is small."""
    side = F.broadcast(packed) if n_center_rows <= BROADCAST_CENTER_ROWS else packed
    return points.join(side, list(group_cols))


def _packed_reference(centers: DataFrame, group_cols: Sequence[str]):
    n = centers.count()
    return pack_centers(centers.withColumnRenamed("coords", "v"), group_cols), n


def nearest_center(v: str = "v", centers: str = "centers"):
    """Struct (d2, rank, center_id) of the nearest center, ties to the lowest rank."""
    return F.array_min(
        F.transform(
            centers,
            lambda c: F.struct(sqdist(v, c["v"]).alias("d2"), c["rank"].alias("rank"), c["center_id"].alias("center_id")),
        )
    )


def pairwise_distances(points: DataFrame, centers: DataFrame, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Distance from every point to every center of its group: point_id, center_id, distance.

    ``points`` has group..., point_id, v; ``centers`` has group..., rank, center_id, coords.
    """
    packed, n = _packed_reference(centers, group_cols)
    joined = attach_centers(points, packed, group_cols, n)
    pairs = joined.select(
        "point_id",
        F.inline(
            F.transform(
                "centers",
                lambda c: F.struct(c["center_id"].alias("center_id"), F.sqrt(sqdist("v", c["v"])).alias("distance")),
            )
        ),
    )
    return pairs


def assign_to_centers(points: DataFrame, centers: DataFrame, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Nearest center of every point, ties to the lowest rank: point_id, group..., center_id, distance."""
    packed, n = _packed_reference(centers, group_cols)
    joined = attach_centers(points, packed, group_cols, n)
    near = joined.select("point_id", *group_cols, nearest_center().alias("_c"))
    return near.select(
        "point_id", *group_cols, F.col("_c.center_id").alias("center_id"), F.sqrt("_c.d2").alias("distance")
    )


def farthest_from_centers(points: DataFrame, centers: DataFrame, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Per group, the point farthest from its nearest center: group..., point_id, radius.

    Ties go to the lowest point_id.
    """
    packed, n = _packed_reference(centers, group_cols)
    joined = attach_centers(points, packed, group_cols, n)
    near = joined.select(*group_cols, "point_id", nearest_center().getField("d2").alias("d2"))
    # Top-1 per group, limited inside each task before the shuffle.
    w = Window.partitionBy(*group_cols).orderBy(F.col("d2").desc(), F.col("point_id").asc())
    best = near.select("*", F.row_number().over(w).alias("_r")).where(F.col("_r") == 1)
    return best.select(*group_cols, "point_id", F.sqrt("d2").alias("radius"))
