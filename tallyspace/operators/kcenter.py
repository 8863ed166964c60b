"""Farthest-first traversal (Gonzalez's 2-approximation for k-center), per point set.

Selection is sequential, but each round is one distributed scan.  The scan
scores every point by its squared distance to the nearest chosen center and
keeps the ``candidates`` best per group (of every Arrow batch first, then of every
task, so only a few rows per task are shuffled).  The driver then picks from those
candidates for as long as it provably can: distances only shrink as centers are
added, so the best candidate, re-scored against the new centers, is the true
next pick while it still ranks at or above the last candidate's score from the
scan.  Otherwise the next round rescans.  Each round adds at least one center
and usually several.  The driver gets at most ``candidates`` points per group and
``MOST_CANDIDATES`` in all, however many groups there are.  Centers are passed to each scan as data, so plans do not grow.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspace.operators.centers import attach_centers, nearest_center, pack_centers
from tallyspace.functions.shipping import ship_by_value
from tallyspace.operators.tiles import arrow_matrix, by_group, per_partition, sq_distances_to

DEFAULT_CANDIDATES = 256
MOST_CANDIDATES = 100_000


def _farthest_first_cte(k: int, parts: int | None = None) -> str:
    """DuckDB CTEs pts (dataset, grp, id, v), ff (dataset, grp, step, ids) and final (last step)."""
    from tallyspace.operators.centers import DUCKDB_SQDIST, DUCKDB_VALID_POINTS_CTE

    d = DUCKDB_SQDIST.format(a="x.v", b="c.v")
    grp = f"CAST(((id % {parts}) + {parts}) % {parts} AS INTEGER)" if parts else "0"
    return (
        DUCKDB_VALID_POINTS_CTE.replace("WITH lens", "WITH RECURSIVE lens", 1).replace("pts AS (", "vp AS (", 1)
        + f"""pts AS (SELECT dataset, {grp} AS grp, id, v FROM vp),
ff(dataset, grp, step, ids) AS (
  SELECT dataset, grp, 1, [min(id)] FROM pts GROUP BY dataset, grp
  UNION ALL
  SELECT dataset, grp, step + 1, list_append(ids, arg_min(id, (-d, id)))
  FROM (SELECT f.dataset, f.grp, f.step, f.ids, x.id, min({d}) AS d
        FROM ff f JOIN pts x ON x.dataset = f.dataset AND x.grp = f.grp AND NOT list_contains(f.ids, x.id)
                  JOIN pts c ON c.dataset = f.dataset AND c.grp = f.grp AND list_contains(f.ids, c.id)
        WHERE f.step < {k} GROUP BY ALL)
  GROUP BY dataset, grp, step, ids),
final AS (SELECT dataset, grp, ids FROM ff f
          WHERE step = (SELECT max(step) FROM ff g WHERE g.dataset = f.dataset AND g.grp = f.grp)),
"""
    )


def _k_center_sql(k: int) -> str:
    from tallyspace.operators.centers import DUCKDB_SQDIST

    d = DUCKDB_SQDIST.format(a="x.v", b="c.v")
    return _farthest_first_cte(k) + f"""near AS (SELECT f.dataset, x.id, min({d}) AS d FROM final f JOIN pts x ON x.dataset = f.dataset
         JOIN pts c ON c.dataset = f.dataset AND list_contains(f.ids, c.id) GROUP BY ALL),
rad AS (SELECT dataset, sqrt(max(d)) AS radius FROM near GROUP BY dataset),
picks AS (SELECT dataset, UNNEST(ids) AS point_id, UNNEST(range(1, len(ids) + 1)) AS rank FROM final)
SELECT dataset, CAST(rank AS INTEGER) AS rank, point_id, radius FROM picks JOIN rad USING (dataset)"""


# Farthest-first centers with k = 8 as a recursive query, in DuckDB, as reference SQL for tests.
K_CENTER_SQL = _k_center_sql(8)


def _family_sql() -> dict:
    from tallyspace.operators.centers import DUCKDB_SQDIST

    d = DUCKDB_SQDIST.format(a="x.v", b="c.v")
    members = f"""members AS (
  SELECT x.dataset, x.id,
         CASE WHEN list_contains(f.ids, x.id) THEN x.id ELSE arg_min(c.id, ({d}, list_position(f.ids, c.id))) END AS center_id,
         CASE WHEN list_contains(f.ids, x.id) THEN 0.0 ELSE sqrt(min({d})) END AS distance
  FROM final f JOIN pts x ON x.dataset = f.dataset JOIN pts c ON c.dataset = f.dataset AND list_contains(f.ids, c.id)
  GROUP BY x.dataset, x.id, f.ids)
"""
    return {
        "coreset": _farthest_first_cte(8, 4)
        + """picks AS (SELECT dataset, grp, UNNEST(ids) AS point_id, UNNEST(range(1, len(ids) + 1)) AS rank FROM final)
SELECT dataset, grp AS bucket, CAST(rank AS INTEGER) AS rank, point_id FROM picks""",
        "k_center_clustering": _farthest_first_cte(8) + members
        + "SELECT id AS point_id, dataset, center_id, distance FROM members",
        "cluster_sizes": _farthest_first_cte(8) + members
        + """SELECT m.dataset, CAST(list_position(f.ids, m.center_id) AS INTEGER) AS rank, m.center_id,
       count(*) AS n_members, max(m.distance) AS max_distance, avg(m.distance) AS mean_distance
FROM members m JOIN final f USING (dataset) GROUP BY m.dataset, m.center_id, f.ids""",
        "k_center_radius_curve": _farthest_first_cte(16)
        + f"""near AS (SELECT f.dataset, f.step, x.id, min({d}) AS d FROM ff f JOIN pts x ON x.dataset = f.dataset
         JOIN pts c ON c.dataset = f.dataset AND list_contains(f.ids, c.id) GROUP BY ALL)
SELECT f.dataset, CAST(f.step AS INTEGER) AS k, f.ids[f.step] AS center_id,
       (SELECT sqrt(max(d)) FROM near n WHERE n.dataset = f.dataset AND n.step = f.step) AS radius
FROM ff f""",
        "approx_diameter_k_center": _farthest_first_cte(8)
        + f"""pairs AS (SELECT f.dataset, {d} AS d FROM final f JOIN pts x ON x.dataset = f.dataset AND list_contains(f.ids, x.id)
          JOIN pts c ON c.dataset = f.dataset AND list_contains(f.ids, c.id) AND x.id < c.id)
SELECT f.dataset, coalesce((SELECT sqrt(max(d)) FROM pairs p WHERE p.dataset = f.dataset), 0.0) AS approx_diameter
FROM final f""",
    }


# The rest of the farthest-first family, in DuckDB, as reference SQL for tests.
FARTHEST_FIRST_FAMILY_SQL = _family_sql()


@dataclass
class _Traversal:
    n: int
    target: int
    ids: list = field(default_factory=list)
    vectors: list = field(default_factory=list)
    gaps: list = field(default_factory=list)
    radius: float | None = None


def _schema_of(df: DataFrame, cols: Sequence[str]) -> list:
    return [df.schema[c] for c in cols]


def _advance(state: _Traversal, rows: list, limit: int) -> None:
    """Pick centers from one scan's candidates while the choice is provably right."""
    full = len(rows) < limit
    if rows:
        rows = sorted(rows, key=lambda r: (-r["d2"], r["id"]))
        ids = np.array([r["id"] for r in rows], dtype=np.int64)
        x = np.stack([np.asarray(r["v"], dtype=np.float64) for r in rows])
        d2 = np.array([r["d2"] for r in rows], dtype=np.float64)
        last_d2, last_id = d2[-1], ids[-1]
    else:
        ids = np.zeros(0, dtype=np.int64)
        x = np.zeros((0, 0))
        d2 = np.zeros(0)
        last_d2, last_id = -np.inf, np.iinfo(np.int64).max
    alive = np.ones(len(ids), dtype=bool)
    while True:
        idx = np.flatnonzero(alive)
        best = idx[np.lexsort((ids[idx], -d2[idx]))[0]] if len(idx) else None
        provable = best is not None and (
            full or d2[best] > last_d2 or (d2[best] == last_d2 and ids[best] <= last_id)
        )
        if len(state.ids) < state.target:
            if not provable:
                return
            state.ids.append(int(ids[best]))
            state.vectors.append(x[best])
            state.gaps.append(math.sqrt(d2[best]))
            alive[best] = False
            d2 = np.minimum(d2, sq_distances_to(x, x[best]))
            continue
        if best is None:
            if full:
                state.radius = 0.0
            return
        if provable:
            state.radius = math.sqrt(d2[best])
        return


def _scorer(group_cols: list, centers: dict, limit: int):
    """Arrow kernel: the ``limit`` best non-center points per batch and group, with d2, the
    squared distance to the nearest center.

    ``centers`` maps a group key to (center ids, center coordinates); it holds at
    most k points per group and travels with the task.  Distances are summed
    coordinate by coordinate like every other distance in the library.
    """

    def score(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = batch.select(group_cols).to_pandas()
            for key, rows in keys.groupby(group_cols, sort=False).indices.items():
                key = key if isinstance(key, tuple) else (key,)
                if key not in centers:
                    continue
                center_ids, center_vs = centers[key]
                sub = batch.take(pa.array(rows))
                ids = sub.column("id").to_numpy()
                keep = ~np.isin(ids, center_ids)
                if not keep.any():
                    continue
                sub = sub.filter(pa.array(keep))
                x = arrow_matrix(sub.column("v"))
                d2 = sq_distances_to(x, center_vs[0])
                for c in center_vs[1:]:
                    d2 = np.minimum(d2, sq_distances_to(x, c))
                if len(d2) > limit:
                    best = np.lexsort((sub.column("id").to_numpy(), -d2))[:limit]
                    sub, d2 = sub.take(pa.array(best)), d2[best]
                yield pa.RecordBatch.from_arrays(
                    [sub.column(i) for i in range(sub.num_columns)] + [pa.array(d2, pa.float64())],
                    names=list(sub.schema.names) + ["d2"],
                )

    return score


def farthest_first(
    points: DataFrame,
    k: int,
    group_cols: Sequence[str] = ("dataset",),
    candidates: int = DEFAULT_CANDIDATES,
    first_ids: Mapping[tuple, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Farthest-first traversal of every group, as two small DataFrames (see
    :func:`farthest_first_states`): picks (group..., rank, id, v, gap) and radii
    (group..., radius)."""
    states, group_fields = farthest_first_states(points, k, group_cols, candidates, first_ids)
    return _picks_frame(points.sparkSession, states, group_fields), _radii_frame(points.sparkSession, states, group_fields)


def _picks_frame(spark, states: dict, group_fields: list) -> DataFrame:
    pick_schema = T.StructType(
        group_fields
        + [
            T.StructField("rank", T.IntegerType()),
            T.StructField("id", T.LongType()),
            T.StructField("v", T.ArrayType(T.DoubleType())),
            T.StructField("gap", T.DoubleType()),
        ]
    )
    pick_rows = [
        (*key, i + 1, st.ids[i], [float(t) for t in st.vectors[i]], st.gaps[i])
        for key, st in states.items()
        for i in range(len(st.ids))
    ]
    return spark.createDataFrame(pick_rows, pick_schema)


def _radii_frame(spark, states: dict, group_fields: list) -> DataFrame:
    radius_schema = T.StructType(group_fields + [T.StructField("radius", T.DoubleType())])
    return spark.createDataFrame([(*key, st.radius) for key, st in states.items()], radius_schema)


def farthest_first_states(
    points: DataFrame,
    k: int,
    group_cols: Sequence[str] = ("dataset",),
    candidates: int = DEFAULT_CANDIDATES,
    first_ids: Mapping[tuple, int] | None = None,
) -> tuple[dict, list]:
    """Farthest-first traversal of every group of ``points`` (group..., id, v).

    The first center is the one that ``first_ids`` gives for the group's values, or
    else the lowest id; each next one is the non-center point
    farthest from its nearest center, ties to the lowest id; min(k, n) centers
    (coincident points may be chosen).  Returns two small DataFrames:

    * picks: group..., rank (1-based), id, v, gap (distance of the pick to its
      nearest earlier pick; null for rank 1), and
    * radii: group..., radius (largest distance from a point to its nearest
      center after all picks; 0 when every point is a center).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if candidates < 1:
        raise ValueError("candidates must be at least 1")
    spark = points.sparkSession
    group_cols = list(group_cols)
    points = points.select(*group_cols, "id", "v")
    first_ids = dict(first_ids or {})

    def first(key, x, ids):
        is_other = ids != first_ids.get(key, ids.min())
        i = int(np.lexsort((ids, is_other))[0])
        return len(ids), bool(is_other[i]), int(ids[i]), x[i].tolist()

    partial = per_partition(
        points,
        group_cols,
        first,
        [
            T.StructField("n", T.LongType()),
            T.StructField("is_other", T.BooleanType()),
            T.StructField("id", T.LongType()),
            T.StructField("v", T.ArrayType(T.DoubleType())),
        ],
    )
    # One small row per partition and group; only one row per group is collected.
    order = F.struct("is_other", "id")
    seeds = partial.groupBy(*group_cols).agg(F.sum("n").alias("n"), F.min_by("v", order).alias("v"), F.min_by("id", order).alias("id"))
    states: dict[tuple, _Traversal] = {}
    for key, seed in by_group(seeds.collect(), group_cols).items():
        n = seed["n"]
        st = _Traversal(n=n, target=min(k, n))
        st.ids.append(int(seed["id"]))
        st.vectors.append(np.asarray(seed["v"], dtype=np.float64))
        st.gaps.append(None)
        states[key] = st
    group_fields = _schema_of(points, group_cols)
    score_schema = T.StructType(list(points.schema.fields) + [T.StructField("d2", T.DoubleType())])
    while True:
        active = [key for key, st in states.items() if st.radius is None]
        if not active:
            break
        # At most k points per active group, shipped with each scoring task.
        current = {
            key: (np.array(states[key].ids, dtype=np.int64), np.stack(states[key].vectors)) for key in active
        }
        limit = max(1, min(candidates, MOST_CANDIDATES // len(active)))
        scored = points.mapInArrow(_scorer(group_cols, current, limit), score_schema)
        w = Window.partitionBy(*group_cols).orderBy(F.col("d2").desc(), F.col("id").asc())
        top = scored.select("*", F.row_number().over(w).alias("_r")).where(F.col("_r") <= limit)
        found: dict[tuple, list] = {key: [] for key in active}
        for r in top.collect():
            found[tuple(r[c] for c in group_cols)].append(r.asDict())
        progress = 0
        for key in active:
            before = (len(states[key].ids), states[key].radius)
            _advance(states[key], found[key], limit)
            progress += before != (len(states[key].ids), states[key].radius)
        if not progress:
            raise RuntimeError("farthest-first made no progress; point ids must be unique within a group")
    return states, group_fields


def radius_to_centers(points: DataFrame, picks: DataFrame, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Per group: radius, the largest distance from a point to its nearest pick."""
    group_cols = list(group_cols)
    packed = pack_centers(picks.withColumnRenamed("id", "center_id"), group_cols)
    near = attach_centers(points, packed, group_cols, picks.count()).select(*group_cols, nearest_center().getField("d2").alias("d2"))
    return near.groupBy(*group_cols).agg(F.sqrt(F.max("d2")).alias("radius"))


def assign_to_picks(points: DataFrame, picks: DataFrame, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Cluster membership: a pick belongs to itself, any other point to its nearest pick
    (ties to the earliest-picked).  Columns: id, group..., center_id, rank, distance."""
    group_cols = list(group_cols)
    packed = pack_centers(picks.withColumnRenamed("id", "center_id"), group_cols)
    joined = attach_centers(points, packed, group_cols, picks.count())
    own = F.filter("centers", lambda c: c["center_id"] == F.col("id"))
    chosen = F.when(F.size(own) > 0, F.struct(F.lit(0.0).alias("d2"), own[0]["rank"].alias("rank"), own[0]["center_id"].alias("center_id"))).otherwise(nearest_center())
    out = joined.select("id", *group_cols, chosen.alias("_c"))
    return out.select(
        "id",
        *group_cols,
        F.col("_c.center_id").alias("center_id"),
        F.col("_c.rank").alias("rank"),
        F.sqrt("_c.d2").alias("distance"),
    )


def k_center(
    points: DataFrame,
    k: int = 8,
    group_cols: Sequence[str] = ("dataset",),
    first_ids: Mapping[tuple, int] | None = None,
) -> DataFrame:
    """Farthest-first centers: group..., rank, id, radius (the same on every row of a group).

    ``first_ids`` may name the first center by group values; else it is the lowest id.
    """
    group_cols = list(group_cols)
    picks, radii = farthest_first(points, k, group_cols, first_ids=first_ids)
    return picks.join(radii, group_cols).select(*group_cols, "rank", "id", "radius")


def k_center_restarts(
    points: DataFrame, k: int = 8, starts: int = 8, seed: int = 1237784, group_cols: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Farthest-first centers from several first centers: group..., start, rank, id, radius, is_best.

    Start 1 begins at the lowest id, the others at points with the smallest seeded hashes of
    their ids, all different.  ``is_best`` marks the start with the smallest radius, ties to the
    lowest.  All starts advance in the same scans.  The driver holds ``starts * k`` points per group.
    """
    group_cols = list(group_cols)
    chosen = {tuple(r[:-1]): [r["id"]] for r in points.groupBy(*group_cols).agg(F.min("id").alias("id")).collect()}
    by_draw = Window.partitionBy(*group_cols).orderBy(F.xxhash64(F.lit(seed), "id"), "id")
    drawn = points.select(*group_cols, "id", F.row_number().over(by_draw).alias("draw")).where(F.col("draw") <= starts)
    for r in drawn.orderBy("draw").collect():
        ids = chosen[tuple(r[c] for c in group_cols)]
        if r["id"] not in ids and len(ids) < starts:
            ids.append(r["id"])
    first_ids = {(*key, start): i for key, ids in chosen.items() for start, i in enumerate(ids, 1)}

    copies = points.select(*group_cols, F.explode(F.sequence(F.lit(1), F.lit(starts))).alias("start"), "id", "v")
    states, fields = farthest_first_states(copies, k, [*group_cols, "start"], first_ids=first_ids)
    rows = []
    for key, ids in chosen.items():
        radii = [states[(*key, start)].radius for start in range(1, len(ids) + 1)]
        best = radii.index(min(radii)) + 1
        for start, radius in enumerate(radii, 1):
            rows += [(*key, start, rank, i, radius, start == best) for rank, i in enumerate(states[(*key, start)].ids, 1)]
    schema = T.StructType(
        fields
        + [
            T.StructField("rank", T.IntegerType()),
            T.StructField("id", T.LongType()),
            T.StructField("radius", T.DoubleType()),
            T.StructField("is_best", T.BooleanType()),
        ]
    )
    return points.sparkSession.createDataFrame(rows, schema)


def k_center_clustering(points: DataFrame, k: int = 8, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Every point with its farthest-first center: id, group..., center_id, rank, distance."""
    picks, _ = farthest_first(points, k, group_cols)
    return assign_to_picks(points, picks, group_cols)


def cluster_sizes(points: DataFrame, k: int = 8, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Per center: group..., rank, center_id, n_members, max_distance, mean_distance."""
    group_cols = list(group_cols)
    members = k_center_clustering(points, k, group_cols)
    return members.groupBy(*group_cols, "rank", "center_id").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.max("distance").alias("max_distance"),
        F.avg("distance").alias("mean_distance"),
    )


def k_center_radius_curve(points: DataFrame, k: int = 16, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Radius after each pick: group..., k (picks so far), center_id (the k-th pick), radius.

    The radius after j picks is the distance at which pick j+1 was found; after
    the last pick it is the traversal's final radius.
    """
    group_cols = list(group_cols)
    picks, radii = farthest_first(points, k, group_cols)
    nxt = picks.select(*group_cols, (F.col("rank") - 1).alias("rank"), F.col("gap").alias("next_gap"))
    curve = picks.join(nxt, group_cols + ["rank"], "left").join(radii, group_cols)
    return curve.select(
        *group_cols,
        F.col("rank").alias("k"),
        F.col("id").alias("center_id"),
        F.coalesce("next_gap", "radius").alias("radius"),
    )


def picks_by_group(states: dict, n_group_cols: int) -> dict:
    """Group key -> (ids, coordinates) of all picks of its parts."""
    members: dict[tuple, list] = {}
    for key, st in states.items():
        members.setdefault(key[:n_group_cols], []).extend(zip(st.ids, st.vectors))
    return {
        key: (np.array([m[0] for m in rows], dtype=np.int64), np.stack([m[1] for m in rows]))
        for key, rows in members.items()
    }


def parts_by_id(points: DataFrame, group_cols: list, l: int) -> DataFrame:
    if l < 1:
        raise ValueError("l must be at least 1")
    return points.select(*group_cols, F.pmod(F.col("id"), F.lit(l)).cast("int").alias("bucket"), "id", "v")


def k_center_via_coreset(
    points: DataFrame, k: int = 8, l: int = 4, group_cols: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Two rounds: farthest-first in each part id mod l, then over the union of picks.

    The union holds at most k*l points per group and is already on the driver,
    so the second round runs there (see :mod:`tallyspace.operators.local`).
    Columns: group..., rank, id, radius (largest distance from any point of the
    group to its nearest final center, measured over all points by Spark).
    """
    from tallyspace.operators import local

    spark = points.sparkSession
    group_cols = list(group_cols)
    states, fields = farthest_first_states(parts_by_id(points, group_cols, l), k, group_cols + ["bucket"])
    rows = []
    for key, (ids, x) in picks_by_group(states, len(group_cols)).items():
        picks, _ = local.farthest_first(ids, x, k)
        coords = {int(i): v for i, v in zip(ids, x)}
        rows += [(*key, rank + 1, p, [float(t) for t in coords[p]]) for rank, p in enumerate(picks)]
    schema = T.StructType(
        fields[: len(group_cols)]
        + [
            T.StructField("rank", T.IntegerType()),
            T.StructField("id", T.LongType()),
            T.StructField("v", T.ArrayType(T.DoubleType())),
        ]
    )
    final = spark.createDataFrame(rows, schema)
    radius = radius_to_centers(points, final, group_cols)
    return final.join(radius, group_cols).select(*group_cols, "rank", "id", "radius")


def approx_diameter_k_center(points: DataFrame, k: int = 8, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Exact diameter of the k farthest-first centers: group..., approx_diameter (0 for one center).

    The centers (k per group) are on the driver after the traversal, which
    measures their diameter directly.
    """
    from tallyspace.operators import local

    spark = points.sparkSession
    group_cols = list(group_cols)
    states, fields = farthest_first_states(points, k, group_cols)
    schema = T.StructType(fields + [T.StructField("approx_diameter", T.DoubleType())])
    rows = [(*key, local.diameter(np.stack(st.vectors))) for key, st in states.items()]
    return spark.createDataFrame(rows, schema)


ship_by_value(__name__)
