"""Diversity maximization: pick k mutually distant points per point set.

Greedy matching (take the farthest remaining pair, floor(k/2) times; for odd k
add the lowest remaining id) is a 2-approximation of the best average pairwise
distance (Hassin, Rubinstein and Tamir, 1997).  Its picks equal one sweep over
all pairs in order (distance desc, id_a, id_b) that takes each pair whose ends
are both free.  A picked pair (a, b) is among the k farthest partners of a and
of b, because each farther partner of a was skipped for an end picked earlier,
and fewer than k points are picked before it.  So the sweep only needs pairs
that are in the top-k partner lists of both of their ends, and only the first
k*k + k of those, since every skipped pair touches one of the < k picked
points and each point has at most k such pairs.  Spark computes the partner
lists in tiles, leaving out pairs that are too near to be picked (see
:mod:`tallyspace.operators.cells`); the driver sweeps at most k*k + k pairs per point set.

The two-round algorithm first takes a coreset (farthest-first traversal in each
of L parts), then runs the greedy matching on the union of the parts' picks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspace.operators import cells, tiles
from tallyspace.operators import local
from tallyspace.operators.centers import BROADCAST_CENTER_ROWS
from tallyspace.operators.kcenter import parts_by_id, picks_by_group, farthest_first, farthest_first_states


def _greedy_sql(k: int, two_round: bool) -> str:
    """Greedy farthest pairs (even k) over all valid points or over the coreset of 4 parts, in DuckDB."""
    from tallyspace.operators.centers import DUCKDB_SQDIST, DUCKDB_VALID_POINTS_CTE
    from tallyspace.operators.kcenter import _farthest_first_cte

    d = DUCKDB_SQDIST.format(a="a.v", b="b.v")
    if two_round:
        head = _farthest_first_cte(k, 4) + """cand AS (SELECT DISTINCT p.dataset, p.id, p.v FROM final f
          JOIN pts p ON p.dataset = f.dataset AND p.grp = f.grp AND list_contains(f.ids, p.id)),
"""
    else:
        head = DUCKDB_VALID_POINTS_CTE.replace("WITH lens", "WITH RECURSIVE lens", 1) + "cand AS (SELECT dataset, id, v FROM pts),\n"
    return head + f"""pairs AS (SELECT a.dataset, a.id AS i, b.id AS j, {d} AS d FROM cand a JOIN cand b ON a.dataset = b.dataset AND a.id < b.id),
sizes AS (SELECT dataset, count(*) AS n FROM cand GROUP BY dataset),
m(dataset, step, ids) AS (
  SELECT dataset, 0, []::BIGINT[] FROM sizes WHERE n > {k}
  UNION ALL
  SELECT m.dataset, step + 1, list_concat(ids, arg_min([i, j], (-d, i, j)))
  FROM m JOIN pairs p ON p.dataset = m.dataset AND NOT list_contains(ids, i) AND NOT list_contains(ids, j)
  WHERE step < {k // 2} GROUP BY m.dataset, step, ids),
chosen AS (SELECT dataset, ids FROM m WHERE step = {k // 2}
           UNION ALL SELECT c.dataset, list_sort(list(c.id)) FROM cand c JOIN sizes s USING (dataset) WHERE s.n <= {k} GROUP BY c.dataset),
picks AS (SELECT dataset, UNNEST(ids) AS point_id, UNNEST(range(1, len(ids) + 1)) AS rank FROM chosen)
SELECT dataset, CAST(rank AS INTEGER) AS rank, point_id FROM picks"""


# Greedy farthest pairs on all points and on the coreset, in DuckDB, as reference SQL for tests.
GREEDY_DIVERSE_SUBSET_SQL = _greedy_sql(8, two_round=False)
DIVERSITY_MAXIMIZATION_SQL = _greedy_sql(8, two_round=True)


def _rows_by_group(rows, group_cols):
    out: dict[tuple, list] = {}
    for r in rows:
        out.setdefault(tuple(r[c] for c in group_cols), []).append(r)
    return out


def greedy_diverse_subset(
    points: DataFrame,
    k: int = 8,
    group_cols: Sequence[str] = ("dataset",),
    block_size: int | None = None,
) -> DataFrame:
    """Greedy farthest pairs per group: group..., rank, id.

    If a group has at most k points all are taken, ranked by id; otherwise the
    farthest pair of unpicked points is taken floor(k/2) times (ties to the
    smallest (id_a, id_b), id_a < id_b; zero-length pairs allowed), id_a ranked
    before id_b, then for odd k the lowest unpicked id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = points.sparkSession
    group_cols = list(group_cols)
    pts = points.select(*group_cols, "id", "v")
    # Per group: its size and its k+1 lowest ids (enough to find the lowest unpicked one).
    partial = tiles.per_partition(
        pts,
        group_cols,
        lambda key, x, ids: (len(ids), np.sort(ids)[: k + 1].tolist()),
        [T.StructField("n", T.LongType()), T.StructField("low", T.ArrayType(T.LongType()))],
    )
    # The partial rows are one per partition and group; keep them for the two reads below.
    partial = partial.persist()
    try:
        counts = {
            key: r["n"]
            for key, r in tiles.by_group(partial.groupBy(*group_cols).agg(F.sum("n").alias("n")).collect(), group_cols).items()
        }
        by_id = Window.partitionBy(*group_cols).orderBy("id")
        low_rows = (
            partial.select(*group_cols, F.explode("low").alias("id"))
            .select(*group_cols, "id", F.row_number().over(by_id).alias("_r"))
            .where(F.col("_r") <= k + 1)
            .collect()
        )
    finally:
        partial.unpersist()
    lowest: dict[tuple, list] = {}
    for r in sorted(low_rows, key=lambda r: r["id"]):
        lowest.setdefault(tuple(r[c] for c in group_cols), []).append(int(r["id"]))
    group_ddl = ", ".join(f"{c} {pts.schema[c].dataType.simpleString()}" for c in group_cols)
    schema = f"{group_ddl}, id bigint, other bigint, d2 double"
    partners = cells.far_tiles(pts, group_cols, tiles.top_partners_kernel(group_cols, k), schema, max(1, k // 2), block_size)
    per_point = Window.partitionBy(*group_cols, "id").orderBy(F.col("d2").desc(), F.col("other").asc())
    top = partners.select("*", F.row_number().over(per_point).alias("_r")).where(F.col("_r") <= k)
    mutual = (
        top.select(*group_cols, F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"), "d2")
        .groupBy(*group_cols, "a", "b")
        .agg(F.count(F.lit(1)).alias("c"), F.max("d2").alias("d2"))
        .where(F.col("c") == 2)
    )
    order = Window.partitionBy(*group_cols).orderBy(F.col("d2").desc(), F.col("a").asc(), F.col("b").asc())
    limit = k * k + k
    candidates = _rows_by_group(
        mutual.select("*", F.row_number().over(order).alias("_r")).where(F.col("_r") <= limit).collect(), group_cols
    )
    out_rows = []
    for key, n in counts.items():
        ids_low = lowest.get(key, [])
        if n <= k:
            picks = ids_low[:n]
        else:
            picks, taken = [], set()
            for r in sorted(candidates.get(key, []), key=lambda r: (-r["d2"], r["a"], r["b"])):
                if len(picks) >= 2 * (k // 2):
                    break
                if r["a"] not in taken and r["b"] not in taken:
                    picks += [r["a"], r["b"]]
                    taken.update((r["a"], r["b"]))
            if len(picks) < 2 * (k // 2):
                raise RuntimeError("greedy sweep found too few pairs")
            if k % 2:
                picks.append(next(i for i in ids_low if i not in taken))
        out_rows += [(*key, rank + 1, int(i)) for rank, i in enumerate(picks)]
    schema = T.StructType([pts.schema[c] for c in group_cols] + [T.StructField("rank", T.IntegerType()), T.StructField("id", T.LongType())])
    return spark.createDataFrame(out_rows, schema)


def coreset(points: DataFrame, k: int = 8, l: int = 4, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Round one: farthest-first picks within each part id mod l of every group.

    Columns: group..., bucket, rank, id, v.  Empty parts give no rows; a group
    has at most k*l rows.
    """
    group_cols = list(group_cols)
    picks, _ = farthest_first(parts_by_id(points, group_cols, l), k, group_cols + ["bucket"])
    return picks.select(*group_cols, "bucket", "rank", "id", "v")


def two_round_picks(points: DataFrame, k: int = 8, l: int = 4, group_cols: Sequence[str] = ("dataset",)):
    """Driver-side picks of the two-round algorithm: (rows of group..., rank, id, v), group fields).

    The coreset holds at most k*l points per group and is already on the driver
    after round one, so the greedy round runs there (see
    :mod:`tallyspace.operators.local`) with the same distances and tie rules as
    :func:`greedy_diverse_subset`.
    """
    group_cols = list(group_cols)
    states, fields = farthest_first_states(parts_by_id(points, group_cols, l), k, group_cols + ["bucket"])
    rows = []
    for key, (ids, x) in picks_by_group(states, len(group_cols)).items():
        coords = {int(i): v for i, v in zip(ids, x)}
        picks = local.greedy_pairs(ids, x, k)
        rows += [(*key, rank + 1, p, [float(t) for t in coords[p]]) for rank, p in enumerate(picks)]
    return rows, fields[: len(group_cols)]


def diversity_maximization(points: DataFrame, k: int = 8, l: int = 4, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """Two rounds: a coreset of l parts, then greedy farthest pairs on it: group..., rank, id, v."""
    rows, fields = two_round_picks(points, k, l, group_cols)
    schema = T.StructType(
        fields
        + [
            T.StructField("rank", T.IntegerType()),
            T.StructField("id", T.LongType()),
            T.StructField("v", T.ArrayType(T.DoubleType())),
        ]
    )
    return points.sparkSession.createDataFrame(rows, schema)


def diversity_quality_comparison(
    points: DataFrame, k: int = 8, l: int = 4, group_cols: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Mean pairwise distance of the two-round picks against greedy on all points.

    Columns: group..., coreset_avg, full_avg, ratio (null if either is null or
    full_avg is 0).  Both pick sets hold at most k points per group, so their
    means are measured on the driver.
    """
    spark = points.sparkSession
    group_cols = list(group_cols)
    n = len(group_cols)
    rows, fields = two_round_picks(points, k, l, group_cols)
    two_round: dict[tuple, list] = {}
    for r in rows:
        two_round.setdefault(tuple(r[:n]), []).append(r[n + 2])
    full_picks = greedy_diverse_subset(points, k, group_cols)
    side = F.broadcast(full_picks) if full_picks.count() <= BROADCAST_CENTER_ROWS else full_picks
    full_rows = points.join(side, group_cols + ["id"]).select(*group_cols, "v").collect()
    full: dict[tuple, list] = {}
    for r in full_rows:
        full.setdefault(tuple(r[c] for c in group_cols), []).append(r["v"])
    out = []
    for key in sorted(set(two_round) | set(full)):
        a = local.mean_distance(np.array(two_round[key])) if key in two_round else None
        b = local.mean_distance(np.array(full[key])) if key in full else None
        ratio = a / b if a is not None and b else None
        out.append((*key, a, b, ratio))
    schema = T.StructType(
        fields
        + [
            T.StructField("coreset_avg", T.DoubleType()),
            T.StructField("full_avg", T.DoubleType()),
            T.StructField("ratio", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(out, schema)


def random_parts_diversity(
    points: DataFrame, k: int = 8, l: int = 4, seed: int = 1237784, group_cols: Sequence[str] = ("dataset",)
) -> DataFrame:
    """The two-round algorithm with points spread over l parts by a seeded hash of their ids.

    Unlike id mod l, this gives even parts for ids with a stride, too.  Every point with its part and its
    places: id, group..., part, coreset_rank (among its part's picks), solution_rank (among the final
    picks); null where it isn't picked.
    """
    if l < 1:
        raise ValueError("l must be at least 1")
    group_cols = list(group_cols)
    part = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(l)).cast("int").alias("part")
    spread = points.select(*group_cols, part, "id", "v")
    states, fields = farthest_first_states(spread, k, [*group_cols, "part"])
    solution = {}
    for key, (ids, x) in picks_by_group(states, len(group_cols)).items():
        solution |= {(*key, i): rank for rank, i in enumerate(local.greedy_pairs(ids, x, k), 1)}
    rows = [
        (*key[:-1], i, rank, solution.get((*key[:-1], i))) for key, st in states.items() for rank, i in enumerate(st.ids, 1)
    ]
    ranks = [T.StructField(name, T.IntegerType()) for name in ("coreset_rank", "solution_rank")]
    picks = points.sparkSession.createDataFrame(rows, T.StructType([*fields[:-1], T.StructField("id", T.LongType()), *ranks]))
    side = F.broadcast(picks) if len(rows) <= BROADCAST_CENTER_ROWS else picks
    return spread.join(side, [*group_cols, "id"], "left").select("id", *group_cols, "part", "coreset_rank", "solution_rank")


def diversity_bound(points: DataFrame, k: int = 8, l: int = 4, group_cols: Sequence[str] = ("dataset",)) -> DataFrame:
    """How close the two-round picks come to the best possible: group..., diversity, upper_bound, ratio.

    Every point lies within the k-center radius of a center, so no two points, and no mean over pairs, are
    further apart than the centers' diameter and twice that radius.  ``diversity`` is the picks' mean distance,
    null for a single point; ``ratio`` is null then or if all points coincide.
    """
    group_cols = list(group_cols)
    n = len(group_cols)
    rows, fields = two_round_picks(points, k, l, group_cols)
    picks: dict[tuple, list] = {}
    for r in rows:
        picks.setdefault(tuple(r[:n]), []).append(r[n + 2])
    centers, _ = farthest_first_states(points, k, group_cols)
    out = []
    for key, st in centers.items():
        diversity = local.mean_distance(np.array(picks[key]))
        upper = local.diameter(np.stack(st.vectors)) + 2 * st.radius
        out.append((*key, diversity, upper, diversity / upper if diversity is not None and upper else None))
    measures = [T.StructField(name, T.DoubleType()) for name in ("diversity", "upper_bound", "ratio")]
    return points.sparkSession.createDataFrame(out, T.StructType([*fields, *measures]))
