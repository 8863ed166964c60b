"""All-pairs work over point sets, split into bounded tiles.

Points of each group (point set) are hashed into ``nb`` blocks: as few as tasks can hold, but enough to keep all cores busy.  Every point is sent to the ``nb`` tiles ``(min(b, j), max(b, j))`` its
block ``b`` takes part in, and a NumPy kernel reduces each tile to a few rows.
A tile holds at most two blocks, so no task ever holds a whole point set, and a
large point set simply yields more tiles for Spark to spread.  The data moved is
``n * nb`` point copies, the least an exact all-pairs computation needs with
bounded memory per task.  Kernels work through a tile in slices, so blocks can be large.

Kernels add squared coordinate differences in coordinate order, like
:func:`tallyspace.functions.vectors.sqdist`, so tile results and JVM-side
distances agree to the last bit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.functions.joins import per_group_side
from tallyspace.functions.shipping import ship_by_value

#: Points in a block: at most ``LARGE_BLOCK``, and fewer, down to ``SMALL_BLOCK``, where a group would have too few tiles.
SMALL_BLOCK, LARGE_BLOCK = 1024, 16_384
#: Distances that a kernel holds at once.
SLICE_CELLS = 4_000_000
#: Columns and multiplications of one matrix product of :func:`distance_sum`: they stay in a core's cache, on one thread.
PRODUCT_COLUMNS, PRODUCT_STEPS = 512, 500_000
#: Squared distances below this share of the squared norms are measured again.
NEAR = 1e-5


def sq_distances(xa: np.ndarray, xb: np.ndarray) -> np.ndarray:
    """Matrix of squared distances, summed coordinate by coordinate from 0.0."""
    acc = np.zeros((xa.shape[0], xb.shape[0]), dtype=np.float64)
    for j in range(xa.shape[1]):
        diff = xa[:, j][:, None] - xb[:, j][None, :]
        acc += diff * diff
    return acc


def sq_distances_to(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distances from each row of ``x`` to one point ``c``, in the same order."""
    acc = np.zeros(x.shape[0], dtype=np.float64)
    for j in range(x.shape[1]):
        diff = x[:, j] - c[j]
        acc += diff * diff
    return acc


def arrow_matrix(column) -> np.ndarray:
    """A (rows, dim) float64 matrix from an Arrow column of equally long coordinate lists."""
    import pyarrow as pa

    arr = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if len(arr) == 0:
        return np.zeros((0, 0), dtype=np.float64)
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(len(arr), len(flat) // len(arr))


def tile_sides(key, table):
    """Split one tile's rows into its two blocks: (ids_a, xa, ids_b, xb, diagonal).

    ``key`` ends with the tile's (lo, hi) blocks; ``table`` has blk, id, v.
    """
    lo = key[-2].as_py()
    hi = key[-1].as_py()
    ids = table.column("id").to_numpy()
    x = arrow_matrix(table.column("v"))
    if lo == hi:
        return ids, x, ids, x, True
    blk = table.column("blk").to_numpy()
    a = blk == lo
    b = ~a
    return ids[a], x[a], ids[b], x[b], False


def _result(key, group_cols: Sequence[str], columns: dict, names: Sequence[str]):
    """An Arrow table of ``columns`` with the group values of ``key`` repeated in front."""
    import pyarrow as pa

    types = {"d2": pa.float64(), "id_a": pa.int64(), "id_b": pa.int64(), "sum_distance": pa.float64(),
             "n_pairs": pa.int64(), "id": pa.int64(), "other": pa.int64()}
    n = len(columns[names[0]])
    arrays = [pa.array([key[i].as_py()] * n, type=key[i].type) for i in range(len(group_cols))]
    arrays += [pa.array(columns[c], type=types[c]) for c in names]
    return pa.Table.from_arrays(arrays, names=list(group_cols) + list(names))


def compute_partitions(df: DataFrame) -> int:
    """Number of parts for compute-heavy Python stages: at least one per core."""
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, min(shuffle, 4 * spark.sparkContext.defaultParallelism))


def per_partition(points: DataFrame, group_cols: list, reduce, fields: list) -> DataFrame:
    """Partial results of ``reduce(key, x, ids)`` for every group within every partition.

    ``reduce`` gets the coordinates (rows, dim) and ids of one group within one
    partition and returns a tuple of ``fields`` values.  Each partition yields
    one small row per group it holds, with no shuffle; callers combine the
    partial rows with a Spark aggregation and collect one row per group, so the
    driver never holds per-partition data.
    """
    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = T.StructType([points.schema[c] for c in group_cols] + fields)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches):
        import pyarrow as pa

        rows = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = batch.select(group_cols).to_pandas()
            for key, idx in keys.groupby(group_cols, sort=False).indices.items():
                key = key if isinstance(key, tuple) else (key,)
                sub = batch.take(pa.array(idx))
                x = arrow_matrix(sub.column("v"))
                rows.append(dict(zip(out_schema.names, (*key, *reduce(key, x, sub.column("id").to_numpy())))))
        yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return points.select(*group_cols, "id", "v").mapInArrow(run, out_schema)


def by_group(rows, group_cols) -> dict:
    """Collected rows keyed by their group values."""
    return {tuple(r[c] for c in group_cols): r for r in rows}


def block_counts(points: DataFrame, group_cols: Sequence[str], block_size: int | None = None) -> DataFrame:
    """Per group: n (points) and nb (blocks, of about ``block_size`` points if that is given)."""
    counts = points.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    if block_size:
        blocks = F.ceil(F.col("n") / F.lit(block_size))
    else:  # nb blocks make about nb * nb / 2 tiles; aim at four for each task
        enough = math.ceil(math.sqrt(8 * compute_partitions(points)))
        blocks = F.greatest(F.ceil(F.col("n") / LARGE_BLOCK), F.least(F.ceil(F.col("n") / SMALL_BLOCK), F.lit(enough)))
    return counts.select(*group_cols, "n", F.greatest(F.lit(1), blocks).cast("int").alias("nb"))


def slices(xa: np.ndarray, xb: np.ndarray):
    """Squared distances from a few rows of ``xa`` at a time to all of ``xb``, with the first row's place."""
    step = max(1, SLICE_CELLS // max(1, len(xb)))
    for at in range(0, len(xa), step):
        yield at, sq_distances(xa[at : at + step], xb)


def tiled(
    points: DataFrame,
    group_cols: Sequence[str],
    kernel: Callable,
    schema: str,
    block_size: int | None = None,
) -> DataFrame:
    """Run ``kernel`` on every tile of every group of ``points`` (group..., id, v).

    The kernel gets the tile's key (group..., lo, hi) and an Arrow table of its
    rows (blk, id, v), and returns an Arrow table of ``schema``.
    """
    group_cols = list(group_cols)
    blocks = block_counts(points, group_cols, block_size).select(*group_cols, "nb")
    with_blocks = points.join(per_group_side(blocks, points, group_cols), group_cols)
    blk = F.pmod(F.xxhash64(F.col("id")), F.col("nb")).cast("int")
    placed = with_blocks.select(*group_cols, "id", "v", "nb", blk.alias("blk"))
    copies = placed.select(
        *group_cols, "id", "v", "blk", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("other")
    )
    tiles = copies.select(
        *group_cols,
        F.least("blk", "other").alias("lo"),
        F.greatest("blk", "other").alias("hi"),
        "blk",
        "id",
        "v",
    )
    # Tiles are compute-heavy and small in bytes: spread them over every core
    # explicitly, since size-based coalescing would pack them into a few tasks.
    spread = tiles.repartition(compute_partitions(points), *group_cols, "lo", "hi")
    return spread.groupBy(*group_cols, "lo", "hi").applyInArrow(kernel, schema)


def farthest_pair_kernel(group_cols: Sequence[str]):
    """Tile kernel: the tile's farthest pair, ties to the smallest (id_a, id_b), id_a < id_b."""
    group_cols = list(group_cols)
    names = ["d2", "id_a", "id_b"]

    def kernel(key, table):
        ids_a, xa, ids_b, xb, diagonal = tile_sides(key, table)
        if len(ids_a) == 0 or len(ids_b) == 0 or (diagonal and len(ids_a) < 2):
            return _result(key, group_cols, {c: [] for c in names}, names)
        found = []
        for at, d in slices(xa, xb):
            if diagonal:  # each pair once, and no point with itself
                d[np.arange(len(d))[:, None] + at >= np.arange(len(xb))] = -np.inf
            best = d.max()
            rows, cols_idx = np.nonzero(d == best)
            first = np.minimum(ids_a[at + rows], ids_b[cols_idx])
            second = np.maximum(ids_a[at + rows], ids_b[cols_idx])
            pick = np.lexsort((second, first))[0]
            found.append((-float(best), int(first[pick]), int(second[pick])))
        best, first, second = min(found)
        return _result(key, group_cols, {"d2": [-best], "id_a": [first], "id_b": [second]}, names)

    return kernel


def distance_sum(xa: np.ndarray, xb: np.ndarray) -> float:
    """Sum of the distances from every row of ``xa`` to every row of ``xb``.

    Squared distances are |a|² + |b|² - 2ab, one matrix product for each small square of pairs.  Pairs so near to each other
    that this would lose digits are measured again by their differences.
    """
    if not len(xa) or not len(xb):
        return 0.0
    middle = xb.mean(axis=0)
    # In the order of their norms, a few far points don't share a square with all others.
    xa, xb = (x[np.argsort(sq_distances_to(x, middle))] for x in (xa, xb))
    a, b = xa - middle, xb - middle
    norms_a, norms_b = (a * a).sum(axis=1), (b * b).sum(axis=1)
    left = np.column_stack([-2 * a, norms_a, np.ones(len(a))])
    right = np.ascontiguousarray(np.column_stack([b, np.ones(len(b)), norms_b]).T)
    rows = max(1, PRODUCT_STEPS // (PRODUCT_COLUMNS * left.shape[1]))
    total = 0.0
    for j in range(0, len(b), PRODUCT_COLUMNS):
        columns = slice(j, j + PRODUCT_COLUMNS)
        part, largest = np.ascontiguousarray(right[:, columns]), norms_b[columns].max()
        for i in range(0, len(a), rows):
            d2 = left[i : i + rows] @ part
            near = NEAR * (norms_a[i : i + rows].max() + largest)
            if d2.min() <= near:
                r, c = np.nonzero(d2 <= near)
                kept = d2[r, c] <= NEAR * (norms_a[i + r] + norms_b[j + c])
                r, c = r[kept], c[kept]
                d2[r, c] = ((xa[i + r] - xb[j + c]) ** 2).sum(axis=1)
            total += float(np.sqrt(d2, out=d2).sum())
    return total


def distance_sum_kernel(group_cols: Sequence[str]):
    """Tile kernel: sum of distances and number of unordered pairs in the tile."""
    group_cols = list(group_cols)
    names = ["sum_distance", "n_pairs"]

    def kernel(key, table):
        ids_a, xa, ids_b, xb, diagonal = tile_sides(key, table)
        total = distance_sum(xa, xb)
        pairs = len(ids_a) * len(ids_b)
        if diagonal:  # both directions of each pair are in the sum, and points with themselves at distance 0
            total, pairs = total / 2, len(ids_a) * (len(ids_a) - 1) // 2
        return _result(key, group_cols, {"sum_distance": [total], "n_pairs": [pairs]}, names)

    return kernel


def _top_partners(d: np.ndarray, other_ids: np.ndarray, k: int):
    """Per row of ``d``, its k best columns by (distance desc, other id asc).

    Returns (row index, column index) arrays; rows with fewer than k finite
    entries return what they have.
    """
    m, n = d.shape
    kk = min(k, n)
    if m == 0 or kk == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    threshold = np.partition(d, n - kk, axis=1)[:, n - kk]
    r, c = np.nonzero((d >= threshold[:, None]) & np.isfinite(d))
    vals = d[r, c]
    order = np.lexsort((other_ids[c], -vals, r))
    r, c = r[order], c[order]
    starts = np.searchsorted(r, np.arange(m))
    keep = (np.arange(len(r)) - starts[r]) < kk
    return r[keep], c[keep]


def _top_partners_of_all(xa: np.ndarray, xb: np.ndarray, ids_b: np.ndarray, k: int, diagonal: bool):
    """Per row of ``xa``, its k farthest partners in ``xb``: (row index, index in ``xb``) arrays."""
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
    for at, d in slices(xa, xb) if len(xb) else ():
        if diagonal:
            own = np.arange(len(d))
            d[own, own + at] = -np.inf
        r, c = _top_partners(d, ids_b, k)
        found.append((r + at, c))
    return tuple(np.concatenate(side) for side in zip(*found))


def top_partners_kernel(group_cols: Sequence[str], k: int):
    """Tile kernel: the tile's pairs that a greedy choice of k points by farthest pairs can pick.

    Such a pair is among the k farthest partners of both of its ends.  Of those pairs, ordered
    by distance, descending, then by ids, each one before it is picked or touches one of fewer than k
    picked points, which have at most k such pairs each; so the first k*k + k are enough.
    Rows, two for each pair, one from either end: group..., id, other, d2.
    """
    group_cols = list(group_cols)
    names = ["id", "other", "d2"]

    def kernel(key, table):
        ids_a, xa, ids_b, xb, diagonal = tile_sides(key, table)
        r, c = _top_partners_of_all(xa, xb, ids_b, k, diagonal)
        back_c, back_r = (r, c) if diagonal else _top_partners_of_all(xb, xa, ids_a, k, diagonal)
        if diagonal:
            r, c, back_r, back_c = r[r < c], c[r < c], back_r[back_r < back_c], back_c[back_r < back_c]
        mutual = np.intersect1d(r * len(ids_b) + c, back_r * len(ids_b) + back_c)
        r, c = np.divmod(mutual, max(1, len(ids_b)))
        d2 = np.zeros(len(r))
        for j in range(xa.shape[1]):
            d2 += (xa[r, j] - xb[c, j]) * (xa[r, j] - xb[c, j])
        a, b = ids_a[r], ids_b[c]
        first = np.lexsort((np.maximum(a, b), np.minimum(a, b), -d2))[: k * k + k]
        a, b, d2 = a[first], b[first], d2[first]
        return _result(key, group_cols, {"id": np.r_[a, b], "other": np.r_[b, a], "d2": np.r_[d2, d2]}, names)

    return kernel


ship_by_value(__name__)
