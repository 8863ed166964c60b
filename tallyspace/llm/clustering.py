"""Cluster vectors around centroids, with the dimensions dealt to different tasks.

Vectors are cut into blocks of columns.  A task sees a few thousand vectors in one block only, together with
that block's slice of the centroids, and finds the part of every squared distance that lies there.  The parts
of all blocks are added up by group of vectors, which gives each vector its nearest centroid.  These choices go back to the
blocks, and each block moves its own slice of the centroids.  All numbers are whole, so results don't depend on
the order of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.functions.shipping import ship_by_value
from tallyspace.session import materialize

BLOCK_WIDTH = 32
GROUP_ROWS = 4096
#: Larger components count as this one; sums over a block's squares then stay exact.
LARGEST = 2**21
#: Most numbers in all centroids together, as every task gets some of them.
CENTROID_NUMBERS = 4_000_000
BLOCK = "vectors long, block int, ids array<long>, numbers array<int>"


def whole_vectors(table: DataFrame, key: str, vector: str, scale: int, width: int) -> DataFrame:
    """id and vector of every row with exactly ``width`` finite components x, each turned into floor(``scale`` * x)."""
    numbers = F.col(vector).cast("array<double>")
    usable = (F.size(numbers) == width) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(numbers, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("int"))
    return table.where(F.coalesce(usable, F.lit(False))).select(F.col(key).cast("long").alias("id"), whole.alias("vector"))


def matrix(numbers: pa.Scalar, width: int) -> np.ndarray:
    return numbers.values.to_numpy().astype(np.float64).reshape(-1, width)


def column_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Groups of vectors, cut into blocks of columns; the first block also has the ids.

    A group is named by its task and place there, which is stable once the result is stored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for batch in (b.slice(at, GROUP_ROWS) for b in batches for at in range(0, b.num_rows, GROUP_ROWS)):
            numbers = batch["vector"].flatten().to_numpy().reshape(-1, width)
            for block, at in enumerate(range(0, width, BLOCK_WIDTH)):
                ids = batch["id"].to_pylist() if block == 0 else []
                part = numbers[:, at : at + BLOCK_WIDTH].ravel()
                columns = pa.array([group]), pa.array([block], pa.int32()), pa.array([ids], pa.list_(pa.int64())), pa.array([part], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*columns], names=["vectors", "block", "ids", "numbers"])
            group += 1

    return vectors.mapInArrow(run, BLOCK)


def assign(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The nearest centroid of each vector, by group: vectors, ids, cluster, distance (squared)."""
    slices = [centroids[:, at : at + BLOCK_WIDTH] for at in range(0, centroids.shape[1], BLOCK_WIDTH)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = slices[batch["block"][i].as_py()]
                rows = matrix(batch["numbers"][i], own.shape[1])
                parts = (rows**2).sum(axis=1)[:, None] + (own**2).sum(axis=1) - 2 * rows @ own.T
                parts = pa.array([parts.astype(np.int64).ravel()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["vectors"].slice(i, 1), batch["ids"].slice(i, 1), parts], names=["vectors", "ids", "parts"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.sum([p.values.to_numpy() for p in parts["parts"]], axis=0).reshape(-1, len(centroids))
        ids = max(parts["ids"].to_pylist(), key=len)
        cluster = total.argmin(axis=1)
        distance = total[np.arange(len(total)), cluster]
        lists = pa.array([ids], pa.list_(pa.int64())), pa.array([cluster], pa.list_(pa.int32())), pa.array([distance], pa.list_(pa.int64()))
        return pa.table([parts["vectors"].slice(0, 1).combine_chunks(), *lists], names=["vectors", "ids", "cluster", "distance"])

    found = blocks.mapInArrow(partial, "vectors long, ids array<long>, parts array<long>")
    return found.groupBy("vectors").applyInArrow(add, "vectors long, ids array<long>, cluster array<int>, distance array<long>")


def move_centroids(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down in each component; those without vectors stay."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rows = np.zeros((k, width), np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            for block, numbers, cluster in zip(batch["block"].to_pylist(), batch["numbers"], batch["cluster"]):
                at = slice(block * BLOCK_WIDTH, min(width, (block + 1) * BLOCK_WIDTH))
                cluster = cluster.values.to_numpy()
                is_own = cluster == np.arange(k)[:, None]
                totals[:, at] += (is_own.astype(np.float64) @ matrix(numbers, at.stop - at.start)).astype(np.int64)
                rows[:, at] += is_own.sum(axis=1)[:, None]
        seen = np.flatnonzero(rows)
        columns = pa.array(seen), pa.array(totals.ravel()[seen]), pa.array(rows.ravel()[seen])
        yield pa.RecordBatch.from_arrays([*columns], names=["place", "total", "rows"])

    sums = blocks.join(assigned.select("vectors", "cluster"), "vectors").select("block", "numbers", "cluster")
    sums = sums.mapInArrow(add, "place long, total long, rows long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
    moved = centroids.copy()
    for place, total, rows in sums.collect():
        moved[divmod(place, width)] = total // rows
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Each vector with its cluster after ``rounds`` moves of the centroids.

    ``vectors``: id and whole-number vector, all of one width (see :func:`whole_vectors`).  Returns id, cluster,
    distance (squared), cluster_inertia and inertia (distances added up over the cluster and over all; null beyond 64
    bits), and centroid_sha256, a digest of the centroid's components.  The centroids start as the ``k`` vectors whose
    seeded hash of the id is smallest; ties between centroids go to the smaller number.  Repeated rows are clustered as
    often as they occur, and null ids, too, but these come last as first centroids.  With fewer than ``k`` vectors there
    are fewer clusters, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    result = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    centroids = np.array([r["vector"] for r in first], np.float64)
    if centroids.size > CENTROID_NUMBERS:
        raise ValueError(f"{centroids.shape[0]} centroids of {centroids.shape[1]} components are too many for a task")

    # Held by group, so that each round only shuffles partial distances and choices, never the vectors.
    blocks = materialize(column_blocks(vectors, centroids.shape[1]), "column-blocks")
    held = blocks.repartition("vectors").persist()
    for _ in range(rounds):
        centroids = move_centroids(held, assign(held, centroids), centroids)
    assigned = materialize(assign(held, centroids), "clusters")
    held.unpersist()

    placed = assigned.select(F.explode(F.arrays_zip("ids", "cluster", "distance")).alias("v")).select(F.col("v.ids").alias("id"), "v.cluster", "v.distance")
    digests = [(i, hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest()) for i, c in enumerate(centroids)]
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = None if None in inertia.values() or sum(inertia.values()) >= 2**63 else sum(inertia.values())
    clusters = spark.createDataFrame([(i, inertia.get(i, 0), total, digest) for i, digest in digests], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(clusters), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


ship_by_value(__name__)
