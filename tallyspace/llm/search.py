"""Exact search for the largest inner products through an index of distances to pivots.

Every vector gets one more coordinate that makes all vectors equally long.  The largest inner product
then belongs to the smallest distance, and the triangle inequality applies.  Vectors are kept by nearest
pivot and by rings of distance from it.  A query visits rings in the order of the least distance they
allow, a few at first and then ever more, and stops where that least distance exceeds that of the k-th
best vector found so far.  The pivots come from a bounded sample; all vectors are indexed and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspace.functions.shipping import ship_by_value
from tallyspace.session import materialize

PIVOTS = 16
PIVOT_SAMPLE = 10_000
RING_ROWS = 1024
MOST_RINGS_PER_PIVOT = 256
TASK_ROWS = 8192
FIRST_RINGS = 4
ROUNDING = 1e-9


def matrix(rows: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as one matrix; shorter lists are filled up with zeros."""
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    lengths = np.asarray(rows.value_lengths())
    out = np.zeros((len(rows), width))
    out[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def lengthen(vectors: np.ndarray, length: float) -> np.ndarray:
    """``vectors`` with one more coordinate, so that all have the Euclidean length ``length``."""
    return np.c_[vectors, np.sqrt(np.maximum(0, length**2 - (vectors**2).sum(axis=1)))]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of whole-number vectors; those beyond 64 bits become the nearest 64-bit number."""
    if len(a) and len(b) and np.sqrt((a**2).sum(axis=1).max() * (b**2).sum(axis=1).max()) >= 2.0**53:
        whole = np.vectorize(int, otypes=[object])
        return np.clip(whole(a) @ whole(b).T, 1 - 2**63, 2**63 - 1).astype(np.int64)
    return (a @ b.T).astype(np.int64)


def choose_pivots(sample: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Centres of ``count`` groups of the sample, by a few rounds of k-means."""
    pivots = sample[:: max(1, len(sample) // count)][:count].copy()
    for _ in range(rounds):
        nearest = distances(sample, pivots).argmin(axis=1)
        for i in np.unique(nearest):
            pivots[i] = sample[nearest == i].mean(axis=0)
    return pivots


def whole_vectors(table: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """id and vector of every usable row, each component x turned into floor(``scale`` * x).

    Components beyond 64 bits become the nearest 64-bit number, and shorter vectors count as filled up with zeros.
    Null vectors and those with null or non-finite components take no part.  Of rows that share an id,
    the one with the smallest vector counts; rows without an id don't.
    """
    numbers = F.col(vector).cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.where(F.col(key).isNotNull() & F.coalesce(usable, F.lit(False)))
        .select(F.col(key).cast("long").alias("id"), F.transform(numbers, lambda x: F.floor(x * scale).cast("double")).alias("vector"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


class PivotIndex:
    """``rows``: id, vector, ring and cell; ``rings``: pivot, least and largest distance, and number of cells by ring.

    A cell is a part of a ring that fits a task.  There are at most ``PIVOTS * MOST_RINGS_PER_PIVOT`` rings.
    """

    def __init__(self, vectors: DataFrame):
        """Index ``vectors`` (id, vector), which must not be empty."""
        size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        count, self.width, largest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(size)).first()
        self.length = float(np.sqrt(largest)) * (1 + ROUNDING)
        sample = vectors.orderBy(F.xxhash64("id")).limit(PIVOT_SAMPLE).select("vector").toArrow()
        self.pivots = choose_pivots(lengthen(matrix(sample["vector"], self.width), self.length), PIVOTS)

        placed = materialize(vectors.mapInArrow(self._place(), "id long, vector array<double>, pivot int, distance double"), "placed-vectors")
        rings = min(MOST_RINGS_PER_PIVOT, max(1, count // (RING_ROWS * PIVOTS)))
        edges = F.percentile_approx("distance", [i / rings for i in range(1, rings)] or [0.5], 10_000)
        edges = {r["pivot"]: r["edges"] if rings > 1 else [] for r in placed.groupBy("pivot").agg(edges.alias("edges")).collect()}
        known = F.create_map(*(F.lit(x) if isinstance(x, int) else F.array(*map(F.lit, x)).cast("array<double>") for e in edges.items() for x in e))
        ring = F.col("pivot") * MOST_RINGS_PER_PIVOT + F.size(F.filter(F.element_at(known, F.col("pivot")), lambda e: e < F.col("distance")))
        placed = placed.withColumn("ring", ring)
        found = placed.groupBy("ring").agg(F.min("pivot"), F.min("distance"), F.max("distance"), F.count("*")).orderBy("ring").collect()
        self.ring, self.pivot, self.least, self.largest, rows = (np.array(c) for c in zip(*found))
        self.cells = -(-rows // TASK_ROWS)
        cells = F.create_map(*(F.lit(int(x)) for pair in zip(self.ring, self.cells) for x in pair))
        self.rows = placed.select("id", "vector", "ring", F.pmod(F.xxhash64("id"), F.element_at(cells, F.col("ring"))).cast("int").alias("cell"))

    def _place(self):
        pivots, width, length = self.pivots, self.width, self.length

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                away = distances(lengthen(matrix(batch["vector"], width), length), pivots)
                nearest = away.argmin(axis=1)
                columns = batch["id"], batch["vector"], pa.array(nearest, pa.int32()), pa.array(away[np.arange(len(away)), nearest])
                yield pa.RecordBatch.from_arrays([*columns], names=["id", "vector", "pivot", "distance"])

        return place

    def visits(self, first: int, last: int):
        """The cells of the rings from place ``first`` to ``last`` of each query's order that may hold a better vector."""
        ring, pivot, least, largest, cells = self.ring, self.pivot, self.least, self.largest, self.cells
        pivots, width, length = self.pivots, self.width, self.length

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                queries = matrix(batch["vector"], width)
                sizes = (queries**2).sum(axis=1)
                away = distances(np.c_[queries, np.zeros(len(queries))], pivots)[:, pivot]
                bounds = np.maximum(0, np.maximum(least - away, away - largest))
                order = np.argsort(bounds, axis=1, kind="stable")[:, first:last]
                worst = batch["worst"].to_numpy(zero_copy_only=False).astype(np.float64)  # NaN while there are fewer than k
                reach = np.where(np.isnan(worst), np.inf, sizes + length**2 - 2 * worst)
                margin = ROUNDING * (sizes + length**2)
                wanted = np.take_along_axis(bounds, order, axis=1) ** 2 <= (reach + margin)[:, None]
                row, place = np.nonzero(wanted)
                at = order[row, place]
                row, at = np.repeat(row, cells[at]), np.repeat(at, cells[at])
                firsts = np.r_[True, (row[1:] != row[:-1]) | (at[1:] != at[:-1])] if len(row) else np.zeros(0, bool)
                cell = np.arange(len(row)) - np.flatnonzero(firsts)[np.cumsum(firsts) - 1] if len(row) else row
                taken = batch.take(pa.array(row))
                columns = taken["id"], taken["vector"], pa.array(ring[at], pa.int32()), pa.array(cell, pa.int32())
                yield pa.RecordBatch.from_arrays([*columns], names=["id", "vector", "ring", "cell"])

        return visit


def best_of_cell(width: int, k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        query_ids, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
        order = np.argsort(ids)
        ids, vectors = ids[order], matrix(rows["vector"], width)[order] if len(ids) else np.zeros((0, width))
        out = [np.zeros(0, np.int64)] * 3
        for at in range(0, len(query_ids) if len(ids) else 0, 256):
            own = query_ids[at : at + 256]
            scores = inner_products(matrix(queries["vector"].slice(at, 256), width), vectors)
            best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            query, vec = np.repeat(own, best.shape[1]), ids[best].ravel()
            other = query != vec
            found = query[other], vec[other], np.take_along_axis(scores, best, axis=1).ravel()[other]
            out = [np.r_[a, b] for a, b in zip(out, found)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out)))

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query: query_id, rank, vec_id, score.

    Both tables have unique ``id`` and whole-number ``vector`` (see :func:`whole_vectors`).  A query's own id is
    left out, ties go to the smaller vec_id, and there are fewer rows where there are fewer vectors.
    """
    spark = vectors.sparkSession
    best = spark.createDataFrame([], "query_id long, vec_id long, score long, rank int")
    if vectors.isEmpty() or queries.isEmpty():
        return best.select("query_id", "rank", "vec_id", "score")
    index = PivotIndex(vectors)
    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    parts = -(-queries.count() // TASK_ROWS)  # a cell's queries are dealt to so many tasks
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
    rows = index.rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))) if parts > 1 else index.rows.withColumn("part", F.lit(0))
    cell = ["ring", "cell", "part"]
    first, last = 0, FIRST_RINGS
    while first < len(index.ring):
        worst = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("worst"))
        visits = queries.join(worst, "id", "left").select("id", "vector", "worst").mapInArrow(
            index.visits(first, last), "id long, vector array<double>, ring int, cell int"
        )
        visits = materialize(visits, "ring-visits")
        if visits.isEmpty():
            break
        found = visits.select("*", part).groupBy(*cell).cogroup(rows.groupBy(*cell))
        found = found.applyInArrow(best_of_cell(index.width, k), "query_id long, vec_id long, score long")
        merged = best.drop("rank").union(found).withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
        best = materialize(merged, "best-vectors")
        first, last = last, 4 * last
    return best.select("query_id", "rank", "vec_id", "score")


ship_by_value(__name__)
