"""Diverse points of growing point sets, from a small stored coreset per day of arrival.

A day of a point set is known by the number of its rows and a digest of their ids.  Its coreset is stored with these and
with the dimension that made points valid, so it counts as long as nothing has changed, and nothing else has to be
kept in step.  Days that are new, have gained points or follow another dimension are done again; of the others
only ids are read.  Picks count from the moment that their entries in the log are written, so a stop in between loses no
more than one batch of days.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.functions.vectors import is_finite
from tallyspace.operators.diversity import greedy_diverse_subset
from tallyspace.operators.kcenter import farthest_first
from tallyspace.session import path_exists

#: Days of a point set whose coresets are made and stored together.
DAYS_AT_ONCE = 500
DAY = "dataset string, day date, n_rows bigint, digest bigint"
KEY = ["dataset", "day", "n_rows", "digest"]
LENGTHS = f"{DAY}, length int, n bigint"
LOG = f"{DAY}, dimension int, run string"
PICKS = "run string, dataset string, day date, id bigint, v array<double>"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _append(spark: SparkSession, rows: list, schema: str, path: str) -> None:
    """Add a few rows as one file, so that they appear together."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _of_days(rows: DataFrame, days: list, schema: str) -> DataFrame:
    """The rows of ``days``, which begin with dataset and day."""
    chosen = rows.sparkSession.createDataFrame(days, schema)
    least, most = min(d[1] for d in days), max(d[1] for d in days)  # for the scan: days are joined after it
    since = rows.where((F.col("ingested_at") >= F.lit(least)) & (F.col("ingested_at") < F.date_add(F.lit(most), 1)))
    return since.join(F.broadcast(chosen) if len(days) <= 100_000 else chosen, ["dataset", "day"])


def _dimensions(lengths: list) -> dict:
    """The most common length of non-empty coordinates of each point set, ties to the smaller."""
    counts: dict = {}
    for r in lengths:
        if r["length"] > 0:
            own = counts.setdefault(r["dataset"], {})
            own[r["length"]] = own.get(r["length"], 0) + r["n"]
    return {dataset: min(own, key=lambda length: (-own[length], length)) for dataset, own in counts.items()}


def incremental_diversity_coreset(point_vectors: DataFrame, root: str, k: int = 8) -> DataFrame:
    """``k`` diverse points of each point set: dataset, rank, id.

    ``point_vectors`` has all points so far; ``root`` is the folder that earlier runs stored their coresets in, or a new
    one.  A day's coreset are its farthest-first picks; greedy farthest pairs over the coresets of all days give the
    answer, which depends on the points only, not on the order or number of runs.  The driver gets a few numbers for each day
    of each point set, and the picks of at most ``DAYS_AT_ONCE`` of them.
    """
    spark = point_vectors.sparkSession
    rows = point_vectors.select("dataset", F.to_date("ingested_at").alias("day"), "ingested_at", "point_id", "coords")
    days = rows.groupBy("dataset", "day").agg(F.count("*").alias("n_rows"), F.bit_xor(F.xxhash64("point_id")).alias("digest"))
    days = {tuple(r) for r in days.collect()}

    path = os.path.join(root, "lengths")
    lengths = [r for r in _stored(spark, path, LENGTHS).collect() if tuple(r[:4]) in days]
    new = sorted(days - {tuple(r[:4]) for r in lengths})
    if new:
        length = F.coalesce(F.size("coords"), F.lit(-1)).alias("length")
        counted = _of_days(rows, new, DAY).groupBy(*KEY, length).agg(F.count("*").alias("n")).collect()
        _append(spark, counted, LENGTHS, path)
        lengths += counted
    dimensions = _dimensions(lengths)

    log, picks = os.path.join(root, "log"), os.path.join(root, "picks")
    wanted = {(*day, dimensions[day[0]]) for day in days if day[0] in dimensions}
    open_ = sorted(wanted - {tuple(r[:5]) for r in _stored(spark, log, LOG).collect()})
    for at in range(0, len(open_), DAYS_AT_ONCE):
        batch, run = open_[at : at + DAYS_AT_ONCE], uuid.uuid4().hex
        points = _of_days(rows, batch, f"{DAY}, dimension int").where(F.size("coords") == F.col("dimension"))
        points = points.where(F.forall("coords", lambda x: x.isNotNull() & is_finite(x)))
        chosen, _ = farthest_first(points.select("dataset", "day", F.col("point_id").alias("id"), F.col("coords").alias("v")), k, ["dataset", "day"])
        chosen.select(F.lit(run).alias("run"), "dataset", "day", "id", "v").write.mode("append").parquet(picks)
        _append(spark, [(*day, run) for day in batch], LOG, log)

    if not wanted:
        return spark.createDataFrame([], "dataset string, rank int, id bigint")
    # A day may have been logged twice by runs that overlapped; their picks are the same.
    current = spark.createDataFrame(sorted(wanted), f"{DAY}, dimension int").join(_stored(spark, log, LOG), [*KEY, "dimension"])
    coresets = _stored(spark, picks, PICKS).join(current.select("dataset", "day", "run"), ["dataset", "day", "run"])
    return greedy_diverse_subset(coresets.select("dataset", "id", "v").dropDuplicates(["dataset", "id"]), k)
