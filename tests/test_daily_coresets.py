"""Coresets that are kept by day, against doing all days at once on one machine."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tallyspace.plans import coresets, jobs
from tests import bruteforce as bf


def expected(tables: str, k: int = 8) -> dict:
    rows = pd.read_parquet(os.path.join(tables, "point_vectors.parquet"))
    days = dict(zip(rows.point_id, rows.ingested_at.dt.date))
    out = {}
    for name, (ids, x) in bf.valid_points(rows).items():
        own = np.array([days[i] for i in ids])
        union = sorted({i for day in set(own) for i in bf.farthest_first(ids[own == day], x[own == day], k)[0]})
        at = np.searchsorted(ids, union)
        out[name] = bf.greedy(ids[at], x[at], k)
    return out


def picks(result) -> dict:
    out: dict = {}
    for r in result.orderBy("dataset", "rank").collect():
        out.setdefault(r["dataset"], []).append(r[2])
    return out


def test_any_order_of_arrival_gives_the_same_picks(spark, sf001, scratch):
    assert picks(jobs.incremental_diversity_coreset(spark, sf001)) == expected(sf001)

    points = jobs.point_vectors(spark, sf001)
    root = os.path.join(scratch, "coresets")
    log = os.path.join(root, "log")
    coresets.incremental_diversity_coreset(points.where("hour(ingested_at) < 12 AND day(ingested_at) % 2 = 0"), root)
    before = spark.read.parquet(log).count()
    # the other days arrive, and one of the first days gains points
    day = points.where("day(ingested_at) % 2 = 0").agg(F.min(F.to_date("ingested_at"))).first()[0]
    later = points.where((F.expr("hour(ingested_at) < 12 OR day(ingested_at) % 2 = 1")) | (F.to_date("ingested_at") == F.lit(day)))
    coresets.incremental_diversity_coreset(later, root)
    done = spark.read.parquet(log).groupBy("dataset", "day").count().where("count > 1").select("day").distinct().collect()
    assert before and [r[0] for r in done] == [day]  # no other day was done again
    assert picks(coresets.incremental_diversity_coreset(points, root)) == expected(sf001)
    entries = spark.read.parquet(log).count()
    assert picks(coresets.incremental_diversity_coreset(points, root)) == expected(sf001)
    assert spark.read.parquet(log).count() == entries


def test_a_new_dimension_changes_what_is_valid(spark, scratch):
    schema = "point_id bigint, dataset string, coords array<double>, ingested_at timestamp"
    day = datetime(2026, 3, 1, 12)
    old = [(1, "a", [0.0], day), (2, "a", [5.0], day), (3, "a", [1.0, 1.0], day), (4, "b", None, day), (5, "b", [], day)]
    new = [(i, "a", [float(i), 0.0], day + timedelta(days=1)) for i in (10, 11)]
    root = os.path.join(scratch, "coresets")
    assert picks(coresets.incremental_diversity_coreset(spark.createDataFrame(old, schema), root)) == {"a": [1, 2]}
    assert picks(coresets.incremental_diversity_coreset(spark.createDataFrame(old + new, schema), root)) == {"a": [3, 10, 11]}
    assert picks(coresets.incremental_diversity_coreset(spark.createDataFrame([], schema), os.path.join(scratch, "none"))) == {}
