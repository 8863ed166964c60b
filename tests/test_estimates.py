"""Estimates within their error limits on small and lopsided inputs, and figures stored beside a result."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tallyspace.operators import kcenter, words
from tallyspace.plans import jobs, reports
from tallyspace.sources.records import quarantine_bad_records


def test_vocabulary_estimate_counts_the_empty_word(spark):
    schema = "file_id bigint, path string, body string, written_at timestamp, arrived_at timestamp"
    for body, expected in (("a  b", 3), ("\n", 1)):  # made-up files
        files = spark.createDataFrame([(1, "p", body, None, None)], schema)
        assert words.approx_distinct_word_count(files).first()[0] == expected


def test_farthest_first_limits_rows_inside_tasks(spark, monkeypatch):
    plans = []
    collect = type(spark.range(1)).collect

    def recording(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return collect(df)

    monkeypatch.setattr(type(spark.range(1)), "collect", recording)
    points = spark.range(3000).select(F.lit("d").alias("dataset"), "id", F.array(F.col("id") * 1.0, F.rand(1)).alias("v"))
    states, _ = kcenter.farthest_first_states(points, 3)
    assert states[("d",)].ids[:2] == [0, 2999]
    assert all("WindowGroupLimit" in p for p in plans if "row_number" in p) and any("row_number" in p for p in plans)


def test_class_report_stores_all_its_figures(spark, odd, scratch):
    lines = jobs.label_lines(spark, odd)
    report = reports.class_frequency_report(lines, 4)
    counts = reports.store_class_frequency_report(report, os.path.join(scratch, "report"))
    assert counts.count() == report.counts.count()
    stored = {n: spark.read.parquet(os.path.join(scratch, "report", n)) for n in ("max_partition_size", "invalid_lines")}
    assert stored["max_partition_size"].first() == report.max_partition_size.first()
    assert stored["invalid_lines"].count() == quarantine_bad_records(lines).count() > 0
    assert jobs.quarantine_bad_records(spark, odd).count() == quarantine_bad_records(lines).count()
