"""Labelled records: parsing rules, class counts and their partitioned variants."""

from __future__ import annotations

from datetime import datetime

import duckdb
import pytest

from tallyspace.operators import classes
from tallyspace.plans import jobs, reports
from tallyspace.sources.records import parse_records
from tests.compare import differences, duckdb_views

LINES_SCHEMA = "line_id bigint, source_file string, line_no int, line string, written_at timestamp, arrived_at timestamp"


def _lines(spark, texts):
    return spark.createDataFrame([(i, "b", i + 1, t, None, None) for i, t in enumerate(texts)], LINES_SCHEMA)


@pytest.mark.parametrize(
    "line, record, reason",
    [
        ("7 a extra", (7, "a"), None),
        ("+7 a", (7, "a"), None),
        ("007 a", (7, "a"), None),
        ("-7 a", (-7, "a"), None),
        ("7 a\r", (7, "a"), None),
        ("7  a", None, "empty_label"),
        (" 7 a", None, "bad_id"),
        ("7\ta", None, "too_few_tokens"),
        ("7,a", None, "too_few_tokens"),
        ("x7 a", None, "bad_id"),
        ("7.0 a", None, "bad_id"),
        ("", None, "too_few_tokens"),
        ("9223372036854775808 a", None, "bad_id"),
        ("7\r a", None, "bad_id"),
    ],
)
def test_parse(spark, line, record, reason):
    r = parse_records(_lines(spark, [line])).first()
    assert r["reason"] == reason
    assert ((r["id"], r["label"]) if record else None) == record


def test_small_record_set(spark):
    # Made-up lines: ids 0..6 with labels b a b a c a b, plus a class named like the size figure.
    lines = _lines(spark, [f"{i} {c}" for i, c in enumerate("babacab")] + ["8 maxPartitionSize"])
    got = sorted(tuple(r) for r in classes.bucket_class_counts(lines, k=2).collect())
    assert got == [(0, "b", 3), (0, "c", 1), (0, "maxPartitionSize", 1), (1, "a", 3)]
    assert [tuple(r) for r in classes.most_frequent_class(lines).collect()] == [("a", 3)]
    assert classes.max_partition_size(lines, k=2).first()[0] == 5
    assert classes.max_partition_size(lines, k=1).first()[0] == 8
    counts = {r["label"]: r["cnt"] for r in classes.class_counts_partitioned(lines, k=3).collect()}
    assert counts == {"a": 3, "b": 3, "c": 1, "maxPartitionSize": 1}
    report = reports.class_frequency_report(lines, k=2)
    flags = {r["label"]: r["is_most_frequent"] for r in report.counts.collect()}
    assert flags == {"a": True, "b": False, "c": False, "maxPartitionSize": False}


def test_partition_rows_places_each_bucket_in_its_partition(spark, sf001):
    spread = classes.partition_rows(jobs.label_lines(spark, sf001), k=4)
    parts = spread.rdd.mapPartitionsWithIndex(lambda i, rows: [(i, sorted({r["bucket"] for r in rows}))]).collect()
    for index, buckets in parts:
        assert buckets in ([], [index])


def test_results_do_not_depend_on_k(spark, odd):
    lines = jobs.label_lines(spark, odd)
    base = classes.class_counts(lines).toPandas()
    for k in (1, 3, 16):
        assert differences(classes.class_counts_partitioned(lines, k).toPandas().sort_values("label"), base) is None


@pytest.mark.parametrize(
    "name, sql",
    [
        ("class_counts", classes.CLASS_COUNTS_SQL),
        ("bucket_class_counts", classes.BUCKET_CLASS_COUNTS_SQL),
        ("sqrt_bucket_class_counts", classes.SQRT_BUCKET_CLASS_COUNTS_SQL),
        ("max_partition_size", classes.MAX_PARTITION_SIZE_SQL),
        ("most_frequent_class", classes.MOST_FREQUENT_CLASS_SQL),
        ("class_counts_per_file", classes.CLASS_COUNTS_PER_FILE_SQL),
        ("label_conflicts", classes.LABEL_CONFLICTS_SQL),
        ("bucket_load", classes.BUCKET_LOAD_SQL),
        ("partition_rows", classes.PARTITION_ROWS_SQL),
        ("read_labeled_records", classes.READ_LABELED_RECORDS_SQL),
        ("quarantine_bad_records", classes.QUARANTINE_BAD_RECORDS_SQL),
        ("class_frequency_report", classes.CLASS_FREQUENCY_REPORT_SQL),
        ("class_share_drift", classes.CLASS_SHARE_DRIFT_SQL),
        ("label_correction_flows", classes.LABEL_CORRECTION_FLOWS_SQL),
    ],
)
def test_against_duckdb(spark, odd, name, sql):
    con = duckdb.connect()
    duckdb_views(con, odd)
    got = getattr(jobs, name)(spark, odd).toPandas()
    assert differences(got, con.execute(sql).df()) is None


def test_label_corrections_within_and_across_days(spark):
    # Made-up lines of two records: 1 goes a, b, b, a, b over three days, and 2 keeps its label.
    rows = [("1 a", 1, 1), ("1 b", 1, 2), ("1 b", 2, 1), ("1 a", 3, 1), ("1 b", 3, 2), ("2 a", 1, 1), ("2 a", 3, 1)]
    lines = [(i, "b", i, t, datetime(2026, 1, day, hour), None) for i, (t, day, hour) in enumerate(rows)]
    got = classes.label_correction_flows(spark.createDataFrame(lines, LINES_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [("a", "b", 2, 1), ("b", "a", 1, 1)]
