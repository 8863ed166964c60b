"""Stored tables and streams: idempotent loads, resumable merges, exactly-once streams."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyspace.operators import classes, words
from tallyspace.plans import jobs, tables
from tallyspace.streaming import jobs as streams
from tests.compare import differences


def test_loads_are_idempotent(spark, odd, scratch):
    lines = jobs.label_lines(spark, odd)
    first = tables.load_labeled_records_table(lines, os.path.join(scratch, "r"), os.path.join(scratch, "q")).toPandas()
    again = tables.load_labeled_records_table(lines, os.path.join(scratch, "r"), os.path.join(scratch, "q")).toPandas()
    assert differences(first, again) is None
    assert first["id"].is_unique
    merged = tables.upsert_record_labels(lines, os.path.join(scratch, "u")).toPandas()
    assert differences(merged, first) is None
    rerun = tables.upsert_record_labels(lines, os.path.join(scratch, "u")).toPandas()
    assert differences(rerun, first) is None


def test_merge_log_skips_applied_days(spark, odd, scratch):
    lines = jobs.label_lines(spark, odd)
    root = os.path.join(scratch, "u")
    tables.upsert_record_labels(lines, root)
    log = tables._VersionLog(spark, root)
    first = log.applied()
    assert first and all(isinstance(day, str) for day in first)
    tables.upsert_record_labels(lines, root)
    assert log.applied() == first


def test_word_count_merge_resumes(spark, odd, scratch):
    files = jobs.text_files(spark, odd)
    days = sorted(r[0] for r in files.select(F.to_date("arrived_at")).distinct().collect())
    early = files.where(F.to_date("arrived_at") <= F.lit(days[len(days) // 2]))
    root = os.path.join(scratch, "wc")
    tables.incremental_word_count_merge(early, root)
    final = tables.incremental_word_count_merge(files, root).toPandas()
    expected = words.word_count(files).toPandas()
    assert differences(final, expected) is None


def test_merges_take_rows_that_arrive_on_merged_days(spark, odd, scratch):
    lines, files = jobs.label_lines(spark, odd), jobs.text_files(spark, odd)
    # Each day arrives in two deliveries: rows with an odd id only come once the days have been merged.
    tables.upsert_record_labels(lines.where("line_id % 2 = 0"), os.path.join(scratch, "u"))
    merged = tables.upsert_record_labels(lines, os.path.join(scratch, "u")).toPandas()
    expected = tables.load_labeled_records_table(lines, os.path.join(scratch, "r"), os.path.join(scratch, "q")).toPandas()
    assert differences(merged, expected) is None
    tables.incremental_word_count_merge(files.where("file_id % 2 = 0"), os.path.join(scratch, "w"))
    counts = tables.incremental_word_count_merge(files, os.path.join(scratch, "w")).toPandas()
    assert differences(counts, words.word_count(files).toPandas()) is None


def _land(df, folder, part):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{part:03d}"))


def test_streams_count_once_across_restarts(spark, odd, scratch):
    lines = jobs.label_lines(spark, odd)
    landing = os.path.join(scratch, "landing")
    table, quarantine, checkpoint = (os.path.join(scratch, n) for n in ("t", "q", "c"))
    ordered = lines.withColumn("half", F.col("arrived_at") > F.lit(lines.agg(F.percentile_approx(F.col("arrived_at").cast("double"), 0.5)).first()[0]).cast("timestamp"))
    _land(ordered.where(~F.col("half")).drop("half"), landing, 0)
    streams.start_class_count(spark, os.path.join(landing, "*"), table, quarantine, checkpoint).awaitTermination()
    _land(ordered.where(F.col("half")).drop("half"), landing, 1)
    # The second file repeats some lines of the first: re-deliveries count once.
    _land(lines.limit(50), landing, 2)
    streams.start_class_count(spark, os.path.join(landing, "*"), table, quarantine, checkpoint).awaitTermination()
    got = streams.read_class_totals(spark, table).toPandas()
    assert differences(got, classes.class_counts(lines).toPandas()) is None


def test_word_stream_counts_redelivered_files_once(spark, scratch):
    import datetime as dt

    schema = "file_id bigint, path string, body string, written_at timestamp, arrived_at timestamp"
    day = dt.datetime(2026, 11, 2, 10, 0)
    # Made-up files; file 2 is delivered again in the second landing batch.
    first = spark.createDataFrame([(1, "a", "x y\nx\n", day, day), (2, "b", "y  z", day, day)], schema)
    second = spark.createDataFrame(
        [(2, "b", "y  z", day, day), (3, "c", "", day, day + dt.timedelta(days=1))], schema
    )
    landing = os.path.join(scratch, "landing")
    table, checkpoint = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    _land(first, landing, 0)
    streams.start_word_count(spark, os.path.join(landing, "*"), table, checkpoint).awaitTermination()
    _land(second, landing, 1)
    streams.start_word_count(spark, os.path.join(landing, "*"), table, checkpoint).awaitTermination()
    got = {r["word"]: r["cnt"] for r in streams.read_latest_counts(spark, table, ["word"]).collect()}
    assert got == {"x": 2, "y": 2, "z": 1, "": 1}


def test_word_stream_takes_late_copies_and_old_files(spark, scratch):
    import datetime as dt

    schema = "file_id bigint, path string, body string, written_at timestamp, arrived_at timestamp"
    day = dt.datetime(2026, 11, 20, 10, 0)
    # Made-up files: a copy that comes 16 days late, then a new file that is 14 days older than the newest.
    batches = [[(1, "a", "x y", day, day)], [(1, "a", "x y", day, day + dt.timedelta(days=16))], [(2, "b", "z", day, day + dt.timedelta(days=2))]]
    landing, table, checkpoint = (os.path.join(scratch, n) for n in ("landing", "t", "c"))
    for i, rows in enumerate(batches):
        _land(spark.createDataFrame(rows, schema), landing, i)
        streams.start_word_count(spark, os.path.join(landing, "*"), table, checkpoint).awaitTermination()
    got = {r["word"]: r["cnt"] for r in streams.read_latest_counts(spark, table, ["word"]).collect()}
    assert got == {"x": 1, "y": 1, "z": 1}


def test_hourly_counts_take_late_lines(spark, scratch):
    import datetime as dt

    schema = "line_id bigint, source_file string, line_no int, line string, written_at timestamp, arrived_at timestamp"
    t0 = dt.datetime(2026, 11, 2, 10, 15)
    early = spark.createDataFrame([(1, "f", 1, "1 a", t0, t0), (2, "f", 2, "2 a", t0, t0)], schema)
    # Made-up lines; the third is written in the same hour but arrives three days later.
    late = spark.createDataFrame([(3, "g", 1, "3 a", t0, t0 + dt.timedelta(days=3)), (4, "g", 2, "bad", t0, t0)], schema)
    landing = os.path.join(scratch, "landing")
    table, checkpoint = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    _land(early, landing, 0)
    streams.start_hourly_class_count(spark, os.path.join(landing, "*"), table, checkpoint).awaitTermination()
    _land(late, landing, 1)
    streams.start_hourly_class_count(spark, os.path.join(landing, "*"), table, checkpoint).awaitTermination()
    rows = streams.read_latest_counts(spark, table, ["hour_start", "label"]).collect()
    assert [(r["hour_start"], r["label"], r["cnt"]) for r in rows] == [(dt.datetime(2026, 11, 2, 10, 0), "a", 3)]


def test_center_assignment_stream_matches_batch(spark, odd, scratch):
    from tallyspace.operators import centers as center_ops
    from tallyspace.sources.points import valid_points

    points = jobs.point_vectors(spark, odd)
    refs = jobs.reference_centers(spark, odd)
    landing = os.path.join(scratch, "landing")
    table, checkpoint = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    _land(points, landing, 0)
    streams.start_center_assignment(spark, os.path.join(landing, "*"), refs, table, checkpoint).awaitTermination()
    got = spark.read.parquet(table).select("point_id", "dataset", "center_id", "distance").toPandas()
    expected = center_ops.assign_to_centers(valid_points(points), refs).toPandas()
    assert differences(got, expected) is None


def _land_in_small_files(df, landing):
    for part in range(6):
        _land(df.where(F.pmod(F.xxhash64(df.columns[0]), F.lit(6)) == part), landing, part)


def test_hourly_stream_takes_small_files_together(spark, odd, scratch):
    lines = jobs.label_lines(spark, odd)
    landing, table, checkpoint = (os.path.join(scratch, n) for n in ("landing", "t", "c"))
    _land_in_small_files(lines, landing)
    streams.start_hourly_class_count(spark, os.path.join(landing, "*"), table, checkpoint).awaitTermination()
    assert len(os.listdir(table)) == 1  # one folder per batch
    got = streams.read_latest_counts(spark, table, ["hour_start", "label"]).groupBy("label").agg(F.sum("cnt").alias("cnt"))
    assert differences(got.toPandas(), classes.class_counts(lines).toPandas()) is None


def test_class_stream_takes_small_files_together(spark, odd, scratch):
    lines = jobs.label_lines(spark, odd)
    landing, table, quarantine, checkpoint = (os.path.join(scratch, n) for n in ("landing", "t", "q", "c"))
    _land_in_small_files(lines, landing)
    streams.start_class_count(spark, os.path.join(landing, "*"), table, quarantine, checkpoint).awaitTermination()
    assert len(os.listdir(table)) == len(os.listdir(quarantine)) == 1
    assert differences(streams.read_class_totals(spark, table).toPandas(), classes.class_counts(lines).toPandas()) is None


def test_word_stream_takes_small_files_together(spark, odd, scratch):
    files = jobs.text_files(spark, odd)
    landing, table, checkpoint = (os.path.join(scratch, n) for n in ("landing", "t", "c"))
    _land_in_small_files(files, landing)
    streams.start_word_count(spark, os.path.join(landing, "*"), table, checkpoint).awaitTermination()
    assert len(os.listdir(table)) == 1
    assert differences(streams.read_latest_counts(spark, table, ["word"]).toPandas(), words.word_count(files).toPandas()) is None


def test_state_has_few_parts_for_each_core(spark, odd, scratch):
    files = jobs.text_files(spark, odd)
    landing, table, checkpoint = (os.path.join(scratch, n) for n in ("landing", "t", "c"))
    most = streams.STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for i, asked in enumerate((most + 5, most - 1)):  # the restarted stream keeps its first number of parts
            spark.conf.set("spark.sql.shuffle.partitions", asked)
            _land(files, landing, i)
            streams.start_word_count(spark, os.path.join(landing, "*"), table, checkpoint).awaitTermination()
            assert spark.conf.get("spark.sql.shuffle.partitions") == str(asked)
            for operator in ("0", "1"):
                parts = [n for n in os.listdir(os.path.join(checkpoint, "state", operator)) if n.isdigit()]
                assert len(parts) == most
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert differences(streams.read_latest_counts(spark, table, ["word"]).toPandas(), words.word_count(files).toPandas()) is None
