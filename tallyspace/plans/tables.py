"""Stored tables: loads that are safe to re-run, and merges applied batch by batch.

Loads overwrite their target with a result computed from the input alone, so a
re-run after a failure leaves the same table.  Batched merges keep numbered
versions of the table and a log of applied batches under one folder: a merge
writes version n+1 from version n and the batch, then logs the batch.  What is still
to be merged follows from the rows themselves, never from the list of days, so rows that
arrive late for a day that was merged before are merged, too.  A run
resumes from the last logged version; a batch re-applied after a crash between
the two writes produces the same version again, so nothing is lost or counted
twice.  The input is read once per run: a staging pass writes every pending
batch, already reduced, partitioned by day, and each merge reads only its own
partition.  Rewriting a version costs one pass over the table per batch; the
rewrite is a plain distributed aggregation keyed by the table's key.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.session import path_exists
from tallyspace.sources.folders import list_files, read_lines
from tallyspace.sources.points import parse_distinct_point_lines, quarantine_bad_points, read_points
from tallyspace.sources.records import parse_record_lines, quarantine_bad_records, valid_records
from tallyspace.sources.text import document_lines, line_words

RECORDS_COLUMNS = ["id", "label", "line_id", "written_at"]


def _latest_per_id(records: DataFrame) -> DataFrame:
    """Per id, its row with the latest (written_at, line_id): id, label, line_id, written_at."""
    best = records.groupBy("id").agg(F.max(F.struct("written_at", "line_id", "label")).alias("_b"))
    return best.select(
        "id", F.col("_b.label").alias("label"), F.col("_b.line_id").alias("line_id"), F.col("_b.written_at").alias("written_at")
    )


def load_labeled_records_table(label_lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write one current label per record id, and the rejected lines with reasons.

    The current label comes from the id's valid line with the latest written_at,
    ties to the larger line_id.  Both writes overwrite, so re-running on the same
    input leaves identical tables.  Returns the records table as stored.
    """
    spark = label_lines.sparkSession
    _latest_per_id(valid_records(label_lines, "written_at")).write.mode("overwrite").parquet(table_path)
    quarantine_bad_records(label_lines).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(table_path).select(*RECORDS_COLUMNS)


def load_point_vectors_table(point_lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write valid coordinate lines as typed points partitioned by dataset, and the rejects.

    Columns: id (the line_id), dataset, v, source_file, line_no.  Writes
    overwrite, so a re-run leaves identical tables.  Returns the table as stored.
    """
    spark = point_lines.sparkSession
    points = read_points(point_lines, "source_file", "line_no")
    points.write.mode("overwrite").partitionBy("dataset").parquet(table_path)
    quarantine_bad_points(point_lines).write.mode("overwrite").parquet(quarantine_path)
    # An explicit schema keeps dataset names as text whatever they look like.
    schema = "id bigint, v array<double>, source_file string, line_no int, dataset string"
    return spark.read.schema(schema).parquet(table_path).select("id", "dataset", "v", "source_file", "line_no")


def load_plain_text_folders(spark: SparkSession, folders: Mapping[str, str], table_root: str) -> DataFrame:
    """Load plain text files into typed tables below ``table_root``, and count what each file held.

    ``folders`` names the folder of ``documents``, of ``records`` ("<id> <class>" lines) and of ``points`` (coordinate
    lines, in one folder per point set).  Every line counts, repeated text included.  Writes documents (file, line_id,
    text), records (file, line_id, id, label), points (file, line_id, dataset, v) and quarantine (kind, file, line_id,
    line, reason).  Returns kind, file, n_lines and n_valid for every file, empty ones too.  A missing folder raises an error
    before anything is written.
    """
    files = {kind: list_files(spark, folder) for kind, folder in folders.items()}
    lines = {kind: read_lines(spark, folder) for kind, folder in folders.items()}
    points = lines["points"].withColumn("dataset", F.substring_index("file", "/", 1))
    parsed = {
        "documents": lines["documents"].select("file", "line_id", F.col("line").alias("text"), "line", F.lit(None).cast("string").alias("reason")),
        "records": parse_record_lines(lines["records"], "file"),
        "points": parse_distinct_point_lines(points, "file"),
    }
    columns = {"documents": ["text"], "records": ["id", "label"], "points": ["dataset", "v"]}
    quarantine, report = os.path.join(table_root, "quarantine"), None
    for kind, rows in parsed.items():
        path = os.path.join(table_root, kind)
        rows.where(F.col("reason").isNull()).select("file", "line_id", *columns[kind]).write.mode("overwrite").parquet(path)
        bad = rows.where(F.col("reason").isNotNull()).select(F.lit(kind).alias("kind"), "file", "line_id", "line", "reason")
        bad.write.mode("overwrite" if report is None else "append").parquet(quarantine)
        found = spark.read.parquet(path).select("file", F.lit(1).alias("valid"))
        found = found.unionByName(spark.read.parquet(quarantine).where(F.col("kind") == kind).select("file", F.lit(0).alias("valid")))
        counts = found.groupBy("file").agg(F.count("*").alias("n_lines"), F.sum("valid").alias("n_valid"))
        counted = files[kind].join(counts, "file", "left").select(F.lit(kind).alias("kind"), "file", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "n_valid")))
        report = counted if report is None else report.unionByName(counted)
    return report


def _lines_per_day(label_lines: DataFrame) -> dict:
    """Number of distinct lines by calendar day (UTC) of arrived_at, in order: one small row per day."""
    days = label_lines.groupBy(F.to_date("arrived_at").alias("day")).agg(F.count_distinct("line_id").alias("n"))
    return {r["day"]: r["n"] for r in days.orderBy("day").collect()}


class _VersionLog:
    """Numbered table versions and the batches applied to produce them, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = os.path.join(root, "_applied")

    def applied(self) -> dict:
        """batch key (as text) -> (version, rows), for every logged batch."""
        if not path_exists(self.spark, self.log_path):
            return {}
        # Entries live in plain folders, so no partition values are inferred from paths.
        rows = self.spark.read.option("recursiveFileLookup", "true").parquet(self.log_path).collect()
        return {r["batch"]: (r["version"], r["n_rows"]) for r in rows}

    def version_path(self, version: int, part: str = "data") -> str:
        return os.path.join(self.root, f"v{version:06d}", part)

    def record(self, batch: str, version: int, n_rows: int) -> None:
        entry = self.spark.createDataFrame([(batch, version, n_rows)], "batch string, version int, n_rows bigint")
        entry.write.mode("overwrite").parquet(os.path.join(self.log_path, f"batch-{batch}"))

    def latest(self) -> int:
        return max((version for version, _ in self.applied().values()), default=0)


def upsert_record_labels(label_lines: DataFrame, table_root: str) -> DataFrame:
    """Merge labelled-record lines into a records table, one arrival day at a time.

    One pass stages every day's batch, already reduced to one row per id (its
    latest line of that day), partitioned by day; each merge then reads only its
    day.  A merge keeps, per id, the row with the latest (written_at, line_id), so
    a late line never replaces a newer one and re-delivered lines change nothing.
    A day is merged again when it has gained lines since, and skipped otherwise, so a
    rerun after a stop resumes where it was.  Returns the final table.
    """
    spark = label_lines.sparkSession
    log = _VersionLog(spark, table_root)
    merged, version = log.applied(), log.latest()
    days = {d: n for d, n in _lines_per_day(label_lines).items() if merged.get(d.isoformat(), (0, 0))[1] != n}
    if days:
        staged_path = os.path.join(table_root, "_staged", uuid.uuid4().hex[:12])
        records = valid_records(label_lines, "written_at", "arrived_at").withColumn("day", F.to_date("arrived_at"))
        per_day = records.groupBy("day", "id").agg(F.max(F.struct("written_at", "line_id", "label")).alias("_b"))
        per_day.select(
            "day", "id", F.col("_b.line_id").alias("line_id"), F.col("_b.label").alias("label"),
            F.col("_b.written_at").alias("written_at"),
        ).write.partitionBy("day").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
    for day, n_lines in days.items():
        incoming = staged.where(F.col("day") == F.lit(day)).select("line_id", "id", "label", "written_at")
        if version:
            current = spark.read.parquet(log.version_path(version)).select("line_id", "id", "label", "written_at")
            incoming = current.unionByName(incoming)
        _latest_per_id(incoming).write.mode("overwrite").parquet(log.version_path(version + 1))
        version += 1
        log.record(day.isoformat(), version, n_lines)
    if not version:
        return spark.createDataFrame([], "id bigint, label string, line_id bigint, written_at timestamp")
    return spark.read.parquet(log.version_path(version)).select(*RECORDS_COLUMNS)


def incremental_word_count_merge(text_files: DataFrame, table_root: str) -> DataFrame:
    """Keep a stored word-count table current, merging newly arrived files day by day.

    Each version stores the counts (word, cnt) and the ids of the files merged so
    far.  One pass stages, per arrival day, the word counts of the files first
    delivered that day and not merged before, partitioned by day; each merge then
    adds one day's counts.  Only its id decides whether a file is merged, so no file is
    lost or counted twice, whatever day it arrives on and however often.  Returns the final counts, equal to word_count over all
    distinct files.
    """
    spark = text_files.sparkSession
    log = _VersionLog(spark, table_root)
    version = log.latest()
    files = text_files.withColumn("day", F.to_date("arrived_at"))
    unmerged = files.groupBy("file_id").agg(F.min("day").alias("day"))
    if version:
        unmerged = unmerged.join(spark.read.parquet(log.version_path(version, "files")), "file_id", "left_anti")
    days = {r["day"]: r["count"] for r in unmerged.groupBy("day").count().orderBy("day").collect()}
    if days:
        staged_path = os.path.join(table_root, "_staged", uuid.uuid4().hex[:12])
        fresh = files.join(unmerged, ["file_id", "day"])
        counts = line_words(document_lines(fresh, "day"), "day").groupBy("day", "word").agg(
            F.count(F.lit(1)).alias("cnt")
        )
        counts.write.partitionBy("day").parquet(os.path.join(staged_path, "counts"))
        fresh.select("day", "file_id").distinct().write.partitionBy("day").parquet(os.path.join(staged_path, "files"))
        staged_counts = spark.read.parquet(os.path.join(staged_path, "counts"))
        staged_files = spark.read.parquet(os.path.join(staged_path, "files"))
    for day, n_files in days.items():
        day_counts = staged_counts.where(F.col("day") == F.lit(day)).select("word", "cnt")
        day_files = staged_files.where(F.col("day") == F.lit(day)).select("file_id")
        if version:
            counts_now = spark.read.parquet(log.version_path(version, "counts")).unionByName(day_counts)
            files_now = spark.read.parquet(log.version_path(version, "files")).unionByName(day_files)
        else:
            counts_now, files_now = day_counts, day_files
        counts_now.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt")).write.mode("overwrite").parquet(
            log.version_path(version + 1, "counts")
        )
        files_now.distinct().write.mode("overwrite").parquet(log.version_path(version + 1, "files"))
        version += 1
        log.record(day.isoformat(), version, n_files)
    if not version:
        return spark.createDataFrame([], "word string, cnt bigint")
    return spark.read.parquet(log.version_path(version, "counts"))
