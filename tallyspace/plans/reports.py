"""The four end-to-end jobs: word statistics, class frequencies, diameters and diversity.

Each job reads raw inputs, parses and validates them, and returns its report
as a DataFrame.  Figures a report keeps apart from its main table (the largest
partition, the rejected lines) come back alongside it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.operators import classes, diameter, diversity, kcenter, local
from tallyspace.sources.points import read_points
from tallyspace.sources.records import quarantine_bad_records
from tallyspace.session import materialize
from tallyspace.sources.text import document_lines, line_words

# Per-dataset diameters of the coordinate-line points, in DuckDB, as reference SQL for tests.
DUCKDB_LINE_POINTS_CTE = r"""
WITH d AS (SELECT DISTINCT line_id, dataset, source_file, line_no, line FROM point_lines),
c AS (SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l FROM d),
s AS (SELECT *, regexp_replace(l, ',+$', '') AS st FROM c),
t AS (SELECT *, list_transform(CASE WHEN length(l) > 0 AND st = '' THEN []::VARCHAR[] ELSE string_split(st, ',') END,
                               lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')) AS tok FROM s),
n AS (SELECT *, len(tok) AS nt FROM t),
dims AS (SELECT dataset, arg_min(nt, (-c, nt)) AS dim FROM (SELECT dataset, nt, count(*) AS c FROM n GROUP BY ALL) GROUP BY dataset),
pts AS (SELECT line_id AS id, n.dataset, list_transform(tok, lambda x: TRY_CAST(x AS DOUBLE)) AS v, source_file, line_no
        FROM n JOIN dims USING (dataset)
        WHERE nt = dim AND len(list_filter(tok, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))) = 0
          AND len(list_filter(list_transform(tok, lambda x: TRY_CAST(x AS DOUBLE)), lambda x: isinf(x) OR isnan(x))) = 0)
"""
READ_POINTS_SQL = DUCKDB_LINE_POINTS_CTE + "SELECT id, dataset, v FROM pts"
LOAD_POINT_VECTORS_TABLE_SQL = DUCKDB_LINE_POINTS_CTE + "SELECT id, dataset, v, source_file, line_no FROM pts"
QUARANTINE_BAD_POINTS_SQL = (
    DUCKDB_LINE_POINTS_CTE
    + """SELECT line_id, dataset, line,
       CASE WHEN len(list_filter(tok, lambda x: NOT (regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                                                   OR regexp_full_match(x, '[+-]?(NaN|Infinity)')))) > 0 THEN 'not_a_number'
            WHEN len(list_filter(tok, lambda x: isinf(TRY_CAST(x AS DOUBLE)) OR isnan(TRY_CAST(x AS DOUBLE)))) > 0 THEN 'not_finite'
            ELSE 'wrong_dimension' END AS reason
FROM n WHERE line_id NOT IN (SELECT id FROM pts)"""
)


def _check_k(k, name: str = "k") -> None:
    if not isinstance(k, int) or isinstance(k, bool) or k < 1:
        raise ValueError(f"{name} must be a positive integer, got {k!r}")


def word_statistics_report(text_files: DataFrame, k: int = 4) -> DataFrame:
    """One row: n_documents, n_tokens, n_distinct_words, avg_length, avg_length_exact.

    Words are counted within each of k parts of the lines, then merged.  A part is only a
    key, so the number of tasks and the figures do not depend on k.
    """
    _check_k(k)
    lines = document_lines(text_files)
    part = F.pmod(F.xxhash64("file_id", "line_no"), F.lit(k)).cast("int")
    per_part = line_words(lines.withColumn("part", part), "part").groupBy("part", "word").agg(F.count(F.lit(1)).alias("cnt"))
    per_word = per_part.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    n_docs = lines.agg(F.count(F.lit(1))).scalar()
    n = F.count(F.lit(1))
    total = F.sum(F.length("word").cast("bigint"))
    return per_word.agg(
        n_docs.alias("n_documents"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_tokens"),
        n.alias("n_distinct_words"),
        F.when(n > 0, F.floor(total / n)).cast("bigint").alias("avg_length"),
        F.when(n > 0, total / n).cast("double").alias("avg_length_exact"),
    )


@dataclass
class ClassFrequencyReport:
    """Counts per class with the most frequent marked, the largest part's size, and rejected lines."""

    counts: DataFrame
    max_partition_size: DataFrame
    invalid_lines: DataFrame


def class_frequency_report(label_lines: DataFrame, k: int = 4) -> ClassFrequencyReport:
    """Parse labelled-record lines, count records per class and mark the most frequent.

    ``counts`` has label, cnt, is_most_frequent (true on exactly one row: the
    highest count, ties to the smaller label); it does not depend on k.
    ``max_partition_size`` is the row count of the largest of k parts keyed by
    id mod k; ``invalid_lines`` lists rejected lines with their reason.
    """
    _check_k(k)
    by_bucket = materialize(classes.bucket_class_counts(label_lines, k), "bucket-class-counts")  # k rows per class
    counts = by_bucket.groupBy("label").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    parts = by_bucket.groupBy("bucket").agg(F.sum("cnt").alias("n"))
    top = counts.orderBy(F.col("cnt").desc(), F.col("label").asc()).limit(1).select(
        "label", F.lit(True).alias("is_most_frequent")
    )
    # One row.
    marked = counts.join(F.broadcast(top), "label", "left").select(
        "label", "cnt", F.coalesce("is_most_frequent", F.lit(False)).alias("is_most_frequent")
    )
    return ClassFrequencyReport(
        counts=marked,
        max_partition_size=parts.agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_partition_size")),
        invalid_lines=quarantine_bad_records(label_lines),
    )


def store_class_frequency_report(report: ClassFrequencyReport, folder: str) -> DataFrame:
    """Write the report's tables ``counts``, ``max_partition_size`` and ``invalid_lines``; returns the first as stored."""
    for name in ("counts", "max_partition_size", "invalid_lines"):
        getattr(report, name).write.parquet(f"{folder}/{name}")
    return report.counts.sparkSession.read.parquet(f"{folder}/counts")


def _parsed_points(point_lines: DataFrame) -> DataFrame:
    """Valid points of coordinate lines (dataset, id, v), parsed once and written.

    Several jobs read them; the table in the session's shared checkpoint folder
    cuts the lineage, so a lost executor re-reads parsed points instead of
    re-parsing.
    """
    return materialize(read_points(point_lines).select("dataset", "id", "v"), "parsed-points")


def diameter_comparison_report(point_lines: DataFrame, k: int = 8, seed: int = 1237784) -> DataFrame:
    """Per point set: dataset, n_points, diameter, sampled_diameter, kcenter_diameter.

    The three estimates are independent jobs over the same parsed points, each
    returning one row per set; they run as concurrent Spark jobs.
    """
    _check_k(k)
    spark = point_lines.sparkSession
    points = _parsed_points(point_lines)
    with ThreadPoolExecutor(max_workers=3) as pool:
        exact = pool.submit(lambda: diameter.exact_diameter(points).collect())
        sampled = pool.submit(lambda: diameter.approx_diameter_sampled(points, k, seed).collect())
        centers = pool.submit(lambda: kcenter.approx_diameter_k_center(points, k).collect())
        by_set = {r["dataset"]: r for r in exact.result()}
        sampled_by = {r["dataset"]: r["approx_diameter"] for r in sampled.result()}
        centers_by = {r["dataset"]: r["approx_diameter"] for r in centers.result()}
    rows = [
        (ds, r["n_points"], r["diameter"], sampled_by.get(ds), centers_by.get(ds)) for ds, r in by_set.items()
    ]
    return spark.createDataFrame(
        rows,
        "dataset string, n_points bigint, diameter double, sampled_diameter double, kcenter_diameter double",
    )


def diversity_maximization_report(point_lines: DataFrame, k: int = 8, l: int = 4) -> DataFrame:
    """Per point set and pick: dataset, rank, id, avg_distance (mean distance among its picks).

    The picks (k per set) are on the driver after the two rounds, which measures
    their mean distance directly.
    """
    _check_k(k)
    _check_k(l, "l")
    spark = point_lines.sparkSession
    rows, _ = diversity.two_round_picks(_parsed_points(point_lines), k, l)
    quality = {}
    for ds in {r[0] for r in rows}:
        picks = [r for r in rows if r[0] == ds]
        quality[ds] = local.mean_distance(np.array([r[3] for r in picks]))
    out = [(r[0], r[1], r[2], quality[r[0]]) for r in rows]
    return spark.createDataFrame(out, "dataset string, rank int, id bigint, avg_distance double")
