"""Profiles of point sets and row counts across the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.functions.vectors import normalized
from tallyspace.sources.points import DEFECTS, profile_point_vectors
from tallyspace.sources.records import valid_records
from tallyspace.sources.text import document_lines



# Per-dataset profiles of the typed points, in DuckDB, as reference SQL for tests.
_DUCKDB_PROFILE_CTE = """
WITH lens AS (SELECT dataset, len(coords) AS l, count(*) AS c FROM point_vectors
              WHERE coords IS NOT NULL AND len(coords) > 0 GROUP BY ALL),
dims AS (SELECT dataset, arg_min(l, (-c, l)) AS dim FROM lens GROUP BY dataset),
prof AS (SELECT p.dataset, p.point_id, dims.dim, list_transform(p.coords, lambda x: x + 0.0) AS nv,
                CASE WHEN p.coords IS NULL THEN 'null'
                     WHEN len(p.coords) = 0 THEN 'empty'
                     WHEN len(list_filter(p.coords, lambda x: x IS NULL)) > 0 THEN 'null_element'
                     WHEN len(list_filter(p.coords, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
                     WHEN dims.dim IS NULL OR len(p.coords) <> dims.dim THEN 'wrong_length' END AS defect
         FROM point_vectors p LEFT JOIN dims USING (dataset))
"""
POINT_SET_PROFILE_SQL = (
    _DUCKDB_PROFILE_CTE
    + """SELECT dataset, CAST(any_value(dim) AS INTEGER) AS dimension, count(*) AS n_rows,
       count(*) FILTER (WHERE defect = 'null') AS n_null, count(*) FILTER (WHERE defect = 'empty') AS n_empty,
       count(*) FILTER (WHERE defect = 'null_element') AS n_null_element,
       count(*) FILTER (WHERE defect = 'non_finite') AS n_non_finite,
       count(*) FILTER (WHERE defect = 'wrong_length') AS n_wrong_length,
       count(*) FILTER (WHERE defect IS NULL) AS n_valid,
       count(DISTINCT nv) FILTER (WHERE defect IS NULL) AS n_distinct_valid
FROM prof GROUP BY dataset"""
)
DISTINCT_POINT_COUNT_SQL = (
    _DUCKDB_PROFILE_CTE
    + """SELECT dataset, CAST(sum(m) AS BIGINT) AS n_points, count(*) AS n_distinct, max(m) AS max_multiplicity
FROM (SELECT dataset, nv, count(*) AS m FROM prof WHERE defect IS NULL GROUP BY ALL) GROUP BY dataset"""
)


def _row_count_sql() -> str:
    from tallyspace.operators.centers import DUCKDB_VALID_POINTS_CTE
    from tallyspace.operators.classes import DUCKDB_RECORDS_CTE
    from tallyspace.operators.words import DUCKDB_WORDS_CTE

    return f"""SELECT 'documents' AS kind, ({DUCKDB_WORDS_CTE} SELECT count(*) FROM lines) AS n
UNION ALL SELECT 'records', ({DUCKDB_RECORDS_CTE} SELECT count(*) FROM records)
UNION ALL SELECT 'points', ({DUCKDB_VALID_POINTS_CTE} one AS (SELECT 1) SELECT count(*) FROM pts)"""


# Document lines, valid records and valid typed points, in DuckDB, as reference SQL for tests.
ROW_COUNT_SQL = _row_count_sql()


def distinct_point_count(points: DataFrame) -> DataFrame:
    """Per dataset: n_points, n_distinct, max_multiplicity of valid points (dataset, id, v).

    Equal coordinate arrays (-0.0 equal to 0.0) are one distinct point.  Points
    are counted per (dataset, coordinates) first, combined inside each task.
    """
    per_point = points.groupBy("dataset", normalized("v").alias("nv")).agg(F.count(F.lit(1)).alias("m"))
    return per_point.groupBy("dataset").agg(
        F.sum("m").cast("bigint").alias("n_points"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("m").cast("bigint").alias("max_multiplicity"),
    )


def point_set_profile(point_vectors: DataFrame) -> DataFrame:
    """Per dataset: dimension, rows by first defect, valid rows and distinct valid points."""
    prof = profile_point_vectors(point_vectors)
    counts = prof.groupBy("dataset").agg(
        F.first("dimension", ignorenulls=True).alias("dimension"),
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col("defect") == d, 1)).alias(f"n_{d}") for d in DEFECTS],
        F.count(F.when(F.col("defect").isNull(), 1)).alias("n_valid"),
    )
    valid = prof.where(F.col("defect").isNull()).select("dataset", F.col("coords").alias("v"))
    distinct = distinct_point_count(valid).select("dataset", F.col("n_distinct").alias("n_distinct_valid"))
    joined = counts.join(distinct, "dataset", "left")
    return joined.select(
        "dataset",
        F.col("dimension").cast("int"),
        "n_rows",
        "n_null",
        "n_empty",
        "n_null_element",
        F.col("n_non_finite"),
        F.col("n_wrong_length"),
        "n_valid",
        F.coalesce("n_distinct_valid", F.lit(0)).cast("bigint").alias("n_distinct_valid"),
    )


def row_count(text_files: DataFrame, label_lines: DataFrame, point_vectors: DataFrame) -> DataFrame:
    """Three rows (kind, n): document lines, valid records and valid typed points."""
    docs = document_lines(text_files).agg(F.count(F.lit(1)).alias("n")).select(F.lit("documents").alias("kind"), "n")
    recs = valid_records(label_lines).agg(F.count(F.lit(1)).alias("n")).select(F.lit("records").alias("kind"), "n")
    pts = (
        profile_point_vectors(point_vectors)
        .where(F.col("defect").isNull())
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("points").alias("kind"), "n")
    )
    return docs.unionByName(recs).unionByName(pts)
