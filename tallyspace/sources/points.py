"""Points: comma-separated coordinate lines, typed point vectors and reference centers.

Every point set (``dataset``) has one dimension: the most common token count of
its lines, or the most common length of its non-empty coordinate arrays, ties to
the smaller.  That mode is one row per dataset, which is broadcast behind a check
of the number of datasets, so that points are never shuffled on ``dataset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.functions.joins import per_group_side
from tallyspace.functions.text import drop_trailing_cr
from tallyspace.functions.vectors import is_finite

POINT_LINES_SCHEMA = (
    "line_id bigint, dataset string, source_file string, line_no int, line string, arrived_at timestamp"
)
POINT_VECTORS_SCHEMA = "point_id bigint, dataset string, coords array<double>, ingested_at timestamp"
REFERENCE_CENTERS_SCHEMA = "center_id bigint, dataset string, rank int, coords array<double>"

# A finite decimal number such as 1, -2.5, .5, 5. or 1e3 (no hex, no suffixes).
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# The spelled-out non-finite values a decimal parser accepts.
_NON_FINITE_WORD = r"^[+-]?(NaN|Infinity)\z"
_BLANKS = r"^[ \t]+|[ \t]+\z"

# Reasons a coordinate line is rejected, in the order they are checked.
NOT_A_NUMBER = "not_a_number"
NOT_FINITE = "not_finite"
WRONG_DIMENSION = "wrong_dimension"

# Defects of a typed point, in the order they are checked.
DEFECTS = ("null", "empty", "null_element", "non_finite", "wrong_length")


def read_point_lines(spark: SparkSession, path: str) -> DataFrame:
    """Coordinate lines with a fixed schema."""
    return spark.read.schema(POINT_LINES_SCHEMA).parquet(path)


def read_point_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Typed points with a fixed schema."""
    return spark.read.schema(POINT_VECTORS_SCHEMA).parquet(path)


def read_reference_centers(spark: SparkSession, path: str) -> DataFrame:
    """Reference centers with a fixed schema."""
    return spark.read.schema(REFERENCE_CENTERS_SCHEMA).parquet(path)


def _mode_per_dataset(df: DataFrame, length_col: str, out: str) -> DataFrame:
    """dataset, out: the most common value of ``length_col``, ties to the smaller."""
    counts = df.groupBy("dataset", F.col(length_col).alias("_len")).agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per dataset and length: small, so the struct-valued minimum is cheap.
    best = counts.groupBy("dataset").agg(F.min(F.struct((-F.col("_cnt")).alias("n"), F.col("_len").alias("len"))).alias("_m"))
    return best.select("dataset", F.col("_m.len").cast("int").alias(out))


def parse_point_lines(point_lines: DataFrame, *keep: str) -> DataFrame:
    """Every distinct coordinate line with its parse.

    Columns: line_id, dataset, [keep...], line, v (array<double>, null unless
    valid), dimension, reason (null for valid lines).
    """
    return parse_distinct_point_lines(point_lines.select("line_id", "dataset", *keep, "line").distinct(), *keep)


def parse_distinct_point_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Parse coordinate lines of which each row counts (see :func:`parse_point_lines`)."""
    point_lines = lines
    text = drop_trailing_cr("line")
    stripped = F.regexp_replace(text, r",+\z", "")
    tokens = F.when((F.length(text) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1)
    )
    lines = lines.select("*", F.transform(tokens, lambda t: F.regexp_replace(t, _BLANKS, "")).alias("_tok"))
    lines = lines.select("*", F.size("_tok").alias("_n"))
    dims = per_group_side(_mode_per_dataset(lines, "_n", "dimension"), point_lines, ["dataset"])
    not_number = F.exists("_tok", lambda t: ~(t.rlike(_DECIMAL) | t.rlike(_NON_FINITE_WORD)))
    values = F.transform("_tok", lambda t: F.when(t.rlike(_DECIMAL), t.try_cast("double")).otherwise(F.lit(float("nan"))))
    with_values = lines.join(dims, "dataset").select("*", values.alias("_v"))
    reason = (
        F.when(not_number, F.lit(NOT_A_NUMBER))
        .when(F.exists("_v", lambda x: ~is_finite(x)), F.lit(NOT_FINITE))
        .when(F.col("_n") != F.col("dimension"), F.lit(WRONG_DIMENSION))
    )
    out = with_values.select("*", reason.alias("reason"))
    return out.select(
        "line_id",
        "dataset",
        *keep,
        "line",
        F.when(F.col("reason").isNull(), F.col("_v")).alias("v"),
        "dimension",
        "reason",
    )


def read_points(point_lines: DataFrame, *keep: str) -> DataFrame:
    """Valid points parsed from coordinate lines: id (the line_id), dataset, [keep...], v."""
    parsed = parse_point_lines(point_lines, *keep)
    return parsed.where(F.col("reason").isNull()).select(F.col("line_id").alias("id"), "dataset", *keep, "v")


def quarantine_bad_points(point_lines: DataFrame) -> DataFrame:
    """Invalid distinct coordinate lines with the reason: line_id, dataset, line, reason."""
    parsed = parse_point_lines(point_lines)
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "dataset", "line", "reason")


def profile_point_vectors(point_vectors: DataFrame) -> DataFrame:
    """Every typed point with its dataset dimension and first defect (null if valid).

    Columns: point_id, dataset, coords, dimension, defect.
    """
    sized = point_vectors.select("point_id", "dataset", "coords", F.size("coords").alias("_len"))
    nonempty = sized.where(F.col("coords").isNotNull() & (F.col("_len") > 0))
    dims = per_group_side(_mode_per_dataset(nonempty, "_len", "dimension"), point_vectors, ["dataset"])
    defect = (
        F.when(F.col("coords").isNull(), F.lit(DEFECTS[0]))
        .when(F.col("_len") == 0, F.lit(DEFECTS[1]))
        .when(F.exists("coords", lambda x: x.isNull()), F.lit(DEFECTS[2]))
        .when(F.exists("coords", lambda x: ~is_finite(x)), F.lit(DEFECTS[3]))
        .when(F.col("dimension").isNull() | (F.col("_len") != F.col("dimension")), F.lit(DEFECTS[4]))
    )
    return sized.join(dims, "dataset", "left").select("point_id", "dataset", "coords", "dimension", defect.alias("defect"))


def valid_points(point_vectors: DataFrame) -> DataFrame:
    """Valid typed points: point_id, dataset, v."""
    prof = profile_point_vectors(point_vectors)
    return prof.where(F.col("defect").isNull()).select("point_id", "dataset", F.col("coords").alias("v"))
