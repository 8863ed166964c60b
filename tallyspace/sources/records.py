"""Labelled-record lines ``"<id> <class>"`` and their parsing.

A line is valid when, after dropping one trailing carriage return and splitting
at single spaces (trailing empty tokens dropped), it has at least two tokens, the
first an optionally signed decimal integer that fits in 64 bits and the second
non-empty.  Later tokens are ignored.  Re-delivered lines repeat their
``line_id`` with identical content and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.functions.text import drop_trailing_cr, split_words

LABEL_LINES_SCHEMA = (
    "line_id bigint, source_file string, line_no int, line string, "
    "written_at timestamp, arrived_at timestamp"
)

# Reasons a line is rejected, in the order they are checked.
TOO_FEW_TOKENS = "too_few_tokens"
BAD_ID = "bad_id"
EMPTY_LABEL = "empty_label"

_INTEGER = r"^[+-]?[0-9]+\z"
# Integer, one space, then the start of a non-empty second token.
_VALID_PREFIX = r"^([+-]?[0-9]+) [^ ]"


def read_label_lines(spark: SparkSession, path: str) -> DataFrame:
    """Labelled-record lines with a fixed schema."""
    return spark.read.schema(LABEL_LINES_SCHEMA).parquet(path)


def parse_records(label_lines: DataFrame, *keep: str) -> DataFrame:
    """Every distinct line with its parse: line_id, [keep...], line, id, label, reason.

    ``reason`` is null for valid lines; ``id`` and ``label`` are null for invalid
    ones.  Only the named columns are read and shuffled.
    """
    return parse_record_lines(label_lines.select("line_id", *keep, "line").distinct(), *keep)


def parse_record_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Parse lines row by row, without de-duplication (for streams that drop copies first).

    A line is valid exactly when it starts with an optionally signed integer, one
    space and a non-space character: that is the split rule's "integer first
    token, non-empty second token".  One anchored regular expression decides it,
    and the token split only names the reason for rejected lines.
    """
    text = drop_trailing_cr("line")
    id_text = F.regexp_extract(text, _VALID_PREFIX, 1)
    record_id = F.when(id_text != F.lit(""), id_text.try_cast("bigint"))
    label = F.split_part(text, F.lit(" "), F.lit(2))
    tokens = split_words(text)
    first = F.get(tokens, 0)
    why = (
        F.when(F.size(tokens) < 2, F.lit(TOO_FEW_TOKENS))
        .when(~first.rlike(_INTEGER) | first.try_cast("bigint").isNull(), F.lit(BAD_ID))
        .otherwise(F.lit(EMPTY_LABEL))
    )
    parsed = lines.select("*", record_id.alias("_id"))
    valid = F.col("_id").isNotNull()
    return parsed.select(
        "line_id",
        *keep,
        "line",
        F.col("_id").alias("id"),
        F.when(valid, label).alias("label"),
        F.when(~valid, why).alias("reason"),
    )


def valid_records(label_lines: DataFrame, *keep: str) -> DataFrame:
    """Valid distinct lines: line_id, [keep...], id, label."""
    return parse_records(label_lines, *keep).where(F.col("id").isNotNull()).select("line_id", *keep, "id", "label")


def read_labeled_records(label_lines: DataFrame) -> DataFrame:
    """Valid records: line_id, id, label; one row per valid distinct line.

    Each run also counts lines in the same pass, as the observed metrics ``n_valid`` and ``n_invalid``
    under the name ``labeled_records``, which query listeners receive.
    """
    n_invalid = F.count_if(F.col("id").isNull()).alias("n_invalid")
    parsed = parse_records(label_lines).observe("labeled_records", F.count("id").alias("n_valid"), n_invalid)
    return parsed.where(F.col("id").isNotNull()).select("line_id", "id", "label")


def quarantine_bad_records(label_lines: DataFrame) -> DataFrame:
    """Invalid distinct lines with the reason: line_id, source_file, line_no, line, reason."""
    return (
        parse_records(label_lines, "source_file", "line_no")
        .where(F.col("reason").isNotNull())
        .select("line_id", "source_file", "line_no", "line", "reason")
    )
