"""Text files as delivered, and the document lines derived from them.

A document is one line of a text file, identified by ``(file_id, line_no)``.
Re-delivered files repeat their ``file_id`` with identical content, so lines are
de-duplicated on ``(file_id, line_no, text)``.  That one shuffle does two jobs:
it drops the copies and it hash-spreads the lines of every file over all tasks,
so a single bulk file does not pin the later tokenizing and counting to one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.functions.text import split_lines, split_words

TEXT_FILES_SCHEMA = "file_id bigint, path string, body string, written_at timestamp, arrived_at timestamp"

#: Characters of text in one part of the lines.  Counting words takes up to 50 bytes of memory for each.
PART_CHARS = 4_000_000


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files with a fixed schema: one row per delivered file."""
    return spark.read.schema(TEXT_FILES_SCHEMA).parquet(path)


def explode_lines(text_files: DataFrame, *extra: str) -> DataFrame:
    """Lines of each delivered file without de-duplication: file_id, [extra...], line_no, text.

    For streams, where copies are dropped per file before the lines are cut.
    """
    exploded = text_files.select("file_id", *extra, F.posexplode(split_lines("body")).alias("pos", "text"))
    return exploded.select("file_id", *extra, (F.col("pos") + 1).cast("int").alias("line_no"), "text")


def document_lines(text_files: DataFrame, *extra: str, num_partitions: int | None = None) -> DataFrame:
    """One row per line of every distinct file: file_id, [extra...], line_no, text.

    ``extra`` names per-file columns to carry along (for example ``path``); they
    must be equal on every copy of a file.  ``num_partitions`` fixes the number
    of parts the lines are spread over (default: the session's shuffle setting).
    """
    exploded = text_files.select(
        "file_id", *extra, F.posexplode(split_lines("body")).alias("pos", "text")
    )
    numbered = exploded.select(
        "file_id", *extra, (F.col("pos") + 1).cast("int").alias("line_no"), "text"
    )
    # Hash-spread lines first so the de-duplication runs after the shuffle, with
    # no map-side hash table over a whole bulk file.
    if num_partitions is None:
        chars = text_files.agg(F.sum(F.length("body"))).first()[0] or 0
        num_partitions = max(text_files.sparkSession.sparkContext.defaultParallelism, math.ceil(chars / PART_CHARS))
    return numbered.repartition(num_partitions, "file_id", "line_no").distinct()


def read_documents(text_files: DataFrame) -> DataFrame:
    """Documents: file_id, line_no (1-based), text, blank lines included."""
    return document_lines(text_files).select("file_id", "line_no", "text")


def line_words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence of each line: [keep...], word."""
    return lines.select(*keep, F.explode(split_words("text")).alias("word"))


def line_words_with_position(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: file_id, line_no, pos (1-based), word."""
    return lines.select(
        "file_id", "line_no", F.posexplode(split_words("text")).alias("pos", "word")
    ).select("file_id", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "word")
