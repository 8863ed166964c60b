"""Folders of plain text files: their lines, and a list of the files that also names the empty ones."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system, as Spark writes it in file paths."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).toString()


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files below ``folder``: file (path from there), line_id, line.

    Lines end at \\r\\n, \\n or \\r, and a final terminator adds none.  Large files are split among tasks.  ``line_id`` is
    unique within one read.  A missing folder raises an error; empty files have no lines.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    return lines.select(_inside(F.col("_metadata.file_path"), qualified(spark, folder)).alias("file"), F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


def _inside(path: Column, root: str) -> Column:
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))  # a plus sign in a path is no space
    return plain.substr(F.lit(len(root.rstrip("/")) + 2), F.length(plain))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files below ``folder``, empty ones too: file (path from there)."""
    start = len(qualified(spark, folder).rstrip("/")) + 1
    paths = spark.read.option("recursiveFileLookup", "true").text(folder).inputFiles()
    return spark.createDataFrame([(_short(unquote(path))[start:],) for path in paths], "file string")


def _short(path: str) -> str:
    """A path with one slash after ``file:`` where it has three."""
    return path.replace("file:///", "file:/", 1)
