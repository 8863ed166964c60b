"""Streaming word counts, class counts, hourly class counts and center assignment.

Copies are recognized however late they arrive, and no row is too old to count, so the state keeps one
entry for each file or line seen.  Streams therefore keep their state in RocksDB, whatever the session's setting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspace.functions.text import split_words
from tallyspace.operators.centers import BROADCAST_CENTER_ROWS, nearest_center, pack_centers
from tallyspace.functions.vectors import is_finite
from tallyspace.session import ROCKSDB_STATE
from tallyspace.sources.points import POINT_VECTORS_SCHEMA
from tallyspace.sources.records import LABEL_LINES_SCHEMA, parse_record_lines
from tallyspace.sources.text import TEXT_FILES_SCHEMA, explode_lines

#: Bytes of landed files that one batch takes.  Every batch commits the state of all partitions, so many small files share one.
BATCH_BYTES = 1 << 30
#: Settings of every stream's state.  Keeping row totals would cost another lookup for each new key, and without a change
#: log every batch would upload a snapshot of each part.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
#: Most parts of a new stream's state for each core.  Every batch opens and commits all of them, however few rows they get.
STATE_PARTS_PER_CORE = 2


def read_landing(spark: SparkSession, source_dir: str, schema: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A stream over the Parquet files landing in ``source_dir``, oldest first."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(source_dir)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Settings for a stream to start with; a restarted one keeps the number of parts in its checkpoint."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.sparkContext.getConf().get("spark.dynamicAllocation.enabled", "false") != "true":  # else cores may still come
        parts = min(parts, STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    return STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(parts)}


def _start(spark: SparkSession, writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    settings = _state_settings(spark)
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()  # the stream keeps the settings of this moment
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _changelog_writer(table_dir: str):
    """foreachBatch sink: each batch's rows go to their own folder, overwritten on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            os.path.join(table_dir, f"batch_id={batch_id}")
        )

    return write


def start_word_count(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Count words of arriving text files; a re-delivered file_id counts once.

    Running counts live in the aggregation state; every batch appends the words
    whose counts changed to a change log under ``table_dir`` (see
    :func:`read_latest_counts`).
    """
    files = read_landing(spark, source_dir, TEXT_FILES_SCHEMA)
    unique = files.dropDuplicates(["file_id"])
    # Spread the lines, so that the words of one bulk file aren't all counted by one task.
    lines = explode_lines(unique).repartition("file_id", "line_no")
    words = lines.select(F.explode(split_words("text")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_changelog_writer(table_dir))
    return _start(spark, writer, checkpoint_dir, available_now)


def read_latest_counts(spark: SparkSession, table_dir: str, keys: list[str], value: str = "cnt") -> DataFrame:
    """The newest value per key from a change log written by the streaming jobs."""
    log = spark.read.parquet(table_dir)
    latest = log.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))
    return latest.select(*keys, F.col(value).cast("bigint").alias(value))


def start_class_count(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Count records per class over arriving labelled-record lines.

    Re-delivered line_ids are dropped by the deduplication state; each batch
    writes its per-class count increments and its rejected lines to folders of
    its own, overwritten if the batch is replayed, so totals are exact across
    restarts (see :func:`read_class_totals`).
    """
    lines = read_landing(spark, source_dir, LABEL_LINES_SCHEMA)
    parsed = parse_record_lines(lines, "source_file", "line_no")
    # Valid lines only need their label from here on, so that little is shuffled and a batch shrinks to its counts at once.
    rejected = F.when(F.col("reason").isNotNull(), F.struct("line_id", "source_file", "line_no", "line", "reason"))
    unique = parsed.select("line_id", "label", rejected.alias("rejected")).dropDuplicates(["line_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("label", "rejected").agg(F.count(F.lit(1)).alias("cnt")).persist()
        try:
            counts.where(F.col("rejected").isNull()).select("label", "cnt").write.mode("overwrite").parquet(
                os.path.join(table_dir, f"batch_id={batch_id}")
            )
            counts.where(F.col("rejected").isNotNull()).select("rejected.*").write.mode("overwrite").parquet(
                os.path.join(quarantine_dir, f"batch_id={batch_id}")
            )
        finally:
            counts.unpersist()

    writer = unique.writeStream.outputMode("append").foreachBatch(write)
    return _start(spark, writer, checkpoint_dir, available_now)


def read_class_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per label: cnt, the sum of every batch's increments."""
    deltas = spark.read.parquet(table_dir)
    return deltas.groupBy("label").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def start_hourly_class_count(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Count valid records per UTC hour of written_at and class, late lines included.

    Windows stay open in the aggregation state (hours times classes, small), so
    a line arriving days late still updates its hour; each batch logs the
    updated windows (see :func:`read_latest_counts` with keys hour_start, label).
    """
    lines = read_landing(spark, source_dir, LABEL_LINES_SCHEMA)
    unique = lines.dropDuplicates(["line_id"])
    parsed = parse_record_lines(unique, "written_at").where(F.col("reason").isNull())
    hourly = parsed.groupBy(F.window("written_at", "1 hour").alias("w"), "label").agg(F.count(F.lit(1)).alias("cnt"))
    out = hourly.select(F.col("w.start").alias("hour_start"), "label", "cnt")
    writer = out.writeStream.outputMode("update").foreachBatch(_changelog_writer(table_dir))
    return _start(spark, writer, checkpoint_dir, available_now)


def start_center_assignment(
    spark: SparkSession,
    source_dir: str,
    centers: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Assign each arriving valid point to its nearest reference center of its dataset.

    ``centers`` (dataset, rank, center_id, coords) is a small static table joined
    to the stream; a point is valid when its coordinates are non-null, finite
    and as long as its dataset's centers.  Assignments are appended to a Parquet
    table whose commit log makes the output exactly-once.
    """
    n_centers = centers.count()
    packed = pack_centers(centers.withColumnRenamed("coords", "v"), ["dataset"]).withColumn(
        "dimension", F.size(F.col("centers")[0]["v"])
    )
    side = F.broadcast(packed) if n_centers <= BROADCAST_CENTER_ROWS else packed
    points = read_landing(spark, source_dir, POINT_VECTORS_SCHEMA)
    joined = points.join(side, "dataset")
    valid = (
        F.col("coords").isNotNull()
        & (F.size("coords") == F.col("dimension"))
        & ~F.exists("coords", lambda x: x.isNull())
        & ~F.exists("coords", lambda x: ~is_finite(x))
    )
    near = joined.where(valid).select("point_id", "dataset", nearest_center("coords").alias("_c"))
    out = near.select("point_id", "dataset", F.col("_c.center_id").alias("center_id"), F.sqrt("_c.d2").alias("distance"))
    writer = out.writeStream.outputMode("append").format("parquet").option("path", table_dir)
    return _start(spark, writer, checkpoint_dir, available_now)
