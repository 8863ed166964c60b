"""Session settings and the shared work folder.

Jobs that persist state (tables, stream checkpoints, lineage cuts) write under
the folder the session names in ``spark.checkpoint.dir``, which on a cluster is a
shared file system that survives the loss of any executor.  The library never
chooses that folder itself; :func:`ensure_checkpoint_dir` fills it in only when a
caller (a test, a local run) has left it unset.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tallyspace") -> SparkSession:
    """A session with adaptive execution, UTC timestamps, Arrow transfer and stream state on disk."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is configured."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder on a shared file system before running jobs that keep state"
        )
    return value


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``default`` as the checkpoint folder only if the session names none."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        spark.conf.set(CHECKPOINT_DIR_KEY, default)
        spark.sparkContext.setCheckpointDir(default)
        value = default
    return value


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint folder for one run of a job."""
    return os.path.join(checkpoint_dir(spark), "tallyspace", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def materialize(df, name: str):
    """Write ``df`` as a Parquet table under a fresh folder in the checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, but computes ``df`` once and leaves a
    columnar table that later passes scan with column pruning.  The folder is
    new for every call and is not removed, so a lost executor can always re-read it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
