"""Session settings and the shared work folder for jobs that write tables."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs in this package at any scale: adaptive
# execution re-plans joins and coalesces shuffle partitions from runtime
# statistics, and skewed join partitions are split automatically.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (joins, running aggregates) in RocksDB, off the JVM heap,
    # with changelog checkpoints so each batch uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidewater", extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def settings_for_input(input_bytes: int, partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Shuffle and scan settings sized to the input volume.

    Scan splits and shuffle partitions aim at ``partition_bytes`` each, so
    every task's share fits in executor memory.  The initial shuffle
    partition count covers the whole input, and adaptive execution
    coalesces the small partitions it finds at run time.
    """
    parts = max(200, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or cut lineage put their files below
    it, so every executor sees them.  It must be set on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext.getCheckpointDir()
        root = jdir if jdir else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write tables")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tidewater/{label}-{uuid.uuid4().hex[:12]}"
