"""Spark session settings and scratch space."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Keep the last value of a duplicate key in a JSON object; by default Spark rejects the object.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Typed tables treat `team` and `Team` as distinct fields.
TABLE_SETTINGS = {"spark.sql.caseSensitive": "true"}

# These only affect speed and memory, so user-supplied values take precedence.
TUNING_DEFAULTS = {
    # The deduplication state (delivered message IDs) grows too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Shapes compress so well that a 1 MB partition, the default minimum, takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A task that spills its cache holds 100 batches at a time, which would take gigabytes at 10,000 messages each.
    "spark.sql.inMemoryColumnarStorage.batchSize": "128",
    # Keep hash aggregation for per-field and per-label sketches; by default Spark falls back to sorting at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
}

CHECKPOINT_DIR = "spark.checkpoint.dir"
BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"

# For sessions created by the library. Broadcasting even a million projects is cheaper than shuffling the logs.
JOB_DEFAULTS = {BROADCAST_LIMIT: "32m"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    _set_defaults(spark, TUNING_DEFAULTS)
    return spark


def configure_for_tables(spark: SparkSession) -> SparkSession:
    """Apply `configure` and make column names case-sensitive, for a session that reads or writes typed log tables."""
    for key, value in TABLE_SETTINGS.items():
        spark.conf.set(key, value)
    return configure(spark)


def open_session(name: str) -> SparkSession:
    """Get or create the session for a command-line job; master and resources come from spark-submit."""
    spark = (
        SparkSession.builder.appName(f"logloom {name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    _set_defaults(spark, JOB_DEFAULTS)
    return configure(spark)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the session is configured to run concurrently."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    setting = spark.conf.get(BROADCAST_LIMIT).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    `spark.checkpoint.dir` may be unset only in local mode, where the executors share the machine's disk.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root is None:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
