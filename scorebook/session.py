"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Configuration that can only be set at session startup.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression costs more than planning a small incremental load.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Runs and micro-batches repeat the same few hundred stages, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that jobs apply to any session unless already set explicitly.
SQL_DEFAULTS = {
    # Split skewed join keys across tasks even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Duplicate object keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Valid and quarantined rows go to two concurrent writers, which avoids a sort on write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A 300-byte delivery row takes 5 bytes on disk and 20 in a shuffle, and Spark sizes tasks by the latter two.
    # These values keep each task under a million rows. Small files are split too.
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
    # Streaming state never expires here, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Configuration for shuffles with thousands of initial partitions.
_HIGH_PARTITION_CONFIG = {
    # A union that preserves its inputs' partitioning prevents coalescing, so every small partition becomes a task.
    "spark.sql.unionOutputPartitioning": "false",
    # Spark samples keys per partition to choose a sort's range boundaries: 2.5 million in total by default.
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "3",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, the spark-submit setting is used."""
    builder = SparkSession.builder.appName("scorebook").config(
        map=STARTUP_CONFIG | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL defaults without overriding explicit session settings."""
    cores = spark.sparkContext.defaultParallelism
    partition_config = {_SHUFFLE_PARTITIONS_KEY: str(cores)}
    if not is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        # AQE coalesces small partitions but never splits aggregation partitions, and the cluster may still be
        # scaling up, so batch jobs start with many partitions. Streams keep their state in fewer partitions.
        partition_config = {
            _SHUFFLE_PARTITIONS_KEY: str(max(200, 4 * cores)),
            _INITIAL_PARTITIONS_KEY: str(max(8192, 4 * cores)),
        } | _HIGH_PARTITION_CONFIG
    for key, value in (SQL_DEFAULTS | partition_config).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
