"""Recommended Spark session configuration and library-specific tuning settings."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Target number of rows per task when ordered operations are split into slices.
SLICE_ROWS = "spark.tallyhouse.sliceRows"
# Target number of rows per range when dependent decisions must be processed sequentially.
SERIAL_ROWS = "spark.tallyhouse.serialRows"
# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = "spark.tallyhouse.broadcastRows"
# Additional size limit, in bytes, for broadcasting a stored lookup table with wide rows.
BROADCAST_BYTES = "spark.tallyhouse.broadcastBytes"
# Approximate maximum micro-batch size, in bytes, when replaying a stored table as a stream.
BATCH_BYTES = "spark.tallyhouse.batchBytes"

_DEFAULTS = {
    SLICE_ROWS: 100_000,
    SERIAL_ROWS: 1_000_000,
    BROADCAST_ROWS: 500_000,
    BROADCAST_BYTES: 32 * 2**20,
    BATCH_BYTES: 16 * 2**30,
}

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A payment run has more stages than the default codegen cache holds, and streams rerun them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by `settings`."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONFIG, **(settings or {})}).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring AQE's initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
