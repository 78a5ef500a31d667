"""Spark session creation and configuration."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings affect scalability only, never job results.
SCALE_SETTINGS = {
    # One vendor, SKU or area can account for a large share of a table, so split skewed join partitions even at the
    # cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state retains every key seen, so use RocksDB to avoid being limited by the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark sizes partitions by compressed bytes. Sorting or grouping rows of IDs and amounts needs about 20x that memory.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("routeledger").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_session_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply `SCALE_SETTINGS` to a running session without overriding values that are already set."""
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def fixed_task_count(spark: SparkSession) -> int:
    """Return the task count to use where adaptive query execution cannot choose one.

    This is the core count in local mode, and the larger of the core and shuffle partition counts on a cluster.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def in_small_tasks(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job so that the writes it triggers use the `SMALL_TASKS` partition sizes to avoid spilling."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with settings_changed(spark, SMALL_TASKS):
            return job(spark, *args, **kwargs)

    return wrapper
