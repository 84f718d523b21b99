"""Spark session configuration for the jobs, and a helper for running independent actions concurrently."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# AQE skips skew join optimization when the next operator could reuse the join's partitioning, such as
# when results are joined to a dimension and then grouped by it. One constructor may account for a large
# share of all results, so splitting skewed partitions is worth the extra shuffle.
SKEW_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Spark sizes partitions by compressed bytes. A result row is about 20 bytes compressed and roughly 10x that in a
# hash table or a sort, so the defaults of 128, 64 and 256 MB would need gigabytes of memory per task.
TASK_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}

PARTITION_BYTES_SETTING = "spark.chicane.tableBytesPerPartition"
TASK_ROWS_SETTING = "spark.chicane.resultsPerTask"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_AUTO_PARTITIONS_SETTING = "spark.chicane.chosenPartitions"
_SIZING_LOCK = threading.Lock()

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A load or an iterative job plans hundreds of stages. These three settings reduce the cost of building
    # expressions and keep the compiled code in the codegen cache.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_ACTIONS = 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("chicane").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `defaults` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def enable_skew_splitting(spark: SparkSession) -> None:
    """Apply `SKEW_DEFAULTS` without overriding user settings."""
    for key, value in get_unset_defaults(spark, SKEW_DEFAULTS).items():
        spark.conf.set(key, value)


def tune_partitions(spark: SparkSession, table_bytes: int) -> None:
    """Scale the partition count with table size to keep tasks small, without overriding user settings.

    AQE coalesces small shuffle partitions, but never splits those of an aggregate or a window. Shuffles
    therefore start with enough partitions for the largest table that the session has read.
    """
    with _SIZING_LOCK:
        for key, value in get_unset_defaults(spark, TASK_DEFAULTS).items():
            spark.conf.set(key, value)
        current_partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        if current_partitions not in (
            None,
            spark.conf.get(_AUTO_PARTITIONS_SETTING, None),
        ):
            return
        required_partitions = table_bytes // int(
            spark.conf.get(PARTITION_BYTES_SETTING, str(8 << 20))
        )
        if required_partitions > int(
            current_partitions or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark.conf.set(_INITIAL_PARTITIONS_SETTING, str(required_partitions))
            spark.conf.set(_AUTO_PARTITIONS_SETTING, str(required_partitions))


def get_results_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, "250000"))


def estimate_task_count(spark: SparkSession, num_results: int) -> int:
    """Estimate the task count for `num_results` rows: at least one per core and per initial shuffle partition."""
    required_tasks = math.ceil(num_results / get_results_per_task(spark))
    return max(
        required_tasks,
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) or 1),
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@lru_cache(maxsize=1024)
def built_once(
    spark_context: SparkContext, build: Callable[..., Result], *args: Hashable
) -> Result:
    """Return `build(*args)`, memoized per SparkContext.

    Intended for large column expressions, which take thousands of JVM calls to build.
    """
    return build(*args)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `action` for each item concurrently, so that small tables don't wait behind large ones.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
