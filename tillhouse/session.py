"""Spark session setup, tuning and concurrent execution of independent actions."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance settings only; they do not affect results.
TUNING_DEFAULTS = {
    # Split skewed join partitions aggressively, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Preserve parallelism: even a small shuffle may write hundreds of files, one per day.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # An event takes 10 bytes in Parquet but 150 in memory during an aggregation or sort.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Narrow rows expand by a similar factor between a shuffle read and an aggregation.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Listing a year of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
}

# Target input bytes per initial shuffle partition, based on the largest export read so far.
EXPORT_BYTES_PER_PARTITION = 8 << 20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_MAX_CONCURRENT_ACTIONS = 16

# Above this many shuffle partitions, Spark reports average block sizes, which hides skew,
# unless the config key below was set before the application started.
_MAX_MEASURED_PARTITIONS = 2000
_ACCURATE_BLOCK_SKEW_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"

# These settings affect more than a single job, so they apply only to sessions the library opens.
_NEW_SESSION_CONFIG = {
    _ACCURATE_BLOCK_SKEW_FACTOR_KEY: "5",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single run or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def open_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the deployment."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(
        map={**_NEW_SESSION_CONFIG, **(settings or {})}
    ).getOrCreate()
    apply_tuning_defaults(spark)
    return spark


def apply_tuning_defaults(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> None:
    """Apply `TUNING_DEFAULTS` and `extra_defaults`, skipping keys that are already set."""
    for key, value in {**TUNING_DEFAULTS, **(extra_defaults or {})}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    uses_avg_block_sizes = (
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)) > _MAX_MEASURED_PARTITIONS
    )
    if (
        uses_avg_block_sizes
        and spark.conf.get(_ACCURATE_BLOCK_SKEW_FACTOR_KEY, None) is None
    ):
        warnings.warn(
            f"start Spark with {_ACCURATE_BLOCK_SKEW_FACTOR_KEY}=5, or hot keys may not be split"
        )


def scale_shuffle_partitions(spark: SparkSession, export_bytes: int) -> None:
    """Increase the initial shuffle partition count if it is too low for the export size.

    AQE coalesces small partitions, but cannot split oversized aggregation partitions.
    """
    target_partitions = min(
        ceil(export_bytes / EXPORT_BYTES_PER_PARTITION), _MAX_MEASURED_PARTITIONS
    )
    if target_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, target_partitions)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Results are returned in input order. A failure is raised only after all actions have finished.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(len(actions), _MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
