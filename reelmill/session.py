"""SparkSession configuration and concurrent execution of independent steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_STEPS = 4

# Serialize temporary config overrides so that each thread restores the session's original value.
_settings_lock = RLock()

# Performance and memory tuning for large runs; none of these settings affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Hot-key rows compress better than others, so split skewed partitions at lower thresholds than the defaults.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    # Streaming state is never evicted, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Runs, batches and iterations reuse the same plans, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SETTINGS`, overridden by `settings`. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("reelmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def joins_within_buckets(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow data bucketed by a subset of the join keys to be joined without a shuffle."""
    config_key = "spark.sql.requireAllClusterKeysForCoPartition"
    with _settings_lock:
        original_value = spark.conf.get(config_key)
        spark.conf.set(config_key, "false")
        try:
            yield
        finally:
            spark.conf.set(config_key, original_value)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent steps concurrently so that one step's straggler tasks don't leave executors idle.

    All steps finish before the first failure is raised. Steps inherit the caller's job group.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
