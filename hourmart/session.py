"""Spark session setup for the CLI, and a helper to run independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed project or employee key is worth an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many short queries. These two settings let them share and cache generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_SETTINGS_LOCK = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start or reuse a session with the recommended settings, overridden by `settings`."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("hourmart")
        .config(map=merged_settings)
        .getOrCreate()
    )
    _apply_missing_settings(spark, single_machine_settings(spark))
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def single_machine_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings tuned for local mode, or an empty dict when running on a cluster."""
    if not is_single_machine(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Keeps all cores busy on shuffles of a few megabytes.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Listing a table's month partitions on the driver is faster than launching a job to do it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` not already set. Holds a lock, so keep the block short."""
    with _SETTINGS_LOCK:
        applied_keys = _apply_missing_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item in a thread pool, so small Spark jobs don't leave the cluster idle.

    The jobs inherit the caller's job group and scheduler pool. Results are in input order.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any `settings` not already set on the session, and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
