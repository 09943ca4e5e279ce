"""Spark session configuration and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

ROWS_PER_TASK_SETTING = "spark.marquee.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000
MAX_TREE_GROUP_LEAVES_SETTING = "spark.marquee.maxGroveLeaves"
DEFAULT_MAX_TREE_GROUP_LEAVES = 1_000_000
CONCURRENT_FITS_SETTING = "spark.marquee.concurrentFits"
CONCURRENT_JOBS = 8

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which would hide skew from adaptive execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The JVM does not JIT-compile methods above this size, so avoid whole-stage codegen for very wide stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Hyperparameter searches and streaming jobs repeatedly reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Random forest training shuffles a histogram per tree node, which is slow with Java serialization.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The library also works with externally created sessions."""
    builder = SparkSession.builder.appName("marquee").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as a hot key and split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def max_tree_group_leaves(spark: SparkSession) -> int:
    """Return the target limit on leaves held in memory per process. This affects tree grouping, not tree growth."""
    return int(
        spark.conf.get(
            MAX_TREE_GROUP_LEAVES_SETTING, str(DEFAULT_MAX_TREE_GROUP_LEAVES)
        )
    )


def concurrent_fits(spark: SparkSession) -> int:
    """Return the number of MLlib fits to run concurrently. The driver holds all of their trees in memory."""
    configured_fits = int(spark.conf.get(CONCURRENT_FITS_SETTING, str(CONCURRENT_JOBS)))
    return min(configured_fits, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    max_workers: int = CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    The jobs inherit the caller's job group and scheduler pool. After a failure, jobs not yet started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
