"""Scratch tables for the intermediate results of jobs with corpus-sized shuffles."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.folders import Materializer, scratch_tables, stage

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files as soon as it ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table that lasts until the application ends, and delete the query's shuffle files."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return stage(df, label)


@contextmanager
def workspace() -> Iterator[Materializer]:
    """Yield a function like `materialize_to_scratch` whose tables are deleted when the context exits."""
    with scratch_tables() as write:

        def materialize(df: DataFrame, label: str) -> DataFrame:
            with _eager_shuffle_cleanup(df.sparkSession):
                return write(df, label)

        yield materialize
