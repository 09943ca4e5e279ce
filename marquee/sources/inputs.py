"""Batch and streaming readers for input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.csv_files import is_csv, read_csv
from marquee.sources.folders import is_file
from marquee.sources.stored import StoredTable

BYTES_PER_BATCH = 64 * 2**30


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read `path` as CSV if it ends in .csv, as a `StoredTable` if one exists there, or else as plain Parquet."""
    if is_csv(path):
        return read_csv(spark, path)
    table = StoredTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def read_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream existing and new Parquet files from `path`. A backlog is split into size-limited micro-batches."""
    if is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )
