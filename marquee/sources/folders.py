"""Utilities for small files and temporary directories on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Compresses names and counts much better than Parquet's default codec.
HIGH_COMPRESSION_CODEC = "zstd"

# A function that materializes a DataFrame, such as `stage`.
Materializer = Callable[[DataFrame, str], DataFrame]


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raises `FileExistsError` rather than overwriting an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file with the same guarantees as `create_bytes`."""
    create_bytes(spark, path, text.encode())


def ensure_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file idempotently, so jobs can be rerun. Raises `FileExistsError` if its content differs."""
    if not exists(spark, path):
        create_text(spark, path, text)
    elif (existing_text := read_text(spark, path)) != text:
        raise FileExistsError(f"{path} holds {existing_text}, not {text}")


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small directory to a new location."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory (`spark.checkpoint.dir`). Only local mode may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="marquee-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory under the checkpoint root. It is deleted when the application exits."""
    path = f"{checkpoint_root(spark)}/marquee-{purpose}-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new temporary directory and delete it when the context exits."""
    temp_dir = scratch_folder(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _materialize(
    rows: DataFrame, staging_dir: str, codec: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{staging_dir}/rows", compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{staging_dir}/rows")


def stage(rows: DataFrame, purpose: str, codec: str | None = None) -> DataFrame:
    """Materialize `rows` to a Parquet staging table that survives executor loss.

    Unlike a checkpoint, this gives readers column pruning, predicate pushdown and accurate sizes for join planning.
    """
    return _materialize(rows, scratch_folder(rows.sparkSession, purpose), codec)


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `stage`, but delete the table when the context exits, so streaming jobs do not accumulate staging tables."""
    with temporary_folder(rows.sparkSession, purpose) as staging_dir:
        yield _materialize(rows, staging_dir)


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a `Materializer` whose staging tables are all deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows, purpose: stack.enter_context(staged(rows, purpose))


def apply_in_stages(
    rows: DataFrame,
    transforms: Sequence[Callable[[DataFrame], DataFrame]],
    purpose: str,
    materialize: Materializer = stage,
) -> DataFrame:
    """Apply `transforms` in order, materializing each intermediate result.

    Only the last intermediate table, written by `materialize`, is retained.
    """
    with ExitStack() as stack:
        for transform in transforms[:-2]:
            with stack.pop_all():
                rows = stack.enter_context(staged(transform(rows), purpose))
        if len(transforms) > 1:
            rows = materialize(transforms[-2](rows), purpose)
    return transforms[-1](rows)


class VersionedFolder:
    """A versioned directory with atomic commits. Supports one writer at a time.

    Data is written to uniquely named subdirectories (parts) and becomes visible once a numbered JSON manifest lists
    them. A failed write leaves the previous version readable, and nothing is ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version number and its manifest, or `(0, {})` before the first commit."""
        fs, manifest_dir = _resolve_hadoop_path(self.spark, f"{self.path}/manifests")
        listing = ""
        if fs.exists(manifest_dir):
            # Fetch the listing as one string to avoid a JVM call per file; a long-running stream leaves thousands.
            array_utils = getattr(
                self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
            )
            listing = array_utils.toString(fs.listStatus(manifest_dir))
        version = max(
            map(int, re.findall(r"/manifests/([0-9]+)\.json(?!\.)", listing)), default=0
        )
        return version, (
            json.loads(read_text(self.spark, self._manifest_path(version)))
            if version
            else {}
        )

    def commit(self, version: int, manifest: dict[str, Any]) -> None:
        """Commit a version. Fails if a concurrent writer has already committed the same version number."""
        create_text(
            self.spark, self._manifest_path(version), json.dumps(manifest, indent=1)
        )

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new part path to write to and, on success, commit it as the only part of the next version."""
        version, part = self.latest()[0], self.new_part()
        yield self.part_path(part)
        self.commit(version + 1, {"parts": [part]})

    def new_part(self) -> str:
        """Generate a part name unique to this write attempt."""
        return f"data-{uuid4().hex}"

    def part_path(self, part: str) -> str:
        """Return the full path of a part. Manifests store only part names, so the directory can be moved."""
        return f"{self.path}/{part}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"
