"""Helpers for running NumPy code inside Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from marquee.sources.shipping import ship_library

BATCH_BYTES = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of `values`, returning 0 for empty segments. The last offset must equal `len(values)`."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column without nulls into a flat numeric array and its row offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric segments into a binary column, which is transferred to the JVM and shuffled as raw bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _batch_slices(column: pa.Array) -> list[slice]:
    """Return row slices of about `BATCH_BYTES` each. Rows are never split, so an oversized row enlarges its batch."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(unpack_binary(column)[1][:-1] // BATCH_BYTES)
        )
    ]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column_name: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches so that each holds about `BATCH_BYTES` of the given column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _batch_slices(batch[column_name])
    )


def map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and call `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_in_arrow(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and call `applyInArrow`. The caller must bound the group size."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to size-bounded batches. Its first argument must be non-null text."""
    ship_library(spark)

    def apply_batched(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(col[row_slice] for col in columns))
                for row_slice in _batch_slices(columns[0])
            ]
        )

    return arrow_udf(apply_batched, return_type)
