"""Skew-safe row numbering, forward fill and lookback windows.

A plain window sends all rows of a key, or of the whole table, to one task. These operators range-partition the table
into evenly sized blocks, splitting a key across blocks if necessary. Windows run within each block, and the state a
block needs from preceding blocks (a count, a last value, a few rows) is computed in an auxiliary table with a few rows
per block. The table is shuffled once.

Rows are sorted by `keys` and then `order_by`, ascending with nulls last; together these must uniquely identify a row.
A null key is treated as a regular group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc_nulls_first,
    explode,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marquee.functions.values import quoted
from marquee.operators.columns import alias_columns, select_columns
from marquee.operators.skew import key_hash_in
from marquee.session import rows_per_task, shuffle_partitions

MAX_BLOCKS = 2**15
_SAMPLES_PER_BLOCK = 32
_BLOCK_COL = "_block"


def _sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns, ascending with nulls last."""
    fields = (
        f"{quoted(name)} IS NULL AS n{i}, {quoted(name)} AS v{i}"
        for i, name in enumerate(columns)
    )
    return F.expr(f"struct({', '.join(fields)})")


def _asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(name) for name in columns]


def _compute_range_bounds(
    sample_df: DataFrame, num_blocks: int, num_keys: int
) -> list[Row]:
    """Pick evenly spaced bounds from the sample: each sort key as JSON (`place`) and its parsed key's `key_hash`."""
    bounds_expr = f"transform(sequence(1L, {num_blocks - 1}L), i -> get(sorted, int(i * size(sorted) div {num_blocks})))"
    bounds_df = sample_df.agg(
        sort_array(collect_list("_place")).alias("sorted")
    ).selectExpr(f"explode({bounds_expr}) AS cut")
    # JSON truncates timestamps, which shifts a bound slightly and possibly into another key.
    parsed_bound = from_json("place", sample_df.schema["_place"].dataType)
    key_hash = (
        xxhash64(*(parsed_bound[f"v{i}"] for i in range(num_keys)))
        if num_keys
        else lit(0)
    )
    return (
        bounds_df.selectExpr("coalesce(to_json(cut), 'null') AS place")
        .withColumn("key_hash", key_hash)
        .collect()
    )


@dataclass(frozen=True)
class _RangeBlocks:
    """Rows tagged with a block ID that is non-decreasing in sort order."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    count: int
    is_cut_key: Column

    @classmethod
    def cut(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> _RangeBlocks:
        """Compute range bounds from a sample and assign each row to a block.

        The sample only affects block balance. The bounds become literals in the query plan, so block assignment is
        deterministic across scans and retries. `repartitionByRange` resamples on every use, which would require
        materializing the sorted table and then shuffling it a second time.
        """
        spark = df.sparkSession
        row_count = max(df.count(), 1)
        parallelism = max(
            spark.sparkContext.defaultParallelism, row_count / rows_per_task(spark)
        )
        target_blocks = min(
            parallelism,
            shuffle_partitions(spark),
            MAX_BLOCKS,
            row_count / _SAMPLES_PER_BLOCK,
        )
        num_blocks = 2 ** math.ceil(math.log2(max(target_blocks, 2)))
        sort_key = _sort_key([*keys, *order_by])
        sort_key_type = df.select(sort_key).dtypes[0][1]
        keyed_df = df.withColumns(
            {"_place": sort_key.cast(sort_key_type), _BLOCK_COL: lit(0)}
        )
        sample_df = keyed_df.select("_place").sample(
            min(1.0, num_blocks * _SAMPLES_PER_BLOCK / row_count), seed=0
        )
        bounds = _compute_range_bounds(sample_df, num_blocks, len(keys))
        step = num_blocks // 2
        while step:
            # One binary search step: `midpoints` holds the middle bound of each remaining range.
            bounds_json = ",".join(
                bound.place for bound in bounds[step - 1 :: 2 * step]
            )
            midpoints = from_json(lit(f"[{bounds_json}]"), f"array<{sort_key_type}>")
            in_upper_half = when(
                get(midpoints, col(_BLOCK_COL)) <= col("_place"), 1
            ).otherwise(0)
            keyed_df = keyed_df.withColumn(
                _BLOCK_COL, 2 * col(_BLOCK_COL) + in_upper_half
            )
            step //= 2
        is_boundary_key = (
            key_hash_in(keys, sorted({bound.key_hash for bound in bounds}))
            if keys
            else lit(True)
        )
        return cls(keyed_df.drop("_place"), keys, order_by, num_blocks, is_boundary_key)

    def shuffle(self, df: DataFrame) -> DataFrame:
        """Repartition into one partition per block, in block order."""
        return df.repartitionById(self.count, _BLOCK_COL)

    def window(self, per_key: bool) -> WindowSpec:
        """Return an ordered window partitioned by block, and also by key if `per_key` is set."""
        if per_key:
            return Window.partitionBy(_BLOCK_COL, *self.keys).orderBy(
                *_asc_nulls_last(self.order)
            )
        return Window.partitionBy(_BLOCK_COL).orderBy(
            *_asc_nulls_last([*self.keys, *self.order])
        )

    def carry_in(
        self,
        df: DataFrame,
        within: Mapping[str, Column],
        overall: Mapping[str, Column],
        combine: Callable[[str], Column],
    ) -> DataFrame:
        """Add aggregates over all preceding blocks, `within` the row's key or `overall`, using one extra scan.

        `combine` merges partial aggregates. Only a key that contains a range bound can span blocks, so the broadcast
        side has at most three rows per block. Spark's warning about an unpartitioned window applies only to this
        auxiliary table.
        """

        def aggregate_preceding_blocks(name: str, *partition_by: str) -> Column:
            window = Window.partitionBy(*partition_by).orderBy("_of_block")
            return combine(name).over(
                window.rangeBetween(Window.unboundedPreceding, -1)
            )

        boundary_key = (
            when(self.is_cut_key, _sort_key(self.keys))
            if within and self.keys
            else lit(0)
        )
        source_df = self.rows if overall else self.rows.where(self.is_cut_key)
        grouped = source_df.groupBy(
            col(_BLOCK_COL).alias("_of_block"), boundary_key.alias("_cut_key")
        )
        preceding_df = grouped.agg(*alias_columns({**within, **overall})).withColumns(
            {
                name: when(
                    isnotnull("_cut_key"), aggregate_preceding_blocks(name, "_cut_key")
                )
                for name in within
            }
            | {name: aggregate_preceding_blocks(name) for name in overall}
        )
        join_condition = (
            col(_BLOCK_COL) == col("_of_block")
        ) & boundary_key.eqNullSafe(col("_cut_key"))
        return df.join(broadcast(preceding_df), join_condition, "left").drop(
            "_of_block", "_cut_key"
        )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    within: Mapping[str, Column],
    overall: Mapping[str, Column],
) -> DataFrame:
    """Sort the rows and add named cumulative sums of non-null expressions, `within` each key or `overall`.

    The output partitions follow the sort order, so files written from them do too.
    """
    blocks = _RangeBlocks.cut(df, keys, order_by)
    result_df = blocks.shuffle(blocks.rows)
    for exprs, per_key in ((within, True), (overall, False)):
        running_window = blocks.window(per_key).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        result_df = result_df.withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in exprs.items()}
        )
    block_sums = (
        {f"_before_{name}": F.sum(expr) for name, expr in exprs.items()}
        for exprs in (within, overall)
    )
    totals = {
        name: col(name) + coalesce(f"_before_{name}", lit(0))
        for name in (*within, *overall)
    }
    result_df = blocks.carry_in(result_df, *block_sums, F.sum).withColumns(totals)
    return select_columns(
        result_df.sortWithinPartitions(
            _BLOCK_COL, *_asc_nulls_last([*keys, *order_by])
        ),
        [*df.columns, *totals],
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    within: str | None = None,
    overall: str | None = None,
) -> DataFrame:
    """Sort the rows and add 1-based row numbers: per key in column `within`, globally in column `overall`."""
    return running_totals(
        df,
        keys,
        order_by,
        *({name: lit(1)} if name else {} for name in (within, overall)),
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    within: Sequence[str] = (),
    overall: Sequence[str] = (),
) -> DataFrame:
    """Replace nulls with the last non-null value, with unbounded lookback. Leading nulls stay null.

    Columns in `within` are filled within each key; columns in `overall` are also filled from preceding keys.
    """

    def last_non_null(name: str) -> Column:
        sort_key = when(isnotnull(name), _sort_key([*keys, *order_by]))
        return max_by(
            struct(sort_key.alias("place"), col(name).alias("value")), sort_key
        )

    blocks = _RangeBlocks.cut(df, keys, order_by)
    result_df = blocks.shuffle(blocks.rows)
    for names, per_key in ((within, True), (overall, False)):
        running_window = blocks.window(per_key).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        result_df = result_df.withColumns(
            {name: last(name, ignorenulls=True).over(running_window) for name in names}
        )
    last_values = (
        {f"_last_{name}": last_non_null(name) for name in names}
        for names in (within, overall)
    )
    result_df = blocks.carry_in(
        result_df, *last_values, lambda name: max_by(name, col(name)["place"])
    )
    fill_exprs = {
        name: coalesce(name, col(f"_last_{name}")["value"])
        for name in (*within, *overall)
    }
    return select_columns(result_df.withColumns(fill_exprs), df.columns)


def add_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that depend on at most `lookback` preceding rows within a key.

    `build_columns` receives the key's ordered window. Where a key spans a block boundary, the `lookback` rows before
    the boundary are copied into the next block as overlap, then dropped once the windows are computed.
    """
    blocks = _RangeBlocks.cut(df, keys, order_by)
    descending_window = Window.partitionBy(_BLOCK_COL, *keys).orderBy(
        *(desc_nulls_first(name) for name in order_by)
    )
    tails_df = blocks.rows.where(blocks.is_cut_key).withColumn(
        "_rank", row_number().over(descending_window)
    )
    tails_df = tails_df.where(col("_rank") <= lookback).drop("_rank")
    # A block may hold fewer than `lookback` rows of the key, so one row can be needed by several later blocks.
    lookahead_window = (
        Window.partitionBy(*keys)
        .orderBy(*_asc_nulls_last(order_by))
        .rowsBetween(1, lookback)
    )
    overlap_df = tails_df.withColumn(
        "_borrowers",
        array_remove(collect_set(_BLOCK_COL).over(lookahead_window), col(_BLOCK_COL)),
    )
    overlap_df = overlap_df.withColumn(_BLOCK_COL, explode("_borrowers")).drop(
        "_borrowers"
    )
    combined_df = blocks.rows.withColumn("_own", lit(True)).unionByName(
        overlap_df.withColumn("_own", lit(False))
    )
    result_df = blocks.shuffle(combined_df).withColumns(
        dict(build_columns(blocks.window(per_key=True)))
    )
    return result_df.where("_own").drop("_own", _BLOCK_COL)
