"""Latest N entries per key, as rows or as a compact, mergeable summary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    flatten,
    row_number,
    sort_array,
    struct,
    when,
)

from marquee.operators.columns import alias_columns

RECENT = "recent"
KEY_HASH = "_key_hash"


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash of `keys` to use as a window's first partition column.

    Spark sorts on an 8-byte prefix of the first column and compares full rows only on ties. A hash distinguishes nearly
    all keys within that prefix, unlike names or low-cardinality columns.
    """
    return df.withColumn(KEY_HASH, F.hash(*keys))


def _latest_first_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(KEY_HASH, *keys).orderBy(*map(desc, order_by))


def _top_n_per_key(
    hashed: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    return hashed.withColumn(
        rank_column, row_number().over(_latest_first_window(keys, order_by))
    ).where(col(rank_column) <= n)


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows per key by `order_by` descending, ranked from 1 in `rank_column`.

    Spark also applies rank limits of up to 1,000 before the shuffle, so each task sends at most `n` rows per key.
    """
    return _top_n_per_key(with_key_hash(df, keys), keys, order_by, n, rank_column).drop(
        KEY_HASH
    )


def summarize_recent(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    n: int,
    aggs: Mapping[str, Column],
    agg_source: DataFrame | None = None,
) -> DataFrame:
    """Return one row per non-null key, with `aggs` and a `recent` array of its latest `n` entries, latest first.

    Each entry is a struct of the `order_by` columns and `value_column`. Aggregation and ranking run separately because
    each reduces hot keys before the shuffle, which a single combined window would not. The results are co-partitioned,
    so the join needs no shuffle. If given, `agg_source` replaces `df` as the input to `aggs` and needs the same keys.
    """
    hashed = with_key_hash(df, keys)
    full_frame = _latest_first_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    recent = (
        _top_n_per_key(
            hashed.select(KEY_HASH, *keys, *order_by, value_column),
            keys,
            order_by,
            n,
            "_rank",
        )
        .withColumn(
            RECENT, collect_list(struct(*order_by, value_column)).over(full_frame)
        )
        .where("_rank = 1")
        .select(KEY_HASH, *keys, RECENT)
    )
    aggregated = (
        with_key_hash(agg_source or df, keys)
        .groupBy(KEY_HASH, *keys)
        .agg(*alias_columns(aggs))
    )
    return recent.join(aggregated.hint("merge"), [KEY_HASH, *keys]).drop(KEY_HASH)


def summarize_small_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    n: int,
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Summarize non-hot keys like `summarize_recent`, with one shuffle instead of two.

    All rows of a key are processed in one window, so each of `aggs` must be a single aggregate function.
    """
    window = _latest_first_window(keys, order_by)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = with_key_hash(df.dropna(subset=list(keys)), keys).withColumn(
        "_rank", row_number().over(window)
    )
    summary_aggs = {
        RECENT: collect_list(when(col("_rank") <= n, struct(*order_by, value_column))),
        **aggs,
    }
    window_columns = alias_columns(
        {name: agg.over(full_frame) for name, agg in summary_aggs.items()}
    )
    return (
        ranked.select(*keys, "_rank", *window_columns).where("_rank = 1").drop("_rank")
    )


def merge_recent_entries(n: int) -> Column:
    """Return an aggregate that merges a few `recent` arrays for the same key, keeping the latest `n` entries."""
    return F.slice(sort_array(flatten(collect_list(RECENT)), asc=False), 1, n).alias(
        RECENT
    )
