"""Tests that block-partitioned windows match native Spark windows regardless of block boundaries."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    last,
    row_number,
    spark_partition_id,
)

from marquee.operators.ordering import forward_fill, number_rows
from marquee.operators.series import add_history, history_columns
from marquee.session import ROWS_PER_TASK_SETTING
from tests.support import assert_rows_equal, make_dataframe, settings

KEYS, ORDER = ["key"], ["day", "id"]


def in_key():
    return Window.partitionBy("key").orderBy(asc_nulls_last("day"), "id")


def in_table():
    return Window.orderBy(asc_nulls_last("key"), asc_nulls_last("day"), "id")


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: half the rows share a key, most of those share a day, and `rare` has null runs longer than a block."""
    rng = random.Random(3)
    records = [
        (
            row_id,
            rng.choice(["hot"] * 4 + [None, "", "é", f"k{rng.randrange(50)}"]),
            rng.choice([5, 5, 5, None, rng.randrange(10)]),
            None if rng.random() < 0.01 else rng.random(),
            f"r{row_id}" if rng.random() < 0.005 else None,
        )
        for row_id in rng.sample(range(-(10**17), 10**17), 2100)
    ]
    return make_dataframe(
        spark, records, "id bigint, key string, day int, value double, rare string"
    )


@pytest.fixture(params=[1, 8, 128], ids="{} partitions".format)
def any_blocks(spark, request):
    """Vary the shuffle partition count. With 128 partitions, a block is smaller than the window lookback."""
    with settings(
        spark, {"spark.sql.shuffle.partitions": request.param, ROWS_PER_TASK_SETTING: 5}
    ):
        yield


def test_row_numbers_match_native_window(rows, any_blocks):
    expected_df = rows.select(
        "*", row_number().over(in_key()), row_number().over(in_table())
    )
    assert_rows_equal(
        number_rows(rows, KEYS, ORDER, within="in_key", overall="in_table"), expected_df
    )


def test_forward_fill_matches_native_window(rows, any_blocks):
    input_df = rows.withColumn("across", col("rare"))
    last_non_null = last("rare", ignorenulls=True)
    expected_df = input_df.withColumns(
        {"rare": last_non_null.over(in_key()), "across": last_non_null.over(in_table())}
    )
    assert_rows_equal(
        forward_fill(input_df, KEYS, ORDER, within=["rare"], overall=["across"]),
        expected_df,
    )


def test_lags_and_moving_averages_match_native_window(rows, any_blocks):
    lags = {"lag1": 1, "lag40": 40}
    moving_averages = {"mean7": 7, "mean30": 30}
    expected_df = rows.withColumns(
        history_columns(in_key(), KEYS, "value", lags, moving_averages)
    )
    assert_rows_equal(
        add_history(rows, KEYS, ORDER, "value", lags, moving_averages), expected_df
    )


def test_timestamp_keys_keep_microsecond_precision(spark):
    df = spark.range(3000).selectExpr(
        "id", "timestamp_micros(id % 2 + id % 3 * 1000) AS key", "0 AS day"
    )
    assert_rows_equal(
        number_rows(df, KEYS, ORDER, within="n"),
        df.select("*", row_number().over(in_key())),
    )


def test_numbered_rows_are_sorted_and_evenly_partitioned_despite_skew(
    rows, large_plans
):
    numbered_rows = (
        number_rows(rows, KEYS, ORDER, overall="position")
        .select("position", spark_partition_id())
        .collect()
    )
    positions, partition_ids = zip(*numbered_rows)
    assert positions == tuple(range(1, 2101))
    assert max(map(partition_ids.count, set(partition_ids))) < 2100 / 4
