"""Tests for the queries that train forests, covering output completeness and accuracy on held-out data."""

import json
import math
from collections import Counter
from statistics import correlation, fmean

import pytest
from marquee.plans.settings import MONEY_FEATURES, OPENING_BANDS
from marquee.queries import streams
from marquee.queries.features import (
    PLANNED_RELEASE_FEATURES_SQL,
    RELEASE_FEATURE_BUILD_SQL,
)
from marquee.queries.requests import REQUEST_VALIDATION_SQL
from marquee.queries.stores import store_sales_forecast, store_sales_model
from tests.support import assert_rows_equal, connect_duckdb


def fetch_labels(data_dir, condition="opening_band IS NOT NULL"):
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT example_id, opening_band FROM training_rows WHERE {condition}")
        .fetchall()
    )


def accuracy(rows, prediction_col="predicted_band"):
    return fmean(row[prediction_col] == row.opening_band for row in rows)


def compute_gain_over_majority_baseline(rows, prediction_col="predicted_band"):
    return accuracy(rows, prediction_col) - max(
        Counter(row.opening_band for row in rows).values()
    ) / len(rows)


def split(rows, data_dir):
    """Return the train and test rows, asserting that they match the labelled examples and the split ratio."""
    assert_rows_equal(
        [(row.example_id, row.opening_band) for row in rows], fetch_labels(data_dir)
    )
    train_rows, test_rows = (
        [row for row in rows if row.split_name == name] for name in ("train", "test")
    )
    assert (
        len(test_rows) == math.ceil(len(rows) * 15 / 100) == len(rows) - len(train_rows)
    )
    return train_rows, test_rows


def test_store_sales_model_beats_mean_baseline(spark, medium_data):
    rows = store_sales_model(spark, medium_data).collect()
    sales_sql_prefix = "SELECT row_id, sales_amount FROM store_days WHERE isfinite(sales_amount) AND sale_date"
    train_sales = [
        amount
        for _, amount in connect_duckdb(medium_data)
        .sql(f"{sales_sql_prefix} < '2024-05-01'")
        .fetchall()
    ]
    min_sales = min(train_sales)
    mean_sales = fmean(train_sales)
    max_sales = max(train_sales)
    assert_rows_equal(
        [row[:2] for row in rows],
        connect_duckdb(medium_data)
        .sql(f"{sales_sql_prefix} >= '2024-05-01'")
        .fetchall(),
    )
    assert all(min_sales <= row.predicted_sales <= max_sales for row in rows)
    mae = fmean(abs(row.predicted_sales - row.sales_amount) for row in rows)
    assert mae <= 0.7 * fmean(abs(mean_sales - row.sales_amount) for row in rows)


def test_store_forecasts_correlate_with_recent_sales(spark, medium_data):
    forecasts = dict(
        store_sales_forecast(spark, medium_data)
        .groupBy("store_id")
        .avg("predicted_sales")
        .collect()
    )
    sql = f"SELECT store_id, next_ma7 FROM ({streams.STREAM_STORE_FEATURES_SQL}) WHERE next_ma7 IS NOT NULL"
    pairs = [
        (forecasts[store_id], recent_sales)
        for store_id, recent_sales in connect_duckdb(medium_data).sql(sql).fetchall()
    ]
    assert correlation(*zip(*pairs), method="ranked") >= 0.7


def test_every_edge_case_request_is_scored_or_rejected(spark, odd_data):
    rows = streams.stream_request_scoring(spark, odd_data).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        connect_duckdb(odd_data).sql(REQUEST_VALIDATION_SQL).fetchall(),
    )
    for row in rows:
        if row.status == "ok":
            assert [
                -5 <= amount <= 900 for amount in json.loads(row.response_json)
            ] == [True] * row.record_count
        else:
            assert row.response_json is None
