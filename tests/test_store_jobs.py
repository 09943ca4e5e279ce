"""Tests for store features against manually calculated values."""

import json
import math
from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from marquee.operators.columns import MissingColumnError
from marquee.operators.imputation import impute_missing
from marquee.plans import stores
from marquee.plans.forecast import forecast_sales
from marquee.plans.requests import score_requests
from marquee.queries.requests import request_feature_build
from marquee.queries.stores import store_series_sort
from marquee.sources.folders import stage
from marquee.sources.inputs import read_table
from marquee.streaming import schemas
from tests.support import TINY_FOREST_SETTINGS, assert_rows_equal, make_dataframe


@pytest.fixture
def reports(spark):
    daily_records = (
        {
            "row_id": -day,
            "store_id": 1,
            "sale_date": date(2024, 1, day),
            "sales_amount": day,
        }
        for day in range(1, 10)
    )
    return make_dataframe(spark, daily_records, schemas.STORE_DAYS)


def test_history_features_are_imputed_with_column_medians(reports):
    assert_rows_equal(
        stores.build_store_features(reports).select(
            "row_id", "sales_lag1", "sales_ma7", "sales_ma30", "assortment"
        ),
        [
            (-1, 4.5, 4.5, 0.0, "0"),
            *((-day, day - 1.0, 4.5, 0.0, "0") for day in range(2, 8)),
            (-8, 7.0, 4.0, 0.0, "0"),
            (-9, 8.0, 5.0, 0.0, "0"),
        ],
    )


def test_missing_column_error_includes_column_name(reports):
    with pytest.raises(MissingColumnError, match="assortment"):
        stores.build_store_features(reports.drop("assortment"))


def test_response_lists_predictions_in_record_order(spark, odd_data, tmp_path):
    features_df = stores.build_store_features(read_table(spark, odd_data, "store_days"))
    forest = stores.train_sales_model(
        features_df, date.max, str(tmp_path), TINY_FOREST_SETTINGS
    )
    expected = defaultdict(list)
    for row in (
        forest.predict(request_feature_build(spark, odd_data), "sales")
        .orderBy("row_position")
        .collect()
    ):
        expected[row.request_id].append(row.sales)
    responses = (
        score_requests(read_table(spark, odd_data, "score_requests"), forest)
        .where("status = 'ok'")
        .collect()
    )
    assert {
        row.request_id: json.loads(row.response_json) for row in responses
    } == expected


def test_recursive_forecast_uses_history_and_prior_predictions(
    spark, odd_data, tmp_path
):
    reports_df = read_table(spark, odd_data, "store_days")
    features_df, fill_values = stores.build_store_features_and_fills(reports_df)
    forest = stores.train_sales_model(
        features_df, date.max, str(tmp_path), replace(stores.SALES_FOREST, tree_count=3)
    )
    forecasts_df = stage(
        forecast_sales(reports_df, forest, fill_values, 9), "forecasts"
    )

    sales_by_store = defaultdict(list)
    latest_by_store = defaultdict(dict)
    for row in (
        reports_df.where(stores.HAS_STORE_AND_DATE)
        .orderBy(*stores.REPORT_ORDER)
        .collect()
    ):
        sales_by_store[row.store_id].append(
            row.sales_amount if math.isfinite(row.sales_amount or 0) else None
        )
        latest_by_store[row.store_id] |= {
            name: value for name, value in row.asDict().items() if value is not None
        }
    expected = []
    for store_id, step, *_, prediction in sorted(forecasts_df.collect()):
        windows = [
            ([None] * window_size + sales_by_store[store_id])[-window_size:]
            for window_size in (1, 7, 30)
        ]
        history_features = [
            None if None in window else fmean(window) for window in windows
        ]
        expected.append(
            (
                store_id,
                step,
                latest_by_store[store_id]["sale_date"] + timedelta(step),
                *history_features,
                prediction,
            )
        )
        sales_by_store[store_id].append(prediction)
    assert_rows_equal(forecasts_df, expected)
    assert len(expected) == 9 * len(sales_by_store)

    store_attributes_df = make_dataframe(
        spark,
        latest_by_store.values(),
        "store_id bigint, store_type string, assortment string",
    )
    date_parts = {
        "day_of_week": "1 + weekday",
        "sale_month": "month",
        "sale_year": "year",
    }
    calendar_exprs = (
        f"{date_part}(forecast_date) AS {name}"
        for name, date_part in date_parts.items()
    )
    imputed_df = impute_missing(
        forecasts_df.join(store_attributes_df, "store_id").selectExpr(
            "*", "store_id AS store", *calendar_exprs
        ),
        fill_values,
    )
    assert (
        forest.predict(imputed_df, "again").where("again != predicted_sales").isEmpty()
    )


def test_sorted_history_is_globally_ordered_across_files(spark, small_data):
    files = sorted(
        Path(uri.removeprefix("file:"))
        for uri in store_series_sort(spark, small_data).inputFiles()
    )
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["table_position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, len(positions) + 1))
