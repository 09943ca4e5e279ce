"""Feature, training and forecasting queries for the store sales history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import stores
from marquee.plans.forecast import run_forecast
from marquee.plans.stores import (
    CALENDAR_COLUMNS,
    NUMERIC_FEATURES,
    SALES,
    STORE_FEATURES,
    TEXT_FEATURES,
)
from marquee.queries.common import finite_sql, output_folder, write_output_table
from marquee.sources.inputs import read_table

FIRST_TEST_DAY = date(2024, 5, 1)

REPORTS = (
    f"reports AS (SELECT * REPLACE ({finite_sql(SALES)} AS {SALES}) FROM store_days)"
)
_IN_STORE = "PARTITION BY store_id ORDER BY sale_date NULLS LAST, row_id"
_IN_TABLE = "ORDER BY store_id NULLS LAST, sale_date NULLS LAST, row_id"


def history_sql(key: str, window_spec: str) -> str:
    """Build SQL for the sales lag and trailing moving averages over `window_spec`."""
    columns = [
        f"CASE WHEN {key} IS NOT NULL THEN lag({SALES}) OVER ({window_spec}) END AS sales_lag1"
    ]
    for window_size in (7, 30):
        frame = (
            f"OVER ({window_spec} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
        )
        has_full_window = (
            f"{key} IS NOT NULL AND count({SALES}) {frame} = {window_size}"
        )
        columns.append(
            f"CASE WHEN {has_full_window} THEN avg({SALES}) {frame} END AS sales_ma{window_size}"
        )
    return ", ".join(columns)


def filled_sql(table: str, partition_expr: str, numeric_columns: Sequence[str]) -> str:
    """Build SQL that imputes nulls with the median (numeric) or mode (text) of each `partition_expr` group."""
    frequency_exprs = (
        f"count({name}) OVER (PARTITION BY {partition_expr}, {name}) AS {name}_tally"
        for name in TEXT_FEATURES
    )
    median_fill_exprs = (
        f"coalesce({name}::DOUBLE, median({name}::DOUBLE) OVER (PARTITION BY {partition_expr}), 0) AS {name}"
        for name in numeric_columns
    )
    mode_fill_exprs = (
        f"coalesce({name}, first({name}) OVER (PARTITION BY {partition_expr} ORDER BY {name}_tally DESC, {name}), '0') AS {name}"
        for name in TEXT_FEATURES
    )
    return f"(SELECT * REPLACE ({', '.join([*median_fill_exprs, *mode_fill_exprs])}) FROM (SELECT *, {', '.join(frequency_exprs)} FROM {table}))"


def store_series_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history sorted by store and date, and return each record's per-store and global row number."""
    sorted_df = write_output_table(
        stores.sorted_history(read_table(spark, data_dir, "store_days")),
        "sorted-history",
    )
    return sorted_df.select(
        "row_id", "store_id", "sale_date", "store_position", "table_position"
    )


STORE_SERIES_SORT_SQL = f"""
SELECT row_id, store_id, sale_date, row_number() OVER ({_IN_STORE}) AS store_position,
       row_number() OVER ({_IN_TABLE}) AS table_position
FROM store_days
"""


def store_lag_and_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's lag-1 sales and moving averages over the previous 7 and 30 records, without imputation."""
    return stores.build_sales_history(read_table(spark, data_dir, "store_days")).drop(
        SALES
    )


STORE_LAG_AND_MEANS_SQL = f"""
WITH {REPORTS} SELECT row_id, store_id, sale_date, {history_sql("store_id", _IN_STORE)} FROM reports
"""


def store_median_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the raw sales records with each column's exact median or mode."""
    return stores.impute_median_and_mode(
        read_table(spark, data_dir, "store_days")
    ).drop("store_id", "sale_date")


_REPORTED = [SALES, *CALENDAR_COLUMNS, *TEXT_FEATURES]
STORE_MEDIAN_MODE_FILL_SQL = f"""
WITH {REPORTS},
counted AS (SELECT *, {" + ".join(f"({name} IS NULL)::INT" for name in _REPORTED)} AS filled_count FROM reports)
SELECT row_id, {", ".join(_REPORTED)}, filled_count FROM {filled_sql("counted", "true", [SALES, *CALENDAR_COLUMNS])}
"""


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sales with an approximate median."""
    imputed_df = stores.impute_sales_approx_median(
        read_table(spark, data_dir, "store_days")
    )
    return imputed_df.select("row_id", "was_filled", "filled_sales")


def store_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values in the sorted sales history."""
    filled_df = stores.fill_from_earlier_reports(
        read_table(spark, data_dir, "store_days")
    )
    return filled_df.select("row_id", SALES, "sales_within_store", *TEXT_FEATURES)


STORE_FORWARD_FILL_SQL = f"""
WITH {REPORTS}
SELECT row_id, coalesce(last_value(reports.sales_amount IGNORE NULLS) OVER ({_IN_TABLE}), 0) AS sales_amount,
       coalesce(last_value(reports.sales_amount IGNORE NULLS) OVER ({_IN_STORE}), 0) AS sales_within_store,
       coalesce(last_value(reports.store_type IGNORE NULLS) OVER ({_IN_TABLE}), '0') AS store_type,
       coalesce(last_value(reports.assortment IGNORE NULLS) OVER ({_IN_TABLE}), '0') AS assortment
FROM reports
"""


def store_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine model features for each sales record and write them to a table."""
    features_df = stores.build_store_features(read_table(spark, data_dir, "store_days"))
    return write_output_table(
        features_df.select("row_id", *STORE_FEATURES), "store-features"
    )


STORE_FEATURE_BUILD_SQL = f"""
WITH {REPORTS}, history AS (SELECT *, store_id AS store, {history_sql("store_id", _IN_STORE)} FROM reports)
SELECT row_id, {", ".join(STORE_FEATURES)} FROM {filled_sql("history", "true", NUMERIC_FEATURES)}
"""


def store_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the sales model, and test it on the latest two months."""
    features_df = stores.build_store_features(read_table(spark, data_dir, "store_days"))
    forest = stores.train_sales_model(
        features_df, FIRST_TEST_DAY, output_folder(spark, "sales-model")
    )
    return stores.predict_known_sales(features_df, forest, FIRST_TEST_DAY)


def store_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's sales for the 14 days after its latest record and write the result to a table."""
    return run_forecast(
        read_table(spark, data_dir, "store_days"), output_folder(spark, "forecast")
    )
