"""Store sales: history ordering, missing value imputation, the nine model features, and the sales model."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, isnull, when

from marquee.functions.values import finite_or_null, mean_of_first
from marquee.models.bundle import Bundle
from marquee.models.forest import Forest, ForestSettings, fit_forest
from marquee.operators.columns import require_columns, select_columns
from marquee.operators.imputation import (
    impute_missing,
    fit_fill_values,
    zero_fill_values,
)
from marquee.operators.ordering import forward_fill, number_rows
from marquee.operators.recency import summarize_recent
from marquee.operators.series import add_history
from marquee.sources.folders import stage

STORE_KEY = ("store_id",)
REPORT_ORDER = ("sale_date", "row_id")
SALES = "sales_amount"
CALENDAR_COLUMNS = ("day_of_week", "sale_month", "sale_year")
TEXT_FEATURES = ("store_type", "assortment")
REPORT_COLUMNS = (
    "row_id",
    "store_id",
    "sale_date",
    SALES,
    *CALENDAR_COLUMNS,
    *TEXT_FEATURES,
)

# Lag offsets and moving average window sizes, in number of reports.
LAGS = {"sales_lag1": 1}
MEANS = {"sales_ma7": 7, "sales_ma30": 30}
HISTORY_DEPTH = max(*LAGS.values(), *MEANS.values())
HAS_STORE_AND_DATE = "store_id IS NOT NULL AND sale_date IS NOT NULL"

# The nine features of the sales model, in order.
STORE_FEATURES = ("store", *CALENDAR_COLUMNS, *TEXT_FEATURES, *LAGS, *MEANS)
NUMERIC_FEATURES = tuple(name for name in STORE_FEATURES if name not in TEXT_FEATURES)

SALES_FOREST = ForestSettings(
    tree_count=20, max_depth=8, max_features="all", min_samples_leaf=5
)


def _clean_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Select the row id, store, date, sales and `columns`, replacing NaN and infinite sales with null."""
    selected_df = select_columns(
        reports, ["row_id", "store_id", "sale_date", SALES, *columns]
    )
    return selected_df.withColumn(SALES, finite_or_null(SALES))


def sorted_history(reports: DataFrame) -> DataFrame:
    """Order reports by store and date, adding the `store_position` and `table_position` row numbers."""
    require_columns(reports, [*STORE_KEY, *REPORT_ORDER])
    return number_rows(
        reports,
        STORE_KEY,
        REPORT_ORDER,
        within="store_position",
        overall="table_position",
    )


def build_sales_history(reports: DataFrame, *columns: str) -> DataFrame:
    """Return each report with lagged sales, moving averages and `columns`. Missing values are not imputed."""
    return add_history(
        _clean_reports(reports, *columns), STORE_KEY, REPORT_ORDER, SALES, LAGS, MEANS
    )


def impute_median_and_mode(reports: DataFrame) -> DataFrame:
    """Impute nulls with each column's exact median (numeric) or mode (text), and count imputed values per row."""
    numeric_cols = [SALES, *CALENDAR_COLUMNS]
    df = _clean_reports(reports, *CALENDAR_COLUMNS, *TEXT_FEATURES)
    null_count = expr(
        " + ".join(f"int({name} IS NULL)" for name in [*numeric_cols, *TEXT_FEATURES])
    )
    return impute_missing(
        df.withColumn("filled_count", null_count),
        fit_fill_values(df, numeric_cols, TEXT_FEATURES),
    )


def impute_sales_approx_median(reports: DataFrame) -> DataFrame:
    """Add `filled_sales`, imputed with a single-pass approximate median, and a `was_filled` flag."""
    df = _clean_reports(reports).withColumns(
        {"was_filled": isnull(SALES), "filled_sales": col(SALES)}
    )
    return impute_missing(df, fit_fill_values(df, ["filled_sales"], exact=False))


def fill_from_earlier_reports(reports: DataFrame) -> DataFrame:
    """Forward-fill sales and category codes over the sorted history, across stores, and zero-fill leading nulls.

    `sales_within_store` is forward-filled within each store only.
    """
    df = _clean_reports(reports, *TEXT_FEATURES).withColumn(
        "sales_within_store", col(SALES)
    )
    filled_df = forward_fill(
        df,
        STORE_KEY,
        REPORT_ORDER,
        within=["sales_within_store"],
        overall=[SALES, *TEXT_FEATURES],
    )
    return impute_missing(
        filled_df, zero_fill_values([SALES, "sales_within_store"], TEXT_FEATURES)
    )


def build_store_features_and_fills(
    reports: DataFrame, exact_medians: bool = True
) -> tuple[DataFrame, dict[str, float | str]]:
    """Return the `build_store_features` table and the fill value used to impute each feature.

    The history is staged because computing the fill values scans it several times.
    """
    history = build_sales_history(
        require_columns(reports, REPORT_COLUMNS), *CALENDAR_COLUMNS, *TEXT_FEATURES
    )
    features = history.withColumnRenamed("store_id", "store").select(
        "row_id", "sale_date", SALES, *STORE_FEATURES
    )
    staged_df = stage(features, "store-history")
    fill_values = fit_fill_values(
        staged_df, NUMERIC_FEATURES, TEXT_FEATURES, exact_medians
    )
    return impute_missing(staged_df, fill_values), fill_values


def build_store_features(reports: DataFrame, exact_medians: bool = True) -> DataFrame:
    """Return each report's id, date and sales, plus the nine features imputed from whole-table statistics."""
    return build_store_features_and_fills(reports, exact_medians)[0]


def summarize_recent_reports(
    reports: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute `aggregates` over each store's dated reports, and collect the `recent` ones for its next features."""
    valid_df = reports.where(HAS_STORE_AND_DATE).withColumn(
        SALES, finite_or_null(SALES)
    )
    return summarize_recent(
        valid_df, STORE_KEY, REPORT_ORDER, SALES, HISTORY_DEPTH, aggregates
    )


def next_history_features(sales: str) -> dict[str, Column]:
    """Build the next report's lag and moving average features from an array column of sales, latest first."""
    lags = {name: get(sales, offset - 1) for name, offset in LAGS.items()}
    return lags | {
        name: when(F.size(sales) >= size, mean_of_first(sales, size))
        for name, size in MEANS.items()
    }


def train_sales_model(
    features: DataFrame,
    cutoff_date: date,
    model_dir: str,
    forest_settings: ForestSettings = SALES_FOREST,
) -> Forest:
    """Fit a forest on store features dated before `cutoff_date`, and save it with its encodings and feature order."""
    train_df = features.where(
        f"{SALES} IS NOT NULL AND sale_date < DATE'{cutoff_date}'"
    )
    forest = fit_forest(train_df, STORE_FEATURES, SALES, "row_id", forest_settings)
    Bundle(forest, notes={"trained_before": cutoff_date.isoformat()}).save(
        features.sparkSession, model_dir
    )
    return forest


def predict_known_sales(
    features: DataFrame, forest: Forest, start_date: date
) -> DataFrame:
    """Return actual sales and `predicted_sales` for labelled store feature rows on or after `start_date`."""
    labelled_df = features.where(
        f"{SALES} IS NOT NULL AND sale_date >= DATE'{start_date}'"
    )
    return forest.predict(labelled_df, "predicted_sales").select(
        "row_id", SALES, "predicted_sales"
    )
