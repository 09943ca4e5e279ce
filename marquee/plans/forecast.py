"""Recursive multi-step sales forecasts per store: each day's prediction feeds the features of later days."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_add,
    date_sub,
    get,
    isnotnull,
    lit,
    max_by,
    month,
    posexplode,
    struct,
    weekday,
    when,
    year,
)

from marquee.models.encoding import FEATURES_COL
from marquee.models.forest import Forest, ForestSettings
from marquee.operators.columns import alias_columns, with_columns_once
from marquee.operators.imputation import impute_missing
from marquee.operators.recency import RECENT
from marquee.plans import stores
from marquee.sources.folders import apply_in_stages
from marquee.sources.stored import StoredTable

FORECAST_DAYS = 14
# The query plan grows with each forecast day, so materialize after this many days to truncate the lineage.
_DAYS_PER_STAGE = 7


def _build_store_histories(reports: DataFrame) -> DataFrame:
    """Return one row per store with its last date, last non-null categorical values and recent `sales`, newest first."""
    sort_key = struct(*stores.REPORT_ORDER)
    latest_categories = {
        name: max_by(name, when(isnotnull(name), sort_key))
        for name in stores.TEXT_FEATURES
    }
    return stores.summarize_recent_reports(reports, latest_categories).select(
        col("store_id").alias("store"),
        *latest_categories,
        get(RECENT, 0)["sale_date"].alias("last_date"),
        col(RECENT)[stores.SALES].alias("sales"),
    )


def _extend_histories(
    histories: DataFrame, days: int, forest: Forest, fills: Mapping[str, float | str]
) -> DataFrame:
    """Predict the next `days` days one at a time, prepending each prediction to the store's sales history."""
    next_date = date_add("last_date", 1)
    features = dict(
        zip(
            stores.CALENDAR_COLUMNS,
            (weekday(next_date) + 1, month(next_date), year(next_date)),
        )
    )
    features |= {
        name: coalesce(value, lit(fills[name]))
        for name, value in stores.next_history_features("sales").items()
    }
    updates = {"last_date": next_date, "sales": concat(array("predicted"), "sales")}
    for _ in range(days):
        vectors = histories.withColumns(features).withColumn(
            FEATURES_COL, forest.inputs.vector()
        )
        histories = with_columns_once(
            forest.predict_vectors(vectors, "predicted"), updates
        ).select(histories.columns)
    return histories


def forecast_sales(
    reports: DataFrame, forest: Forest, fills: Mapping[str, float | str], days: int
) -> DataFrame:
    """Return the date, unimputed lag and rolling means, and `predicted_sales` for each store and `step_no`.

    Each store stays in a single row until the final explode, so no shuffle is needed after the initial aggregation.
    """
    if days < 1:
        raise ValueError("A forecast needs at least one day")
    histories = impute_missing(
        _build_store_histories(reports),
        {name: fills[name] for name in stores.TEXT_FEATURES},
    )
    stages = [
        partial(
            _extend_histories,
            days=min(_DAYS_PER_STAGE, days - day_offset),
            forest=forest,
            fills=fills,
        )
        for day_offset in range(0, days, _DAYS_PER_STAGE)
    ]
    extended = apply_in_stages(
        forest.inputs.with_encodings(histories), stages, "forecast"
    )
    steps = extended.select(
        "*",
        posexplode(F.slice("sales", 1, days)).alias("later_days", "predicted_sales"),
    )
    return steps.withColumn(
        "before", F.slice("sales", col("later_days") + 2, stores.HISTORY_DEPTH)
    ).select(
        col("store").alias("store_id"),
        (days - col("later_days")).alias("step_no"),
        date_sub("last_date", "later_days").alias("forecast_date"),
        *alias_columns(stores.next_history_features("before")),
        "predicted_sales",
    )


def run_forecast(
    reports: DataFrame,
    output: str,
    days: int = FORECAST_DAYS,
    forest_settings: ForestSettings = stores.SALES_FOREST,
) -> DataFrame:
    """Train the sales model on the full history, and write the model and its `forecasts` to the `output` directory."""
    features, fills = stores.build_store_features_and_fills(reports)
    forest = stores.train_sales_model(
        features, date.max, f"{output}/model", forest_settings
    )
    forecasts = forecast_sales(reports, forest, fills, days)
    return StoredTable(reports.sparkSession, f"{output}/forecasts").replace(forecasts)
