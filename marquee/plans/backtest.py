"""Walk-forward backtesting: train on past years and evaluate on the following year."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, dayofmonth, expr, isnotnull, lit, month

from marquee.models.forest import ForestSettings, fit_forest
from marquee.operators import metrics
from marquee.plans.features import PROFILE_COLUMNS
from marquee.plans.releases import with_band, with_genre_flags
from marquee.plans.settings import GENRE_FEATURES, LABEL, ROLES
from marquee.plans.talent import PROFILER, build_point_in_time_profiles
from marquee.plans.training import COMPACT_FOREST
from marquee.session import run_concurrently
from marquee.sources.folders import stage

log = logging.getLogger(__name__)

LEAK_FREE_FEATURES = (
    *PROFILE_COLUMNS,
    "month_of_year",
    "day_of_month",
    *GENRE_FEATURES,
)


def build_leak_free_table(films: DataFrame) -> DataFrame:
    """Return labelled films with only features known before their release date. Missing history defaults to 0."""
    pivot_exprs = (
        expr(
            f"coalesce(max(if(role_name = '{role}', {measure}, NULL)), 0) AS {role}_{measure}"
        )
        for role in ROLES
        for measure in PROFILER.measures
    )
    # A film's four role rows are never in the same partition, so shuffle the narrow rows before pivoting to 48 columns.
    profiles = (
        build_point_in_time_profiles(films)
        .repartition("row_id")
        .groupBy("row_id")
        .agg(*pivot_exprs)
    )
    date_features = {
        "month_of_year": month("release_date"),
        "day_of_month": dayofmonth("release_date"),
    }
    labelled = with_band(films).where(isnotnull(LABEL)).join(profiles, "row_id")
    return (
        with_genre_flags(labelled)
        .withColumns(date_features)
        .select("row_id", "release_year", *LEAK_FREE_FEATURES, LABEL)
    )


def _predict_year(
    table: DataFrame, year: int, forest_settings: ForestSettings
) -> DataFrame:
    train_df = table.where(col("release_year") < year)
    test_df = table.where(col("release_year") == year)
    train_count = train_df.count()
    if train_count:
        forest = fit_forest(
            train_df, LEAK_FREE_FEATURES, LABEL, "row_id", forest_settings
        )
        predictions = forest.predict(test_df, "predicted_band")
    else:
        predictions = test_df.withColumn("predicted_band", lit(None).cast("string"))
    return predictions.selectExpr(
        "row_id",
        "release_year",
        LABEL,
        f"{train_count}L AS trained_rows",
        "predicted_band",
    )


def run_backtest(
    films: DataFrame,
    years: Sequence[int],
    forest_settings: ForestSettings = COMPACT_FOREST,
) -> DataFrame:
    """Predict each year's films with a forest fitted on all earlier years, and log each year's accuracy."""
    table = stage(
        build_leak_free_table(films.where(col("release_year") <= max(years))),
        "leak-free",
    )
    jobs = [partial(_predict_year, table, year, forest_settings) for year in years]
    predictions = stage(
        reduce(DataFrame.unionByName, run_concurrently(films.sparkSession, jobs)),
        "backtest",
    )
    for year in sorted(accuracy_by_year(predictions).collect()):
        log.info("Backtest: %s", year.asDict())
    return predictions


def accuracy_by_year(predictions: DataFrame) -> DataFrame:
    """Return the film count and accuracy for each backtest year."""
    accuracy = metrics.accuracy(LABEL, "predicted_band")
    return predictions.groupBy("release_year").agg(
        count("*").alias("release_count"), accuracy.alias("accuracy")
    )
