"""Tests for the training job and workflow: required-column validation and data leakage."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr
from marquee.operators.columns import MissingColumnError
from marquee.plans.backtest import run_backtest
from marquee.plans.scoring import predict_planned_releases
from marquee.plans.settings import LABEL
from marquee.plans.training import train_band_model
from marquee.queries.common import read_films
from marquee.sources.inputs import read_table
from tests.support import TINY_FOREST_SETTINGS, assert_rows_equal


@pytest.fixture(scope="module")
def inputs(spark, small_data):
    return read_table(spark, small_data, "releases"), read_table(
        spark, small_data, "price_index"
    )


@pytest.mark.parametrize("column", ["genre_2_drama", LABEL])
def test_training_error_reports_missing_column(spark, small_data, tmp_path, column):
    with pytest.raises(MissingColumnError, match=column):
        train_band_model(
            read_table(spark, small_data, "training_rows").drop(column),
            str(tmp_path),
            "example_id",
        )


def test_backtest_does_not_leak_revenue_on_or_after_release_date(spark, odd_data):
    films_df = read_films(spark, odd_data).where("adjusted_opening BETWEEN 0 AND 7e8")
    perturbed_df = films_df.withColumn(
        "adjusted_opening",
        expr("if(release_date >= '2023-07-01', 4e8, adjusted_opening)"),
    )
    ids_through_cutoff_df = films_df.where("release_date <= '2023-07-01'").select(
        "row_id"
    )
    baseline_result_df, perturbed_result_df = (
        run_backtest(df, [1980, 2023], TINY_FOREST_SETTINGS)
        .join(ids_through_cutoff_df, "row_id")
        .drop(LABEL)
        for df in (films_df, perturbed_df)
    )
    assert_rows_equal(baseline_result_df, perturbed_result_df)
    untrained_flags_df = baseline_result_df.selectExpr(
        "release_year", "trained_rows = 0", "predicted_band IS NULL"
    ).distinct()
    assert_rows_equal(untrained_flags_df, [(1980, True, True), (2023, False, False)])
