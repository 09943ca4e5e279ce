"""Tests for medians, modes, imputation, scaling and categorical encoding."""

import random
import statistics
from math import inf, isfinite, nan, sqrt

import pytest

from marquee.operators import statistics as column_statistics
from marquee.operators.encoding import encode, fit_vocabulary, one_hot_array
from marquee.operators.imputation import impute_missing, fit_fill_values
from marquee.operators.scaling import Moments, Scaler
from marquee.operators.statistics import most_frequent_values, exact_medians
from tests.support import assert_rows_equal, make_dataframe


@pytest.mark.parametrize("size", [2000, 2001])
@pytest.mark.parametrize(
    "sketch_error",
    [column_statistics.SKETCH_ERROR, 0.05],
    ids=["fine sketch", "coarse sketch"],
)
def test_medians_are_exact_when_bracketed_by_sketch(
    spark, large_plans, monkeypatch, size, sketch_error
):
    monkeypatch.setattr(column_statistics, "SKETCH_ERROR", sketch_error)
    rng = random.Random(size)
    columns = {
        "wide": [
            rng.choice([-1, 1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(size)
        ],
        "two_values": [float(index % 2) for index in range(size)],
        "hot_value": [
            rng.choice([0.25, rng.random(), rng.random()]) for _ in range(size)
        ],
        "with gaps.": [
            rng.choice([None, nan, inf, -inf, rng.random()]) for _ in range(size)
        ],
    }
    df = make_dataframe(
        spark, zip(*columns.values()), ", ".join(f"`{name}` double" for name in columns)
    )
    assert exact_medians(df, list(columns)) == {
        name: statistics.median(
            value for value in values if value is not None and isfinite(value)
        )
        for name, values in columns.items()
    }


def test_imputes_nulls_with_median_smallest_mode_or_zero(spark):
    records = [
        (number, text, None, None)
        for number, text in zip([1, 2, 3, 10, None], ["b", "a", "b", "a", None])
    ]
    df = make_dataframe(
        spark, records, "number int, text string, no_number double, no_text string"
    )
    fill_values = fit_fill_values(df, ["number", "no_number"], ["text", "no_text"])
    assert_rows_equal(
        impute_missing(df.where("number IS NULL"), fill_values), [(2.5, "a", 0.0, "0")]
    )


def test_most_frequent_values_are_ranked_by_count_then_value(spark):
    df = make_dataframe(
        spark,
        [(text,) for text in [*"cccbbaad", None, None, None, None]],
        "text string",
    )
    assert most_frequent_values(df, ["text"], 3) == {"text": ["c", "a", "b"]}


def test_scaler_uses_population_stddev(spark):
    df = make_dataframe(
        spark,
        [(0, 0.1), (5, 0.1), (10, 0.1), (None, None)],
        "spread int, constant double",
    )
    scaler = Scaler.fit(df, df.columns)
    assert_rows_equal(
        scaler.transform(df),
        [(-sqrt(1.5), 0.0), (0.0, 0.0), (sqrt(1.5), 0.0), (None, None)],
    )
    assert scaler.moments["constant"] == Moments(3, 0.1, 0.0)
    assert Scaler.from_table(scaler.to_table(spark)) == scaler


def test_frequency_weighted_moments_are_numerically_stable(spark):
    df = make_dataframe(
        spark, [(1e12, 3), (1e12 + 1, 1), (-5.0, 0)], "value double, weight bigint"
    )
    moments = Scaler.fit(df, ["value"], "weight").moments["value"]
    assert (moments.row_count, moments.mean_value) == (4, 1e12 + 0.25)
    assert moments.std_value == pytest.approx(
        statistics.pstdev([0, 0, 0, 1]), rel=1e-12
    )


def test_vocabulary_is_in_code_point_order_and_unseen_values_encode_as_zeros(spark):
    train_df = make_dataframe(
        spark, enumerate(["b", "B", "", "b", None]), "id bigint, text string"
    )
    test_df = make_dataframe(
        spark, enumerate(["b", "", "new", None]), "id bigint, text string"
    )
    encoded_df = encode(test_df, "text", fit_vocabulary(train_df, "text"), "code", "id")
    assert_rows_equal(
        encoded_df.select("text", "code", one_hot_array("code", 3)),
        [
            ("b", 2, [0, 0, 1]),
            ("", 0, [1, 0, 0]),
            ("new", None, [0, 0, 0]),
            (None, None, [0, 0, 0]),
        ],
    )
