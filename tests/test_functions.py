"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col, length

from marquee.functions.categories import Bands, category_code, assign_tier
from marquee.functions.csv_text import (
    parse_record_fields,
    parse_record_values,
    split_lines,
)
from marquee.functions.dates import parse_date, within_years_before
from marquee.functions.json_text import extract_json_number, to_json_scalar
from marquee.functions.lists import distinct_items, first_items
from marquee.functions.values import parse_double, finite_or_null, mean_of_first
from marquee.plans.settings import (
    CAST_TIERS,
    DIRECTOR_TIERS,
    LOWEST_TIER,
    OPENING_BANDS,
)
from tests.support import make_dataframe


def assert_expression_results(spark, dtype, expression, cases):
    """Assert that the expression maps each input value in column `x` to its expected result."""
    df = make_dataframe(
        spark,
        [(index, value) for index, (value, _) in enumerate(cases)],
        f"n int, x {dtype}",
    )
    results = [result for _, result in sorted(df.select("n", expression).collect())]
    assert list(zip((value for value, _ in cases), results)) == list(cases)


def test_finite_or_null(spark):
    assert_expression_results(
        spark,
        "double",
        finite_or_null("x"),
        [(1.5, 1.5), (nan, None), (inf, None), (-inf, None), (None, None)],
    )


def test_parse_double_is_stricter_than_cast(spark):
    valid_cases = [("1", 1.0), ("+1.", 1.0), ("-.5", -0.5), ("1E-2", 0.01)]
    invalid_cases = [
        (text, None)
        for text in (" 1", "1\n", "1d", "inf", "NaN", "1e999", ".", "1.2.3", "", None)
    ]
    assert_expression_results(
        spark, "string", parse_double("x"), valid_cases + invalid_cases
    )


def test_mean_of_first(spark):
    cases = [
        ([1.0, 2.0, 6.0, 100.0], 3.0),
        ([4.0], 4.0),
        ([], None),
        ([1.0, None, 2.0], None),
    ]
    assert_expression_results(spark, "array<double>", mean_of_first("x", 3), cases)


def test_parse_date(spark):
    valid_cases = [
        ("2020-1-5", date(2020, 1, 5)),
        ("2020-01-05", date(2020, 1, 5)),
        ("2020-02-29", date(2020, 2, 29)),
    ]
    invalid_inputs = (
        "2021-02-29",
        "2020",
        "2020-01-05 ",
        "2020-01-05\n",
        "2020-01-05T00",
        "0000-01-01",
        "5/1/2020",
        "",
        None,
    )
    assert_expression_results(
        spark,
        "string",
        parse_date("x"),
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_strict_date_parsing_reports_malformed_value(spark):
    assert_expression_results(
        spark,
        "string",
        parse_date("x", strict=True),
        [("2020-1-5", date(2020, 1, 5)), (None, None)],
    )
    with pytest.raises(SparkRuntimeException, match="Malformed date: TBA"):
        assert_expression_results(
            spark, "string", parse_date("x", strict=True), [("TBA", None)]
        )


@pytest.mark.parametrize(("hour", "includes_365_days_back"), [(12, False), (0, True)])
def test_trailing_year_is_a_closed_range_of_365_days(
    spark, hour, includes_365_days_back
):
    cases = [
        (date(2000, 6, 29), False),
        (date(2000, 6, 30), includes_365_days_back),
        (date(2000, 7, 1), True),
        (date(2001, 6, 30), True),
        (date(2001, 7, 1), False),
    ]
    assert_expression_results(
        spark, "date", within_years_before("x", datetime(2001, 6, 30, hour), 1), cases
    )


def test_list_items(spark):
    cases = [
        ("A, B, C, D", ["A", "B", "C"]),
        ("A,B", ["A", "B", ""]),
        (" A , , B", ["A", "", "B"]),
        ("A\t, A", ["A\t", "A", ""]),
        (None, ["", "", ""]),
    ]
    assert_expression_results(spark, "string", array(*first_items("x", 3)), cases)
    assert_expression_results(
        spark,
        "string",
        distinct_items("x"),
        [("B, A,,B , a", ["B", "A", "a"]), (" , ", [])],
    )


def test_csv_record_parsing(spark):
    valid_cases = [
        ("a,,b", ["a", "", "b"]),
        ('"a,b","say ""hi""",""', ["a,b", 'say "hi"', ""]),
        ('"a\nb", c\\', ["a\nb", " c\\"]),
    ]
    invalid_cases = [
        (text, None) for text in ('a"b', '"a', '"a"b', ' "a"', "a\nb", None)
    ]
    assert_expression_results(
        spark, "string", parse_record_fields("x"), valid_cases + invalid_cases
    )
    assert_expression_results(
        spark,
        "string",
        parse_record_values("x"),
        [('NA,"null",, NA,na', [None, None, None, " NA", "na"])],
    )
    assert_expression_results(
        spark, "string", split_lines("x"), [("\na\r\n\r\n b\n", ["a", " b"])]
    )


def test_large_quoted_field_is_not_truncated(spark):
    assert_expression_results(
        spark,
        "string",
        length(parse_record_fields("x")[1]),
        [('a,"' + 'x"",' * 500_000 + '"', 1_500_000)],
    )


def test_extract_json_number_requires_valid_document(spark):
    valid_cases = [
        ('{"a": {"b": 7e-1}}', 0.7),
        (' {"x": 1, "x": [], "a": {"b": 1}}\n', 1.0),
    ]
    # Synthetic documents that are intentionally invalid.
    invalid_inputs = (
        '{"a": {"b": "1"}}',
        '{"A": {"b": 1}}',
        '{"a": {"b": 1}',
        '{"a": {"b": 1}} x',
        '{"a": {"b": 1}}]',
        '{"a": {"b": 1}}, {}',
        '{"a": {"b": 1, "c": NaN}}',
        "{'a': {'b': 1}}",
        '[{"a": {"b": 1}}]',
        "",
        None,
    )
    assert_expression_results(
        spark,
        "string",
        extract_json_number("x", ["a", "b"]),
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_to_json_scalar(spark):
    assert_expression_results(
        spark, "string", to_json_scalar("x"), [('a "b"', '"a \\"b\\""'), (None, "null")]
    )


def test_category_code(spark):
    assert_expression_results(
        spark,
        "string",
        category_code("x", ["Low", "Top"]),
        [("Low", 0), ("Top", 1), ("low", -1), (None, None)],
    )


@pytest.mark.parametrize(
    ("rules", "cases"),
    [
        (
            CAST_TIERS,
            {
                (100e6 + 1, 13): "Top",
                (100e6, 13): "Mid",
                (200e6, 12): "Mid",
                (200e6, 7): "Low",
                (60e6, 20): "Low",
            },
        ),
        (
            DIRECTOR_TIERS,
            {
                (120e6 + 1, 9): "Top",
                (120e6, 9): "Mid",
                (200e6, 5): "Mid",
                (200e6, 4): "Low",
                (75e6, 9): "Low",
            },
        ),
    ],
)
def test_tier_thresholds(spark, rules, cases):
    expression = assign_tier(col("x.mean"), col("x.count"), rules, LOWEST_TIER)
    assert_expression_results(
        spark,
        "struct<mean: double, count: bigint>",
        expression,
        [(x, f"{name}-Tier") for x, name in cases.items()],
    )


def test_bands_are_closed_on_the_right(spark):
    out_of_range_cases = [(amount, None) for amount in (700e6 + 1, -0.0001, nan, None)]
    cases = [(0.0, 0), (5e6, 0), (5e6 + 1, 1), (700e6, 13), *out_of_range_cases]
    assert_expression_results(spark, "double", OPENING_BANDS.index("x"), cases)
    assert OPENING_BANDS.labels[:2] == [
        "(-0.001, 5000000.0]",
        "(5000000.0, 10000000.0]",
    ]
    assert OPENING_BANDS.labels[13:] == ["(500000000.0, 700000000.0]"]


def test_band_edges_must_be_strictly_increasing():
    with pytest.raises(ValueError, match="must rise"):
        Bands((0, 5, 5))
