"""Tests that every query with a SQL equivalent matches the result of that SQL in DuckDB."""

import pytest

from marquee.queries.catalog import QUERIES, equivalent_sql
from tests.support import assert_matches_sql, settings

pytestmark = pytest.mark.parametrize(
    "name", [name for name in QUERIES if equivalent_sql(name)]
)


def test_matches_sql_on_sample_data(spark, small_data, name):
    assert_matches_sql(
        QUERIES[name](spark, small_data), equivalent_sql(name), small_data
    )


def test_matches_sql_on_edge_cases_with_hot_keys_in_non_default_time_zone(
    spark, odd_data, large_plans, name
):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_matches_sql(
            QUERIES[name](spark, odd_data), equivalent_sql(name), odd_data
        )


def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_data), equivalent_sql(name), empty_data
    )
