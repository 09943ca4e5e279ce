"""Approximate query results stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from marquee.queries.common import FILM_TABLES
from marquee.queries.releases import approx_opening_quantiles
from marquee.queries.stores import REPORTS, approx_median_fill
from tests.support import connect_duckdb


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimate, sorted_values, quantile, relative_error):
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank
    assert lower_rank <= (quantile + relative_error) * len(sorted_values) + 1
    assert (
        len(sorted_values) - upper_rank
        <= (1 - quantile + relative_error) * len(sorted_values) + 1
    )


def test_median_fill_is_within_rank_error(spark, data_dir):
    sales = dict(
        connect_duckdb(data_dir)
        .sql(f"WITH {REPORTS} SELECT row_id, sales_amount FROM reports")
        .fetchall()
    )
    rows = approx_median_fill(spark, data_dir).collect()
    assert {
        row.row_id: None if row.was_filled else row.filled_sales for row in rows
    } == sales
    fill_values = {row.filled_sales for row in rows if row.was_filled}
    assert len(fill_values) == bool(sales)
    for fill_value in fill_values:
        assert_within_rank_error(
            fill_value,
            sorted(value for value in sales.values() if value is not None),
            0.5,
            0.001,
        )


def test_opening_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"WITH {FILM_TABLES} SELECT release_year, list_sort(list(adjusted_opening)) FROM films GROUP BY 1"
    openings_by_year = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    rows = sorted(approx_opening_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (year, pct)
        for year in sorted(openings_by_year)
        for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row.release_year, row.approx_opening))
    for year, percentile, count, estimate in rows:
        assert count == len(openings_by_year[year])
        assert_within_rank_error(
            estimate, openings_by_year[year], percentile / 100, 0.005
        )
