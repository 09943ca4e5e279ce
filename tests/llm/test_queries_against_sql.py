"""Tests that corpus queries expressible in SQL match their reference SQL in DuckDB."""

from marquee.llm import queries
from tests.support import assert_matches_sql


def test_near_duplicate_texts(spark, medium_data):
    assert_matches_sql(
        queries.near_duplicate_texts(spark, medium_data),
        queries.NEAR_DUPLICATE_TEXTS_SQL,
        medium_data,
    )


def test_repeated_passages(spark, medium_data):
    assert_matches_sql(
        queries.repeated_passages(spark, medium_data),
        queries.REPEATED_PASSAGES_SQL,
        medium_data,
    )
