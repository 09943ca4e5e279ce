"""Tests for entity profiles against manually calculated values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, year

from marquee.operators.profiles import Profiler
from marquee.operators.skew import HotKeys
from tests.support import assert_rows_equal, make_dataframe

AS_OF = datetime(2001, 6, 30, 12)
PROFILER = Profiler(keys=("name",), date="day", value="amount", id="id")
EXPECTED_PROFILE = ("a", 40.0, 50.0, 130 / 3, 32.0, 40.0, 2, 3, 3, 3, 3, 4, 6)


@pytest.fixture
def events(spark):
    history = [
        (0, date(1985, 1, 1), 80.0),
        (1, date(2000, 6, 30), 10.0),
        (2, date(2000, 7, 1), 20.0),
        (3, date(2001, 6, 30), 30.0),
        (4, date(2001, 7, 1), 40.0),
        (5, date(2001, 7, 1), 60.0),
    ]
    return make_dataframe(
        spark,
        [("a", *event) for event in history],
        "name string, id bigint, day date, amount double",
    )


def test_profile_matches_expected_values(events):
    assert_rows_equal(PROFILER.profiles(events, AS_OF), [EXPECTED_PROFILE])


def test_hot_key_handling_does_not_change_profiles(spark, events, large_plans):
    extra_events_df = spark.range(6, 66).selectExpr(
        "string(id % 2)", "id", "date'2001-07-03' - int(id % 7 * 99)", "double(id)"
    )
    events = events.union(extra_events_df)
    hot_keys = HotKeys.from_rows(events.where("name = '1'"), ["name"])
    assert len(hot_keys.pieces) == 1
    assert_rows_equal(
        PROFILER.profiles(events, AS_OF, hot=hot_keys), PROFILER.profiles(events, AS_OF)
    )


def test_merged_partial_profiles_match_full_profile(events):
    odd_df, even_df = (
        PROFILER.lasting_profiles(events.where(col("id") % 2 == remainder), AS_OF)
        for remainder in (0, 1)
    )
    assert_rows_equal(
        PROFILER.merge(odd_df.union(even_df)).select("name", *PROFILER.measures),
        [EXPECTED_PROFILE],
    )


def test_merged_profiles_advance_incrementally_to_later_as_of_times(events):
    odd_df, even_df = (
        PROFILER.lasting_profiles(events.where(col("id") % 2 == remainder), AS_OF)
        for remainder in (0, 1)
    )
    profiles_df = PROFILER.merge(odd_df.union(even_df))
    counts_by_as_of = {
        datetime(2001, 7, 1): (4, 5, 5, 5, 5, 6),
        datetime(2001, 7, 1, 1): (3, 5, 5, 5, 5, 6),
    }
    for as_of, expected_counts in (
        counts_by_as_of | {datetime(2021, 6, 25, 12): (0, 0, 0, 0, 0, 2)}
    ).items():
        profiles_df = PROFILER.move(profiles_df, as_of)
        assert_rows_equal(
            profiles_df.select("name", *PROFILER.measures),
            [(*EXPECTED_PROFILE[:6], *expected_counts, 6)],
        )


@pytest.mark.parametrize("hot", [False, True])
def test_point_in_time_profiles_include_only_earlier_days(events, request, hot):
    if hot:
        request.getfixturevalue("large_plans")
    prior_profiles_df = PROFILER.before_each_event(events)
    assert_rows_equal(
        prior_profiles_df.select(
            "id", "last_collection", "last_2_mean", "last_1year_count", "lifetime_count"
        ),
        [
            (0, None, None, 0, 0),
            (1, 80.0, 80.0, 0, 1),
            (2, 10.0, 45.0, 1, 2),
            (3, 20.0, 15.0, 1, 3),
            (4, 30.0, 25.0, 1, 4),
            (5, 30.0, 25.0, 1, 4),
        ],
    )


def test_period_end_profiles_match_expected_values(events):
    yearly_profiles_df = PROFILER.at_period_ends(
        events.withColumn("year", year("day")), "year"
    )
    expected = [(1985, 80.0, 1), (2000, 110 / 3, 3), (2001, 32.0, 6)]
    assert_rows_equal(
        yearly_profiles_df.select("year", "last_5_mean", "lifetime_count"), expected
    )
