"""Tests that physical plans use shuffles, scans and joins that scale to large tables."""

import re

import pytest

from marquee.plans import releases, requests, stores, talent
from marquee.plans.features import weighted_profiles
from marquee.queries import features
from marquee.queries.common import AS_OF, read_films
from marquee.sources.inputs import read_table


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)
        return plan

    return get_formatted_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def count_parquet_scans(plan):
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE))


def test_cleaning_and_labelling_prune_columns_and_push_down_filters_without_shuffle(
    spark, odd_data, explain
):
    plan = explain(releases.with_band(read_films(spark, odd_data)))
    assert count_shuffles(plan) == 0
    assert "trailer_id_1" not in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(cast_list\)", plan)
    assert re.search(
        r"PushedFilters: .*LessThan\(box_office_opening_day,Infinity\)", plan
    )


def test_role_profiles_use_partial_aggregation_and_two_shuffles(
    spark, odd_data, explain
):
    plan = explain(talent.build_role_profiles(read_films(spark, odd_data), AS_OF))
    assert count_shuffles(plan) == 2
    assert "row_number(), 10, Partial" in plan
    assert "partial_count" in plan


def test_point_in_time_profiles_without_skew_use_one_shuffle_and_one_sort(
    spark, odd_data, explain
):
    plan = explain(talent.build_point_in_time_profiles(read_films(spark, odd_data)))
    assert (
        count_shuffles(plan)
        == len(re.findall(r"^\(\d+\) Sort\b", plan, re.MULTILINE))
        == 1
    )


def test_yearly_tier_windows_share_one_shuffle(spark, odd_data, explain):
    assert (
        count_shuffles(explain(talent.tiers_by_year(read_films(spark, odd_data)))) == 3
    )


def test_large_profiles_use_one_salted_join_and_shuffle_films_once(
    spark, odd_data, large_plans, explain
):
    plan = explain(features._feature_table(spark, odd_data))
    assert len(re.findall(r"\) SortMergeJoin\nLeft keys \[3\]: .*_salt", plan)) == 1
    assert (count_shuffles(plan), count_parquet_scans(plan)) == (4, 3)
    assert len(re.findall(r"\) Exchange\nInput .*title", plan)) == 1
    assert "releases.parquet" not in plan


def test_feature_build_does_not_shuffle_redundant_name_columns(
    spark, odd_data, explain, request
):
    assert (
        count_shuffles(explain(weighted_profiles(read_films(spark, odd_data), AS_OF)))
        == 1
    )
    request.getfixturevalue("large_plans")
    (films_exchange,) = re.findall(
        r"\) Exchange\nInput .*title.*",
        explain(features._feature_table(spark, odd_data)),
    )
    assert "cast_list" in films_exchange and "cast_1" not in films_exchange


@pytest.mark.parametrize(
    "job", [stores.sorted_history, stores.fill_from_earlier_reports]
)
def test_store_history_computes_cross_block_state_in_one_extra_scan(
    spark, odd_data, explain, job
):
    assert (
        count_parquet_scans(explain(job(read_table(spark, odd_data, "store_days"))))
        == 2
    )


def test_lags_avoid_single_partition_exchange(spark, odd_data, explain):
    assert "SinglePartition" not in explain(
        stores.build_sales_history(read_table(spark, odd_data, "store_days"))
    )


def test_requests_are_shuffled_once(spark, odd_data, explain):
    decoded_df = requests.decode_requests(read_table(spark, odd_data, "score_requests"))
    assert count_shuffles(explain(requests.build_request_features(decoded_df))) == 1
