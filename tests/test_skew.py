"""Tests for hot key detection and salted joins."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from marquee.operators.skew import HotKeys, salted_join
from marquee.session import ROWS_PER_TASK_SETTING
from tests.support import assert_rows_equal, settings


@pytest.fixture
def facts(spark):
    conf_overrides = {
        ROWS_PER_TASK_SETTING: 200,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, conf_overrides):
        yield spark.range(12_000).selectExpr(
            "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id % 1000 END AS key"
        )


@pytest.fixture
def lookup(spark):
    return spark.range(900).selectExpr("id AS key", "-id AS value")


def test_detects_only_the_hot_key(facts):
    hot_keys = HotKeys.from_rows(facts, ["key"])
    assert_rows_equal(
        facts.where(hot_keys.contains(["key"])).select("key").distinct(), [(0,)]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    facts = facts.withColumns({"_salt": col("id"), "_pieces": lit(None).cast("int")})
    joined_df = salted_join(
        facts, lookup, ["key"], HotKeys.from_rows(facts, ["key"]), "id", how
    )
    assert_rows_equal(joined_df, facts.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(facts, lookup):
    joined_df = salted_join(
        facts, lookup, ["key"], HotKeys.from_rows(facts, ["key"]), "id"
    )
    assert (
        max(
            row_count
            for _, row_count in joined_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 12_000 / 4
    )


def test_rejects_join_types_that_would_duplicate_lookup_rows(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, lookup, ["key"], HotKeys({}), "id", "full")
