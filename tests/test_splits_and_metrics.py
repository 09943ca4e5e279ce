"""Tests for holdout splits, cross-validation folds and classification metrics."""

from collections import Counter

import pytest
from marquee.operators.splits import assign_folds, split_holdout
from tests.support import assert_rows_equal, make_dataframe, settings


@pytest.mark.parametrize(
    ("size", "held_out"),
    [(0, 0), (1, 1), (20, 3), (100, 15), (101, 16), (3_000_001, 450_001)],
)
def test_holdout_has_exact_size(spark, size, held_out):
    holdout = split_holdout(spark.range(size), "id")
    assert (holdout.train_rows, holdout.test_rows) == (size - held_out, held_out)
    assert (holdout.train.count(), holdout.test.count()) == (size - held_out, held_out)


def test_holdout_depends_only_on_ids_and_seed_and_is_evenly_distributed(spark):
    def get_holdout_ids(df, **kwargs):
        return {row.id for row in split_holdout(df, "id", **kwargs).test.collect()}

    holdout_ids = get_holdout_ids(spark.range(1000))
    assert holdout_ids == get_holdout_ids(
        spark.range(999, -1, -1, 3).selectExpr("int(id) AS id")
    )
    assert holdout_ids != get_holdout_ids(spark.range(1000), seed=1)
    assert all(
        0.05 < sum(row_id // 250 == quartile for row_id in holdout_ids) / 250 < 0.25
        for quartile in range(4)
    )


def test_folds_are_stratified_balanced_and_independent_of_partitioning(spark):
    label_expr = "CASE WHEN id < 2 THEN 'rare' WHEN id < 600 THEN 'hot' ELSE string(id % 7) END AS label"
    df = spark.range(1003).selectExpr("id", label_expr)
    fold_assignments = assign_folds(df, "id", "label").collect()
    counts = Counter(
        (label, row.fold_no) for row in fold_assignments for label in (row.label, "all")
    )
    for label, _ in list(counts):
        fold_sizes = [counts[label, fold] for fold in range(3)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_rows_equal(
            assign_folds(df.repartition(5), "id", "label"), fold_assignments
        )
