"""Tests for classifiers that exceed the MLlib size limits, using synthetic data."""

import re
from dataclasses import replace
from itertools import product
from unittest.mock import Mock

import numpy as np
import pytest

from marquee.models import forest as forests
from marquee.models import growing
from marquee.models.bundle import Bundle
from marquee.models.forest import ForestSettings, TrainingSet, fit_forest
from marquee.models.trees import NO_SPLIT, SplitRule, Tree, child_keys, pack
from marquee.plans.settings import LABEL
from marquee.plans.training import COMPACT_FOREST
from marquee.session import (
    CONCURRENT_FITS_SETTING,
    MAX_TREE_GROUP_LEAVES_SETTING,
    ROWS_PER_TASK_SETTING,
    default_settings,
)
from marquee.sources.inputs import read_table
from tests.support import assert_rows_equal, settings

FEATURE_COLUMNS = ["x", "y", "z", "w"]
FEATURE_RANGES = [30, 1000, 25, 500]


def examples(spark, num_rows):
    """Generate labelled rows whose label depends on two features, with label noise in every fifth row."""
    feature_exprs = (
        f"pmod(hash(id, {salt}), {cardinality}) AS {name}"
        for salt, (name, cardinality) in enumerate(zip(FEATURE_COLUMNS, FEATURE_RANGES))
    )
    label_expr = (
        "string(if(id % 5 = 0, pmod(hash(id), 4), (x div 8 + y div 200) % 4)) AS label"
    )
    return (
        spark.range(num_rows, numPartitions=2)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", label_expr)
    )


@pytest.fixture
def without_mllib(monkeypatch):
    """Force the large-table training path and fail any fit that still uses MLlib."""
    monkeypatch.setattr(forests, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(
        TrainingSet, "_estimator", Mock(side_effect=AssertionError("fitted by MLlib"))
    )


def collect_predictions(forest, df):
    return forest.predict(df, "guess").select("id", "label", "guess").collect()


def run_and_count_jobs(spark, action):
    """Run the action and return its result and the number of Spark jobs it triggered."""
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup(), default=-1)
    return action(), max(tracker.getJobIdsForGroup()) - last_job_id


def test_large_tree_is_fully_grown_without_one_job_per_level(spark):
    df = examples(spark, 12_000)
    tree_settings = ForestSettings(tree_count=1, max_features="all", bootstrap=False)
    forest, job_count = run_and_count_jobs(
        spark, lambda: fit_forest(df, FEATURE_COLUMNS, "label", "id", tree_settings)
    )
    assert job_count < 15
    assert (
        sum(row.label == row.guess for row in collect_predictions(forest, df))
        > 0.99 * 12_000
    )


def test_array_backed_trees_match_mllib_predictions(spark, monkeypatch):
    df = examples(spark, 3_000)
    tree_settings = ForestSettings(
        1, 9, "all", min_samples_leaf=60, min_samples_split=200, bootstrap=False
    )
    expected = collect_predictions(
        fit_forest(df, FEATURE_COLUMNS, "label", "id", tree_settings), df
    )
    monkeypatch.setattr(forests, "MAX_MLLIB_TREE_LEAVES", 0)
    with settings(spark, {ROWS_PER_TASK_SETTING: 1_500}):
        assert_rows_equal(
            collect_predictions(
                fit_forest(df, FEATURE_COLUMNS, "label", "id", tree_settings), df
            ),
            expected,
        )


def test_large_forest_is_unchanged_by_partitioning_batching_and_save_load(
    spark, tmp_path, monkeypatch
):
    train_df = examples(spark, 11_000)
    test_df = examples(spark, 13_000).where("id >= 11000")
    forest_settings = ForestSettings(3)
    baseline_forest = fit_forest(
        train_df, FEATURE_COLUMNS, "label", "id", forest_settings
    )
    monkeypatch.setattr(growing, "_MAX_CELLS_PER_SCAN", 1)
    with settings(
        spark, {ROWS_PER_TASK_SETTING: 5_000, MAX_TREE_GROUP_LEAVES_SETTING: 1}
    ):
        partitioned_forest = fit_forest(
            train_df.repartition(3, "x"),
            FEATURE_COLUMNS,
            "label",
            "id",
            forest_settings,
        )
        Bundle(partitioned_forest).save(spark, str(tmp_path))
        batched_predictions = collect_predictions(
            Bundle.load(spark, str(tmp_path)).forest, test_df
        )
    assert (
        partitioned_forest.leaves == baseline_forest.leaves
        and len(set(baseline_forest.leaves)) == 3
    )
    assert_rows_equal(
        batched_predictions, collect_predictions(baseline_forest, test_df)
    )


def test_array_backed_trees_respect_size_limits_and_predict_without_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(forests, "MAX_MLLIB_TREE_LEAVES", 0)
    df = examples(spark, 500)
    tree_settings = ForestSettings(tree_count=1, max_features="all", bootstrap=False)
    assert fit_forest(
        df,
        FEATURE_COLUMNS,
        "label",
        "id",
        replace(tree_settings, min_samples_split=501),
    ).leaves == (1,)
    forest = fit_forest(
        df, FEATURE_COLUMNS, "label", "id", replace(tree_settings, max_depth=2)
    )
    assert forest.leaves == (4,)
    forest.predict(df, "guess").explain()
    plan = capsys.readouterr().out
    assert plan.count("vote(") == 1 and not re.search("Exchange|Join|Union", plan)


def fit_tree_brute_force(rule, bins, labels, weights, root_key):
    def count_classes(row_indices):
        return np.bincount(labels[row_indices], weights[row_indices], rule.classes)

    def find_best_split(row_indices, features):
        best_purity = (
            (count_classes(row_indices) ** 2).sum()
            / count_classes(row_indices).sum()
            * (1 + 1e-14)
        )
        best_split = (NO_SPLIT, 0, [])
        for threshold, feature in product(range(rule.bins), features):
            children = [
                row_indices[bins[row_indices, feature] <= threshold],
                row_indices[bins[row_indices, feature] > threshold],
            ]
            if min(weights[child].sum() for child in children) >= rule.min_samples_leaf:
                purity = sum(
                    (counts**2).sum() / counts.sum()
                    for counts in map(count_classes, children)
                )
                if purity > best_purity:
                    best_purity = purity
                    best_split = (feature, threshold, children)
        return best_split

    nodes = [np.arange(len(bins))]
    keys = np.array([root_key])
    levels = []
    while nodes:
        counts = np.array(list(map(count_classes, nodes)))
        split_candidates = zip(
            nodes, rule.candidates(keys).T, rule.may_split(counts, len(levels))
        )
        features, thresholds, children = zip(
            *(
                find_best_split(row_indices, sampled_features if can_split else [])
                for row_indices, sampled_features, can_split in split_candidates
            )
        )
        levels.append((np.array(features), np.array(thresholds), counts))
        nodes = sum(children, [])
        keys = child_keys(keys[np.array(features) != NO_SPLIT])
    return Tree.of_levels(levels)


@pytest.mark.parametrize(
    ("size", "rule"),
    [
        (700, SplitRule(6, 2, 8, 12, 30, 1, 2, True)),
        (400, SplitRule(4, 4, 5, 3, 30, 3, 10, False)),
        (60, SplitRule(3, 1, 300, 8, 30, 1, 2, True)),
        (40_000, SplitRule(5, 3, 8, 2, 5, 1, 2, True)),
        (1, SplitRule(2, 1, 4, 2, 30, 1, 2, False)),
    ],
)
def test_tree_fitted_in_one_task_matches_brute_force(size, rule):
    randint = np.random.default_rng(size).integers
    bins = randint(0, rule.bins, (size, rule.features), np.min_scalar_type(rule.bins))
    training_data = (
        bins,
        randint(0, rule.classes, size, np.uint8),
        randint(1, 4 if rule.bootstrap else 2, size, np.uint8),
    )
    assert pack(rule.finish(*training_data, np.uint64(7), 0)) == pack(
        fit_tree_brute_force(rule, *training_data, np.uint64(7))
    )


def test_small_nodes_are_split_without_histogram(monkeypatch):
    monkeypatch.setattr(
        SplitRule,
        "histogram",
        Mock(side_effect=AssertionError("empty bins were counted")),
    )
    bins = np.arange(30, dtype=np.uint8)[:, None]
    labels = np.arange(30) % 3
    tree = SplitRule(1, 1, 32, 3, 30, 1, 2, False).finish(
        bins, labels, np.ones(30), np.uint64(7), 0
    )
    assert tree.probabilities(bins).tolist() == np.eye(3)[labels].tolist()


def test_deep_trees_with_large_leaves_share_one_tree_group_and_predict_without_vectors(
    spark, capsys
):
    df = examples(spark, 11_000)
    with settings(
        spark, {CONCURRENT_FITS_SETTING: 1, MAX_TREE_GROUP_LEAVES_SETTING: 2_000}
    ):
        forest = fit_forest(
            df, FEATURE_COLUMNS, "label", "id", ForestSettings(7, min_samples_leaf=8)
        )
    assert [len(tree_group.trees) for tree_group in forest.groves] == [7]
    assert min(len(tree.left) for tree in forest.grove(0).trees) > 100
    forest.predict(df, "guess").explain()
    assert "UDF(" not in capsys.readouterr().out
    assert_rows_equal(
        forest.predict_vectors(forest.inputs.with_vector(df), "guess"),
        forest.predict(df, "guess"),
    )


def test_default_settings_preserve_session_overrides_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    session = spark.newSession()
    original_values = session.conf.get(configured_key), session.conf.get(unset_key)
    with pytest.raises(InterruptedError), default_settings(
        session, {configured_key: "3", unset_key: "true"}
    ):
        assert (session.conf.get(configured_key), session.conf.get(unset_key)) == (
            original_values[0],
            "true",
        )
        raise InterruptedError
    assert (
        session.conf.get(configured_key),
        session.conf.get(unset_key),
    ) == original_values


def test_compact_forest_fits_large_input_without_vector_columns_or_row_shuffle(
    spark, without_mllib, monkeypatch
):
    monkeypatch.setattr(
        growing, "_finish_buds", Mock(side_effect=AssertionError("rows were shuffled"))
    )
    training_set = TrainingSet.of(
        df := examples(spark, 4_000), FEATURE_COLUMNS, "label", "id"
    )
    assert "vector" not in dict(training_set.rows.dtypes).values()
    assert (
        sum(
            row.label == row.guess
            for row in collect_predictions(training_set.fit(COMPACT_FOREST), df)
        )
        > 0.7 * 4_000
    )


def nested(tree, node=0):
    """Return a tree's splits and leaves as nested tuples, independent of node numbering."""
    if (left := tree.left[node]) < 0:
        return tree.counts[~left].tolist()
    return (
        tree.feature[node],
        tree.cut[node],
        nested(tree, left),
        nested(tree, left + 1),
    )


def test_trees_are_unchanged_when_fitted_as_small_subtrees_across_multiple_shuffles(
    spark,
):
    df = examples(spark, 11_000)
    forest_settings = ForestSettings(7)
    with settings(spark, {CONCURRENT_FITS_SETTING: 1}):
        baseline_forest = fit_forest(
            df, FEATURE_COLUMNS, "label", "id", forest_settings
        )
        with settings(spark, {ROWS_PER_TASK_SETTING: 1_000}):
            partitioned_forest = fit_forest(
                df, FEATURE_COLUMNS, "label", "id", forest_settings
            )
    assert list(map(nested, partitioned_forest.grove(0).trees)) == list(
        map(nested, baseline_forest.grove(0).trees)
    )
