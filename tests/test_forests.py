"""Tests for random forests, hyperparameter searches and model bundles on small synthetic datasets."""

import re
import shutil
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from marquee.models.bundle import Bundle
from marquee.models.forest import ForestSettings, fit_forest, choose_task_count
from marquee.models.importance import permutation_importance
from marquee.operators.columns import MissingColumnError
from marquee.operators.splits import sample_at_most
from marquee.session import MAX_TREE_GROUP_LEAVES_SETTING
from tests.support import assert_rows_equal, settings

FEATURE_COLUMNS = ["x", "y", "code"]
SMALL_FOREST_SETTINGS = ForestSettings(tree_count=5, max_depth=4, max_features="all")


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data where `quadrant` and `amount` are derived from the features and `noise` is not."""
    features_df = spark.range(300).selectExpr(
        "id", "id % 20 AS x", "id div 20 AS y", "if(id % 3 = 0, 'a', 'b') AS code"
    )
    return features_df.selectExpr(
        "*",
        "concat(x < 10, y < 7) AS quadrant",
        "double(x + if(code = 'a', 100, 0)) AS amount",
        "string(hash(id) > 0) AS noise",
    )


def test_training_is_independent_of_partitioning(rows):
    first, second = (
        fit_forest(df, FEATURE_COLUMNS, "noise", "id", SMALL_FOREST_SETTINGS)
        for df in (rows, rows.repartition(7, "x"))
    )
    assert_rows_equal(first.predict(rows, "guess"), second.predict(rows, "guess"))


@pytest.mark.parametrize("target", ["noise", "amount"])
def test_disk_backed_forest_predictions_match_after_move_and_multi_pass_scoring(
    spark, rows, tmp_path, target
):
    with settings(spark, {MAX_TREE_GROUP_LEAVES_SETTING: 32}):
        forest = fit_forest(rows, FEATURE_COLUMNS, target, "id", SMALL_FOREST_SETTINGS)
    assert all(isinstance(tree_group, str) for tree_group in forest.groves)
    assert [forest.grove(index).getNumTrees for index in range(len(forest.groves))] == [
        2,
        2,
        1,
    ]
    Bundle(forest, holdout=rows, tables={"extra": rows}, notes={"n": 1}).save(
        spark, str(tmp_path / "saved")
    )
    with settings(spark, {MAX_TREE_GROUP_LEAVES_SETTING: 1}):
        loaded = Bundle.load(
            spark, shutil.move(tmp_path / "saved", str(tmp_path / "moved"))
        )
        multi_pass_df = loaded.forest.predict(loaded.holdout, "guess")
    assert_rows_equal(multi_pass_df, forest.predict(rows, "guess"))
    assert_rows_equal(loaded.tables["extra"], rows)
    assert (loaded.forest.settings, loaded.notes) == (SMALL_FOREST_SETTINGS, {"n": 1})


def test_regression_uses_categorical_features_and_handles_unseen_values(rows):
    forest = fit_forest(rows, FEATURE_COLUMNS, "amount", "id", SMALL_FOREST_SETTINGS)
    assert (
        forest.predict(rows, "guess")
        .agg(avg(F.abs(col("guess") - col("amount"))))
        .first()[0]
        < 2
    )
    unseen_df = forest.predict(
        rows.withColumns({"code": lit("new"), "x": col("x") * 1000}), "guess"
    )
    assert unseen_df.where("guess BETWEEN 0 AND 119").count() == 300


def test_single_class_forest_always_predicts_that_class(rows):
    forest = fit_forest(
        rows.where("id = 0"), FEATURE_COLUMNS, "quadrant", "id", SMALL_FOREST_SETTINGS
    )
    assert_rows_equal(
        forest.predict(rows, "guess").select("guess").distinct(), [("truetrue",)]
    )
    with pytest.raises(MissingColumnError, match="code"):
        forest.predict(rows.drop("code"), "guess")


@pytest.mark.parametrize(
    ("change", "message"), [("false", "no rows"), ("true", "at most 100 classes")]
)
def test_rejects_empty_input_or_too_many_classes(rows, change, message):
    with pytest.raises(ValueError, match=message):
        fit_forest(
            rows.where(change).withColumn("label", expr("string(id)")),
            FEATURE_COLUMNS,
            "label",
            "id",
            SMALL_FOREST_SETTINGS,
        )


def test_aggregates_votes_without_shuffle_or_join(spark, rows, capsys):
    with settings(spark, {MAX_TREE_GROUP_LEAVES_SETTING: 16}):
        forest = fit_forest(
            rows,
            ["x", "y"],
            "noise",
            "id",
            replace(SMALL_FOREST_SETTINGS, tree_count=2),
        )
    with settings(spark, {MAX_TREE_GROUP_LEAVES_SETTING: 1}):
        forest.predict(rows, "guess", keep=lambda df, purpose: df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Range") == 1 and not re.search("Exchange|Join|Union", plan)


@pytest.mark.parametrize(
    ("cores", "row_count", "tasks"),
    [(8, 200_000, 1), (400, 200_000, 50), (8, 10**9, 4000)],
)
def test_task_count_scales_with_cores_and_row_count(cores, row_count, tasks):
    assert (
        choose_task_count(
            SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=cores)),
            row_count,
            8,
        )
        == tasks
    )


def test_sample_at_most_returns_exact_size_deterministically_by_id(rows):
    sample_df = sample_at_most(rows, "id", 40)
    assert (
        fit_forest(
            sample_df, ["x", "y"], "quadrant", "id", SMALL_FOREST_SETTINGS
        ).fitted_rows
        == 40
    )
    assert_rows_equal(sample_at_most(rows.repartition(5, "x"), "id", 40), sample_df)
    assert sample_at_most(rows, "id", 300).count() == 300


def test_saves_distinct_encodings_even_for_rare_categories(spark, tmp_path):
    codes_df = spark.range(600).selectExpr("id", "if(id < 60, id, id % 31) AS n")
    codes_df = codes_df.selectExpr("id", "string(n) AS code", "n * 7 % 60 AS amount")
    tree_settings = ForestSettings(
        tree_count=1, max_depth=8, bootstrap=False, max_bins=64
    )
    Bundle(fit_forest(codes_df, ["code"], "amount", "id", tree_settings)).save(
        spark, str(tmp_path)
    )
    forest = Bundle.load(spark, str(tmp_path)).forest
    assert forest.inputs.encodings.count() == 60
    assert_rows_equal(
        forest.predict(codes_df, "guess").select("id", "guess"),
        codes_df.selectExpr("id", "double(amount)"),
    )


@pytest.mark.parametrize(
    ("least_rows", "outlier_prediction"),
    [(10, 200.0), (11, 110.0), (300, 110.0), (301, 11 / 3)],
)
def test_min_samples_split_is_enforced_exactly(spark, least_rows, outlier_prediction):
    # The root splits off ten rows, and only an unbalanced split of those ten can isolate the outlier.
    steps_df = spark.range(300).selectExpr(
        "id", "int(id >= 290) + int(id = 299) AS x", "array(0, 100, 200)[x] AS amount"
    )
    tree_settings = ForestSettings(
        tree_count=1, min_samples_split=least_rows, bootstrap=False
    )
    predictions_df = fit_forest(steps_df, ["x"], "amount", "id", tree_settings).predict(
        steps_df.where("id = 299"), "guess"
    )
    assert_rows_equal(predictions_df.select("guess"), [(outlier_prediction,)])


def test_pruned_node_predicts_most_frequent_class(rows):
    root_only_settings = ForestSettings(
        tree_count=2, min_samples_split=301, bootstrap=False
    )
    forest = fit_forest(
        rows.where("x > 0"), FEATURE_COLUMNS, "quadrant", "id", root_only_settings
    )
    assert forest.grove(0).totalNumNodes == 2
    assert_rows_equal(
        forest.predict(rows, "guess").select("guess").distinct(), [("falsefalse",)]
    )


def test_permutation_importance_is_nonzero_only_for_informative_features(rows):
    df = rows.withColumn("constant", lit(1)).repartition(4, "x")
    forest = fit_forest(
        df,
        [*FEATURE_COLUMNS, "constant"],
        "quadrant",
        "id",
        replace(SMALL_FOREST_SETTINGS, bootstrap=False),
    )
    x, y, code, constant = permutation_importance(
        forest, df, "quadrant", "id"
    ).collect()
    assert [x.accuracy_drop, y.accuracy_drop] == pytest.approx([0.5, 0.5], abs=0.1)
    assert code[1:] == constant[1:] == (300, 1.0, 1.0, 0.0, 3)
