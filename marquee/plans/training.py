"""Train the revenue-band model on a table of the 51 features and the label."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from marquee.models.bundle import Bundle
from marquee.models.forest import Forest, ForestSettings, TrainingSet, fit_forest
from marquee.models.search import (
    SearchPlan,
    SearchResult,
    predict_out_of_fold,
    random_search,
)
from marquee.operators import metrics
from marquee.operators.columns import select_columns
from marquee.operators.splits import (
    FOLD,
    SEED,
    SPLIT,
    TEST_SHARE,
    Holdout,
    assign_folds,
    sample_at_most,
    split_holdout,
)
from marquee.plans.settings import LABEL, MODEL_FEATURES
from marquee.session import RECOMMENDED_SETTINGS, default_settings, run_concurrently
from marquee.sources.folders import stage

log = logging.getLogger(__name__)

BASELINE_FOREST = ForestSettings()
# The depth limit caps this forest at about 12,000 nodes regardless of the training set size.
COMPACT_FOREST = ForestSettings(tree_count=24, max_depth=8, min_samples_leaf=2)
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
# Training scans wide rows many times and shuffles them once per tree, so it needs these settings on any session.
TRAINING_SETTINGS = {
    _METHOD_LIMIT: RECOMMENDED_SETTINGS[_METHOD_LIMIT],
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class Examples:
    """The labelled rows of a feature table, split into train and test sets."""

    id_column: str
    holdout: Holdout
    unlabelled_rows: int

    @classmethod
    def split(
        cls,
        df: DataFrame,
        id_column: str,
        test_fraction: float = TEST_SHARE,
        seed: int = SEED,
    ) -> Examples:
        """Check that the feature and label columns exist, exclude unlabelled rows, and split the rest."""
        holdout = split_holdout(
            labelled_rows(df, id_column), id_column, test_fraction, seed
        )
        examples = cls(id_column, holdout, df.where(isnull(LABEL)).count())
        log.info("Split the model table: %s", examples.sizes)
        return examples

    @property
    def sizes(self) -> dict[str, int]:
        """The unlabelled, train and test row counts."""
        return {
            "unlabelled_rows": self.unlabelled_rows,
            "train_rows": self.holdout.train_rows,
            "test_rows": self.holdout.test_rows,
        }

    def _fitted_rows(self, max_rows: int | None) -> DataFrame:
        return (
            self.holdout.train
            if max_rows is None
            else sample_at_most(self.holdout.train, self.id_column, max_rows)
        )

    def fit(
        self,
        forest_settings: ForestSettings = COMPACT_FOREST,
        max_rows: int | None = None,
    ) -> Forest:
        """Fit a forest on the training rows, or on at most `max_rows` of them sampled by a seeded hash of the id."""
        return fit_forest(
            self._fitted_rows(max_rows),
            MODEL_FEATURES,
            LABEL,
            self.id_column,
            forest_settings,
        )

    def search(
        self,
        plan: SearchPlan,
        max_rows: int | None = None,
        checkpoint_dir: str | None = None,
    ) -> SearchResult:
        """Run a cross-validated hyperparameter search on the same rows that `fit` uses."""
        return random_search(
            _build_training_set(self._fitted_rows(max_rows), self.id_column, plan.seed),
            plan,
            progress=checkpoint_dir,
        )

    def report(self, scored_df: DataFrame, *prediction_cols: str) -> DataFrame:
        """Log the accuracy per split, and return each example's id, split, label and `prediction_cols`."""
        predictions = stage(
            scored_df.select(self.id_column, SPLIT, LABEL, *prediction_cols),
            "predictions",
        )
        for row in accuracy_by_split(predictions, *prediction_cols).collect():
            log.info("Accuracy: %s", row.asDict())
        return predictions

    def bundle(self, forest: Forest, **tables: DataFrame) -> Bundle:
        """Bundle the forest with the labelled test set for saving."""
        return Bundle(
            forest,
            self.holdout.test,
            tables,
            {"id_column": self.id_column, "sizes": self.sizes},
        )


def labelled_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Select the id, features and label of rows with a non-null label."""
    return select_columns(df, [id_column, *MODEL_FEATURES, LABEL]).where(
        isnotnull(LABEL)
    )


def _build_training_set(df: DataFrame, id_column: str, seed: int = SEED) -> TrainingSet:
    """Build a training set and assign folds. Classes and rows are counted first, so counting skips that shuffle."""
    training_set = TrainingSet.of(df, MODEL_FEATURES, LABEL, id_column)
    return replace(
        training_set, rows=assign_folds(training_set.rows, id_column, LABEL, seed=seed)
    )


def accuracy_by_split(predictions: DataFrame, *prediction_cols: str) -> DataFrame:
    """Compute the train and test accuracy of each prediction column."""
    return predictions.groupBy(SPLIT).agg(
        *(metrics.accuracy(LABEL, name).alias(name) for name in prediction_cols)
    )


def cross_validate(
    df: DataFrame, id_column: str, forest_settings: ForestSettings = COMPACT_FOREST
) -> DataFrame:
    """Return the fold, label and out-of-fold `predicted_band` for each labelled row."""
    training_set = _build_training_set(labelled_rows(df, id_column), id_column)
    predictions = predict_out_of_fold(training_set, forest_settings, "predicted_band")
    return predictions.select(id_column, FOLD, LABEL, "predicted_band")


@dataclass(frozen=True)
class TrainingPlan:
    """Training job parameters. All training rows are used unless `max_fitted_rows` sets a limit."""

    search: SearchPlan = SearchPlan()
    baseline: ForestSettings = BASELINE_FOREST
    test_share: float = TEST_SHARE
    seed: int = SEED
    max_fitted_rows: int | None = None


FULL_TRAINING = TrainingPlan()


def train_and_tune(
    df: DataFrame, id_column: str, plan: TrainingPlan, checkpoint_dir: str | None = None
) -> tuple[Bundle, DataFrame]:
    """Split the data, fit the baseline, tune hyperparameters and refit the best model.

    Passing `checkpoint_dir` makes the search resumable.

    Returns the tuned model's bundle, even if the baseline scores better, and both models' predictions for all
    examples. The bundle's tables hold both models' `accuracy`, the tuned model's `class_scores` and the search
    `leaderboard`.
    """
    examples = Examples.split(df, id_column, plan.test_share, plan.seed)
    fit_tasks = [
        partial(examples.fit, plan.baseline, plan.max_fitted_rows),
        partial(examples.search, plan.search, plan.max_fitted_rows, checkpoint_dir),
    ]
    baseline, search_result = run_concurrently(df.sparkSession, fit_tasks)
    # Score both forests in one scan. If the baseline needs several passes, it stages the features only as an array.
    tuned_df = baseline.inputs.with_numbers(
        search_result.forest.predict(examples.holdout.rows, "tuned_band")
    )
    scored_df = baseline.predict_numbers(
        tuned_df.drop(*MODEL_FEATURES), "baseline_band"
    )
    predictions = examples.report(scored_df, "baseline_band", "tuned_band")
    class_scores = metrics.class_scores(
        predictions.where(col(SPLIT) == "test"), LABEL, "tuned_band", "band"
    )
    for row in sorted(class_scores.collect()):
        log.info("The winner on the test rows: %s", row.asDict())
    bundle = examples.bundle(
        search_result.forest,
        accuracy=accuracy_by_split(predictions, "baseline_band", "tuned_band"),
        class_scores=class_scores,
        leaderboard=search_result.leaderboard(df.sparkSession),
    )
    return bundle, predictions


def train_band_model(
    df: DataFrame, model_dir: str, id_column: str, plan: TrainingPlan = FULL_TRAINING
) -> DataFrame:
    """Run `train_and_tune`, save the tuned model's bundle and return the predictions."""
    with default_settings(df.sparkSession, TRAINING_SETTINGS):
        bundle, predictions = train_and_tune(df, id_column, plan)
        bundle.save(df.sparkSession, model_dir)
    return predictions
