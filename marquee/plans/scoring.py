"""Batch scoring with saved models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marquee.models.bundle import Bundle
from marquee.models.forest import ForestSettings, fit_forest
from marquee.plans.features import PLAN_COLUMNS, FeatureSpace, parse_plans
from marquee.plans.settings import LABEL, MODEL_FEATURES
from marquee.plans.training import COMPACT_FOREST, labelled_rows
from marquee.sources.folders import stage
from marquee.sources.stored import StoredTable


def score_examples(
    examples: DataFrame,
    bundle: Bundle,
    id_column: str,
    output_column: str = "predicted_band",
) -> DataFrame:
    """Score every example, labelled or not, and flag those in the model's holdout set as `in_holdout`."""
    scored = bundle.forest.predict(examples, output_column).drop(
        *bundle.forest.inputs.columns
    )
    if bundle.holdout is None or id_column not in bundle.holdout.columns:
        return scored.withColumn("in_holdout", lit(False))
    holdout_ids = bundle.holdout.select(id_column, lit(True).alias("in_holdout"))
    return scored.join(holdout_ids, id_column, "left").fillna({"in_holdout": False})


def train_release_model(
    films: DataFrame,
    as_of: datetime,
    model_dir: str,
    forest_settings: ForestSettings = COMPACT_FOREST,
) -> None:
    """Fit a forest on all labelled releases, and save it with the profiles and scaler used in training."""
    films = stage(films, "films")
    feature_space = FeatureSpace.fit(films, as_of)
    matrix = stage(
        labelled_rows(feature_space.feature_table(films), "row_id"), "matrix"
    )
    forest = fit_forest(matrix, MODEL_FEATURES, LABEL, "row_id", forest_settings)
    feature_space.add_to(Bundle(forest)).save(films.sparkSession, model_dir)


def predict_planned_releases(
    planned_releases: DataFrame, model_dir: str, output: str
) -> DataFrame:
    """Overwrite the table at `output` with one row per plan: 'scored' with its band, or 'incomplete' without one."""
    spark = planned_releases.sparkSession
    bundle = Bundle.load(spark, model_dir)
    plans = parse_plans(planned_releases)
    features = FeatureSpace.from_bundle(bundle).plan_features(plans)
    predictions = bundle.forest.predict(features, "predicted_band")
    scored = predictions.selectExpr("plan_id", "'scored' AS status", "predicted_band")
    has_nulls = " OR ".join(f"{name} IS NULL" for name in PLAN_COLUMNS)
    incomplete = plans.where(has_nulls).selectExpr("plan_id", "'incomplete' AS status")
    return StoredTable(spark, output).replace(
        scored.unionByName(incomplete, allowMissingColumns=True)
    )
