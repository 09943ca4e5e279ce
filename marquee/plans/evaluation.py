"""Holdout evaluation of a saved model, and the metrics document read by the quality gate before publishing."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json, try_divide

from marquee.functions.json_text import extract_json_number
from marquee.functions.values import as_column
from marquee.models.bundle import Bundle
from marquee.operators import metrics
from marquee.operators.columns import require_columns
from marquee.plans.settings import LABEL
from marquee.sources.folders import ensure_text, stage
from marquee.sources.stored import StoredTable

log = logging.getLogger(__name__)

DOCUMENT_NAME = "evaluation.json"
SCORES_NAME = "class_scores"


def build_metrics_document(accuracy: Column | str) -> Column:
    """Build the metrics document as nested structs. Standard deviation is 'NaN', as a single holdout has none."""
    metric = struct(
        as_column(accuracy).alias("value"), lit("NaN").alias("standard_deviation")
    )
    return struct(struct(metric.alias("accuracy")).alias("classification_metrics"))


def parse_accuracy(document: Column | str) -> Column:
    """Extract the accuracy from a JSON metrics document, or return null if it cannot be parsed."""
    return extract_json_number(
        document, ("classification_metrics", "accuracy", "value")
    )


def evaluate_model(spark: SparkSession, model_dir: str, output: str) -> DataFrame:
    """Evaluate a model on its holdout set, using only the saved artifacts.

    Write the metrics document and per-band scores to `output`, which must not contain another model's results.
    Return the scores with the overall accuracy.
    """
    bundle = Bundle.load(spark, model_dir)
    if bundle.holdout is None:
        raise ValueError(f"The model at {model_dir} was saved without a holdout")
    holdout = require_columns(bundle.holdout, [*bundle.forest.inputs.columns, LABEL])
    predictions = bundle.forest.predict(holdout, "predicted_band")
    scores = stage(
        metrics.class_scores(predictions, LABEL, "predicted_band", "band"), "scores"
    )
    accuracy_expr = try_divide(F.sum("correct_count"), F.sum("support"))
    accuracy, document = scores.agg(
        accuracy_expr, to_json(build_metrics_document(accuracy_expr))
    ).first()
    ensure_text(spark, f"{output}/{DOCUMENT_NAME}", document)
    StoredTable(spark, f"{output}/{SCORES_NAME}").replace(scores)
    log.info("Holdout accuracy of %s: %s", model_dir, accuracy)
    return scores.withColumn("accuracy", lit(accuracy).cast("double"))
