"""The accuracy gate and the registry of models that have passed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, format_string, isnull, lit, when

from marquee.functions.categories import first_match
from marquee.operators.columns import require_columns, select_columns, with_columns_once
from marquee.operators.ordering import number_rows
from marquee.operators.skew import HotKeys, salted_join
from marquee.plans.evaluation import parse_accuracy
from marquee.plans.settings import ACCURACY_THRESHOLD, APPROVAL_STATUS
from marquee.session import run_concurrently
from marquee.sources.folders import stage
from marquee.sources.stored import StoredTable

REPORT_SCHEMA = """
    report_id bigint, model_group string, finished_at timestamp_ntz, threshold double, requested_status string,
    model_path string, metrics_json string
"""
_RECORDED_COLUMNS = (
    "report_id",
    "model_group",
    "finished_at",
    "model_path",
    "metrics_json",
    "threshold",
)


def apply_accuracy_gate(reports: DataFrame) -> DataFrame:
    """Add `accuracy`, `verdict` ('pass', 'fail' or 'unreadable') and `failure_message` (null on a pass) to each report.

    A report passes if its accuracy is at least its `threshold`. A null threshold falls back to the default.
    """
    parsed = with_columns_once(
        require_columns(reports, ["threshold", "metrics_json"]),
        {
            "accuracy": parse_accuracy("metrics_json"),
            "threshold": coalesce("threshold", lit(ACCURACY_THRESHOLD)),
        },
    )
    meets_threshold = col("accuracy") >= col("threshold")
    unreadable_msg = format_string(
        "No accuracy could be read to compare with the threshold %s", "threshold"
    )
    low_accuracy_msg = format_string(
        "The accuracy is below the threshold %s", "threshold"
    )
    return parsed.withColumns(
        {
            "verdict": first_match(
                {"pass": meets_threshold, "fail": ~meets_threshold}, "unreadable"
            ),
            "failure_message": when(isnull("accuracy"), unreadable_msg).when(
                ~meets_threshold, low_accuracy_msg
            ),
        }
    )


class Registry:
    """Model registry that stores numbered versions per model group and a log of rejected evaluation reports."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.versions = StoredTable(spark, f"{path}/versions")
        self.rejections = StoredTable(spark, f"{path}/rejections")

    def publish(self, reports: DataFrame) -> DataFrame:
        """Apply the accuracy gate to evaluation reports, record them idempotently, and return them with verdicts."""
        incoming = select_columns(reports, [*_RECORDED_COLUMNS, "requested_status"])
        evaluated = stage(apply_accuracy_gate(incoming.distinct()), "verdicts")
        rejected = evaluated.where("verdict != 'pass'").select(
            *_RECORDED_COLUMNS, "accuracy", "verdict", "failure_message"
        )
        run_concurrently(
            reports.sparkSession,
            [
                lambda: self._register(evaluated.where("verdict = 'pass'")),
                lambda: self.rejections.append_unseen(rejected, "report_id"),
            ],
        )
        return evaluated

    def _register(self, passed_reports: DataFrame) -> None:
        """Assign each group's next versions to new reports in `finished_at` order. Assigned versions are immutable."""
        table_version = self.versions.version()
        status = coalesce("requested_status", lit(APPROVAL_STATUS)).alias(
            "approval_status"
        )
        new_reports = self.versions.unseen(
            passed_reports.select(*_RECORDED_COLUMNS, "accuracy", status), "report_id"
        )
        versioned = number_rows(
            new_reports,
            ["model_group"],
            ["finished_at", "report_id"],
            within="model_version",
        )
        if table_version:
            max_versions = (
                self.versions.read()
                .groupBy("model_group")
                .agg(F.max("model_version").alias("taken"))
            )
            hot_keys = HotKeys.from_rows(new_reports, ["model_group"])
            versioned = salted_join(
                versioned, max_versions, ["model_group"], hot_keys, "report_id", "left"
            )
            versioned = versioned.withColumn(
                "model_version", expr("model_version + coalesce(taken, 0)")
            )
        self.versions.append(
            versioned.select(*new_reports.columns, "model_version"),
            based_on=table_version,
        )
