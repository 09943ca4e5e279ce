"""Queries for evaluation metrics of past runs, the accuracy gate and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.metrics import average_scores
from marquee.plans import run_reports
from marquee.plans.registry import Registry, apply_accuracy_gate
from marquee.queries.common import (
    export_folder,
    finite_sql,
    output_folder,
    write_output_table,
)
from marquee.sources.inputs import read_table

TEST_ENTRIES = """
entries AS (
    SELECT DISTINCT * FROM scored_rows
    WHERE split_name = 'test' AND true_band IS NOT NULL AND predicted_band IS NOT NULL)"""


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test accuracy for each run's tuned and baseline models."""
    return run_reports.compare_models(read_table(spark, data_dir, "scored_rows"))


ACCURACY_BY_SPLIT_SQL = """
SELECT run_id, split_name, count(*) FILTER (compared) AS compared_count,
       count(*) FILTER (NOT compared) AS skipped_count,
       avg((predicted_band = true_band)::INT) FILTER (compared) AS tuned_accuracy,
       avg((baseline_band = true_band)::INT) FILTER (compared) AS baseline_accuracy,
       tuned_accuracy > baseline_accuracy AS tuned_is_better
FROM (SELECT DISTINCT *, true_band || predicted_band || baseline_band IS NOT NULL AS compared FROM scored_rows)
GROUP BY 1, 2
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of true and predicted bands for each run."""
    return run_reports.confusion_by_run(read_table(spark, data_dir, "scored_rows"))


CONFUSION_COUNTS_SQL = f"""
WITH {TEST_ENTRIES}
SELECT run_id, true_band, predicted_band, count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, true_band) AS true_share
FROM entries GROUP BY 1, 2, 3
"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for each band in each run."""
    return run_reports.class_scores_by_run(read_table(spark, data_dir, "scored_rows"))


CLASS_REPORT_SQL = f"""
WITH {TEST_ENTRIES},
seen AS (SELECT run_id, true_band AS band FROM entries UNION SELECT run_id, predicted_band FROM entries)
SELECT run_id, band, count(*) FILTER (true_band = band) AS support,
       count(*) FILTER (predicted_band = band) AS predicted_count,
       count(*) FILTER (true_band = band AND predicted_band = band) AS correct_count,
       coalesce(correct_count / nullif(predicted_count, 0), 0) AS precision_score,
       coalesce(correct_count / nullif(support, 0), 0) AS recall_score,
       2 * correct_count / (support + predicted_count) AS f1_score
FROM seen JOIN entries USING (run_id) GROUP BY 1, 2
"""


def class_report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro and support-weighted averages of each run's classification report."""
    return average_scores(class_report(spark, data_dir), ["run_id"])


CLASS_REPORT_AVERAGES_SQL = f"""
SELECT run_id, average_kind, weighted_avg(precision_score, weight) AS precision_score,
       weighted_avg(recall_score, weight) AS recall_score, weighted_avg(f1_score, weight) AS f1_score,
       sum(support)::BIGINT AS support
FROM (SELECT *, unnest(['macro', 'weighted']) AS average_kind, unnest([1, support]) AS weight FROM ({CLASS_REPORT_SQL}))
GROUP BY 1, 2
"""


def metrics_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's test accuracy as the JSON document used by the accuracy gate, then read it back."""
    with export_folder(spark, "metrics") as path:
        return run_reports.export_metrics_documents(
            read_table(spark, data_dir, "scored_rows"), path
        )


def prediction_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each scoring batch's predictions in bounded-size chunks and return them as one ordered JSON array."""
    chunks_df = write_output_table(
        run_reports.build_response_chunks(read_table(spark, data_dir, "scored_rows")),
        "responses",
    )
    return run_reports.concat_response_chunks(chunks_df)


PREDICTION_RESPONSES_SQL = """
SELECT batch_id, count(*) AS prediction_count,
       '[' || string_agg(coalesce('"' || predicted_band || '"', 'null'), ', ' ORDER BY score_id) || ']' AS response_json
FROM (SELECT DISTINCT * FROM scored_rows) GROUP BY 1
"""


def search_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates of each past hyperparameter search by mean cross-validated accuracy."""
    return run_reports.rank_candidates(read_table(spark, data_dir, "fold_predictions"))


SEARCH_LEADERBOARD_SQL = """
WITH folds AS (
    SELECT search_id, candidate_no, bool_and(predicted_band IS NOT NULL) AS complete,
           avg((predicted_band = true_band)::INT) AS accuracy
    FROM (SELECT DISTINCT * FROM fold_predictions) GROUP BY search_id, candidate_no, fold_no),
means AS (
    SELECT search_id, candidate_no, (count(*) FILTER (complete))::INT AS complete_folds,
           CASE WHEN complete_folds = 3 THEN avg(accuracy) END AS mean_accuracy
    FROM folds GROUP BY 1, 2),
ranked AS (
    SELECT *, CASE WHEN mean_accuracy IS NOT NULL
        THEN (rank() OVER (PARTITION BY search_id ORDER BY round(mean_accuracy, 9) DESC NULLS LAST))::INT
        END AS candidate_rank
    FROM means)
SELECT *, candidate_no IS NOT DISTINCT FROM min(candidate_no) FILTER (candidate_rank = 1) OVER (PARTITION BY search_id)
    AS is_best
FROM ranked
"""


def accuracy_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the accuracy in each evaluation report meets its threshold."""
    verdicts_df = apply_accuracy_gate(read_table(spark, data_dir, "eval_reports"))
    return verdicts_df.select(
        "report_id", "accuracy", "threshold", "verdict", "failure_message"
    ).distinct()


# DuckDB's JSON parser accepts bare NaN, Infinity and trailing commas, so check for them outside string literals.
_GATED = rf"""
documents AS (
    SELECT DISTINCT * REPLACE (coalesce(threshold, 0.7) AS threshold),
           CASE WHEN json_valid(metrics_json) AND NOT regexp_matches(
                    regexp_replace(metrics_json, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
                THEN metrics_json END -> '$.classification_metrics.accuracy.value' AS found
    FROM eval_reports),
gated AS (
    SELECT *, CASE WHEN json_type(found) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   THEN {finite_sql("try_cast(found::VARCHAR AS DOUBLE)")} END AS accuracy
    FROM documents)"""
ACCURACY_GATE_SQL = f"""
WITH {_GATED}
SELECT report_id, accuracy, threshold,
       CASE WHEN accuracy IS NULL THEN 'unreadable' WHEN accuracy >= threshold THEN 'pass' ELSE 'fail' END AS verdict,
       CASE verdict WHEN 'unreadable' THEN 'No accuracy could be read to compare with the threshold '
                    WHEN 'fail' THEN 'The accuracy is below the threshold ' END || threshold AS failure_message
FROM gated
"""


def model_registry_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each model that passes the accuracy gate as its group's next version, and return all versions."""
    registry = Registry(spark, output_folder(spark, "registry"))
    registry.publish(read_table(spark, data_dir, "eval_reports"))
    return registry.versions.read().select(
        "report_id",
        "model_group",
        "model_version",
        "accuracy",
        "approval_status",
        "model_path",
    )


MODEL_REGISTRY_PUBLISH_SQL = f"""
WITH {_GATED}
SELECT report_id, model_group,
       row_number() OVER (PARTITION BY model_group ORDER BY finished_at, report_id) AS model_version,
       accuracy, coalesce(requested_status, 'PendingManualApproval') AS approval_status, model_path
FROM gated WHERE accuracy >= threshold
"""
