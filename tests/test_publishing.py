"""Tests for metrics documents, scoring responses and the model registry."""

import json
from datetime import datetime

import pytest

from marquee.plans.registry import REPORT_SCHEMA, Registry, apply_accuracy_gate
from marquee.plans.run_reports import (
    export_metrics_documents,
    build_response_chunks,
    concat_response_chunks,
)
from marquee.queries.reports import TEST_ENTRIES, metrics_documents
from marquee.sources.inputs import read_table
from tests.odd_tables import metrics_json
from tests.support import assert_rows_equal, connect_duckdb, make_dataframe


def report(report_id, model_group, day, accuracy):
    return (
        report_id,
        model_group,
        datetime(2024, 1, day),
        None,
        None,
        f"models/{report_id}",
        metrics_json(accuracy),
    )


def test_each_run_has_metrics_document_with_exact_accuracy(spark, odd_data):
    rows = metrics_documents(spark, odd_data).collect()
    sql = f"WITH {TEST_ENTRIES} SELECT run_id, count(*), avg((true_band = predicted_band)::INT) FROM entries GROUP BY 1"
    assert_rows_equal(
        [row[:3] for row in rows], connect_duckdb(odd_data).sql(sql).fetchall()
    )
    for row in rows:
        assert json.loads(row.metrics_json) == json.loads(metrics_json(row.accuracy))


def test_accuracy_gate_parses_exported_metrics_documents(spark, odd_data, tmp_path):
    runs_df = export_metrics_documents(
        read_table(spark, odd_data, "scored_rows"), str(tmp_path / "metrics")
    )
    documents = [
        (int(file.parent.name.split("=")[1]), file.read_text(), None)
        for file in tmp_path.rglob("*.txt")
    ]
    gate_results_df = apply_accuracy_gate(
        make_dataframe(
            spark, documents, "run_id bigint, metrics_json string, threshold double"
        )
    )
    assert_rows_equal(
        gate_results_df.select("run_id", "accuracy"),
        runs_df.select("run_id", "accuracy"),
    )


def test_response_chunks_concatenate_to_exact_json(spark):
    scored_rows = [
        (1, 10**6, "c"),
        (1, 9, None),
        (1, 5, 'a"'),
        (1, 5, 'a"'),
        (1, 10**5, "c"),
        (2, 7, None),
    ]
    chunks_df = build_response_chunks(
        make_dataframe(
            spark,
            scored_rows,
            "batch_id bigint, score_id bigint, predicted_band string",
        )
    )
    assert [chunk.text for chunk in sorted(chunks_df.collect())] == [
        '["a\\"", null',
        ', "c"',
        ', "c"]',
        "[null]",
    ]
    assert_rows_equal(
        concat_response_chunks(chunks_df),
        [(1, 4, '["a\\"", null, "c", "c"]'), (2, 1, "[null]")],
    )


def test_non_json_accept_type_is_rejected(spark, odd_data):
    with pytest.raises(ValueError, match="text/csv"):
        build_response_chunks(
            read_table(spark, odd_data, "scored_rows"), accept="text/csv"
        )


def test_publish_increments_versions_per_group_and_is_idempotent(spark, tmp_path):
    first_batch = [
        report(1, "a", 3, 0.7),
        report(2, "a", 2, 0.9),
        report(3, "a", 1, 0.6999),
    ]
    second_batch = [
        *first_batch,
        report(4, "a", 1, 0.8),
        report(5, "b", 9, 0.8),
        report(6, "b", 1, "NaN"),
    ]
    for reports in (first_batch, second_batch, second_batch):
        Registry(spark, str(tmp_path)).publish(
            make_dataframe(spark, reports, REPORT_SCHEMA)
        )

    registry = Registry(spark, str(tmp_path))
    versions_df = registry.versions.read()
    rejections_df = registry.rejections.read()
    assert_rows_equal(
        versions_df.select("report_id", "model_group", "model_version"),
        [(2, "a", 1), (1, "a", 2), (4, "a", 3), (5, "b", 1)],
    )
    assert versions_df.where("report_id = 2").first().metrics_json == metrics_json(0.9)
    assert_rows_equal(
        rejections_df.selectExpr("report_id", "verdict", "failure_message LIKE '%0.7'"),
        [(3, "fail", True), (6, "unreadable", True)],
    )


def test_concurrent_publish_fails_instead_of_duplicating_version(
    spark, tmp_path, monkeypatch
):
    report_df, concurrent_report_df = (
        make_dataframe(spark, [report(report_id, "a", 1, 0.8)], REPORT_SCHEMA)
        for report_id in (1, 2)
    )
    registry = Registry(spark, str(tmp_path))
    other_registry = Registry(spark, str(tmp_path / "elsewhere"))
    other_registry.publish(concurrent_report_df)
    original_append = registry.versions.append

    def append_after_concurrent_write(*args, **kwargs):
        Registry(spark, str(tmp_path)).versions.append(other_registry.versions.read())
        original_append(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        FileExistsError, match="Another writer"
    ):
        patch.setattr(registry.versions, "append", append_after_concurrent_write)
        registry.publish(report_df)
    registry.publish(report_df)
    assert_rows_equal(
        registry.versions.read().select("report_id", "model_version"), [(2, 1), (1, 2)]
    )
