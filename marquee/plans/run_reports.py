"""Reports on the prediction logs of past training runs and hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    rank,
    row_number,
    shiftright,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from marquee.functions.json_text import to_json_scalar
from marquee.operators import metrics
from marquee.operators.columns import require_columns, select_columns
from marquee.operators.splits import FOLDS
from marquee.plans.evaluation import build_metrics_document
from marquee.plans.requests import JSON
from marquee.session import shuffle_partitions
from marquee.sources.folders import stage

# Score ids are unique and differ only in their low 16 bits within a response chunk, capping it at 65,536 entries.
_CHUNK_BITS = 16
_TIE_DECIMALS = 9


def _deduplicate_entries(prediction_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate log entries. Rows sharing a `score_id` are identical, so only the requested columns are shuffled."""
    return select_columns(prediction_log, ["score_id", *columns]).distinct()


def usable_test_rows(prediction_log: DataFrame) -> DataFrame:
    """Return the test split rows that have both a true and a predicted band."""
    require_columns(prediction_log, ["split_name", "true_band", "predicted_band"])
    return prediction_log.where(
        "split_name = 'test' AND true_band IS NOT NULL AND predicted_band IS NOT NULL"
    )


def _test_entries(prediction_log: DataFrame) -> DataFrame:
    return _deduplicate_entries(
        usable_test_rows(prediction_log), "run_id", "true_band", "predicted_band"
    )


def compare_models(prediction_log: DataFrame) -> DataFrame:
    """Compare tuned and baseline accuracy per run and split, over the labelled entries that both models predicted."""
    is_comparable = expr(
        "true_band IS NOT NULL AND predicted_band IS NOT NULL AND baseline_band IS NOT NULL"
    )
    correct_flags = {
        model: when(is_comparable, col(prediction_column) == col("true_band"))
        for model, prediction_column in (
            ("tuned", "predicted_band"),
            ("baseline", "baseline_band"),
        )
    }
    entries = _deduplicate_entries(
        prediction_log.withColumns(correct_flags),
        "run_id",
        "split_name",
        *correct_flags,
    )
    compared_count = count("tuned")
    tuned_correct = count_if("tuned")
    baseline_correct = count_if("baseline")
    return entries.groupBy("run_id", "split_name").agg(
        compared_count.alias("compared_count"),
        (count("*") - compared_count).alias("skipped_count"),
        try_divide(tuned_correct, compared_count).alias("tuned_accuracy"),
        try_divide(baseline_correct, compared_count).alias("baseline_accuracy"),
        when(compared_count > 0, tuned_correct > baseline_correct).alias(
            "tuned_is_better"
        ),
    )


def confusion_by_run(prediction_log: DataFrame) -> DataFrame:
    """Compute each run's confusion matrix on the test split, as counts and as shares of the true band."""
    confusion_matrix = metrics.confusion(
        _test_entries(prediction_log), "true_band", "predicted_band", ["run_id"]
    )
    true_band_total = F.sum("pair_count").over(
        Window.partitionBy("run_id", "true_band")
    )
    return confusion_matrix.withColumn(
        "true_share", col("pair_count") / true_band_total
    )


def class_scores_by_run(prediction_log: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per band on each run's test split."""
    return metrics.class_scores(
        _test_entries(prediction_log), "true_band", "predicted_band", "band", ["run_id"]
    )


def export_metrics_documents(prediction_log: DataFrame, path: str) -> DataFrame:
    """Write metrics documents in the accuracy gate's format to a new directory, one file per `run_id=N` partition.

    Returns each run's test count and accuracy, with the document read back from `path`.
    """
    accuracy = metrics.accuracy("true_band", "predicted_band")
    runs = (
        _test_entries(prediction_log)
        .groupBy("run_id")
        .agg(count("*").alias("test_count"), accuracy.alias("accuracy"))
    )
    runs = stage(runs, "run-accuracy")
    documents = runs.select("run_id", to_json(build_metrics_document("accuracy")))
    documents.repartition(
        shuffle_partitions(prediction_log.sparkSession), "run_id"
    ).write.partitionBy("run_id").text(path)
    saved_documents = prediction_log.sparkSession.read.schema(
        "metrics_json string, run_id bigint"
    ).text(path)
    return runs.join(saved_documents, "run_id")


def build_response_chunks(prediction_log: DataFrame, accept: str = JSON) -> DataFrame:
    """Build each batch's response, a JSON array in `score_id` order, as text chunks of bounded size.

    Streaming the chunks in `piece_no` order yields the full response, so no task has to hold a whole batch.
    """
    if accept != JSON:
        raise ValueError(f"Unsupported answer type: {accept}")
    entries = select_columns(prediction_log, ["batch_id", "score_id", "predicted_band"])
    chunk_id = shiftright("score_id", _CHUNK_BITS)
    element = struct("score_id", to_json_scalar("predicted_band").alias("json"))
    elements = sort_array(collect_set(element))["json"].alias("elements")
    boundaries = entries.groupBy("batch_id").agg(
        F.min(chunk_id).alias("first"), F.max(chunk_id).alias("last")
    )
    boundaries = boundaries.withColumn(
        "piece_no", explode(array_distinct(array("first", "last")))
    )
    chunks = entries.groupBy("batch_id", chunk_id.alias("piece_no")).agg(elements)
    return chunks.join(boundaries, ["batch_id", "piece_no"], "left").selectExpr(
        "batch_id",
        "piece_no",
        "size(elements) AS size",
        "concat(if(piece_no = first, '[', ', '), array_join(elements, ', '), if(piece_no = last, ']', '')) AS text",
    )


def concat_response_chunks(chunks: DataFrame) -> DataFrame:
    """Concatenate each batch's chunks into a single response string, which cannot exceed 2 GB."""
    sorted_chunks = sort_array(collect_list(struct("piece_no", "text")))["text"]
    return chunks.groupBy("batch_id").agg(
        F.sum("size").alias("prediction_count"),
        array_join(sorted_chunks, "").alias("response_json"),
    )


def rank_candidates(fold_predictions: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Rank each search's candidates by the unweighted mean of their fold accuracies.

    A candidate with a failed or missing fold gets a null mean and rank. If several tie for first place, the one with
    the lowest `candidate_no` is marked `is_best`.
    """
    candidate_key = ["search_id", "candidate_no"]
    evaluated = fold_predictions.withColumn(
        "hit", (col("predicted_band") == col("true_band")).cast("int")
    )
    entries = select_columns(
        evaluated, [*candidate_key, "fold_no", "row_no", "hit"]
    ).distinct()
    accuracy_if_complete = when(count("hit") == count("*"), avg("hit"))
    fold_scores = entries.groupBy(*candidate_key, "fold_no").agg(
        accuracy_if_complete.alias("accuracy")
    )
    candidate_scores = fold_scores.groupBy(*candidate_key).agg(
        count("accuracy").cast("int").alias("complete_folds"),
        when(count("accuracy") == num_folds, avg("accuracy")).alias("mean_accuracy"),
    )
    score_desc = F.round("mean_accuracy", _TIE_DECIMALS).desc_nulls_last()
    has_mean = isnotnull("mean_accuracy")
    search_window = Window.partitionBy("search_id")
    return candidate_scores.withColumns(
        {
            "candidate_rank": when(
                has_mean, rank().over(search_window.orderBy(score_desc))
            ),
            "is_best": has_mean
            & (
                row_number().over(search_window.orderBy(score_desc, "candidate_no"))
                == 1
            ),
        }
    )
