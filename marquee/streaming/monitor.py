"""Streaming monitor for the daily and cumulative test accuracy of each training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from marquee.plans.run_reports import usable_test_rows
from marquee.plans.settings import ACCURACY_THRESHOLD
from marquee.sources.folders import staged
from marquee.sources.stored import Load, StoredTable
from marquee.streaming.sinks import RunningJob, for_each_load

_DAY_KEY = ("run_id", "score_date")
_COUNTS = ("test_count", "correct_count")


def _changed_days(
    new_entries: DataFrame, days: StoredTable, threshold: float
) -> DataFrame:
    """Recompute the metrics for each day with new entries and for all later days of the same run.

    The window has one row per run and day, so its partition size is bounded by the number of days.
    """
    counts = new_entries.groupBy(*_DAY_KEY).agg(
        count("*").alias("test_count"),
        count_if("correct").alias("correct_count"),
        lit(True).alias("changed"),
    )
    if days.exists():
        stored_counts = days.read(counts.select("run_id")).select(
            *_DAY_KEY, *_COUNTS, lit(False).alias("changed")
        )
        sum_exprs = [F.sum(name).alias(name) for name in _COUNTS]
        counts = (
            counts.unionByName(stored_counts)
            .groupBy(*_DAY_KEY)
            .agg(*sum_exprs, bool_or("changed").alias("changed"))
        )
    cumulative_window = Window.partitionBy("run_id").orderBy("score_date")
    running_accuracy = F.sum("correct_count").over(cumulative_window) / F.sum(
        "test_count"
    ).over(cumulative_window)
    metrics = {
        "changed": bool_or("changed").over(cumulative_window),
        "day_accuracy": col("correct_count") / col("test_count"),
        "running_accuracy": running_accuracy,
        "passed": running_accuracy >= threshold,
    }
    return counts.withColumns(metrics).where("changed").drop("changed")


def process_log_batch(
    entries: DataFrame, load: Load, output: str, threshold: float
) -> None:
    """Update the daily metrics from one micro-batch, skipping any `score_id` that was already counted.

    The `counted_ids` table is committed last, so a retry after a partial failure sees the same entries as new.
    """
    spark = entries.sparkSession
    days_table = StoredTable(spark, f"{output}/days", {"threshold": str(threshold)})
    counted_ids_table = StoredTable(spark, f"{output}/counted_ids")
    if counted_ids_table.has_taken(load):
        return
    with staged(
        counted_ids_table.unseen(entries.distinct(), "score_id"), "entries"
    ) as new_entries:
        days_table.upsert(
            _changed_days(new_entries, days_table, threshold), _DAY_KEY, load
        )
        counted_ids_table.append(
            new_entries.select("score_id").sortWithinPartitions("score_id"), load
        )


def start_accuracy_monitor(
    score_log: DataFrame,
    output: str,
    threshold: float = ACCURACY_THRESHOLD,
    every: str | None = None,
) -> RunningJob:
    """Maintain the `days` table: one row per run and day, flagging whether cumulative accuracy meets `threshold`."""
    days_table = StoredTable(score_log.sparkSession, f"{output}/days")
    entries = usable_test_rows(score_log).selectExpr(
        "score_id",
        "run_id",
        "date(scored_at) AS score_date",
        "true_band = predicted_band AS correct",
    )
    query = for_each_load(
        entries,
        output,
        lambda batch_df, load: process_log_batch(batch_df, load, output, threshold),
        every,
    )
    return RunningJob([query], days_table.read)
