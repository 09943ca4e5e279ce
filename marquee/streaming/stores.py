"""Streaming feature updates from store sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get

from marquee.operators.recency import RECENT, merge_recent_entries
from marquee.plans.stores import (
    HAS_STORE_AND_DATE,
    HISTORY_DEPTH,
    SALES,
    STORE_KEY,
    summarize_recent_reports,
    next_history_features,
)
from marquee.session import run_concurrently
from marquee.sources.stored import Load, StoredTable
from marquee.streaming.sinks import RunningJob, for_each_load


def _with_next_history_features(summaries: DataFrame) -> DataFrame:
    """Add the lag and rolling mean features for each store's next report."""
    history_df = summaries.withColumns(
        {"last_date": get(RECENT, 0)["sale_date"], "_sales": col(RECENT)[SALES]}
    )
    features = {
        name.replace("sales", "next"): expr
        for name, expr in next_history_features("_sales").items()
    }
    return history_df.withColumns(features).drop("_sales")


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    report_count = F.sum("report_count").alias("report_count")
    return _with_next_history_features(
        summaries.groupBy(*STORE_KEY).agg(
            merge_recent_entries(HISTORY_DEPTH), report_count
        )
    )


def process_report_batch(reports: DataFrame, load: Load, output: str) -> None:
    """Merge one micro-batch into the `stores` table, which holds each store's 30 latest reports and report count."""
    spark = reports.sparkSession
    changes = summarize_recent_reports(reports, {"report_count": count("*")})
    run_concurrently(
        spark,
        [
            lambda: StoredTable(spark, f"{output}/stores").merge(
                _with_next_history_features(changes), STORE_KEY, _merge_summaries, load
            ),
            lambda: StoredTable(spark, f"{output}/quarantine").append(
                reports.where(f"NOT ({HAS_STORE_AND_DATE})"), load
            ),
        ],
    )


def start_store_features(
    reports: DataFrame, output: str, every: str | None = None
) -> RunningJob:
    """Maintain the features for each store's next prediction. Reports missing a store or date go to `quarantine`."""
    query = for_each_load(
        reports,
        output,
        lambda batch_df, load: process_report_batch(batch_df, load, output),
        every,
    )
    return RunningJob(
        [query],
        lambda: StoredTable(reports.sparkSession, f"{output}/stores")
        .read()
        .drop(RECENT),
    )
