"""Queries that run each streaming job until it has processed its entire input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.settings import LABEL
from marquee.plans.stores import build_store_features, train_sales_model
from marquee.plans.talent import ROLE_KEY
from marquee.queries.common import AS_OF, FILM_TABLES, output_folder
from marquee.queries.models import save_compact_model
from marquee.queries.reports import TEST_ENTRIES
from marquee.queries.stores import FIRST_TEST_DAY, REPORTS
from marquee.queries.talent import MEASURES, PROFILE_TABLES
from marquee.sources.inputs import read_stream, read_table, table_path
from marquee.streaming import schemas
from marquee.streaming.monitor import start_accuracy_monitor
from marquee.streaming.releases import start_release_ingest, start_role_profiles
from marquee.streaming.scoring import start_band_scoring, start_request_scoring
from marquee.streaming.stores import start_store_features


def stream_release_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion stream and return the cleaned, inflation-adjusted and labelled releases it appended."""
    releases_stream = read_stream(
        spark, table_path(data_dir, "releases"), schemas.RELEASES
    )
    job = start_release_ingest(
        releases_stream,
        read_table(spark, data_dir, "price_index"),
        output_folder(spark, "ingest"),
    )
    return (
        job.wait()
        .read()
        .select(
            "row_id",
            "release_date",
            "cast_1",
            "first_director",
            "adjusted_opening",
            LABEL,
        )
    )


STREAM_RELEASE_INGEST_SQL = f"""
WITH {FILM_TABLES} SELECT row_id, release_date, cast_1, dir AS first_director, adjusted_opening, opening_band FROM films
"""


def stream_role_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile and tier for each person and role, updated from the releases stream."""
    releases_stream = read_stream(
        spark, table_path(data_dir, "releases"), schemas.RELEASES
    )
    price_index_df = read_table(spark, data_dir, "price_index")
    job = start_role_profiles(
        releases_stream, price_index_df, AS_OF, output_folder(spark, "profiles")
    )
    return job.wait().read().select(*ROLE_KEY, *MEASURES, "tier")


STREAM_ROLE_PROFILES_SQL = f"WITH {PROFILE_TABLES} SELECT * FROM profiles"


def stream_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag and moving averages for each store's next record, including late-arriving data."""
    sales_stream = read_stream(
        spark, table_path(data_dir, "store_days"), schemas.STORE_DAYS
    )
    return (
        start_store_features(sales_stream, output_folder(spark, "stores")).wait().read()
    )


STREAM_STORE_FEATURES_SQL = f"""
WITH {REPORTS}
SELECT store_id, report_count, last_date, sales[1] AS next_lag1,
       CASE WHEN list_count(sales[1:7]) = 7 THEN list_avg(sales[1:7]) END AS next_ma7,
       CASE WHEN list_count(sales[1:30]) = 30 THEN list_avg(sales[1:30]) END AS next_ma30
FROM (SELECT store_id, count(*) AS report_count, max(sale_date) AS last_date,
             list(sales_amount ORDER BY sale_date DESC, row_id DESC) AS sales
      FROM reports WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1)
"""


def stream_band_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the band for each incoming feature row using a saved model."""
    _, model_dir = save_compact_model(spark, data_dir)
    features_stream = read_stream(
        spark, table_path(data_dir, "training_rows"), schemas.TRAINING_ROWS
    )
    return (
        start_band_scoring(
            features_stream, model_dir, output_folder(spark, "predictions")
        )
        .wait()
        .read()
    )


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request with the saved sales model, returning its response or rejection reason."""
    model_dir = output_folder(spark, "sales-model")
    train_sales_model(
        build_store_features(read_table(spark, data_dir, "store_days")),
        FIRST_TEST_DAY,
        model_dir,
    )
    requests_stream = read_stream(
        spark, table_path(data_dir, "score_requests"), schemas.SCORE_REQUESTS
    )
    return (
        start_request_scoring(
            requests_stream, model_dir, output_folder(spark, "answers")
        )
        .wait()
        .read()
    )


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's daily and cumulative test accuracy against the publishing threshold."""
    predictions_stream = read_stream(
        spark, table_path(data_dir, "scored_rows"), schemas.SCORED_ROWS
    )
    return (
        start_accuracy_monitor(predictions_stream, output_folder(spark, "monitor"))
        .wait()
        .read()
    )


STREAM_ACCURACY_MONITOR_SQL = f"""
WITH {TEST_ENTRIES},
days AS (
    SELECT run_id, scored_at::DATE AS score_date, count(*) AS test_count,
           count(*) FILTER (true_band = predicted_band) AS correct_count
    FROM entries GROUP BY 1, 2)
SELECT *, correct_count / test_count AS day_accuracy,
       sum(correct_count) OVER so_far / sum(test_count) OVER so_far AS running_accuracy,
       running_accuracy >= 0.7 AS passed
FROM days WINDOW so_far AS (PARTITION BY run_id ORDER BY score_date)
"""
