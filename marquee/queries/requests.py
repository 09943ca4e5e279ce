"""Validation, parsing and feature queries for scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import requests
from marquee.plans.requests import RECORD_COLUMNS
from marquee.plans.stores import NUMERIC_FEATURES, STORE_FEATURES
from marquee.queries.common import (
    fields_sql,
    number_sql,
    missing_to_null_sql,
    write_output_table,
)
from marquee.queries.stores import filled_sql, history_sql
from marquee.sources.inputs import read_table

_NUMBERS = ("store", "sales_amount", "day_of_week", "sale_month", "sale_year")
_TEXTS = [
    missing_to_null_sql(f"fields[list_position(header, '{name}')]") + f" AS {column}"
    for name, column in RECORD_COLUMNS.items()
]
_NOT_NAMED_ONCE = [
    f"len([h FOR h IN header IF h = '{name}']) != 1" for name in RECORD_COLUMNS
]
_REQUEST_TABLES = f"""
split AS (
    SELECT DISTINCT request_id, content_type, accept_type,
           [line FOR line IN regexp_split_to_array(body_text, '\\r?\\n') IF line != ''] AS lines
    FROM score_requests),
headed AS (SELECT *, {fields_sql("lines[1]")} AS header FROM split),
numbered AS (
    SELECT request_id, header, unnest(lines[2:]) AS line, unnest(range(1, len(lines)))::INT AS record_no FROM headed),
texts AS (
    SELECT request_id, record_no, len(fields) IS DISTINCT FROM len(header) AS misshapen, {", ".join(_TEXTS)}
    FROM (SELECT *, {fields_sql("line")} AS fields FROM numbered)),
unreadable AS (
    SELECT DISTINCT request_id, true AS has_bad_record FROM texts
    WHERE misshapen OR {" OR ".join(f"{name} IS NOT NULL AND {number_sql(name)} IS NULL" for name in _NUMBERS)}),
statuses AS (
    SELECT request_id,
           CASE WHEN content_type != 'text/csv' THEN 'bad_content_type'
                WHEN header IS NULL OR {" OR ".join(_NOT_NAMED_ONCE)}
                    THEN 'bad_header'
                WHEN len(lines) = 1 THEN 'no_records'
                WHEN has_bad_record THEN 'bad_record'
                WHEN accept_type != 'application/json' THEN 'bad_accept'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN (len(lines) - 1)::INT END AS record_count
    FROM headed LEFT JOIN unreadable USING (request_id)),
records AS (
    SELECT * EXCLUDE (misshapen) REPLACE ({", ".join(f"{number_sql(name)} AS {name}" for name in _NUMBERS)})
    FROM texts WHERE request_id IN (SELECT request_id FROM statuses WHERE status = 'ok'))"""


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status ('ok' or the rejection reason), and quarantine rejected requests."""
    requests_df = read_table(spark, data_dir, "score_requests")
    statuses_df = write_output_table(
        requests.request_statuses(requests.decode_requests(requests_df)),
        "request-statuses",
    )
    write_output_table(
        requests.rejected_requests(requests_df, statuses_df), "quarantine"
    )
    return statuses_df


REQUEST_VALIDATION_SQL = f"WITH {_REQUEST_TABLES} SELECT * FROM statuses"


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records of all valid requests."""
    requests_df = read_table(spark, data_dir, "score_requests")
    return requests.valid_records(requests.decode_requests(requests_df))


REQUEST_RECORDS_SQL = f"WITH {_REQUEST_TABLES} SELECT * FROM records"


def request_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine model features for each record, using only data from the same request."""
    features_df = requests.build_request_features(request_records(spark, data_dir))
    return features_df.select(
        "request_id", "record_no", "row_position", *STORE_FEATURES
    )


REQUEST_FEATURE_BUILD_SQL = f"""
WITH {_REQUEST_TABLES},
history AS (
    SELECT *, {history_sql("store", "PARTITION BY request_id, store ORDER BY date_text NULLS LAST, record_no")},
           (row_number() OVER (PARTITION BY request_id ORDER BY store NULLS LAST, date_text NULLS LAST, record_no))::INT
               AS row_position
    FROM records)
SELECT request_id, record_no, row_position, {", ".join(STORE_FEATURES)}
FROM {filled_sql("history", "request_id", NUMERIC_FEATURES)}
"""
