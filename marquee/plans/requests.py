"""Validation, parsing, feature engineering and scoring of CSV requests, each processed independently.

A request's records all come from one string, so a request fits in one task and per-request windows are safe.
Deduplication partitions the rows by `request_id`, and every later step reuses that single shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from marquee.functions.categories import first_match
from marquee.functions.csv_text import (
    parse_record_fields,
    parse_record_values,
    split_lines,
)
from marquee.functions.values import parse_double
from marquee.models.forest import Forest
from marquee.operators.columns import alias_columns, select_columns, with_columns_once
from marquee.operators.imputation import impute_missing_per_group
from marquee.operators.series import history_columns
from marquee.plans import stores
from marquee.sources.folders import Materializer, stage

CSV = "text/csv"
JSON = "application/json"
OK = "ok"

REQUEST_COLUMNS = ("request_id", "content_type", "accept_type", "body_text")

# Maps each required CSV header name to its output column.
RECORD_COLUMNS = {
    "Store": "store",
    "Date": "date_text",
    "Sales": stores.SALES,
    "DayOfWeek": "day_of_week",
    "Month": "sale_month",
    "Year": "sale_year",
    "StoreType": "store_type",
    "Assortment": "assortment",
}
_NUMBER_COLUMNS = ("store", stores.SALES, *stores.CALENDAR_COLUMNS)


def _explode_body_lines(requests: DataFrame) -> DataFrame:
    """Return one row per record line with header metadata, or a single row with the reason for an early rejection."""
    deduplicated = select_columns(requests, REQUEST_COLUMNS).dropDuplicates(
        ["request_id"]
    )
    with_lines = with_columns_once(deduplicated, {"lines": split_lines("body_text")})
    with_header = with_columns_once(
        with_lines, {"header": parse_record_fields(get("lines", 0))}
    )
    matched_headers = sort_array(
        F.filter("header", lambda name: name.isin(*RECORD_COLUMNS))
    )
    rejection_rules = {
        "bad_content_type": col("content_type") != CSV,
        "bad_header": ~matched_headers.eqNullSafe(lit(sorted(RECORD_COLUMNS))),
        "no_records": size("lines") == 1,
    }
    metadata_columns = {
        "refusal": first_match(rejection_rules),
        "width": size("header"),
        "places": array(
            *(array_position("header", name) for name in RECORD_COLUMNS)
        ).cast("array<int>"),
    }
    with_metadata = with_header.select(
        "request_id", "accept_type", "lines", *alias_columns(metadata_columns)
    )
    records = expr(
        "posexplode_outer(if(refusal IS NULL, slice(lines, 2, size(lines)), NULL)) AS (position, line)"
    )
    return with_metadata.select("request_id", "accept_type", *metadata_columns, records)


def decode_requests(requests: DataFrame) -> DataFrame:
    """Parse request bodies into typed records, each with its `record_no` and its request's `status`.

    The status is 'ok' or the first rejection reason: 'bad_content_type', 'bad_header', 'no_records', 'bad_record' or
    'bad_accept'. A rejected request keeps at least one row, whose other columns should be ignored.
    """
    lines = with_columns_once(
        _explode_body_lines(requests), {"fields": parse_record_values("line")}
    )
    raw_fields = {
        name: expr(f"get(fields, get(places, {i}) - 1)")
        for i, name in enumerate(RECORD_COLUMNS.values())
    }
    numeric_fields = {f"{name}_number": parse_double(name) for name in _NUMBER_COLUMNS}
    records = lines.withColumns(raw_fields).withColumns(numeric_fields)
    parse_failures = [
        expr(f"{name} IS NOT NULL AND {name}_number IS NULL")
        for name in _NUMBER_COLUMNS
    ]
    is_malformed = reduce(
        or_, parse_failures, expr("NOT (array_size(fields) <=> width)")
    )
    rejection_rules = {
        "bad_record": bool_or(is_malformed).over(Window.partitionBy("request_id")),
        "bad_accept": col("accept_type") != JSON,
    }
    return records.select(
        "request_id",
        coalesce("refusal", first_match(rejection_rules, OK)).alias("status"),
        (col("position") + 1).alias("record_no"),
        *(
            col(f"{name}_number").alias(name) if name in _NUMBER_COLUMNS else name
            for name in RECORD_COLUMNS.values()
        ),
    )


def _when_status_ok(value: Column) -> Column:
    return when(col("status") == OK, value)


def request_statuses(decoded: DataFrame) -> DataFrame:
    """Return one row per request with its status and, for valid requests, its `record_count`."""
    return decoded.groupBy("request_id", "status").agg(
        _when_status_ok(count("*").cast("int")).alias("record_count")
    )


def valid_records(decoded: DataFrame) -> DataFrame:
    """Return the records of the requests that passed validation."""
    return decoded.where(col("status") == OK).drop("status")


def rejected_requests(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the raw rejected requests with their status, deduplicated by `request_id`."""
    rejected = statuses.where(col("status") != OK).select("request_id", "status")
    return requests.dropDuplicates(["request_id"]).join(rejected, "request_id")


def build_request_features(records: DataFrame) -> DataFrame:
    """Add the nine model features, using only each request's own records, and the scoring order `row_position`."""
    sort_keys = [asc_nulls_last(name) for name in ("store", "date_text", "record_no")]
    store_window = Window.partitionBy("request_id", "store").orderBy(*sort_keys[1:])
    position = row_number().over(Window.partitionBy("request_id").orderBy(*sort_keys))
    history_features = history_columns(
        store_window, ["store"], stores.SALES, stores.LAGS, stores.MEANS
    )
    features = records.withColumns({"row_position": position, **history_features})
    return impute_missing_per_group(
        features, ["request_id"], stores.NUMERIC_FEATURES, stores.TEXT_FEATURES
    )


def score_requests(
    requests: DataFrame, forest: Forest, materialize: Materializer = stage
) -> DataFrame:
    """Return each request's status, record count and `response_json`, with predictions in `row_position` order."""
    scored = forest.predict(
        build_request_features(decode_requests(requests)), "prediction", materialize
    )
    sorted_predictions = sort_array(collect_list(struct("row_position", "prediction")))[
        "prediction"
    ]
    return scored.groupBy("request_id", "status").agg(
        _when_status_ok(count("*").cast("int")).alias("record_count"),
        _when_status_ok(to_json(sorted_predictions)).alias("response_json"),
    )
