"""Ingestion of raw film CSV data, from files or from one row per record (`line_id`, `file_name`, `line_text`).

Records are validated independently, so an unclosed quote cannot corrupt adjacent records and large files can be split
across all tasks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    posexplode,
    when,
)

from marquee.functions.categories import first_match
from marquee.functions.csv_text import parse_record_fields, parse_record_values
from marquee.functions.dates import is_malformed_date, parse_date
from marquee.functions.values import parse_double, infer_column_type
from marquee.operators.columns import select_columns, with_columns_once
from marquee.session import run_concurrently
from marquee.sources.csv_records import CsvFiles
from marquee.sources.folders import stage
from marquee.sources.stored import StoredTable

log = logging.getLogger(__name__)

LINE_COLUMNS = ("line_id", "file_name", "line_text")
POSITION_COLUMNS = ("file_name", "line_no", "line_count")

# Record fields in CSV order. All are strings except the two revenue fields.
FIELDS = (
    "film_id",
    "external_id",
    "title",
    "release_date",
    "genre",
    "director",
    "cast_list",
    "box_office_opening_day",
    "box_office_opening_weekend",
    "trailer_id_1",
    "trailer_id_3",
    "trailer_id_4",
    "spare_column",
    "sheet_note",
)
NUMBER_FIELDS = ("box_office_opening_day", "box_office_opening_weekend")

# Maps each field used by the film jobs to its required header name.
REQUIRED_HEADERS = {
    "title": "title",
    "release_date": "release_date",
    "genre": "genre",
    "director": "director",
    "cast_list": "cast",
    "box_office_opening_day": "box_office_opening_day",
}


@dataclass(frozen=True)
class IngestTables:
    """Output tables of an ingestion job."""

    records: DataFrame
    quarantine: DataFrame
    headers: DataFrame


def _split_headers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into headers (each file's first line) and non-empty data lines.

    Header ids are staged so that Spark knows their size and, if small, broadcasts them instead of shuffling the lines.
    """
    lines = select_columns(lines, LINE_COLUMNS)
    header_ids = stage(
        lines.groupBy("file_name")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id"),
        "headers",
    )
    records = lines.where("line_text != ''").join(header_ids, "line_id", "left_anti")
    return lines.join(header_ids, "line_id", "left_semi"), records


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add the parsed `fields` and a `well_formed` flag indicating whether the field count matches the schema."""
    parsed = with_columns_once(lines, {"fields": parse_record_values("line_text")})
    return parsed.withColumn(
        "well_formed", array_size("fields").eqNullSafe(len(FIELDS))
    )


def check_headers(headers: DataFrame) -> DataFrame:
    """Add `missing_columns`, listing the required header names not found at their expected positions."""
    parsed = with_columns_once(headers, {"names": parse_record_fields("line_text")})
    missing_names = [
        when(~get("names", FIELDS.index(field)).eqNullSafe(name), name)
        for field, name in REQUIRED_HEADERS.items()
    ]
    return parsed.select(
        *LINE_COLUMNS, array_compact(array(*missing_names)).alias("missing_columns")
    )


def _validate_headers(
    header_lines: DataFrame, strict: bool, headers_table: StoredTable
) -> DataFrame:
    """Return the result of `check_headers`. Log a warning for an invalid header, or raise if `strict`."""
    checked_headers = stage(check_headers(header_lines), "headers")
    if invalid_header := checked_headers.where("size(missing_columns) > 0").first():
        message = f"The header of {invalid_header.file_name} lacks {', '.join(invalid_header.missing_columns)}"
        if strict:
            raise ValueError(message)
        log.warning("%s; all such files are listed in %s", message, headers_table.path)
    return checked_headers


def parse_records(lines: DataFrame) -> DataFrame:
    """Add the typed fields and a `status`: 'bad_shape', 'bad_number' (unparseable opening-day revenue) or 'ok'."""
    records = _with_fields(lines).withColumns(
        {name: get("fields", index) for index, name in enumerate(FIELDS)}
    )
    opening_revenue = parse_double("box_office_opening_day")
    errors = {
        "bad_shape": ~col("well_formed"),
        "bad_number": isnotnull("box_office_opening_day") & opening_revenue.isNull(),
    }
    casts = {name: parse_double(name) for name in NUMBER_FIELDS}
    return records.withColumns({"status": first_match(errors, "ok"), **casts}).select(
        *lines.columns, "status", *FIELDS
    )


def ingest_deliveries(
    lines: DataFrame, output: str, strict_headers: bool = False
) -> IngestTables:
    """Append valid records to a typed table and quarantine the rest, skipping lines already ingested.

    Files must be delivered complete, and fields are mapped by position. A file missing a required header name is
    recorded in the `headers` table and logged; with `strict_headers` the job fails before any record is written.
    """
    spark = lines.sparkSession
    records = StoredTable(spark, f"{output}/records")
    quarantine = StoredTable(spark, f"{output}/quarantine")
    headers = StoredTable(spark, f"{output}/headers")
    header_lines, record_lines = _split_headers(lines)
    checked_headers = _validate_headers(header_lines, strict_headers, headers)
    parsed = parse_records(record_lines)
    valid_df = parsed.where("status = 'ok'").select("line_id", "file_name", *FIELDS)
    invalid_df = parsed.where("status != 'ok'").select(*LINE_COLUMNS, "status")
    run_concurrently(
        spark,
        [
            lambda: records.append_unseen(valid_df, "line_id"),
            lambda: quarantine.append_unseen(invalid_df, "line_id"),
            lambda: headers.append_unseen(checked_headers, "line_id"),
        ],
    )
    return IngestTables(records.read(), quarantine.read(), headers.read())


def load_sheet_files(
    spark: SparkSession,
    path: str,
    output: str,
    strict_headers: bool = False,
    strict_dates: bool = False,
) -> IngestTables:
    """Load a CSV file or directory into the `records`, `quarantine`, `headers` and `status_counts` tables in `output`.

    Records may be multiline and are validated as in `ingest_deliveries`. Dates are also parsed: a record whose only
    error is a malformed date is quarantined as 'bad_date', or with `strict_dates` fails the job before any output.
    """
    records, quarantine, headers, status_counts = (
        StoredTable(spark, f"{output}/{name}")
        for name in ("records", "quarantine", "headers", "status_counts")
    )
    files = CsvFiles.read(spark, path)
    checked_headers = _validate_headers(files.headers(), strict_headers, headers)
    has_only_date_error = (col("status") == "ok") & is_malformed_date("release_date")
    status = when(has_only_date_error, "bad_date").otherwise(col("status"))
    parsed = stage(
        parse_records(files.records(len(FIELDS))).withColumn("status", status),
        "records",
    )
    if strict_dates and (
        bad_row := parsed.where("status = 'bad_date'").orderBy("line_id").first()
    ):
        raise ValueError(
            f"Malformed date {bad_row.release_date!r} in {bad_row.file_name} at line {bad_row.line_no}"
        )
    valid_df = parsed.where("status = 'ok'").withColumn(
        "release_date", parse_date("release_date")
    )
    *tables, counts = run_concurrently(
        spark,
        [
            lambda: records.replace(valid_df.select(*POSITION_COLUMNS, *FIELDS)),
            lambda: quarantine.replace(
                parsed.where("status != 'ok'").select(
                    *POSITION_COLUMNS, "status", "line_text"
                )
            ),
            lambda: headers.replace(checked_headers),
            lambda: status_counts.replace(
                parsed.groupBy("status").agg(count("*").alias("record_count"))
            ),
        ],
    )
    log.info("Records of %s by status: %s", path, dict(counts.collect()))
    return IngestTables(*tables)


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer each file's field types from all of its well-formed records."""
    records = _with_fields(_split_headers(lines)[1]).where("well_formed")
    field_values = records.select(
        "file_name", posexplode("fields").alias("position", "value")
    )
    return field_values.groupBy(
        "file_name", (col("position") + 1).alias("field_no")
    ).agg(
        count_if(isnull("value")).alias("missing_count"),
        count("value").alias("value_count"),
        infer_column_type("value").alias("inferred_type"),
    )
