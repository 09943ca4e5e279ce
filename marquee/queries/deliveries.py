"""Ingestion of raw CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marquee.plans.deliveries import (
    REQUIRED_HEADERS,
    infer_field_types,
    ingest_deliveries,
)
from marquee.queries.common import (
    fields_sql,
    number_sql,
    output_folder,
    missing_to_null_sql,
)
from marquee.sources.inputs import read_table

_RECORDS = f"""
records AS (
    SELECT line_id, file_name, [{missing_to_null_sql("text")} FOR text IN {fields_sql("line_text")}] AS fields
    FROM release_lines QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name) AND line_text != '')"""


def release_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV lines and return valid records with typed fields, and quarantined ones with only id and status."""
    result = ingest_deliveries(
        read_table(spark, data_dir, "release_lines"), output_folder(spark, "deliveries")
    )
    valid_df = result.records.select(
        "line_id", lit("ok").alias("status"), "film_id", *REQUIRED_HEADERS
    )
    return valid_df.unionByName(
        result.quarantine.select("line_id", "status"), allowMissingColumns=True
    )


RELEASE_CSV_INGEST_SQL = f"""
WITH {_RECORDS},
judged AS (
    SELECT line_id, CASE WHEN len(fields) IS DISTINCT FROM 14 THEN 'bad_shape'
                         WHEN fields[8] IS NOT NULL AND {number_sql("fields[8]")} IS NULL THEN 'bad_number'
                         ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN fields END AS good
    FROM records)
SELECT line_id, status, good[1] AS film_id, good[3] AS title, good[4] AS release_date, good[5] AS genre,
       good[6] AS director, good[7] AS cast_list, good[8]::DOUBLE AS box_office_opening_day
FROM judged
"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type per file, which reveals non-numeric values in numeric columns."""
    return infer_field_types(read_table(spark, data_dir, "release_lines"))


CSV_TYPE_INFERENCE_SQL = f"""
WITH {_RECORDS},
cells AS (
    SELECT file_name, unnest(range(1, 15))::INT AS field_no, unnest(fields) AS cell
    FROM records WHERE len(fields) = 14)
SELECT file_name, field_no, count(*) - count(cell) AS missing_count, count(cell) AS value_count,
       CASE WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]{{1,18}}')) = count(*) THEN 'bigint'
            WHEN count({number_sql("cell")}) = count(cell) THEN 'double' ELSE 'string' END AS inferred_type
FROM cells GROUP BY 1, 2
"""
