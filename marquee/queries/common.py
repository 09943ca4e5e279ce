"""I/O helpers and SQL fragments shared across queries."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.values import MISSING_TOKENS
from marquee.plans.releases import adjust_for_inflation, clean_releases
from marquee.sources.folders import VersionedFolder, scratch_folder
from marquee.sources.inputs import read_table
from marquee.sources.stored import StoredTable

OUTPUT_SETTING = "spark.marquee.queryOutputDir"
AS_OF = datetime(2024, 6, 30, 12)


def read_clean_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the film sheet and drop incomplete rows."""
    return clean_releases(read_table(spark, data_dir, "releases"))


def read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned releases whose year is in the price index, adding inflation-adjusted opening revenue."""
    price_index = read_table(spark, data_dir, "price_index")
    return adjust_for_inflation(read_clean_releases(spark, data_dir), price_index)


def output_folder(spark: SparkSession, name: str) -> str:
    """Return the path for a table or model under the configured output directory, or a scratch folder if unset."""
    output_dir = spark.conf.get(OUTPUT_SETTING, None)
    return f"{output_dir}/{name}" if output_dir else scratch_folder(spark, name)


def export_folder(spark: SparkSession, name: str) -> AbstractContextManager[str]:
    """Open a new versioned folder for the export `name`, so that reruns do not conflict with earlier output."""
    return VersionedFolder(spark, output_folder(spark, name)).new_version()


def write_output_table(df: DataFrame, name: str) -> DataFrame:
    """Overwrite the table `name` with `df` and return the stored rows."""
    return StoredTable(df.sparkSession, output_folder(df.sparkSession, name)).replace(
        df
    )


def date_sql(expr: str) -> str:
    """Return SQL that parses a year-month-day string as a date, or null if invalid."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


def item_sql(expr: str, position: int) -> str:
    """Return SQL that extracts the item at a 1-based `position` of a comma-separated list."""
    return f"coalesce(trim(split_part({expr}, ',', {position}), ' '), '')"


def finite_sql(expr: str) -> str:
    """Return SQL that replaces NaN and infinity with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def number_sql(expr: str) -> str:
    """Return SQL that parses a string as a finite number, or null if invalid."""
    format_check = f"regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return (
        f"CASE WHEN {format_check} THEN {finite_sql(f'try_cast({expr} AS DOUBLE)')} END"
    )


def fields_sql(record: str) -> str:
    """Return SQL that splits a CSV record into unquoted fields, or null if its quoting is malformed."""
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
    return f"""CASE WHEN regexp_full_match({record}, '{field_pattern}(?:,{field_pattern})*') THEN [
        CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || {record}, ',({field_pattern})', 1)] END"""


def missing_to_null_sql(expr: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"CASE WHEN {expr} NOT IN {MISSING_TOKENS} THEN {expr} END"


# Common table expressions: `clean` releases, inflation-adjusted `films`, and their `credits` in the four roles.
FILM_TABLES = f"""
clean AS (
    SELECT row_id, title, {date_sql("r.release_date")} AS release_date, genre, director, cast_list,
           box_office_opening_day, loaded_at
    FROM releases r
    WHERE title IS NOT NULL AND genre IS NOT NULL AND director IS NOT NULL AND cast_list IS NOT NULL
      AND isfinite(box_office_opening_day) AND {date_sql("r.release_date")} IS NOT NULL),
bands AS (
    SELECT (i - 1)::INT AS band_index, edges[i] * 1e6 AS low, edges[i + 1] * 1e6 AS high,
           '(' || if(i = 1, '-0.001', edges[i] || '000000.0') || ', ' || edges[i + 1] || '000000.0]' AS opening_band
    FROM (SELECT [0, 5, 10, 25, 50, 75, 100, 150, 200, 250, 300, 350, 400, 500, 700] AS edges,
                 unnest(range(1, 15)) AS i)),
adjusted AS (
    SELECT clean.*, year(release_date)::INT AS release_year, multiplier,
           box_office_opening_day * multiplier AS adjusted_opening
    FROM clean JOIN price_index ON index_year = year(release_date)),
films AS (
    SELECT adjusted.*, band_index, opening_band, {item_sql("cast_list", 1)} AS cast_1,
           {item_sql("cast_list", 2)} AS cast_2, {item_sql("cast_list", 3)} AS cast_3, {item_sql("director", 1)} AS dir
    FROM adjusted LEFT JOIN bands
      ON adjusted_opening <= high AND (adjusted_opening > low OR adjusted_opening = 0 AND band_index = 0)),
credits AS (
    SELECT *, unnest(['cast_1', 'cast_2', 'cast_3', 'dir']) AS role_name,
           unnest([cast_1, cast_2, cast_3, dir]) AS person
    FROM films)"""
