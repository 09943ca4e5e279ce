"""Cleaning and inflation adjustment of the manually maintained film sheet, with data quality reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    when,
)

from marquee.functions.categories import (
    collapse_categories,
    first_match,
    indicator_flags,
    recode,
)
from marquee.functions.dates import calendar_parts, is_malformed_date, parse_date
from marquee.functions.lists import first_item, first_items
from marquee.functions.values import finite_or_null, quoted
from marquee.operators.columns import (
    drop_columns,
    drop_incomplete,
    require_columns,
    select_columns,
    with_columns_once,
)
from marquee.plans import settings
from marquee.sources.csv_files import describe_rejects, read_csv_with_rejects
from marquee.sources.folders import stage
from marquee.sources.literals import literal_table
from marquee.sources.stored import StoredTable

log = logging.getLogger(__name__)

OUT_OF_BANDS = -1
_GENRE_SLOTS = ("genre_1", "genre_2")
_QUANTILE_ACCURACY = 1000


def read_sheet(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read the film sheet from CSV with a header, adding a `row_id` that increases monotonically within each file.

    Malformed records are counted and written to `quarantine_path`; if it is not set, they fail the job. `cast` is
    renamed to `cast_list`, and the first unnamed column to `spare_column`. The result is staged for downstream scans.
    """
    text_columns = dict.fromkeys(
        ("title", "release_date", "genre", "director", "cast", "cast_list"), "string"
    )
    sheet, rejects = read_csv_with_rejects(
        spark, path, {**text_columns, "box_office_opening_day": "double"}, "row_id"
    )
    if reject_summary := describe_rejects(
        StoredTable(spark, quarantine_path).replace(rejects)
        if quarantine_path
        else rejects
    ):
        if not quarantine_path:
            raise ValueError(f"{path} has {reject_summary}")
        log.warning(
            "%s has %s; all are listed in %s", path, reject_summary, quarantine_path
        )
    unnamed = [
        name for name in sheet.columns if name.startswith("_c") and name[2:].isdigit()
    ]
    return stage(
        sheet.withColumnsRenamed(
            {"cast": "cast_list", **dict.fromkeys(unnamed[:1], "spare_column")}
        ),
        "sheet",
    )


def clean_releases(
    sheet: DataFrame, unused_columns: Sequence[str] = settings.UNUSED_SHEET_COLUMNS
) -> DataFrame:
    """Drop the unused columns, parse the date, and drop rows with a missing value in any remaining column.

    Unrecognized columns pass through, and a missing value in one of them also drops the row.
    """
    complete = drop_incomplete(
        drop_columns(require_columns(sheet, settings.SHEET_COLUMNS), unused_columns)
    )
    return with_columns_once(
        complete, {"release_date": parse_date("release_date")}
    ).where("release_date IS NOT NULL")


def malformed_dates(sheet: DataFrame) -> DataFrame:
    """Return the sheet rows whose release date is malformed and needs manual correction."""
    return sheet.where(is_malformed_date("release_date"))


def require_valid_dates(sheet: DataFrame) -> DataFrame:
    """Return the sheet unchanged, or raise an error that reports one of its malformed dates."""
    sheet.agg(count(parse_date("release_date", strict=True))).collect()
    return sheet


def clean_and_quarantine(
    sheet: DataFrame,
    quarantine_path: str,
    unused_columns: Sequence[str] = settings.UNUSED_SHEET_COLUMNS,
) -> DataFrame:
    """Overwrite the table at `quarantine_path` with rows that have malformed dates, and return the clean releases."""
    cleaned = clean_releases(sheet, unused_columns)
    StoredTable(sheet.sparkSession, quarantine_path).replace(malformed_dates(sheet))
    return cleaned


def built_in_price_index(spark: SparkSession) -> DataFrame:
    """Return the default price index, used when none is supplied."""
    year_multipliers = enumerate(settings.PRICE_MULTIPLIERS, settings.FIRST_INDEX_YEAR)
    records = (
        {"index_year": year, "multiplier": multiplier}
        for year, multiplier in year_multipliers
    )
    return literal_table(spark, records, "index_year bigint, multiplier double")


def _multipliers_by_year(price_index: DataFrame) -> DataFrame:
    """Deduplicate the price index to one multiplier per year. Conflicting multipliers for a year fail the job."""
    index_rows = select_columns(price_index, ["index_year", "multiplier"]).coalesce(1)
    error_sql = "raise_error('The price index lists a year with different multipliers')"
    multiplier = expr(
        f"double(if(min(multiplier) < max(multiplier), {error_sql}, max(multiplier))) AS multiplier"
    )
    return index_rows.groupBy(expr("int(index_year) AS release_year")).agg(multiplier)


def adjust_for_inflation(
    releases: DataFrame, price_index: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `release_year`, `multiplier` and `adjusted_opening`. Years not in the index are dropped unless `how='left'`.

    The index is reduced to one row per four-digit year, which bounds the broadcast at 9,999 rows.
    """
    multipliers = broadcast(
        _multipliers_by_year(price_index).where("release_year BETWEEN 1 AND 9999")
    )
    joined = releases.withColumn("release_year", F.year("release_date")).join(
        multipliers, "release_year", how
    )
    return joined.selectExpr(
        *map(quoted, releases.columns),
        "release_year",
        "multiplier",
        "box_office_opening_day * multiplier AS adjusted_opening",
    )


def with_people(films: DataFrame) -> DataFrame:
    """Add the three lead actors and the first director. A missing name becomes '', which is treated as a person."""
    actors = dict(
        zip(settings.CAST_ROLES, first_items("cast_list", len(settings.CAST_ROLES)))
    )
    return films.withColumns({**actors, "first_director": first_item("director")})


def with_genre_slots(films: DataFrame) -> DataFrame:
    """Add the first two listed genres as `genre_1` and `genre_2`."""
    return films.withColumns(
        dict(zip(_GENRE_SLOTS, first_items("genre", len(_GENRE_SLOTS))))
    )


def with_genre_flags(films: DataFrame) -> DataFrame:
    """One-hot encode each of the first two genres into five flags: one per main genre, and one for all others."""
    with_genres = with_genre_slots(films).withColumn(
        "genre_2", recode("genre_2", settings.SECOND_GENRE_ALIASES)
    )
    categories = {
        slot: collapse_categories(slot, settings.MAIN_GENRES, settings.OTHER_GENRES)
        for slot in _GENRE_SLOTS
    }
    flags: dict[str, Column] = {}
    for slot in _GENRE_SLOTS:
        flags |= indicator_flags(
            slot, [*settings.MAIN_GENRES, settings.OTHER_GENRES], slot
        )
    return with_genres.withColumns(categories).withColumns(flags).drop(*_GENRE_SLOTS)


def with_band(films: DataFrame) -> DataFrame:
    """Bucket `adjusted_opening` into a band index and label; both are null for out-of-range values."""
    indexed = films.withColumn(
        "band_index", settings.OPENING_BANDS.index("adjusted_opening")
    )
    return indexed.withColumn(
        settings.LABEL, settings.OPENING_BANDS.label("band_index")
    )


def is_codirected() -> Column:
    """Return a predicate that is true for films with more than one item in their director list."""
    return col("director").contains(",")


def describe_dates(sheet: DataFrame, as_of: datetime) -> DataFrame:
    """Parse the release date, and add `date_status` ('valid', 'missing' or 'malformed') and the calendar features."""
    parsed = with_columns_once(sheet, {"day": parse_date("release_date")})
    status = first_match(
        {"missing": isnull("release_date"), "malformed": isnull("day")}, "valid"
    )
    columns = {
        "date_status": status,
        "release_date": col("day"),
        "release_year": F.year("day"),
    }
    return parsed.withColumns(columns | calendar_parts("day", as_of)).drop("day")


def count_rows_by_drop_stage(sheet: DataFrame, price_index: DataFrame) -> DataFrame:
    """Count sheet rows by the first feature pipeline stage that drops them, plus the rows that remain for training."""
    with_raw_date = sheet.withColumnRenamed("release_date", "date_text")
    parsed = with_columns_once(with_raw_date, {"release_date": parse_date("date_text")})
    drop_conditions = {
        "bad_date": expr("date_text IS NOT NULL AND release_date IS NULL"),
        "no_revenue_or_cast": finite_or_null("box_office_opening_day").isNull()
        | isnull("cast_list"),
        "other_missing": expr(
            "title IS NULL OR release_date IS NULL OR genre IS NULL OR director IS NULL"
        ),
        "year_not_indexed": isnull("multiplier"),
        "co_directed": is_codirected(),
        "no_band": isnull("band_index"),
    }
    outcomes = [*drop_conditions, "trainable"]
    classified = with_band(adjust_for_inflation(parsed, price_index, "left"))
    classified = classified.select(
        first_match(drop_conditions, "trainable").alias("outcome")
    )
    counts = classified.agg(
        array(*(count_if(col("outcome") == outcome) for outcome in outcomes)).alias(
            "counts"
        )
    )
    return counts.select(posexplode("counts").alias("position", "row_count")).select(
        get(lit(outcomes), "position").alias("outcome"),
        (col("position") + 1).alias("stage_no"),
        "row_count",
    )


def index_coverage(releases: DataFrame, price_index: DataFrame) -> DataFrame:
    """Return nominal and inflation-adjusted revenue for every year that has releases or an index value."""
    yearly_totals = releases.groupBy(F.year("release_date").alias("release_year")).agg(
        count("*").alias("release_count"),
        F.sum("box_office_opening_day").alias("nominal_total"),
    )
    joined = _multipliers_by_year(price_index).join(
        yearly_totals, "release_year", "full"
    )
    filled = joined.fillna(0, ["release_count", "nominal_total"])
    return filled.withColumn("adjusted_total", col("nominal_total") * col("multiplier"))


def band_shifts(
    releases: DataFrame, current_index: DataFrame, other_index: DataFrame
) -> DataFrame:
    """Count releases per pair of bands to show how the labels would change under a different price index.

    The band is -1 for an out-of-range opening and null for a year missing from the index.
    """
    for name, price_index in {
        "band_index": current_index,
        "other_band_index": other_index,
    }.items():
        band = coalesce(
            settings.OPENING_BANDS.index("adjusted_opening"), lit(OUT_OF_BANDS)
        )
        adjusted = adjust_for_inflation(releases, price_index, "left")
        releases = adjusted.select(
            *releases.columns, when(isnotnull("multiplier"), band).alias(name)
        )
    return releases.groupBy("band_index", "other_band_index").agg(
        count("*").alias("release_count")
    )


def band_balance(films: DataFrame) -> DataFrame:
    """Return the count, share and mean opening of each band per release year. Out-of-range openings use band -1."""
    banded = with_band(films).fillna({"band_index": OUT_OF_BANDS})
    band_stats = banded.groupBy("release_year", "band_index").agg(
        count("*").alias("release_count"), avg("adjusted_opening").alias("mean_opening")
    )
    share = col("release_count") / F.sum("release_count").over(
        Window.partitionBy("release_year")
    )
    return band_stats.select(
        "release_year",
        "band_index",
        "release_count",
        share.alias("year_share"),
        "mean_opening",
    )


def opening_quantiles(
    films: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Approximate the quantiles of `adjusted_opening` per year, using mergeable sketches with a rank error of 0.1%."""
    quantiles = percentile_approx(
        "adjusted_opening", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    yearly_stats = films.groupBy("release_year").agg(
        count("*").alias("release_count"), quantiles.alias("quantiles")
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return yearly_stats.select(
        "*", explode(by_percentile).alias("quantile_pct", "approx_opening")
    ).select("release_year", "quantile_pct", "release_count", "approx_opening")
