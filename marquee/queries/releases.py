"""Data cleaning, feature and profiling queries for the film releases table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from marquee.functions.lists import first_item
from marquee.operators.columns import count_duplicates
from marquee.operators.encoding import encode, fit_vocabulary, one_hot_array
from marquee.plans import releases, settings
from marquee.queries.common import (
    AS_OF,
    FILM_TABLES,
    date_sql,
    item_sql,
    output_folder,
    read_clean_releases,
    read_films,
    write_output_table,
)
from marquee.sources.inputs import read_table


def release_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete releases with parsed dates, and quarantine rows with a malformed date."""
    raw_df = read_table(spark, data_dir, "releases")
    return releases.clean_and_quarantine(
        raw_df, output_folder(spark, "quarantine")
    ).select(*settings.SHEET_COLUMNS)


RELEASE_CLEANING_SQL = f"WITH {FILM_TABLES} SELECT * EXCLUDE (loaded_at) FROM clean"


def release_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows dropped at each stage of the feature pipeline and the rows that reach training."""
    return releases.count_rows_by_drop_stage(
        read_table(spark, data_dir, "releases"),
        read_table(spark, data_dir, "price_index"),
    )


RELEASE_ATTRITION_SQL = f"""
WITH staged AS (
    SELECT CASE WHEN release_date IS NOT NULL AND {date_sql("release_date")} IS NULL THEN 1
                WHEN isfinite(box_office_opening_day) IS NOT TRUE OR cast_list IS NULL THEN 2
                WHEN title IS NULL OR release_date IS NULL OR genre IS NULL OR director IS NULL THEN 3
                WHEN multiplier IS NULL THEN 4
                WHEN contains(director, ',') THEN 5
                WHEN box_office_opening_day * multiplier NOT BETWEEN 0 AND 700e6 THEN 6
                ELSE 7 END AS stage_no
    FROM releases LEFT JOIN price_index ON index_year = year({date_sql("release_date")})),
outcomes AS (
    SELECT unnest(['bad_date', 'no_revenue_or_cast', 'other_missing', 'year_not_indexed', 'co_directed', 'no_band',
                   'trainable']) AS outcome, unnest(range(1, 8))::INT AS stage_no)
SELECT outcome, stage_no, count(staged.stage_no) AS row_count
FROM outcomes LEFT JOIN staged USING (stage_no) GROUP BY ALL
"""


def adjusted_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete release's opening-day revenue, adjusted for inflation to the base year."""
    return read_films(spark, data_dir).select(
        "row_id",
        "release_date",
        "release_year",
        "box_office_opening_day",
        "multiplier",
        "adjusted_opening",
    )


ADJUSTED_OPENINGS_SQL = f"""
WITH {FILM_TABLES}
SELECT row_id, release_date, release_year, box_office_opening_day, multiplier, adjusted_opening FROM films
"""


def price_index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nominal and inflation-adjusted revenue by year, showing which years the price index does not cover."""
    return releases.index_coverage(
        read_clean_releases(spark, data_dir), read_table(spark, data_dir, "price_index")
    )


PRICE_INDEX_COVERAGE_SQL = f"""
WITH {FILM_TABLES}
SELECT coalesce(year(release_date), index_year)::INT AS release_year, multiplier, count(row_id) AS release_count,
       coalesce(sum(box_office_opening_day), 0) AS nominal_total, nominal_total * multiplier AS adjusted_total
FROM clean FULL JOIN price_index ON index_year = year(release_date) GROUP BY 1, 2
"""


def price_index_band_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the releases that would change band if the built-in price index replaced the supplied one."""
    supplied_index_df = read_table(spark, data_dir, "price_index")
    built_in_index_df = releases.built_in_price_index(spark)
    return releases.band_shifts(
        read_clean_releases(spark, data_dir), supplied_index_df, built_in_index_df
    )


PRICE_INDEX_BAND_SHIFTS_SQL = f"""
WITH {FILM_TABLES},
amounts AS (
    SELECT box_office_opening_day * multiplier AS supplied,
           box_office_opening_day * CASE WHEN year(release_date) >= 1980
               THEN ({list(settings.PRICE_MULTIPLIERS)}::DOUBLE[])[year(release_date) - 1979] END AS built_in
    FROM clean LEFT JOIN price_index ON index_year = year(release_date))
SELECT CASE WHEN supplied NOT BETWEEN 0 AND 700e6 THEN -1
            ELSE (SELECT min(band_index) FROM bands WHERE supplied <= high) END AS band_index,
       CASE WHEN built_in NOT BETWEEN 0 AND 700e6 THEN -1
            ELSE (SELECT min(band_index) FROM bands WHERE built_in <= high) END AS other_band_index,
       count(*) AS release_count
FROM amounts GROUP BY 1, 2
"""


def billing_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top-billed actors, first director and first two genres from each raw release row."""
    slots_df = releases.with_genre_slots(
        releases.with_people(read_table(spark, data_dir, "releases"))
    )
    return slots_df.select(
        "row_id", *settings.PERSON_COLUMNS.values(), "genre_1", "genre_2"
    )


BILLING_SLOTS_SQL = f"""
SELECT row_id, {item_sql("cast_list", 1)} AS cast_1, {item_sql("cast_list", 2)} AS cast_2,
       {item_sql("cast_list", 3)} AS cast_3, {item_sql("director", 1)} AS first_director,
       {item_sql("genre", 1)} AS genre_1, {item_sql("genre", 2)} AS genre_2
FROM releases
"""


def genre_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten genre indicator columns for each raw release row."""
    return releases.with_genre_flags(read_table(spark, data_dir, "releases")).select(
        "row_id", *settings.GENRE_FEATURES
    )


GENRE_FLAGS_SQL = ", ".join(
    f"({item_sql('genre', slot)} {predicate})::INT AS genre_{slot}_{name}"
    for slot, action_genres in ((1, "'Action'"), (2, "'Action', 'War'"))
    for name, predicate in {
        "action": f"IN ({action_genres})",
        "crime": "= 'Crime'",
        "comedy": "= 'Comedy'",
        "drama": "= 'Drama'",
        "others": f"NOT IN ({action_genres}, 'Crime', 'Comedy', 'Drama')",
    }.items()
)
GENRE_INDICATORS_SQL = f"SELECT row_id, {GENRE_FLAGS_SQL} FROM releases"


def observed_genre_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each raw release row's first genre, and save the vocabulary fitted on those rows."""
    first_genre = when(isnotnull("genre"), first_item("genre")).alias("first_genre")
    genres_df = read_table(spark, data_dir, "releases").select("row_id", first_genre)
    vocabulary_df = write_output_table(
        fit_vocabulary(genres_df, "first_genre"), "genre-vocabulary"
    )
    encoded_df = encode(genres_df, "first_genre", vocabulary_df, "genre_code", "row_id")
    return encoded_df.withColumn(
        "indicators", one_hot_array("genre_code", vocabulary_df.count())
    )


OBSERVED_GENRE_ENCODING_SQL = """
WITH genres AS (SELECT row_id, trim(string_split(genre, ',')[1], ' ') AS first_genre FROM releases),
vocabulary AS (SELECT coalesce(list_sort(list_distinct(list(first_genre))), []) AS known FROM genres)
SELECT row_id, first_genre, (list_position(known, first_genre) - 1)::INT AS genre_code,
       [(entry IS NOT DISTINCT FROM first_genre)::INT FOR entry IN known] AS indicators
FROM (SELECT *, (SELECT known FROM vocabulary) AS known FROM genres)
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw release row's date validation status, plus calendar features for valid dates."""
    dates_df = releases.describe_dates(read_table(spark, data_dir, "releases"), AS_OF)
    return dates_df.select(
        "row_id",
        "date_status",
        "release_date",
        "release_year",
        *settings.CALENDAR_FEATURES,
    )


CALENDAR_PARTS_SQL = f"""
    ({AS_OF.year} - year(release_date))::INT AS year_since_release, month(release_date)::INT AS month_of_year,
    day(release_date)::INT AS day_of_month"""
CALENDAR_FEATURES_SQL = f"""
SELECT row_id, CASE WHEN text IS NULL THEN 'missing' WHEN release_date IS NULL THEN 'malformed' ELSE 'valid' END
           AS date_status, release_date, year(release_date)::INT AS release_year, {CALENDAR_PARTS_SQL}
FROM (SELECT row_id, r.release_date AS text, {date_sql("r.release_date")} AS release_date FROM releases r)
"""


def opening_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each release's adjusted opening revenue into a band, the model's target label."""
    labelled_df = releases.with_band(read_films(spark, data_dir))
    return labelled_df.select(
        "row_id", "adjusted_opening", "band_index", settings.LABEL
    )


OPENING_BANDS_SQL = f"WITH {FILM_TABLES} SELECT row_id, adjusted_opening, band_index, opening_band FROM films"


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and duplicate rows in the cleaned releases, ignoring IDs and load time."""
    return count_duplicates(
        read_clean_releases(spark, data_dir)
        .select(*settings.SHEET_COLUMNS)
        .drop("row_id")
    )


DUPLICATE_SUMMARY_SQL = f"""
WITH {FILM_TABLES},
copies AS (
    SELECT count(*) AS n FROM clean GROUP BY title, release_date, genre, director, cast_list, box_office_opening_day)
SELECT coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_count,
       row_count - distinct_count AS duplicate_count, count(*) FILTER (n > 1) AS repeated_groups
FROM copies
"""


def band_balance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of revenue bands for each release year."""
    return releases.band_balance(read_films(spark, data_dir))


BAND_BALANCE_BY_YEAR_SQL = f"""
WITH {FILM_TABLES}
SELECT release_year, coalesce(band_index, -1) AS band_index, count(*) AS release_count,
       count(*) / sum(count(*)) OVER (PARTITION BY release_year) AS year_share, avg(adjusted_opening) AS mean_opening
FROM films GROUP BY 1, 2
"""


def approx_opening_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly quantiles of adjusted opening revenue, for checking band and tier thresholds."""
    return releases.opening_quantiles(read_films(spark, data_dir))
