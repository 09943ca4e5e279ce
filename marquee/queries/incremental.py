"""Tables built from an initial load of the film sheet and refreshed incrementally with later loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.incremental import (
    FilmCatalog,
    ProfileStore,
    merge_action,
    advance_profiles,
)
from marquee.plans.settings import SHEET_COLUMNS
from marquee.plans.talent import ROLE_KEY
from marquee.queries.common import (
    AS_OF,
    FILM_TABLES,
    export_folder,
    finite_sql,
    output_folder,
    read_films,
)
from marquee.queries.talent import MEASURES, PROFILE_TABLES, measures_sql
from marquee.sources.inputs import read_table
from marquee.sources.stored import Load

CUT_OFF = "2025-01-01 00:00:00"
LATER_TIMES = (datetime(2024, 9, 27, 12), datetime(2025, 6, 30, 12))

_INITIAL = Load("initial")
_REFRESH = Load("refresh")
_LOADS = {
    _INITIAL: f"loaded_at < TIMESTAMP_NTZ'{CUT_OFF}'",
    _REFRESH: f"loaded_at >= TIMESTAMP_NTZ'{CUT_OFF}'",
}
_MERGE_ACTION = f"""
    CASE WHEN min(loaded_at) >= TIMESTAMP '{CUT_OFF}' THEN 'inserted'
         WHEN max(loaded_at) < TIMESTAMP '{CUT_OFF}' THEN 'untouched' ELSE 'updated' END AS merge_action"""


def film_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both loads into the catalog, and return each film's latest row with the refresh's merge action."""
    releases = read_table(spark, data_dir, "releases")
    catalog = FilmCatalog(spark, output_folder(spark, "catalog"))
    for load, predicate in _LOADS.items():
        catalog.merge(releases.where(predicate), load)
    return catalog.films.read().select(
        "film_id", *SHEET_COLUMNS, "version_count", merge_action(_REFRESH)
    )


FILM_CATALOG_UPSERT_SQL = f"""
WITH totals AS (SELECT film_id, count(*) AS version_count, {_MERGE_ACTION} FROM releases GROUP BY 1)
SELECT film_id, row_id, title, release_date, genre, director, cast_list,
       {finite_sql("box_office_opening_day")} AS box_office_opening_day, version_count, merge_action
FROM releases JOIN totals USING (film_id)
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY loaded_at DESC, row_id DESC) = 1
"""


def profile_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored role profiles and their merge actions after a refresh that reads only new releases."""
    films = read_films(spark, data_dir)
    profile_store = ProfileStore(spark, output_folder(spark, "profile-store"), AS_OF)
    for load, predicate in _LOADS.items():
        profile_store.merge(films.where(predicate), load)
    return profile_store.read().select(*ROLE_KEY, *MEASURES, merge_action(_REFRESH))


PROFILE_INCREMENTAL_MERGE_SQL = f"""
WITH {PROFILE_TABLES}
SELECT * EXCLUDE (tier)
FROM profiles JOIN (SELECT role_name, person, {_MERGE_ACTION} FROM credits GROUP BY 1, 2) USING (role_name, person)
"""


def profile_roll_forward(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = LATER_TIMES
) -> DataFrame:
    """Return a snapshot of the role profiles at each later as-of time. Rolling forward reads only the profile store."""
    with export_folder(spark, "moving-profiles") as path:
        ProfileStore(spark, path, AS_OF).merge(read_films(spark, data_dir), _INITIAL)
        snapshots = {
            as_of.date(): advance_profiles(spark, path, as_of).read() for as_of in times
        }
    dated_dfs = (
        df.selectExpr(f"DATE'{day}' AS as_of_date", *ROLE_KEY, *MEASURES)
        for day, df in snapshots.items()
    )
    return reduce(DataFrame.union, dated_dfs)


PROFILE_ROLL_FORWARD_SQL = f"""
WITH {FILM_TABLES}
SELECT as_of_date, role_name, person, {measures_sql("as_of_date")}
FROM (SELECT *, unnest({[str(as_of.date()) for as_of in LATER_TIMES]}::DATE[]) AS as_of_date FROM credits)
GROUP BY 1, 2, 3
"""
