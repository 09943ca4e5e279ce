"""Incremental upserts into the film catalogue and the role profiles, without reprocessing earlier loads.

Audit columns record the load that inserted each row and the load that last updated it.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, nullif, struct

from marquee.functions.categories import first_match
from marquee.functions.values import finite_or_null
from marquee.operators.columns import alias_columns, select_columns
from marquee.operators.profiles import ACTIVE_DAYS
from marquee.operators.recency import RECENT
from marquee.plans.settings import SHEET_COLUMNS
from marquee.plans.talent import PROFILER, ROLE_KEY, explode_role_credits, with_tier
from marquee.session import run_concurrently
from marquee.sources.stored import Load, StoredTable

_VERSION_COLUMNS = (*SHEET_COLUMNS, "loaded_at")


def _load_id(load: Load) -> Column:
    return lit(f"{load.name}/{load.number}")


def _initial_audit_columns(load: Load) -> dict[str, Column]:
    return {"first_load": _load_id(load), "last_load": _load_id(load)}


def _merged_audit_columns(load: Load) -> dict[str, Column]:
    """Return aggregate expressions that merge the audit columns of a key's incoming row and its stored row, if any."""
    stored_first_load = F.max(nullif(col("first_load"), _load_id(load)))
    return {
        "first_load": coalesce(stored_first_load, _load_id(load)),
        "last_load": _load_id(load),
    }


def merge_action(load: Load) -> Column:
    """Classify each row as 'inserted', 'updated' or 'untouched' by the latest load."""
    actions = {
        "inserted": col("first_load") == _load_id(load),
        "updated": col("last_load") == _load_id(load),
    }
    return first_match(actions, "untouched").alias("merge_action")


class FilmCatalog:
    """Stores the latest record per `film_id` by `loaded_at`, breaking ties by the highest `row_id`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.films = StoredTable(spark, f"{path}/films")
        self.quarantine = StoredTable(spark, f"{path}/quarantine")

    def merge(self, sheet_rows: DataFrame, load: Load) -> None:
        """Upsert one load idempotently. Rows with a null `film_id` are quarantined."""
        versions = select_columns(sheet_rows, ["film_id", *_VERSION_COLUMNS]).where(
            "film_id IS NOT NULL"
        )
        versions = versions.withColumns(
            {
                "box_office_opening_day": finite_or_null("box_office_opening_day"),
                "version_count": lit(1),
            }
        )
        changes = self._current(versions, _initial_audit_columns(load))
        merge_versions = partial(self._current, stamps=_merged_audit_columns(load))
        run_concurrently(
            sheet_rows.sparkSession,
            [
                lambda: self.films.merge(changes, ["film_id"], merge_versions, load),
                lambda: self.quarantine.append(
                    sheet_rows.where("film_id IS NULL"), load
                ),
            ],
        )

    @staticmethod
    def _current(versions: DataFrame, stamps: dict[str, Column]) -> DataFrame:
        """Return the latest version of each film, with its version count and the audit columns in `stamps`.

        Uses an aggregation rather than a window, so each task shuffles only one version per film, even for hot keys.
        """
        latest = max_by(struct(*_VERSION_COLUMNS), struct("loaded_at", "row_id"))
        agg_exprs = {
            "latest": latest,
            "version_count": F.sum("version_count"),
            **stamps,
        }
        return (
            versions.groupBy("film_id")
            .agg(*alias_columns(agg_exprs))
            .select("film_id", "latest.*", "version_count", *stamps)
        )


class ProfileStore:
    """Stores role profiles and tiers at an as-of time that can be advanced.

    In addition to its measures, each profile keeps its ten latest releases, to merge late-arriving data in order, and
    its daily release counts, to recompute counts for any later as-of time.
    """

    def __init__(self, spark: SparkSession, path: str, as_of: datetime) -> None:
        self.table = StoredTable(spark, path, {"as_of": as_of.isoformat()})
        self.as_of = as_of

    @staticmethod
    def stored_as_of(spark: SparkSession, path: str) -> datetime | None:
        """Return the as-of time of the profiles at `path`, or None if there are no profiles."""
        as_of = StoredTable(spark, path).stored_settings().get("as_of")
        return datetime.fromisoformat(as_of) if as_of else None

    def merge(self, films: DataFrame, load: Load) -> None:
        """Merge one load of new, inflation-adjusted releases idempotently. Only affected profiles are written."""
        changes = with_tier(
            PROFILER.lasting_profiles(
                explode_role_credits(films), self.as_of
            ).withColumns(_initial_audit_columns(load))
        )
        self.table.merge(
            changes,
            ROLE_KEY,
            lambda df: with_tier(PROFILER.merge(df, _merged_audit_columns(load))),
            load,
        )

    def read(self) -> DataFrame:
        """Return the current profiles without their internal state columns."""
        return self.table.read().drop(RECENT, ACTIVE_DAYS)


def advance_profiles(spark: SparkSession, path: str, as_of: datetime) -> ProfileStore:
    """Advance the profiles to a later `as_of` using only the stored state. An unchanged `as_of` is a no-op."""
    current_as_of = ProfileStore.stored_as_of(spark, path)
    if current_as_of is None:
        raise FileNotFoundError(f"No profiles at {path}")
    if as_of < current_as_of:
        raise ValueError(
            f"The profiles at {path} stand at {current_as_of} and cannot move back to {as_of}"
        )
    profile_store = ProfileStore(spark, path, as_of)
    if as_of > current_as_of:
        profile_store.table.rewrite(lambda profiles: PROFILER.move(profiles, as_of))
    return profile_store
