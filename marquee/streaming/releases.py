"""Streaming jobs for film release ingestion and role profiles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from marquee.plans.incremental import ProfileStore
from marquee.plans.releases import (
    adjust_for_inflation,
    clean_releases,
    malformed_dates,
    with_band,
    with_people,
)
from marquee.sources.stored import Load
from marquee.streaming.sinks import RunningJob, append_to_parquet, for_each_load


def start_release_ingest(
    sheet: DataFrame, price_index: DataFrame, output: str, every: str | None = None
) -> RunningJob:
    """Append cleaned, inflation-adjusted, labelled rows to `releases` and rows with malformed dates to `quarantine`."""
    labelled_df = with_band(
        with_people(adjust_for_inflation(clean_releases(sheet), price_index))
    )
    releases_job = append_to_parquet(labelled_df, output, "releases", every)
    quarantine_job = append_to_parquet(
        malformed_dates(sheet), output, "quarantine", every
    )
    return RunningJob(
        [*releases_job.queries, *quarantine_job.queries], releases_job.read
    )


def start_role_profiles(
    sheet: DataFrame,
    price_index: DataFrame,
    as_of: datetime,
    output: str,
    every: str | None = None,
) -> RunningJob:
    """Maintain the `profiles` table. Recency is based on release date, so films may arrive out of order."""
    path = f"{output}/profiles"
    films = adjust_for_inflation(clean_releases(sheet), price_index)
    profile_inputs = films.select(
        "row_id", "release_date", "director", "cast_list", "adjusted_opening"
    )

    def merge_batch(batch_df: DataFrame, load: Load) -> None:
        ProfileStore(batch_df.sparkSession, path, as_of).merge(batch_df, load)

    return RunningJob(
        [for_each_load(profile_inputs, output, merge_batch, every)],
        ProfileStore(sheet.sparkSession, path, as_of).read,
    )
