"""Historical profiles of actors and directors. `films` are cleaned releases with an `adjusted_opening`.

A person has a separate history in each role. Films without a second or third actor all share the person '', which
makes that the hottest key in every job in this module.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    nullif,
    struct,
    when,
)

from marquee.functions.categories import assign_tier
from marquee.functions.lists import distinct_items, first_item
from marquee.operators.columns import prefix_columns, select_columns, with_columns_once
from marquee.operators.profiles import LIFETIME_COUNT, Profiler
from marquee.operators.skew import HotKeys, salted_join
from marquee.plans import settings
from marquee.plans.releases import OUT_OF_BANDS, is_codirected, with_band, with_people
from marquee.plans.settings import DIRECTOR_ROLE, PERSON_COLUMNS, ROLES
from marquee.sources.folders import stage

ROLE_KEY = ("role_name", "person")
PROFILER = Profiler(
    keys=ROLE_KEY, date="release_date", value="adjusted_opening", id="row_id"
)
_TIER_PROFILER = replace(PROFILER, mean_spans=(3,), year_spans=())

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def explode_role_credits(films: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Unpivot to one row per film and role, with `role_name` and `person`, to profile all roles in one pass."""
    stack_args = ", ".join(f"'{role}', {PERSON_COLUMNS[role]}" for role in roles)
    return with_people(films).selectExpr(
        "*", f"stack({len(roles)}, {stack_args}) AS (role_name, person)"
    )


def build_role_profiles(
    films: DataFrame,
    as_of: datetime,
    extra_aggs: Mapping[str, Column] | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute the twelve profile measures for each person and role."""
    return PROFILER.profiles(explode_role_credits(films), as_of, extra_aggs, hot_keys)


def latest_releases(films: DataFrame) -> DataFrame:
    """Return the ten latest releases for each person and role, ranked by `recency_rank`."""
    credits = explode_role_credits(films).select(
        *ROLE_KEY, "row_id", "release_date", "adjusted_opening"
    )
    return PROFILER.latest(credits, "recency_rank")


def with_tier(profiles: DataFrame) -> DataFrame:
    """Add a `tier` column to unscaled profiles, using the thresholds for each role."""
    cast_tier, director_tier = (
        assign_tier("last_3_mean", LIFETIME_COUNT, rules, settings.LOWEST_TIER)
        for rules in (settings.CAST_TIERS, settings.DIRECTOR_TIERS)
    )
    return profiles.withColumn(
        "tier",
        when(col("role_name") == DIRECTOR_ROLE, director_tier).otherwise(cast_tier),
    )


def compute_tiers(
    films: DataFrame, extra_aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute the tier for each person and role, with its two underlying measures and any `extra_aggs`."""
    # Tiers use no yearly counts, so the as-of time has no effect.
    profiles = _TIER_PROFILER.profiles(
        explode_role_credits(films), datetime.max, extra_aggs
    )
    return with_tier(profiles).select(
        *ROLE_KEY, "last_3_mean", LIFETIME_COUNT, "tier", *(extra_aggs or ())
    )


def join_profiles(
    films: DataFrame,
    profiles: DataFrame,
    hot_keys: HotKeys,
    id_column: str = "row_id",
    roles: Sequence[str] = ROLES,
) -> DataFrame:
    """Add each film's person columns and role-prefixed profile columns, which are null if no profile matches.

    Profiles are joined once for all roles, to a narrow projection of the credits. Film rows are shuffled once, by id.
    """
    profile = struct(
        *(name for name in profiles.columns if name not in ROLE_KEY)
    ).alias("profile")
    credits = explode_role_credits(films, roles).select(id_column, *ROLE_KEY)
    joined_df = salted_join(
        credits, profiles.select(*ROLE_KEY, profile), ROLE_KEY, hot_keys, id_column
    ).drop("person")
    role_aggs = (
        first(when(col("role_name") == role, col("profile")), True).alias(role)
        for role in roles
    )
    # A film's credits never share a task, so partial aggregation before the shuffle would not help.
    pivoted_df = joined_df.repartition(id_column).groupBy(id_column).agg(*role_aggs)
    for role in roles:
        other_cols = [name for name in pivoted_df.columns if name != role]
        pivoted_df = prefix_columns(
            pivoted_df.select(*other_cols, f"{role}.*"), role, exclude=other_cols
        )
    # Extract the person columns after the join to avoid shuffling each name twice.
    columns = dict.fromkeys(
        [id_column, *with_people(films).columns, *pivoted_df.columns]
    )
    return select_columns(
        with_people(films.join(pivoted_df, id_column, "left")), list(columns)
    )


def find_hot_person_keys(profiles: DataFrame) -> HotKeys:
    """Find the skewed (role, person) keys that have too many films for a single join task."""
    return HotKeys.from_counts(profiles, ROLE_KEY, LIFETIME_COUNT)


def stage_for_profiles(films: DataFrame) -> DataFrame:
    """Stage the columns needed for profiles, so that repeated scans do not redo the cleaning and parsing."""
    return stage(
        films.select(
            "row_id", "release_date", "director", "cast_list", "adjusted_opening"
        ),
        "films",
    )


def films_with_profiles(films: DataFrame, as_of: datetime) -> DataFrame:
    """Join single-director films to their four role profiles. Co-directed films only contribute to the profiles."""
    profiles = stage(build_role_profiles(films, as_of), "profiles")
    return join_profiles(
        films.where(~is_codirected()), profiles, find_hot_person_keys(profiles)
    )


def codirected_films_with_profiles(films: DataFrame, as_of: datetime) -> DataFrame:
    """Join co-directed films to the profile and tier of their first director."""
    directors = stage(
        with_tier(
            PROFILER.profiles(explode_role_credits(films, [DIRECTOR_ROLE]), as_of)
        ),
        "directors",
    )
    return join_profiles(
        films.where(is_codirected()),
        directors,
        find_hot_person_keys(directors),
        roles=[DIRECTOR_ROLE],
    )


def build_point_in_time_profiles(films: DataFrame) -> DataFrame:
    """Compute the person's profile for each film and role, using only history before the release date."""
    return PROFILER.before_each_event(explode_role_credits(films))


def tiers_by_year(films: DataFrame) -> DataFrame:
    """Return each person's year-end tier and previous tier for every year in which they had a release."""
    yearly_tiers = with_tier(
        _TIER_PROFILER.at_period_ends(explode_role_credits(films), "release_year")
    )
    previous_tier = lag("tier").over(_TIER_PROFILER.in_order_of("release_year"))
    return yearly_tiers.select(
        *ROLE_KEY,
        "release_year",
        LIFETIME_COUNT,
        "last_3_mean",
        "tier",
        previous_tier.alias("previous_tier"),
    )


def build_actor_profiles(films: DataFrame, as_of: datetime) -> DataFrame:
    """Build one profile per actor across all billing positions, including a count of lead roles."""
    films_with_lead = films.withColumn("lead", first_item("cast_list"))
    credits = films_with_lead.withColumn("person", explode(distinct_items("cast_list")))
    extra_aggs = {"lead_count": count_if(col("person") == col("lead"))}
    return replace(PROFILER, keys=("person",)).profiles(credits, as_of, extra_aggs)


def count_by_tier_and_band(films: DataFrame) -> DataFrame:
    """Count single-director films and their people by role, tier and band (-1 if out of range).

    Each person's band counts are aggregated in the same pass as their tier, which avoids a join back to the films.
    """
    bands = range(OUT_OF_BANDS, len(settings.OPENING_BANDS.labels))
    band_index = when(~is_codirected(), coalesce("band_index", lit(OUT_OF_BANDS)))
    band_counts = expr(
        f"map({', '.join(f'{band}, count_if(band_index = {band})' for band in bands)})"
    )
    tiers = compute_tiers(
        with_columns_once(with_band(films), {"band_index": band_index}),
        {"by_band": band_counts},
    )
    counts_df = (
        tiers.select(
            "role_name", "tier", explode("by_band").alias("band_index", "films")
        )
        .where("films > 0")
        .groupBy("role_name", "tier", "band_index")
        .agg(F.sum("films").alias("release_count"), count("*").alias("person_count"))
    )
    tier_total = F.sum("release_count").over(Window.partitionBy("role_name", "tier"))
    return counts_df.withColumn("tier_share", col("release_count") / tier_total)


def approx_distinct_people(films: DataFrame) -> DataFrame:
    """Estimate the yearly and cumulative number of distinct names per role.

    Only one HyperLogLog sketch per role and year is shuffled; the cumulative count comes from their union.
    """

    def aggregate_role(role: str) -> Column:
        name = nullif(col(PERSON_COLUMNS[role]), lit(""))
        sketch = hll_sketch_agg(name, _DISTINCT_SKETCH_BITS)
        return struct(
            lit(role).alias("role_name"),
            count(name).alias("credit_count"),
            sketch.alias("sketch"),
        )

    yearly_df = (
        with_people(films)
        .groupBy("release_year")
        .agg(array(*map(aggregate_role, ROLES)).alias("roles"))
    )
    cumulative_window = Window.partitionBy("role_name").orderBy("release_year")
    return (
        yearly_df.select("release_year", inline("roles"))
        .where("credit_count > 0")
        .select(
            "role_name",
            "release_year",
            "credit_count",
            hll_sketch_estimate("sketch").alias("approx_people"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "approx_people_to_date"
            ),
        )
    )
