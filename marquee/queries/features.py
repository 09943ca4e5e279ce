"""Queries for the feature table, its fitted encodings and scaler, and the features of planned releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.drift import measure_drift
from marquee.plans import features, settings
from marquee.plans.features import PROFILE_COLUMNS, TIER_COLUMNS, FeatureSpace
from marquee.plans.settings import MODEL_FEATURES, MONEY_FEATURES, ROLES
from marquee.plans.talent import stage_for_profiles
from marquee.queries.common import (
    AS_OF,
    date_sql,
    export_folder,
    item_sql,
    read_films,
    write_output_table,
)
from marquee.queries.releases import CALENDAR_PARTS_SQL, GENRE_FLAGS_SQL
from marquee.queries.talent import MEASURES, PROFILE_TABLES, profile_joins_sql
from marquee.sources.folders import HIGH_COMPRESSION_CODEC, stage
from marquee.sources.inputs import read_table

_TIER_CODES = ", ".join(
    f"(dense_rank() OVER (ORDER BY {role}_tier) - 1)::INT AS {role}_tier_code"
    for role in ROLES
)
_MOMENTS = " UNION ALL ".join(
    f"SELECT '{name}' AS feature_name, count(*) AS row_count, avg({name}) AS mean_value,"
    f" if(min({name}) = max({name}), 0, stddev_pop({name})) AS std_value FROM attached"
    for name in MONEY_FEATURES
)


def _scaled_sql(name: str) -> str:
    moments = f"FROM moments WHERE feature_name = '{name}'"
    return f"coalesce(({name} - (SELECT mean_value {moments})) / (SELECT nullif(std_value, 0) {moments}), 0) AS {name}"


_FEATURE_TABLES = f"""{PROFILE_TABLES},
moments AS ({_MOMENTS}),
features AS (
    SELECT * REPLACE ({", ".join(map(_scaled_sql, MONEY_FEATURES))}),
           {CALENDAR_PARTS_SQL}, {_TIER_CODES}, {GENRE_FLAGS_SQL}
    FROM attached)"""


def _feature_table(spark: SparkSession, data_dir: str, *unused: str) -> DataFrame:
    films = stage(
        read_films(spark, data_dir).drop("loaded_at", *unused),
        "films",
        HIGH_COMPRESSION_CODEC,
    )
    return FeatureSpace.fit(films, AS_OF).feature_table(films)


def release_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full feature table: source columns, profiles with scaled revenue, tiers, flags and label."""
    return write_output_table(_feature_table(spark, data_dir), "features")


RELEASE_FEATURE_BUILD_SQL = f"""
WITH {_FEATURE_TABLES}
SELECT row_id, title, release_date, director, cast_list, box_office_opening_day, release_year, multiplier,
       adjusted_opening, cast_1, cast_2, cast_3,
       {", ".join([*settings.CALENDAR_FEATURES, *PROFILE_COLUMNS, *TIER_COLUMNS, *settings.GENRE_FEATURES])},
       opening_band
FROM features
"""


def tier_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiers for each release's four roles, with integer encodings fitted on the data."""
    return features.film_tiers(stage_for_profiles(read_films(spark, data_dir))).select(
        "row_id", *TIER_COLUMNS
    )


TIER_CODES_SQL = f"""
WITH {PROFILE_TABLES} SELECT row_id, cast_1_tier, cast_2_tier, cast_3_tier, dir_tier, {_TIER_CODES} FROM attached
"""


def scaler_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the scaler statistics for the 20 revenue features."""
    return write_output_table(
        FeatureSpace.fit(read_films(spark, data_dir), AS_OF).scaler.to_table(spark),
        "scaling",
    )


SCALER_MOMENTS_SQL = f"WITH {PROFILE_TABLES} {_MOMENTS}"


def training_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 51 features and the label of each labelled release as gzipped CSV, and read them back."""
    features_df = _feature_table(spark, data_dir, "title", "box_office_opening_day")
    with export_folder(spark, "export") as folder:
        return features.export_training_matrix(
            features_df, f"{folder}/training_matrix.csv", compression="gzip"
        )[0]


TRAINING_MATRIX_EXPORT_SQL = f"""
WITH {_FEATURE_TABLES}
SELECT row_id, {", ".join(MODEL_FEATURES)}, opening_band FROM features WHERE opening_band IS NOT NULL
"""


def planned_release_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 51 features for planned releases, using the profiles and scaler fitted on past releases."""
    planned_df = features.parse_plans(read_table(spark, data_dir, "planned_releases"))
    return FeatureSpace.fit(read_films(spark, data_dir), AS_OF).plan_features(
        planned_df
    )


PLANNED_RELEASE_FEATURES_SQL = f"""
WITH {_FEATURE_TABLES},
plans AS (
    SELECT DISTINCT plan_id, {date_sql("p.release_date")} AS release_date, genre, {item_sql("cast_list", 1)} AS cast_1,
           {item_sql("cast_list", 2)} AS cast_2, {item_sql("cast_list", 3)} AS cast_3, {item_sql("director", 1)} AS dir
    FROM planned_releases p WHERE genre IS NOT NULL AND director IS NOT NULL AND cast_list IS NOT NULL),
looked_up AS (
    SELECT plans.*, {", ".join(f"{role}_profile.{name} AS {role}_{name}" for role in ROLES for name in MEASURES)}
    FROM plans {profile_joins_sql("plans", "LEFT")} WHERE release_date IS NOT NULL)
SELECT plan_id, {CALENDAR_PARTS_SQL}, {", ".join(f"coalesce({name}, 0) AS {name}" for name in settings.COUNT_FEATURES)},
       {", ".join(map(_scaled_sql, MONEY_FEATURES))}, {GENRE_FLAGS_SQL}
FROM looked_up
"""


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between labelled releases and planned releases."""
    films = stage(read_films(spark, data_dir).drop("title", "loaded_at"), "films")
    feature_space = FeatureSpace.fit(films, AS_OF)
    train_df = feature_space.feature_table(films).where(f"{settings.LABEL} IS NOT NULL")
    planned_df = feature_space.plan_features(
        features.parse_plans(read_table(spark, data_dir, "planned_releases"))
    )
    return measure_drift(train_df, planned_df, MODEL_FEATURES).withColumnRenamed(
        "new_count", "planned_count"
    )


_NAMES = f"unnest({list(MODEL_FEATURES)}) AS feature_name"
_CELLS = f"{_NAMES}, round(unnest([{', '.join(MODEL_FEATURES)}]::DOUBLE[]), 6) AS x"
FEATURE_DRIFT_REPORT_SQL = f"""
WITH cells AS (
    SELECT {_CELLS}, 1 AS training, 0 AS planned FROM ({TRAINING_MATRIX_EXPORT_SQL})
    UNION ALL SELECT {_CELLS}, 0, 1 FROM ({PLANNED_RELEASE_FEATURES_SQL})),
shares AS (
    SELECT *, min(x) FILTER (training = 1) OVER feature AS low, max(x) FILTER (training = 1) OVER feature AS high,
           sum(training) OVER up_to / nullif(sum(training) OVER feature, 0)
           - sum(planned) OVER up_to / nullif(sum(planned) OVER feature, 0) AS gap
    FROM cells WINDOW feature AS (PARTITION BY feature_name), up_to AS (PARTITION BY feature_name ORDER BY x))
SELECT feature_name, coalesce(sum(training), 0)::BIGINT AS training_count,
       coalesce(sum(planned), 0)::BIGINT AS planned_count,
       min(low) FILTER (gap IS NOT NULL) AS training_min, max(high) FILTER (gap IS NOT NULL) AS training_max,
       (sum(if(x < low, planned, 0)) FILTER (gap IS NOT NULL))::BIGINT AS below_count,
       (sum(if(x > high, planned, 0)) FILTER (gap IS NOT NULL))::BIGINT AS above_count, max(abs(gap)) AS drift_distance
FROM (SELECT {_NAMES}) LEFT JOIN shares USING (feature_name) GROUP BY 1
"""
