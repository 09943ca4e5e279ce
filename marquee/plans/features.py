"""Feature engineering: builds the model's 51 input features for historical and planned releases."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from marquee.functions.categories import category_code
from marquee.functions.dates import calendar_parts, parse_date
from marquee.models.bundle import Bundle
from marquee.operators.columns import drop_incomplete, select_columns, with_columns_once
from marquee.operators.scaling import Scaler
from marquee.operators.skew import HotKeys
from marquee.plans import settings, talent
from marquee.plans.releases import is_codirected, with_band, with_genre_flags
from marquee.plans.settings import LABEL, MODEL_FEATURES, ROLES
from marquee.sources.csv_files import read_typed_csv, write_csv
from marquee.sources.folders import HIGH_COMPRESSION_CODEC, stage

log = logging.getLogger(__name__)

PLAN_COLUMNS = ("plan_id", "release_date", "genre", "director", "cast_list")
PROFILE_COLUMNS = tuple(
    f"{role}_{measure}" for role in ROLES for measure in talent.PROFILER.measures
)
TIER_COLUMNS = (
    *(f"{role}_tier" for role in ROLES),
    *(f"{role}_tier_code" for role in ROLES),
)

_TABLE_ROWS = "table_rows"


def _in_feature_table(keep_codirected: bool) -> Column:
    return lit(True) if keep_codirected else ~is_codirected()


def weighted_profiles(
    films: DataFrame, as_of: datetime, keep_codirected: bool = False
) -> DataFrame:
    """Build role profiles, each weighted by the number of feature table rows that reference it.

    The weights allow feature table statistics to be fitted on the profiles without joining them to the films.
    """
    flagged_films = films.withColumn("_gets_a_row", _in_feature_table(keep_codirected))
    hot_keys = HotKeys.from_rows(talent.explode_role_credits(films), talent.ROLE_KEY)
    return talent.build_role_profiles(
        flagged_films, as_of, {_TABLE_ROWS: count_if("_gets_a_row")}, hot_keys
    )


def with_tier_codes(profiles: DataFrame) -> DataFrame:
    """Add `tier` and `tier_code` (its index among the role's tiers in the feature table) to weighted profiles."""
    tiered = talent.with_tier(profiles)
    role_tiers = sorted(
        tiered.where(col(_TABLE_ROWS) > 0)
        .select("role_name", "tier")
        .distinct()
        .collect()
    )
    codes = [
        when(
            col("role_name") == role,
            category_code("tier", [tier for name, tier in role_tiers if name == role]),
        )
        for role in ROLES
    ]
    return tiered.withColumn("tier_code", coalesce(*codes))


def film_tiers(films: DataFrame) -> DataFrame:
    """Return single-director films with the tier and tier code for each of their four roles."""
    tiers = stage(
        talent.compute_tiers(films, {_TABLE_ROWS: count_if(~is_codirected())}), "tiers"
    )
    return talent.join_profiles(
        films.where(~is_codirected()),
        with_tier_codes(tiers),
        talent.find_hot_person_keys(tiers),
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Feature engineering state that is fitted on historical releases and reused at scoring time."""

    profiles: DataFrame
    scaler: Scaler
    as_of: datetime
    keep_codirected: bool = False

    @classmethod
    def fit(
        cls, films: DataFrame, as_of: datetime, keep_codirected: bool = False
    ) -> FeatureSpace:
        """Build all role profiles and fit the scaler for the 20 monetary features.

        Co-directed films always contribute to the profiles, but appear in the feature table only if `keep_codirected`.
        """
        profiles = stage(
            weighted_profiles(films, as_of, keep_codirected),
            "profiles",
            HIGH_COMPRESSION_CODEC,
        )
        return cls.from_profiles(profiles, as_of, keep_codirected)

    @classmethod
    def from_profiles(
        cls, profiles: DataFrame, as_of: datetime, keep_codirected: bool = False
    ) -> FeatureSpace:
        """Fit the scaler on the materialized output of `weighted_profiles`."""
        role_measure_exprs = (
            f"if(role_name = '{role}', {measure}, NULL) AS {role}_{measure}"
            for role in ROLES
            for measure in settings.MONEY_MEASURES
        )
        scaler = Scaler.fit(
            profiles.selectExpr(_TABLE_ROWS, *role_measure_exprs),
            list(settings.MONEY_FEATURES),
            _TABLE_ROWS,
        )
        return cls(profiles, scaler, as_of, keep_codirected)

    @classmethod
    def from_bundle(cls, bundle: Bundle) -> FeatureSpace:
        """Load the feature space saved in a model bundle."""
        if "profiles" not in bundle.tables:
            raise ValueError(
                "The model was saved without the profiles and scaling that it was trained on"
            )
        scaler = Scaler.from_table(bundle.tables["scaling"])
        as_of = datetime.fromisoformat(bundle.notes["as_of"])
        return cls(
            bundle.tables["profiles"], scaler, as_of, bundle.notes["keep_codirected"]
        )

    def add_to(self, bundle: Bundle) -> Bundle:
        """Return a copy of the bundle that includes this feature space."""
        tables = {
            "profiles": self.profiles,
            "scaling": self.scaler.to_table(self.profiles.sparkSession),
        }
        metadata = {
            "as_of": self.as_of.isoformat(),
            "keep_codirected": self.keep_codirected,
        }
        return Bundle(
            bundle.forest,
            bundle.holdout,
            {**bundle.tables, **tables},
            {**bundle.notes, **metadata},
        )

    def feature_table(self, films: DataFrame) -> DataFrame:
        """Add profile, tier, calendar and genre features and the label to the films this space was fitted on.

        A film's profiles include the film itself and later releases. This target leakage means that accuracy on this
        table overstates forecast performance. Use `marquee.plans.backtest` to measure that.
        """
        profiles = with_tier_codes(self.profiles).drop(_TABLE_ROWS)
        eligible_films = films.where(_in_feature_table(self.keep_codirected))
        joined = talent.join_profiles(
            eligible_films, profiles, talent.find_hot_person_keys(self.profiles)
        )
        base_columns = [name for name in films.columns if name != "genre"]
        derived_columns = [
            *settings.CAST_ROLES,
            *settings.CALENDAR_FEATURES,
            *PROFILE_COLUMNS,
            *TIER_COLUMNS,
        ]
        return select_columns(
            with_band(self._finish(joined)),
            [*base_columns, *derived_columns, *settings.GENRE_FEATURES, LABEL],
        )

    def plan_features(self, plans: DataFrame) -> DataFrame:
        """Return `plan_id` and model features for complete `parse_plans` rows. Missing profiles are zero-filled."""
        complete_plans = drop_incomplete(plans, PLAN_COLUMNS)
        hot_keys = HotKeys.from_rows(
            talent.explode_role_credits(complete_plans), talent.ROLE_KEY
        )
        joined = talent.join_profiles(
            complete_plans, self.profiles.drop(_TABLE_ROWS), hot_keys, "plan_id"
        )
        return select_columns(
            self._finish(joined), ["plan_id", *MODEL_FEATURES]
        ).fillna(0)

    def _finish(self, films_with_profiles: DataFrame) -> DataFrame:
        scaled = self.scaler.transform(films_with_profiles)
        return with_genre_flags(scaled).withColumns(
            calendar_parts("release_date", self.as_of)
        )


def parse_plans(planned_releases: DataFrame) -> DataFrame:
    """Deduplicate planned releases and parse their dates. The result is staged because it is scanned several times."""
    plans = select_columns(planned_releases, PLAN_COLUMNS).distinct()
    return stage(
        with_columns_once(plans, {"release_date": parse_date("release_date")}), "plans"
    )


def export_training_matrix(
    feature_table: DataFrame,
    path: str,
    id_column: str = "row_id",
    compression: str | None = None,
) -> tuple[DataFrame, int]:
    """Write the id, features and label of labelled rows as CSV with a header and optional `compression` (e.g. gzip).

    Returns the rows read back with their declared schema, and the number of unlabelled rows excluded.
    """
    matrix = select_columns(feature_table, [id_column, *MODEL_FEATURES, LABEL])
    observation = Observation()
    observed_matrix = matrix.observe(
        observation, count_if(isnull(LABEL)).alias("unlabelled")
    )
    write_csv(observed_matrix.where(isnotnull(LABEL)), path, compression)
    unlabelled_count = observation.get.get("unlabelled", 0)
    log.info(
        "Wrote the training matrix to %s, without %d unlabelled rows",
        path,
        unlabelled_count,
    )
    return read_typed_csv(matrix.sparkSession, path, matrix.schema), unlabelled_count
