"""Entity profiles built from dated events: recent-value means and event counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    datediff,
    first,
    flatten,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    reverse,
    struct,
    unix_date,
    when,
)

from marquee.functions.dates import DAYS_PER_YEAR, within_years_before
from marquee.functions.values import mean_of_first
from marquee.operators.columns import alias_columns
from marquee.operators.recency import (
    KEY_HASH,
    RECENT,
    get_latest_rows,
    merge_recent_entries,
    summarize_recent,
    summarize_small_keys,
    with_key_hash,
)
from marquee.operators.skew import HotKeys, salted_join
from marquee.sources.folders import stage

LAST_VALUE = "last_collection"
LIFETIME_COUNT = "lifetime_count"
ACTIVE_DAYS = "active_days"
_PRECEDENCE = "precedence"


@dataclass(frozen=True)
class Profiler:
    """Computes profiles from events with a non-null entity key, date, value and integer id.

    Each entity's events are ranked by date descending, then id ascending. A profile contains the latest value, the mean
    of up to N latest values for each N in `mean_spans`, the event count over the last K years for each K in
    `year_spans`, and the lifetime event count.
    """

    keys: tuple[str, ...]
    date: str
    value: str
    id: str
    mean_spans: tuple[int, ...] = (2, 3, 5, 10)
    year_spans: tuple[int, ...] = (1, 2, 3, 5, 10, 20)

    @property
    def depth(self) -> int:
        """Number of recent events per entity needed to compute the value measures."""
        return max(self.mean_spans, default=1)

    @property
    def value_measures(self) -> list[str]:
        """Names of the latest-value and trailing-mean measures."""
        return [LAST_VALUE, *(f"last_{span}_mean" for span in self.mean_spans)]

    @property
    def count_measures(self) -> list[str]:
        """Names of the event count measures."""
        return [
            *(f"last_{years}year_count" for years in self.year_spans),
            LIFETIME_COUNT,
        ]

    @property
    def measures(self) -> list[str]:
        """Names of all measures, in column order."""
        return self.value_measures + self.count_measures

    def latest(self, events: DataFrame, rank_column: str) -> DataFrame:
        """Return the events used for each entity's value measures, ranked from 1 in `rank_column`."""
        ranked = get_latest_rows(
            self._with_precedence(events),
            self.keys,
            [self.date, _PRECEDENCE],
            self.depth,
            rank_column,
        )
        return ranked.drop(_PRECEDENCE)

    def profiles(
        self,
        events: DataFrame,
        as_of: datetime,
        extra_aggs: Mapping[str, Column] | None = None,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Return one profile per entity, with any `extra_aggs` appended as columns.

        Events after `as_of` are excluded only from the yearly counts. If `hot` is given, events of non-hot keys are
        shuffled once instead of twice; each of `extra_aggs` must then be a single aggregate function.
        """
        counts = [
            count_if(within_years_before(self.date, as_of, years))
            for years in self.year_spans
        ]
        aggs = {
            **dict(zip(self.count_measures, [*counts, F.count("*")])),
            **(extra_aggs or {}),
        }
        if hot is None:
            return self._measured(self._summarize(events, self.keys, aggs), aggs).drop(
                RECENT
            )
        cold_events = self._with_precedence(events.where(~hot.contains(self.keys)))
        summaries = summarize_small_keys(
            cold_events,
            self.keys,
            [self.date, _PRECEDENCE],
            self.value,
            self.depth,
            aggs,
        )
        if hot:
            summaries = summaries.unionByName(
                self._summarize(events.where(hot.contains(self.keys)), self.keys, aggs)
            )
        return self._measured(summaries, aggs).drop(RECENT)

    def lasting_profiles(self, events: DataFrame, as_of: datetime) -> DataFrame:
        """Return profiles with incremental state for `merge` and `move`: `recent` events and `active_days` counts.

        `active_days` has one entry per day, so its size is bounded even for hot keys. Days older than the longest
        lookback window are dropped, since they can never count again.
        """
        daily_counts = events.groupBy(*self.keys, self.date).count()
        day_entry = when(
            self._may_count(col(self.date), as_of), struct(self.date, "count")
        )
        counts = [
            F.sum(col("count") * within_years_before(self.date, as_of, k).cast("int"))
            for k in self.year_spans
        ]
        aggs = dict(zip(self.count_measures, [*counts, F.sum("count")]))
        aggs[ACTIVE_DAYS] = map_from_entries(collect_list(day_entry))
        return self._measured(
            self._summarize(events, self.keys, aggs, daily_counts), aggs
        )

    def merge(
        self, profiles: DataFrame, extra_aggs: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Merge `lasting_profiles` results built from disjoint sets of events with the same as-of time."""

        def merge_counts(acc: Column, daily_counts: Column) -> Column:
            return map_zip_with(
                acc,
                daily_counts,
                lambda day, left, right: coalesce(left + right, left, right),
            )

        days = aggregate(
            collect_list(ACTIVE_DAYS),
            create_map().cast("map<date, bigint>"),
            merge_counts,
        )
        aggs = {
            **{name: F.sum(name) for name in self.count_measures},
            ACTIVE_DAYS: days,
            **(extra_aggs or {}),
        }
        return self._measured(
            profiles.groupBy(*self.keys).agg(
                merge_recent_entries(self.depth), *alias_columns(aggs)
            ),
            aggs,
        )

    def move(self, profiles: DataFrame, as_of: datetime) -> DataFrame:
        """Advance incremental profiles to a later `as_of`, row by row: expire old events and count those now in range."""

        def count_events_within(years: int) -> Column:
            days = map_filter(
                ACTIVE_DAYS, lambda day, count: within_years_before(day, as_of, years)
            )
            return aggregate(
                map_values(days), lit(0).cast("bigint"), lambda acc, count: acc + count
            )

        counts = {
            name: count_events_within(years)
            for name, years in zip(self.count_measures, self.year_spans)
        }
        retained_days = map_filter(
            ACTIVE_DAYS, lambda day, count: self._may_count(day, as_of)
        )
        return profiles.withColumns({**counts, ACTIVE_DAYS: retained_days})

    def at_period_ends(self, events: DataFrame, period: str) -> DataFrame:
        """Return the value measures and lifetime count at the end of each period in which an entity has events.

        `period` names a column that increases with the date, such as the year. Windows run over one row per period.
        """
        periods = with_key_hash(
            self._summarize(events, [*self.keys, period], {"_events": F.count("*")}),
            self.keys,
        )
        window = self.in_order_of(period)
        latest_periods = collect_list(self._recent_values()).over(
            window.rowsBetween(1 - self.depth, 0)
        )
        cumulative = periods.withColumns(
            {"_periods": latest_periods, LIFETIME_COUNT: F.sum("_events").over(window)}
        )
        profiles = self._with_value_measures(cumulative, flatten(reverse("_periods")))
        return profiles.select(
            KEY_HASH, *self.keys, period, *self.value_measures, LIFETIME_COUNT
        )

    def in_order_of(self, *columns: str) -> WindowSpec:
        """Return a per-entity window. On the output of `at_period_ends` it needs no extra shuffle or sort."""
        return Window.partitionBy(KEY_HASH, *self.keys).orderBy(*columns)

    def before_each_event(self, events: DataFrame) -> DataFrame:
        """Return a point-in-time profile for each event, using only earlier days to prevent target leakage.

        Non-hot keys need one shuffle and one sort. Hot keys are first reduced to `depth` events per day, which bounds
        their size by the date range; each daily profile is then joined back to all of that day's events.
        """
        events = events.select(self.id, *self.keys, self.date, self.value)
        columns = [self.id, *self.keys, *self.measures]
        hot = HotKeys.from_rows(events, self.keys)
        cold_events = self._with_precedence(
            events.where(~hot.contains(self.keys))
        ).withColumn("_events", lit(1))
        cold_profiles = self._looking_back(cold_events).select(columns)
        if not hot:
            return cold_profiles

        hot_events = stage(events.where(hot.contains(self.keys)), "hot-events")
        day_keys = [*self.keys, self.date]
        summaries = summarize_recent(
            self._with_precedence(hot_events),
            day_keys,
            [_PRECEDENCE],
            self.value,
            self.depth,
            {"_all": F.count("*")},
        )
        top_events = summaries.select(
            *day_keys, "_all", posexplode(RECENT).alias("_index", "_entry")
        ).select(
            *day_keys,
            "_entry.*",
            when(col("_index") == 0, col("_all")).otherwise(0).alias("_events"),
        )
        daily = stage(
            self._looking_back(top_events)
            .where("_events > 0")
            .select(*day_keys, "_events", *self.measures),
            "days",
        )
        hot_profiles = salted_join(
            hot_events,
            daily,
            day_keys,
            HotKeys.from_counts(daily, day_keys, "_events"),
            self.id,
        )
        return cold_profiles.unionByName(hot_profiles.select(columns))

    def _looking_back(self, df: DataFrame) -> DataFrame:
        """Add measures computed over strictly earlier days. Each row represents `_events` events."""
        df = with_key_hash(df, self.keys).withColumn("_day", unix_date(self.date))
        by_event = self.in_order_of("_day", _PRECEDENCE)
        by_day = self.in_order_of("_day")
        same_day = Window.partitionBy(KEY_HASH, *self.keys, "_day").orderBy(_PRECEDENCE)

        def count_at_least_days_ago(days: int) -> Column:
            # Spark evaluates an expanding frame incrementally, but would recompute a sliding frame for every row.
            return coalesce(
                F.sum("_events").over(
                    by_day.rangeBetween(Window.unboundedPreceding, -days)
                ),
                lit(0),
            )

        df = df.withColumn(
            "_before",
            collect_list(self.value).over(by_event.rowsBetween(-self.depth, -1)),
        )
        df = df.withColumn(
            "_before",
            first("_before").over(same_day.rowsBetween(Window.unboundedPreceding, 0)),
        )
        spans = dict(zip(self.count_measures, self.year_spans))
        expired_counts = {
            name: count_at_least_days_ago(DAYS_PER_YEAR * years)
            for name, years in spans.items()
        }
        df = df.withColumns(
            {**expired_counts, LIFETIME_COUNT: count_at_least_days_ago(1)}
        )
        df = df.withColumns({name: col(LIFETIME_COUNT) - col(name) for name in spans})
        return self._with_value_measures(df, reverse("_before"))

    def _with_precedence(self, events: DataFrame) -> DataFrame:
        """Add a tie-breaker column that reverses the id order, so all sort columns can be descending."""
        return events.withColumn(_PRECEDENCE, bitwise_not(self.id))

    def _may_count(self, day: Column, as_of: datetime) -> Column:
        return datediff(
            lit(as_of.date().isoformat()).cast("date"), day
        ) <= DAYS_PER_YEAR * max(self.year_spans)

    def _summarize(
        self,
        events: DataFrame,
        keys: Sequence[str],
        aggs: Mapping[str, Column],
        agg_source: DataFrame | None = None,
    ) -> DataFrame:
        order_by = [self.date, _PRECEDENCE]
        return summarize_recent(
            self._with_precedence(events),
            keys,
            order_by,
            self.value,
            self.depth,
            aggs,
            agg_source,
        )

    def _measured(self, summaries: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
        profiles = self._with_value_measures(summaries, self._recent_values())
        return profiles.select(*self.keys, *self.value_measures, *aggs, RECENT)

    def _recent_values(self) -> Column:
        return col(RECENT)[self.value]

    def _with_value_measures(
        self, df: DataFrame, values_latest_first: Column
    ) -> DataFrame:
        means = [mean_of_first("_values", span) for span in (1, *self.mean_spans)]
        return df.withColumn("_values", values_latest_first).withColumns(
            dict(zip(self.value_measures, means))
        )
