"""Column medians and modes, computed in bounded memory."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    posexplode,
    row_number,
)

from marquee.functions.values import as_column, finite_or_null, quoted
from marquee.session import rows_per_task

SKETCH_ERROR = 0.0001


@dataclass(frozen=True)
class _RankSearch:
    """Search state for the value at zero-based `rank` among the `size` values strictly between `low` and `high`.

    Once the value is found, both bounds equal it and `size` is 0.
    """

    column: str
    rank: int
    size: int
    low: float = -math.inf
    high: float = math.inf

    @property
    def candidates(self) -> str:
        """SQL expression for the column's value if it is strictly within the bounds, otherwise null."""
        value = quoted(self.column)
        return f"if({value} > double('{self.low}') AND {value} < double('{self.high}'), {value}, NULL)"

    def bracket(self) -> list[float]:
        """Return two quantile probabilities that bracket the target value, allowing for worst-case sketch error."""
        probability = (self.rank + 0.5) / self.size
        return [
            max(0.0, probability - 2 * SKETCH_ERROR),
            min(1.0, probability + 2 * SKETCH_ERROR),
        ]

    def counts_up_to(self, first: float, second: float) -> Column:
        """Return an aggregate counting candidates that are `< first`, `<= first`, `< second` and `<= second`."""
        value = expr(self.candidates)
        return array(
            *(
                count_if(cond)
                for cond in (
                    value < first,
                    value <= first,
                    value < second,
                    value <= second,
                )
            )
        )

    def narrowed(
        self, first: float, second: float, counts: Sequence[int]
    ) -> _RankSearch:
        """Return a search narrowed to whichever of the five ranges defined by the pivots contains the rank."""
        ranges = [
            (self.low, first),
            (first, first),
            (first, second),
            (second, second),
            (second, self.high),
        ]
        ends = [*counts, self.size]
        index = next(i for i, end in enumerate(ends) if self.rank < end)
        (low, high), start = ranges[index], ends[index - 1] if index else 0
        return _RankSearch(
            self.column,
            self.rank - start,
            0 if low == high else ends[index] - start,
            low,
            high,
        )


def _narrow_searches(
    numeric_df: DataFrame, searches: Sequence[_RankSearch]
) -> dict[_RankSearch, _RankSearch]:
    """Narrow all searches by over 1,000x in two scans: a quantile sketch picks pivots, exact counts pick the range."""
    aliases = {
        sql: f"c{i}"
        for i, sql in enumerate(dict.fromkeys(search.candidates for search in searches))
    }
    candidates = numeric_df.selectExpr(
        *(f"{sql} AS {name}" for sql, name in aliases.items())
    )
    probabilities = [
        probability for search in searches for probability in search.bracket()
    ]
    quantiles = dict(
        zip(
            aliases,
            candidates.approxQuantile(candidates.columns, probabilities, SKETCH_ERROR),
        )
    )
    pivots = [
        quantiles[search.candidates][2 * i : 2 * i + 2]
        for i, search in enumerate(searches)
    ]
    counts = numeric_df.agg(
        *(search.counts_up_to(*pair) for search, pair in zip(searches, pivots))
    ).first()
    return {
        search: search.narrowed(*pair, count)
        for search, pair, count in zip(searches, pivots, counts)
    }


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column's finite values (the mean of the middle two), or None if it has none.

    Spark's `median` holds every distinct value in one task. This instead narrows the range around the median, without
    a shuffle, until the remaining values fit in one task. Each scan covers all columns.
    """
    if not columns:
        return {}
    numeric_df = rows.select(
        *(
            finite_or_null(as_column(name).cast("double")).alias(name)
            for name in columns
        )
    )
    sizes = dict(
        zip(
            columns,
            numeric_df.agg(*(F.count(as_column(name)) for name in columns)).first(),
        )
    )
    searches = [
        _RankSearch(name, rank, size)
        for name, size in sizes.items()
        if size
        for rank in ((size - 1) // 2, size // 2)
    ]
    limit = rows_per_task(rows.sparkSession)
    while oversized := list(
        dict.fromkeys(search for search in searches if search.size > limit)
    ):
        narrowed = _narrow_searches(numeric_df, oversized)
        searches = [narrowed.get(search, search) for search in searches]
    values = {search: search.low for search in searches}
    if pending := [search for search in values if search.size]:
        value_exprs = (
            f"get(sort_array(collect_list({search.candidates})), {search.rank})"
            for search in pending
        )
        values.update(zip(pending, numeric_df.selectExpr(*value_exprs).first()))
    pairs = zip(searches[::2], searches[1::2])
    return dict.fromkeys(columns) | {
        lower.column: values[lower] / 2 + values[upper] / 2 for lower, upper in pairs
    }


def approximate_medians(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Estimate the median of each column's finite values in one scan, within `SKETCH_ERROR` by rank (None if empty)."""
    if not columns:
        return {}
    numeric_df = rows.select(
        *(
            finite_or_null(as_column(name).cast("double")).alias(f"c{i}")
            for i, name in enumerate(columns)
        )
    )
    quantiles = numeric_df.approxQuantile(numeric_df.columns, [0.5], SKETCH_ERROR)
    return {
        name: values[0] if values else None for name, values in zip(columns, quantiles)
    }


def most_frequent_values(
    rows: DataFrame, columns: Sequence[str], n: int
) -> dict[str, list[str]]:
    """Return each column's `n` most frequent non-null values as strings, breaking ties by ascending code point."""
    top_values: dict[str, list[str]] = {name: [] for name in columns}
    if not columns:
        return top_values
    unpivoted = rows.select(
        posexplode(array(*(as_column(name).cast("string") for name in columns)))
    )
    value_counts = unpivoted.where("col IS NOT NULL").groupBy("pos", "col").count()
    rank = row_number().over(Window.partitionBy("pos").orderBy(desc("count"), "col"))
    top_ranked = value_counts.select(rank.alias("rank"), "pos", "col").where(
        col("rank") <= n
    )
    for _, position, value in sorted(top_ranked.collect()):
        top_values[columns[position]].append(value)
    return top_values
