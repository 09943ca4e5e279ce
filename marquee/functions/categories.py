"""Categorical encoding and binning: recoding, indicator flags, tiers and bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, get, lit, when

from marquee.functions.values import as_column


def first_match(cases: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the first key of `cases` whose condition is true, or `default` if none is."""
    case_expr = None
    for result, condition in cases.items():
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def recode(value: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace the listed values and leave all others unchanged."""
    value = as_column(value)
    return coalesce(
        *(when(value == old, new) for old, new in replacements.items()), value
    )


def collapse_categories(
    value: Column | str, categories: Sequence[str], other_label: str
) -> Column:
    """Keep values that exactly match `categories` and map the rest, including null, to `other_label`."""
    value = as_column(value)
    return when(value.isin(*categories), value).otherwise(other_label)


def indicator_flags(
    value: Column | str, categories: Sequence[str], prefix: str
) -> dict[str, Column]:
    """One-hot encode into 0/1 columns named `prefix_category`, with the category lowercased. No category is dropped."""
    value = as_column(value)
    return {
        f"{prefix}_{category.lower()}": value.eqNullSafe(category).cast("int")
        for category in categories
    }


def category_code(value: Column | str, categories: Sequence[str]) -> Column:
    """Return the value's zero-based index in `categories`, -1 if it is not listed, or null if it is null."""
    return (
        array_position(lit(list(categories)).cast("array<string>"), as_column(value))
        - 1
    ).cast("int")


@dataclass(frozen=True)
class TierRule:
    """Thresholds for a tier: a mean strictly above `mean_above` over at least `min_count` records."""

    name: str
    mean_above: float
    min_count: int


def assign_tier(
    mean: Column | str, count: Column | str, rules: Sequence[TierRule], default: str
) -> Column:
    """Return the tier of the first matching rule, or `default` if none matches."""
    mean, count = as_column(mean), as_column(count)
    return first_match(
        {
            rule.name: (mean > rule.mean_above) & (count >= rule.min_count)
            for rule in rules
        },
        default,
    )


@dataclass(frozen=True)
class Bands:
    """Contiguous right-closed intervals. The first also includes its lower edge.

    MLlib's `Bucketizer` uses left-closed intervals, so it would assign amounts on an edge to the wrong band.
    """

    edges: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.edges) < 2 or any(
            low >= high for low, high in pairwise(self.edges)
        ):
            raise ValueError(f"Band edges must rise and be at least two: {self.edges}")

    @property
    def labels(self) -> list[str]:
        """Band labels in interval notation. The first lower edge is shifted down slightly to show it is included."""
        display_edges = (round(self.edges[0] - 0.001, 3), *self.edges[1:])
        return [
            f"({float(low)}, {float(high)}]" for low, high in pairwise(display_edges)
        ]

    def index(self, amount: Column | str) -> Column:
        """Return the zero-based band index, or null if the amount is out of range."""
        amount = as_column(amount)
        band_conditions = {
            band_index: amount <= edge for band_index, edge in enumerate(self.edges[1:])
        }
        return when(amount >= self.edges[0], first_match(band_conditions))

    def label(self, index: Column | str) -> Column:
        """Return the label of the band at `index`."""
        return get(lit(self.labels), as_column(index))
