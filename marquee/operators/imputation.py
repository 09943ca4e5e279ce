"""Missing value imputation: the median for numeric columns, the mode for text, and zero for columns with no values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, mode

from marquee.functions.values import as_column, finite_or_null
from marquee.operators.statistics import (
    approximate_medians,
    most_frequent_values,
    exact_medians,
)
from marquee.session import run_concurrently

ZERO_NUMBER = 0.0
ZERO_TEXT = "0"


def zero_fill_values(
    numeric_columns: Sequence[str], text_columns: Sequence[str]
) -> dict[str, float | str]:
    """Return the fallback fill value for each column."""
    return dict.fromkeys(numeric_columns, ZERO_NUMBER) | dict.fromkeys(
        text_columns, ZERO_TEXT
    )


def fit_fill_values(
    df: DataFrame,
    numeric_columns: Sequence[str],
    text_columns: Sequence[str] = (),
    exact: bool = True,
) -> dict[str, float | str]:
    """Compute each column's fill value over the whole DataFrame. Approximate medians need only a single scan."""
    compute_medians = exact_medians if exact else approximate_medians
    medians, modes = run_concurrently(
        df.sparkSession,
        [
            lambda: compute_medians(df, numeric_columns),
            lambda: most_frequent_values(df, text_columns, 1),
        ],
    )
    fills = zero_fill_values(numeric_columns, text_columns)
    fills |= {name: median for name, median in medians.items() if median is not None}
    return fills | {name: values[0] for name, values in modes.items() if values}


def impute_missing(df: DataFrame, fills: Mapping[str, float | str]) -> DataFrame:
    """Replace nulls, NaN and infinities. Numbers are cast to double because a median of integers can be fractional."""

    def impute_column(name: str, fill_value: float | str) -> Column:
        value = (
            as_column(name).cast("string")
            if isinstance(fill_value, str)
            else finite_or_null(as_column(name).cast("double"))
        )
        return coalesce(value, lit(fill_value))

    return df.withColumns(
        {name: impute_column(name, fill_value) for name, fill_value in fills.items()}
    )


def impute_missing_per_group(
    df: DataFrame,
    keys: Sequence[str],
    numeric_columns: Sequence[str],
    text_columns: Sequence[str],
) -> DataFrame:
    """Impute nulls with each group's median or mode. Each group must fit in one task, e.g. one request's records."""
    window = Window.partitionBy(*keys)
    numeric_exprs = {
        name: coalesce(name, F.median(name).over(window), lit(ZERO_NUMBER))
        for name in numeric_columns
    }
    text_exprs = {
        name: coalesce(
            name, mode(name, deterministic=True).over(window), lit(ZERO_TEXT)
        )
        for name in text_columns
    }
    return df.withColumns(numeric_exprs | text_exprs)
