"""Lags and trailing means for multiple time series in one table. Offsets are in rows, not days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, when

from marquee.functions.values import quoted
from marquee.operators.ordering import add_bounded_window_columns


def history_columns(
    window: WindowSpec,
    keys: Sequence[str],
    value_column: str,
    lags: Mapping[str, int],
    means: Mapping[str, int],
) -> dict[str, Column]:
    """Build window columns by name: the value N rows back for `lags`, the mean of the previous N rows for `means`.

    A mean is null unless all N rows exist and are non-null. Rows with a null key belong to no series and get nulls.
    """
    columns = {
        name: lag(value_column, offset).over(window) for name, offset in lags.items()
    }
    for name, span in means.items():
        frame = window.rowsBetween(-span, -1)
        columns[name] = when(
            count(value_column).over(frame) == span,
            F.sum(value_column).over(frame) / span,
        )
    keys_not_null = expr(
        " AND ".join([*(f"{quoted(key)} IS NOT NULL" for key in keys), "true"])
    )
    return {name: when(keys_not_null, column) for name, column in columns.items()}


def add_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    lags: Mapping[str, int],
    means: Mapping[str, int],
) -> DataFrame:
    """Add the lags and trailing means from `history_columns` to series of any length."""
    lookback = max([*lags.values(), *means.values()])
    return add_bounded_window_columns(
        df,
        keys,
        order_by,
        lookback,
        lambda window: history_columns(window, keys, value_column, lags, means),
    )
