"""Ordinal and one-hot encoding with a vocabulary fitted on the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, coalesce, col, concat, count, lit

from marquee.functions.values import as_column
from marquee.operators.columns import select_columns
from marquee.operators.ordering import number_rows
from marquee.operators.skew import HotKeys, salted_join
from marquee.sources.folders import stage


def fit_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null `value` with its `row_count` and `code`, a zero-based index in code point order.

    The vocabulary stays a DataFrame, so there is no cardinality limit and no need to drop rare values.
    """
    values_df = df.select(as_column(column).alias("value")).where("value IS NOT NULL")
    counts_df = stage(
        values_df.groupBy("value").agg(count("*").alias("row_count")), "vocabulary"
    )
    return number_rows(counts_df, [], ["value"], overall="code").withColumn(
        "code", (col("code") - 1).cast("int")
    )


def encode(
    df: DataFrame,
    column: str,
    vocabulary_df: DataFrame,
    output_column: str,
    id_column: str,
) -> DataFrame:
    """Add the vocabulary code of `column` as `output_column` via a salted join. Null and unseen values map to null."""
    hot_keys = HotKeys.from_rows(df, [column])
    codes_df = vocabulary_df.select(
        col("value").alias(column), col("code").alias(output_column)
    )
    return select_columns(
        salted_join(df, codes_df, [column], hot_keys, id_column, "left"),
        [*df.columns, output_column],
    )


def one_hot_array(code: Column | str, size: int) -> Column:
    """One-hot encode `code` as an integer array of length `size`. A null code yields all zeros."""
    code, zero = as_column(code), lit(0)
    one_hot = concat(
        array_repeat(zero, code), array(lit(1)), array_repeat(zero, size - 1 - code)
    )
    return coalesce(one_hot, array_repeat(zero, size))
