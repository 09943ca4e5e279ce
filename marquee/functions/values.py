"""Column helpers for missing values and numeric data."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, try_divide, when

# Tokens that represent a missing value in manually maintained CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark treats NaN as a non-null value larger than any other."""
    number = as_column(number)
    return when(F.abs(number) < math.inf, number)


def null_if_missing(text: Column | str) -> Column:
    """Replace text that exactly matches one of `MISSING_TOKENS` with null."""
    text = as_column(text)
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_double(text: Column | str) -> Column:
    """Parse text as a finite double, or null if invalid. Stricter than a cast, which accepts ' 1', '1d' and 'inf'."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def infer_column_type(value: Column | str) -> Column:
    """Build an aggregate that infers the narrowest type for a string column: 'bigint', 'double' or 'string'.

    Integer columns containing nulls are inferred as 'double', as are all-null columns.
    """
    value = as_column(value)
    type_rank = (
        when(value.isNull(), 1)
        .when(value.rlike(_INTEGER_PATTERN), 0)
        .when(parse_double(value).isNotNull(), 1)
        .otherwise(2)
    )
    return get(lit(["bigint", "double", "string"]), F.max(type_rank))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def mean_of_first(array_name: str, count: int) -> Column:
    """Return the mean of the first `count` elements of an array column, or of all elements if it is shorter.

    Null if the array is empty or any of those elements is null. The sum is unrolled to stay within Spark codegen.
    """
    array = quoted(array_name)
    sum_sql = " + ".join(
        f"if(size({array}) > {i}, get({array}, {i}), 0D)" for i in range(count)
    )
    return expr(f"try_divide({sum_sql}, least(size({array}), {count}))")
