"""Column validation, projections and row filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)

from marquee.functions.values import quoted


class MissingColumnError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the DataFrame unchanged, or raise `MissingColumnError` listing the missing columns."""
    existing = set(df.columns)
    if missing := [name for name in names if name not in existing]:
        raise MissingColumnError(f"Missing columns: {', '.join(missing)}")
    return df


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, raising `MissingColumnError` if any are missing."""
    return require_columns(df, names).selectExpr(*map(quoted, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, raise on a missing column, since it indicates a schema change."""
    return require_columns(df, names).drop(*names)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any column of `subset` (default: all columns)."""
    names = df.columns if subset is None else subset
    dtypes = dict(require_columns(df, names).dtypes)

    def build_predicate(name: str) -> str:
        if dtypes[name] in ("double", "float"):
            return f"{quoted(name)} > double('-inf') AND {quoted(name)} < double('inf')"
        return f"{quoted(name)} IS NOT NULL"

    # Per-column predicates are pushed down to the Parquet scan, unlike the single predicate of `dropna`.
    return df.where(" AND ".join(map(build_predicate, names))) if names else df


def prefix_columns(
    df: DataFrame, prefix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Prepend `prefix_` to every column name not in `exclude`."""
    return df.toDF(
        *(name if name in exclude else f"{prefix}_{name}" for name in df.columns)
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but evaluate expensive expressions such as parsers only once.

    The optimizer inlines a projected expression into every downstream filter that uses it. It does not inline through
    a generator, so exploding a single-element array evaluates each expression once per row.
    """
    if len(columns) == 1:
        return df.withColumns(
            {name: explode(array(expr)) for name, expr in columns.items()}
        )
    packed = explode(
        array(struct(*(expr.alias(name) for name, expr in columns.items())))
    )
    unpacked = {name: col(f"_once.{quoted(name)}") for name in columns}
    return df.withColumn("_once", packed).withColumns(unpacked).drop("_once")


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with the counts of total rows, distinct rows, duplicate rows and groups with duplicates."""
    counts_df = df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("_copies"))
    total = coalesce(F.sum("_copies"), lit(0))
    return counts_df.agg(
        total.alias("row_count"),
        count("*").alias("distinct_count"),
        (total - count("*")).alias("duplicate_count"),
        count_if(col("_copies") > 1).alias("repeated_groups"),
    )


def fingerprint(df: DataFrame) -> str:
    """Return the row count and a checksum of the column names and data, independent of ordering and partitioning."""
    names = sorted(df.columns)
    hash_inputs = (
        expr for name in map(quoted, names) for expr in (col(name), isnull(name))
    )
    row_hash = xxhash64(lit(",".join(names)), *hash_inputs).cast("decimal(20, 0)")
    row_count, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count} rows with checksum {int(hash_sum or 0) % 2**64:016x}"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its name, for use in `select` and `agg`."""
    return [expr.alias(name) for name, expr in columns.items()]
