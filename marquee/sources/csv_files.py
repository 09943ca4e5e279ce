"""Read and write RFC 4180 CSV files with a header row."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, get, lit, posexplode, struct
from pyspark.sql.types import StructType

from marquee.functions.categories import first_match
from marquee.functions.csv_text import parse_record_fields, parse_record_values
from marquee.functions.values import parse_double, infer_column_type
from marquee.operators.columns import alias_columns, with_columns_once
from marquee.sources.csv_records import CsvFiles

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
_RFC_4180 = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Higher compression levels are much slower and save little space on numeric data.
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def is_csv(path: str) -> bool:
    """Return whether a file or directory path has a `.csv` extension."""
    return path.rstrip("/").endswith(".csv")


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write one CSV file per task, each with a header, to a new directory. Doubles keep their full precision."""
    rows.write.options(**_RFC_4180, **_FAST_GZIP_OPTIONS).csv(
        path, compression=compression
    )


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType | str, line_breaks: bool = False
) -> DataFrame:
    """Read machine-generated CSV files with an explicit schema, failing fast on a mismatched header or record.

    Set `line_breaks` if fields may contain newlines; each file is then read by a single task.
    """
    options = {
        **_RFC_4180,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": line_breaks,
    }
    return spark.read.options(**options).csv(path, schema=schema)


def _column_names(files: CsvFiles) -> list[str]:
    """Return the column names from the header all files share. Empty or duplicate names get an index suffix."""
    headers = (
        files.headers()
        .groupBy(parse_record_fields("line_text"))
        .agg(F.min("file_name"))
        .take(2)
    )
    if len(headers) != 1 or headers[0][0] is None:
        headers_by_file = {file: names for names, file in headers}
        raise ValueError(
            f"Expected files with one readable header, but found {headers_by_file}"
        )
    names = headers[0][0]
    return [
        name if name and name not in names[:i] else f"{name or '_c'}{i}"
        for i, name in enumerate(names)
    ]


def read_csv_with_rejects(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    id_column: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read manually maintained CSV files and split all records into valid and rejected DataFrames.

    Missing-value tokens become null. Types not in `types` are inferred from all rows, so one non-numeric value can
    make such a column a string. If the files lack `id_column`, it is added as an ID that increases in file order.
    Rejected records have their location, raw text and a `status`: 'bad_shape', or 'bad_value' for a declared column.
    """
    files = CsvFiles.read(spark, path)
    names = _column_names(files)
    types = {
        name: data_type for name, data_type in (types or {}).items() if name in names
    }
    raw_columns = {name: get("fields", position) for position, name in enumerate(names)}

    def cast_column(name: str) -> Column:
        return (
            parse_double(raw_columns[name])
            if types[name] == "double"
            else raw_columns[name].try_cast(types[name])
        )

    records_df = with_columns_once(
        files.records(len(names)), {"fields": parse_record_values("line_text")}
    )
    reject_conditions = {
        "bad_shape": ~array_size("fields").eqNullSafe(len(names)),
        "bad_value": reduce(
            or_,
            (
                raw_columns[name].isNotNull() & cast_column(name).isNull()
                for name in types
            ),
            lit(False),
        ),
    }
    checked_df = records_df.withColumn("status", first_match(reject_conditions))
    valid_df = checked_df.where("status IS NULL")
    if undeclared_columns := [name for name in names if name not in types]:
        values_df = valid_df.select(
            posexplode(array(*(raw_columns[name] for name in undeclared_columns)))
        )
        inferred_types = dict(
            values_df.groupBy("pos").agg(infer_column_type("col")).collect()
        )
        types |= {
            name: inferred_types.get(position, "double")
            for position, name in enumerate(undeclared_columns)
        }
    id_exprs = (
        {id_column: col("line_id")} if id_column and id_column not in names else {}
    )
    typed_df = valid_df.select(
        *alias_columns(id_exprs | {name: cast_column(name) for name in names})
    )
    return typed_df, checked_df.where("status IS NOT NULL").drop("fields")


def describe_rejects(rejects_df: DataFrame) -> str | None:
    """Report the reject count and first reject from `read_csv_with_rejects`, or return None if there are none."""
    count, first_reject = rejects_df.agg(
        F.count("*"), F.min(struct("file_name", "line_no", "status"))
    ).first()
    return (
        f"{count} unreadable records, first in {first_reject[0]} at line {first_reject[1]} ({first_reject[2]})"
        if count
        else None
    )


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files like `read_csv_with_rejects`, but raise ValueError if any record is rejected."""
    valid_df, rejects_df = read_csv_with_rejects(spark, path, types)
    if reject_summary := describe_rejects(rejects_df):
        raise ValueError(f"{path} has {reject_summary}")
    return valid_df
