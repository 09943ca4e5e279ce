"""Read records in parallel from CSV files of any size with a header row, accounting for every line.

Spark's CSV reader either splits records at quoted newlines, or reads each file in one task, where an unclosed quote
consumes the rest of the file. This module reads files as plain text instead. A multiline record must span from one line
with an odd number of quotes to the next such line, and each line in that span can be validated independently. Only
spans with valid quoting and the expected field count are merged; all other lines are treated as single-line records and
are not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lag,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    sort_array,
    struct,
    url_decode,
    when,
)

from marquee.functions.csv_text import parse_record_fields
from marquee.operators.ordering import (
    forward_fill,
    add_bounded_window_columns,
    number_rows,
)
from marquee.sources.folders import qualify_path, stage

# The range join between lines and spans uses buckets of 256 lines as its join key.
_LINE_BUCKET_BITS = 8


def _strip_line_ending(text: Column | str) -> Column:
    return regexp_replace(text, r"\r\z", "")


def _count_separators(starts_in_quotes: bool, ends_in_quotes: bool) -> Column:
    """Count the field delimiters in one line of a multiline record, or return null if its quoting is malformed."""
    line_text = (
        concat("text", lit('"')) if ends_in_quotes else _strip_line_ending("text")
    )
    return (
        array_size(parse_record_fields(concat(lit('"' * starts_in_quotes), line_text)))
        - 1
    )


def _join_spans(lines_df: DataFrame, spans_df: DataFrame, how: str) -> DataFrame:
    """Range-join lines to spans where `line_id` is between the span's `first` and `last` line IDs, inclusive."""
    line_bucket, first_bucket, last_bucket = (
        shiftright(name, _LINE_BUCKET_BITS) for name in ("line_id", "first", "last")
    )
    bucketed_spans_df = spans_df.select(
        "first", "last", explode(sequence(first_bucket, last_bucket)).alias("stretch")
    )
    return lines_df.join(
        bucketed_spans_df,
        (line_bucket == col("stretch")) & expr("line_id BETWEEN first AND last"),
        how,
    )


def _well_formed_spans(lines_df: DataFrame, width: int) -> DataFrame:
    """Find the multiline spans that parse as a single record with `width` fields."""
    quoted_lines_df = lines_df.where(col("text").contains('"'))
    odd_quote_lines_df = quoted_lines_df.where(
        regexp_count("text", lit('"')) % 2 == 1
    ).select(
        "file_name",
        "line_id",
        _count_separators(False, True).alias("as_first"),
        _count_separators(True, False).alias("as_last"),
    )
    paired_df = add_bounded_window_columns(
        stage(odd_quote_lines_df, "odd-lines"),
        ["file_name"],
        ["line_id"],
        1,
        lambda window: {
            "first": lag("line_id").over(window),
            "before": lag("as_first").over(window),
        },
    )
    spans_df = paired_df.selectExpr(
        "first", "line_id AS last", "before + as_last AS separators"
    )
    spans_df = stage(spans_df.where(col("separators") < width), "spans")
    interior_lines_df = _join_spans(quoted_lines_df, spans_df, "inner").where(
        "line_id NOT IN (first, last)"
    )
    separator_counts_df = spans_df.union(
        interior_lines_df.select(
            "first", "last", coalesce(_count_separators(True, True), lit(width))
        )
    )
    totals_df = separator_counts_df.groupBy("first", "last").agg(
        F.sum("separators").alias("separators")
    )
    return stage(
        totals_df.where(col("separators") == width - 1).drop("separators"), "spans"
    )


def _drop_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Keep alternate spans (first, third, ...) in chains where each span starts on the previous span's last line."""
    flagged_df = spans_df.join(
        spans_df.selectExpr("last AS first", "true AS follows"), "first", "left"
    )
    if flagged_df.where("follows").isEmpty():
        return spans_df
    numbered_df = number_rows(flagged_df, [], ["first"], overall="number")
    numbered_df = stage(
        numbered_df.withColumn("chain_start", expr("if(follows, NULL, number)")),
        "chains",
    )
    chains_df = forward_fill(numbered_df, [], ["first"], overall=["chain_start"])
    return stage(
        chains_df.where("(number - chain_start) % 2 = 0").select(spans_df.columns),
        "spans",
    )


@dataclass(frozen=True)
class CsvFiles:
    """The raw lines of a CSV file or directory. `line_no` is the per-file line number and `line_id` the global one."""

    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> CsvFiles:
        """Read UTF-8 lines with LF or CRLF endings. File names are relative to the input directory."""
        raw_df = spark.read.text(
            path, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "value AS text",
        )
        raw_df = stage(raw_df, "lines")
        # These windows process only one row per input split.
        splits_df = raw_df.groupBy("file", "split").agg(
            F.max("serial").alias("last"), count("*").alias("size")
        )
        file_window = Window.partitionBy("file").orderBy("split")
        global_window = Window.orderBy("file", "split")
        root = qualify_path(spark, path)
        file_path = url_decode(replace("file", lit("+"), lit("%2B")))
        file_name = when(file_path == root, root.rpartition("/")[2]).otherwise(
            replace(file_path, lit(f"{root}/"))
        )
        offsets_df = splits_df.select(
            "file",
            "split",
            file_name.alias("file_name"),
            (F.sum("size").over(file_window) - col("last")).alias("to_line_no"),
            (F.sum("size").over(global_window) - col("last")).alias("to_line_id"),
        )
        lines_df = raw_df.join(stage(offsets_df, "splits"), ["file", "split"])
        location_exprs = (
            "serial + to_line_id AS line_id",
            "file_name",
            "serial + to_line_no AS line_no",
        )
        return cls(lines_df.selectExpr(*location_exprs, "text"))

    def headers(self) -> DataFrame:
        """Return the `line_id`, `file_name` and `line_text` of each file's first line."""
        first_lines_df = self.lines.where("line_no = 1")
        return first_lines_df.select(
            "line_id", "file_name", _strip_line_ending("text").alias("line_text")
        )

    def records(self, width: int) -> DataFrame:
        """Return the `line_id`, `file_name`, `line_no`, `line_count` and `line_text` of each data record.

        In file order, the next unconsumed line starts a correctly quoted record with `width` fields, or else becomes a
        single-line record. Empty lines between records are skipped; all other data lines belong to exactly one record.
        """
        lines_df = self.lines.where("line_no > 1")
        spans_df = _drop_overlapping_spans(_well_formed_spans(lines_df, width))
        single_line_df = _join_spans(lines_df, spans_df, "left_anti").withColumn(
            "line_count", lit(1)
        )
        multiline_df = (
            _join_spans(lines_df, spans_df, "inner")
            .groupBy("file_name", col("first").alias("line_id"))
            .agg(
                F.min("line_no").alias("line_no"),
                count("*").alias("line_count"),
                array_join(
                    sort_array(collect_list(struct("line_no", "text")))["text"], "\n"
                ).alias("text"),
            )
        )
        records_df = single_line_df.unionByName(multiline_df).withColumn(
            "line_text", _strip_line_ending("text")
        )
        return records_df.where("text NOT IN ('', '\\r')").drop("text")
