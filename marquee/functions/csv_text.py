"""Parsing of RFC 4180 CSV records stored in a string column.

`from_csv` silently repairs malformed quoting, so records that need validation are parsed with regular expressions.
The patterns never backtrack, so they run in linear time and cannot overflow the stack on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from marquee.functions.values import as_column, null_if_missing

_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_UNQUOTED_RECORD_PATTERN = r'\A[^"\r\n]*+\z'


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return array_remove(split(text, r"\r?\n"), "")


def _unquote(field: Column) -> Column:
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)


def parse_record_fields(record: Column | str) -> Column:
    """Parse a record into an array of unquoted fields, or null if its quoting is malformed."""
    record = as_column(record)
    fields = transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1),
        _unquote,
    )
    return when(record.rlike(_UNQUOTED_RECORD_PATTERN), split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), fields
    )


def parse_record_values(record: Column | str) -> Column:
    """Parse a record like `parse_record_fields`, converting missing-value tokens to null."""
    return transform(parse_record_fields(record), null_if_missing)
