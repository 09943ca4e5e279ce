"""Parsing and serialization of JSON stored in a string column."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    size,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from marquee.functions.values import as_column, finite_or_null

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_document"


def extract_json_number(document: Column | str, path: Sequence[str]) -> Column:
    """Extract the finite number at a case-sensitive key path, or null if there is none or the JSON is invalid.

    Spark's parser stops after the first value and ignores trailing text. To detect that text, the document is wrapped
    in a two-element array with a sentinel it cannot forge, and is valid only if the sentinel directly follows it.
    """
    document = as_column(document)
    sentinel = xxhash64(document)
    schema = reduce(
        lambda inner, key: StructType().add(key, inner), reversed(path), DoubleType()
    )
    wrapped = concat(
        lit("["),
        document,
        lit(f',{{"{_END_SENTINEL}":'),
        sentinel.cast("string"),
        lit("}]"),
    )
    parsed = from_json(
        wrapped, ArrayType(schema.add(_END_SENTINEL, LongType())), _STRICT_JSON_OPTIONS
    )

    def extract_if_valid(pair: Column) -> Column:
        is_valid = (size(pair) == 2) & (get(pair, 1)[_END_SENTINEL] == sentinel)
        return when(
            is_valid,
            finite_or_null(reduce(lambda node, key: node[key], path, get(pair, 0))),
        )

    # Bind the parsed value to a lambda variable so that each document is parsed only once.
    return get(transform(array(parsed), extract_if_valid), 0)


def to_json_scalar(value: Column | str) -> Column:
    """Serialize a scalar as JSON: an escaped string, a number or `null`."""
    json_array = to_json(array(value))
    return json_array.substr(lit(2), length(json_array) - 2)
