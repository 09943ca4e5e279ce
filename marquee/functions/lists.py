"""Parsing of comma-separated lists stored in a string column, such as a film's cast in billing order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    split,
    substring_index,
    transform,
    trim,
)


def first_items(text: Column | str, count: int) -> list[Column]:
    """Return the first `count` items, trimmed, padding with '' if the list is shorter or null. Empty items are kept."""
    items = split(text, ",", count + 1)
    return [coalesce(trim(get(items, index)), lit("")) for index in range(count)]


def first_item(text: Column | str) -> Column:
    """Return the trimmed text before the first comma, or '' if the list is null."""
    return coalesce(trim(substring_index(text, ",", 1)), lit(""))


def distinct_items(text: Column | str) -> Column:
    """Return the distinct non-empty items of the list after trimming."""
    items = transform(split(text, ","), lambda item: trim(item))
    return array_distinct(array_remove(items, ""))
