"""Small DataFrames embedded in the query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame of settings or results from a plan literal, so executors need no Python workers."""
    records_col = from_json(
        lit(json.dumps(list(records))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, 1, 1).select(inline(records_col))
