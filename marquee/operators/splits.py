"""Deterministic dataset splits with exact sizes.

Each row's random key is a seeded hash of its unique id, so splits are independent of row order, file layout and
cluster size. `randomSplit` depends on all three, and only approximates the sizes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from marquee.operators.ordering import number_rows

SPLIT = "split_name"
FOLD = "fold_no"
TEST_SHARE = 0.15
FOLDS = 3
SEED = 42

# Each pass of the cutoff search reads up to 12 more bits of the random key, so it collects at most 4,096 counts.
_SHIFTS = (52, 40, 28, 16, 4, 0)


def _random_key(rows: DataFrame, id_column: str, purpose: str, seed: int) -> Column:
    """Return a seeded 64-bit hash of the id. Integer ids never collide, and hash the same regardless of type width."""
    is_integer = isinstance(rows.schema[id_column].dataType, IntegralType)
    return xxhash64(
        lit(f"{purpose}:{seed}"),
        col(id_column).cast("bigint") if is_integer else id_column,
    )


@dataclass(frozen=True)
class Holdout:
    """A train/test split: rows marked 'train' or 'test' in `split_name`, and the row count of each set."""

    rows: DataFrame
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.where(col(SPLIT) == "train").drop(SPLIT)

    @property
    def test(self) -> DataFrame:
        """The test set."""
        return self.rows.where(col(SPLIT) == "test").drop(SPLIT)


def split_holdout(
    rows: DataFrame, id_column: str, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> Holdout:
    """Hold out exactly `test_fraction` of the rows, rounded up, choosing those with the lowest random keys.

    The cutoff key is found from histograms of progressively longer bit prefixes. The split is then a simple
    comparison, so the rows are neither sorted nor shuffled.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    random_key = _random_key(rows, id_column, "holdout", seed)
    candidates = rows.select(random_key.alias("lot"))
    total = test_rows = remaining = cutoff = 0
    for shift in _SHIFTS:
        histogram = sorted(
            candidates.groupBy(shiftright("lot", shift)).count().collect()
        )
        if shift == _SHIFTS[0]:
            total = sum(count for _, count in histogram)
            remaining = test_rows = math.ceil(total * Fraction(str(test_fraction)))
        prefix = count = 0
        for prefix, count in histogram:
            if remaining <= count:
                break
            remaining -= count
        cutoff = ((prefix + 1) << shift) - 1
        if remaining == count:
            break
        candidates = candidates.where(shiftright("lot", shift) == prefix)
    split_df = rows.withColumn(
        SPLIT, when(random_key <= cutoff, "test").otherwise("train")
    )
    return Holdout(split_df, total - test_rows, test_rows)


def sample_at_most(
    rows: DataFrame, id_column: str, limit: int, seed: int = SEED
) -> DataFrame:
    """Return up to `limit` rows with the lowest random keys. Only on the order of `limit` keys are sorted."""
    total = rows.count()
    if total <= limit:
        return rows
    random_key = shiftrightunsigned(_random_key(rows, id_column, "draw", seed), 1)
    candidates = rows.select(random_key.alias("lot")).where(
        col("lot") / 2.0**63 <= (2 * limit + 100) / total
    )
    return rows.where(
        random_key
        <= candidates.orderBy("lot").limit(limit).agg(F.max("lot")).first()[0]
    )


def assign_folds(
    rows: DataFrame,
    id_column: str,
    label: str,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified `fold_no`, assigned round-robin over rows ordered by class and then by random key.

    Fold sizes differ by at most one, both within each class and overall.
    """
    keyed = rows.withColumn("_lot", _random_key(rows, id_column, "folds", seed))
    numbered = number_rows(keyed, [label], ["_lot", id_column], overall="_turn")
    return numbered.withColumn(FOLD, ((col("_turn") - 1) % num_folds).cast("int")).drop(
        "_lot", "_turn"
    )
