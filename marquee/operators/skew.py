"""Hot key detection and salted joins to avoid straggler tasks on skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marquee.functions.values import as_column, quoted
from marquee.session import rows_per_task, shuffle_partitions
from marquee.sources.literals import literal_table

# Any key outside the top 10,000 has under 0.01% of the rows and is treated as non-hot.
MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


def key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Return a predicate matching rows whose `xxhash64` of `keys` is in `hashes`."""
    if not hashes:
        return lit(False)
    return expr(
        f"xxhash64({', '.join(map(quoted, keys))}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys that exceed the per-task row limit. `pieces` maps each key's hash to its number of salt buckets.

    This only affects partitioning. Results are the same whichever keys are listed.
    """

    pieces: dict[int, int]

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], row_count: Column | str
    ) -> HotKeys:
        """Detect hot keys from precomputed row counts per key."""
        limit = rows_per_task(counts.sparkSession)
        max_buckets = 4 * shuffle_partitions(counts.sparkSession)
        key_sizes = counts.select(
            xxhash64(*keys).alias("key_hash"), as_column(row_count).alias("load")
        )
        top_keys = (
            key_sizes.where(col("load") > limit)
            .orderBy(desc("load"))
            .limit(MAX_HOT_KEYS)
            .collect()
        )
        return cls(
            {
                key_hash: min(math.ceil(size / limit), max_buckets)
                for key_hash, size in reversed(top_keys)
            }
        )

    @classmethod
    def from_rows(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Estimate hot keys from a sample, using one scan of the key columns and a minimal shuffle."""
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / rows_per_task(df.sparkSession))
        counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        return cls.from_counts(counts, keys, col("count") / fraction)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def contains(self, keys: Sequence[str]) -> Column:
        """Return a predicate matching rows with a hot key."""
        return key_hash_in(keys, list(self.pieces))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    id_column: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their fact rows across tasks.

    Only the lookup rows of hot keys are replicated. The salt is a hash of `id_column`, so partitioning is
    deterministic across task retries.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}")
    if not hot:
        return facts.join(lookup, list(keys), how)
    key_hash, num_buckets, salt = (
        f"_{name}_{uuid4().hex}" for name in ("key_hash", "pieces", "salt")
    )
    records = (
        dict(zip((key_hash, num_buckets), entry)) for entry in hot.pieces.items()
    )
    bucket_counts = broadcast(
        literal_table(
            facts.sparkSession, records, f"{key_hash} bigint, {num_buckets} int"
        )
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        joined = df.withColumn(key_hash, xxhash64(*keys)).join(
            bucket_counts, key_hash, "left"
        )
        return joined.withColumn(num_buckets, coalesce(num_buckets, lit(1))).drop(
            key_hash
        )

    salted_facts = with_bucket_count(facts).withColumn(
        salt, pmod(xxhash64(id_column), num_buckets).cast("int")
    )
    salted_lookup = with_bucket_count(lookup).withColumn(
        salt, explode(sequence(lit(0), col(num_buckets) - 1))
    )
    return (
        salted_facts.drop(num_buckets)
        .join(salted_lookup.drop(num_buckets), [*keys, salt], how)
        .drop(salt)
    )
