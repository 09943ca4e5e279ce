"""Versioned Parquet tables that support overwrite, append, upsert and idempotent job reruns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, row_number
from pyspark.sql.types import StructType

from marquee.functions.values import quoted
from marquee.sources.folders import (
    HIGH_COMPRESSION_CODEC,
    VersionedFolder,
    size_in_bytes,
    staged,
)

MAX_PARTS = 32
MAX_BROADCAST_IDS = 1_000_000


class Load(NamedTuple):
    """Idempotency key for a write, such as a nightly load or micro-batch `number` of a stream."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    """Manifest of a table version: its parts (oldest first), upsert key (if any) and committed loads."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    schema: dict[str, Any] = field(default_factory=dict)
    settings: dict[str, str] = field(default_factory=dict)

    def has_taken(self, load: Load) -> bool:
        return load.number <= self.loads.get(load.name, -1)


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join `rows` on all columns of `keys`, preserving column order."""
    return rows.join(keys, keys.columns, how).selectExpr(*map(quoted, rows.columns))


class StoredTable:
    """A table stored as a list of Parquet directories (parts). Supports one writer at a time.

    Appends and upserts write only the incoming rows. Upserts are merged on read, returning the latest row per key.
    Once there are more than `MAX_PARTS` parts, the small recent ones are compacted into one.

    `settings` is the configuration the written rows depend on. Appends and upserts must match the stored settings.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.settings = dict(settings or {})
        self._folder = VersionedFolder(spark, path)

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._current().number

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def stored_settings(self) -> dict[str, str]:
        """Return the settings the current version was written with."""
        return self._current().settings

    def has_taken(self, load: Load) -> bool:
        """Return whether `load` has already been committed."""
        return self._current().has_taken(load)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally filtered to rows matching `keys`, a DataFrame of key columns."""
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"No table at {self.path}")
        return self._read(version, keys)

    def unseen(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Return the rows whose integer ID is not yet in the table.

        Only stored IDs within the input's ID range are scanned, so old files are skipped when IDs increase over time.
        One very late row widens that range, so small inputs are also broadcast to avoid shuffling the stored IDs.
        """
        if not self.exists():
            return rows
        min_id, max_id, row_count = rows.agg(
            F.min(id_column), F.max(id_column), count("*")
        ).first()
        existing_ids = (
            self.read().select(id_column).where(col(id_column).between(min_id, max_id))
        )
        if row_count <= MAX_BROADCAST_IDS:
            existing_ids = _filter_by_keys(
                existing_ids, broadcast(rows.select(id_column)), "left_semi"
            )
        return _filter_by_keys(rows, existing_ids, "left_anti")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return them as read back from storage."""
        return self._read(
            self._commit(_Version(self._current().number, settings=self.settings), rows)
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Migrate all rows to this writer's settings in one commit, preserving the key and the committed loads."""
        version = self._current()
        self._commit(
            replace(version, parts=[], settings=self.settings),
            transform(self._read(version)),
        )

    def append(
        self, rows: DataFrame, load: Load | None = None, based_on: int | None = None
    ) -> None:
        """Append rows, with the same idempotency and validation checks as `upsert`."""
        self.upsert(rows, [], load, based_on)

    def append_unseen(self, rows: DataFrame, id_column: str) -> None:
        """Append the rows whose ID is not yet in the table."""
        read_version = self.version()
        self.append(self.unseen(rows, id_column), based_on=read_version)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        load: Load | None = None,
        based_on: int | None = None,
    ) -> None:
        """Upsert `rows`, which must be unique by `key`. Does nothing if `load` has already been committed.

        For rows derived from the table itself, pass the version that was read as `based_on`. The write then fails if
        the table has changed since (optimistic concurrency control).
        """
        version = self._current()
        if based_on not in (None, version.number):
            raise FileExistsError(
                f"Another writer has changed the table at {self.path}; run the job again"
            )
        if load and version.has_taken(load):
            return
        if version.number:
            if version.settings != self.settings:
                raise FileExistsError(
                    f"The table at {self.path} has the settings {version.settings}"
                )
            stored_dtypes = {
                column.name: column.dataType.simpleString()
                for column in StructType.fromJson(version.schema)
            }
            if dict(rows.dtypes) != stored_dtypes or list(key) != version.key:
                raise ValueError(
                    f"The table at {self.path} has the columns {stored_dtypes} and the key {version.key}"
                )
        loads = version.loads | ({load.name: load.number} if load else {})
        version = self._commit(
            replace(version, key=list(key), loads=loads, settings=self.settings), rows
        )
        if len(version.parts) > MAX_PARTS:
            # Skip leading parts that are larger than all later parts combined, to limit write amplification.
            sizes = [
                size_in_bytes(self.spark, self._folder.part_path(part))
                for part in version.parts
            ]
            compactable_indices = (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            )
            self.compact(keep=next(compactable_indices, len(sizes) - 2))

    def merge(
        self,
        changes: DataFrame,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        load: Load,
    ) -> None:
        """Merge one load into the table.

        `changes` must have one row per key. `combine` receives their union with the stored rows for the same keys,
        and must return one row per key.
        """
        version = self._current()
        if version.has_taken(load):
            return
        if not version.number:
            self.upsert(changes, key, load, based_on=0)
            return
        with staged(changes, "changes") as staged_changes:
            merged_df = combine(
                self._read(version, staged_changes.select(*key)).unionByName(
                    staged_changes
                )
            )
            self.upsert(merged_df, key, load, based_on=version.number)

    def compact(self, keep: int = 0) -> None:
        """Compact all but the `keep` oldest parts into one. A single-part table is read without a shuffle."""
        version = self._current()
        recent_df = self._read(replace(version, parts=version.parts[keep:]))
        self._commit(replace(version, parts=version.parts[:keep]), recent_df)

    def _current(self) -> _Version:
        return _Version(**self._folder.latest()[1])

    def _commit(self, base: _Version, rows: DataFrame) -> _Version:
        """Write `rows` to a new part and commit `base` plus that part as the next version."""
        part = self._folder.new_part()
        rows.write.parquet(
            self._folder.part_path(part), compression=HIGH_COMPRESSION_CODEC
        )
        version = replace(
            base,
            number=base.number + 1,
            parts=[*base.parts, part],
            schema=rows.schema.jsonValue(),
        )
        self._folder.commit(version.number, asdict(version))
        return version

    def _read(self, version: _Version, keys: DataFrame | None = None) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.schema))

        def read_parts(*parts: str) -> DataFrame:
            return reader.parquet(*map(self._folder.part_path, parts))

        def apply_key_filter(rows: DataFrame) -> DataFrame:
            return rows if keys is None else _filter_by_keys(rows, keys, "left_semi")

        base_part, *delta_parts = version.parts
        if not version.key or not delta_parts:
            return apply_key_filter(read_parts(*version.parts))
        delta_dfs = (
            read_parts(part).withColumn("_part", lit(index))
            for index, part in enumerate(delta_parts)
        )
        updates = apply_key_filter(reduce(DataFrame.union, delta_dfs))
        recency_rank = row_number().over(
            Window.partitionBy(*version.key).orderBy(desc("_part"))
        )
        latest_updates = (
            updates.withColumn("_age", recency_rank)
            .where("_age = 1")
            .drop("_part", "_age")
        )
        # The base part is usually by far the largest, and is not shuffled as long as few keys have been updated.
        return _filter_by_keys(
            apply_key_filter(read_parts(base_part)),
            updates.select(*version.key),
            "left_anti",
        ).union(latest_updates)
