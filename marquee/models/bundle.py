"""Model persistence: save and load a forest with all artifacts needed for evaluation and scoring."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.models.encoding import Amounts, Classes, Inputs
from marquee.models.forest import Forest, ForestSettings, load_grove
from marquee.session import max_tree_group_leaves, run_concurrently
from marquee.sources.csv_files import read_typed_csv, write_csv
from marquee.sources.folders import VersionedFolder

_TARGET_TYPES = {
    target_type.__name__: target_type for target_type in (Classes, Amounts)
}
_ENCODINGS_TABLE = "text_encodings"


@dataclass(frozen=True)
class Bundle:
    """A forest with its labelled holdout set, auxiliary tables and JSON-serializable metadata (`notes`)."""

    forest: Forest
    holdout: DataFrame | None = None
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a complete bundle has been saved at `path`."""
        return VersionedFolder(spark, path).latest()[0] > 0

    @staticmethod
    def load_notes(spark: SparkSession, path: str) -> dict[str, Any]:
        """Read a saved bundle's `notes` without loading its forest."""
        return VersionedFolder(spark, path).latest()[1]["notes"]

    def save(self, spark: SparkSession, path: str) -> None:
        """Commit all artifacts as a single new version, so readers never see a new forest with a stale table."""
        folder = VersionedFolder(spark, path)
        version = folder.latest()[0]
        part = folder.new_part()
        base_path = folder.part_path(part)
        forest = self.forest
        tables = {
            **self.tables,
            **(
                {_ENCODINGS_TABLE: forest.inputs.encodings}
                if forest.inputs.text_columns
                else {}
            ),
        }

        def save_tree_group(index: int) -> None:
            forest.grove(index).save(f"{base_path}/grove-{index}")

        write_tasks = [
            partial(save_tree_group, index) for index in range(len(forest.groves))
        ]
        write_tasks += [
            partial(table.write.parquet, f"{base_path}/tables/{name}")
            for name, table in tables.items()
        ]
        if self.holdout is not None:
            write_tasks.append(
                partial(write_csv, self.holdout, f"{base_path}/holdout.csv")
            )
        run_concurrently(spark, write_tasks)
        manifest = {
            "parts": [part],
            "inputs": asdict(replace(forest.inputs, encodings=None)),
            "target_kind": type(forest.target).__name__,
            "target": asdict(forest.target),
            "settings": asdict(forest.settings),
            "leaves": list(forest.leaves),
            "fitted_rows": forest.fitted_rows,
            "notes": dict(self.notes),
            "holdout": (
                None if self.holdout is None else self.holdout.schema.jsonValue()
            ),
            "tables": {
                name: table.schema.jsonValue() for name, table in tables.items()
            },
        }
        folder.commit(version + 1, manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Bundle:
        """Load the latest version using only the files at `path`. A large forest's tree groups are loaded lazily."""
        folder = VersionedFolder(spark, path)
        version, manifest = folder.latest()
        if not version:
            raise FileNotFoundError(f"No model at {path}")
        base_path = folder.part_path(manifest["parts"][0])
        target = _TARGET_TYPES[manifest["target_kind"]](**manifest["target"])
        tree_groups = [
            f"{base_path}/grove-{index}" for index in range(len(manifest["leaves"]))
        ]
        if sum(manifest["leaves"]) <= max_tree_group_leaves(spark):
            tree_groups = run_concurrently(
                spark,
                [partial(load_grove, spark, target, group) for group in tree_groups],
            )
        holdout_df = None
        if manifest["holdout"]:
            holdout_df = read_typed_csv(
                spark,
                f"{base_path}/holdout.csv",
                StructType.fromJson(manifest["holdout"]),
            )
        tables = {
            name: spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{base_path}/tables/{name}"
            )
            for name, schema in manifest["tables"].items()
        }
        encoder = replace(
            Inputs(**manifest["inputs"]), encodings=tables.pop(_ENCODINGS_TABLE, None)
        )
        settings = ForestSettings(**manifest["settings"])
        forest = Forest(
            encoder,
            target,
            settings,
            tree_groups,
            manifest["leaves"],
            manifest["fitted_rows"],
        )
        return cls(forest, holdout_df, tables, manifest["notes"])
