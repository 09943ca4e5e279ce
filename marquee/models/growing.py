"""Training and prediction for large classification forests.

MLlib shuffles a full histogram for every node, decides each node on the driver, and caches several objects per row.
This implementation stores one byte per feature per row. Only large nodes are split from histograms, aggregated across
tasks with one job per level. The rows of each smaller node are shuffled to a single task, which fits its whole subtree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, shiftrightunsigned, xxhash64

from marquee.models.encoding import FEATURES_COL, TARGET_COL, VOTES_COL
from marquee.models.trees import (
    NO_SPLIT,
    SplitRule,
    Tree,
    to_feature_major,
    child_keys,
    narrowed,
    pack,
    take_unchecked,
    splitmix64,
    unpack,
)
from marquee.session import rows_per_task
from marquee.sources.folders import exists, stage
from marquee.sources.shipping import ship_library

# As in MLlib, bin edges are quantiles of a sample. All rows are then binned and counted.
_MIN_EDGE_SAMPLE = 10_000
_ROWS_PER_SLAB = 200_000
# For trees up to this depth, aggregating histograms at every level is cheaper than shuffling the rows once per tree.
_LEVELS_COUNTED_IN_PLACE = 8
_MAX_CELLS_PER_SCAN = 2**24
# Each tree shuffles its own sample of the rows, so limit the number of trees per shuffle.
_TREES_PER_SHUFFLE = 5
# Binned rows use one byte per feature, so a task can hold this many per regular row. Larger subtrees save scans.
_BINNED_ROWS_PER_ROW = 3
_CELLS_SCHEMA = "tree int, node int, cell binary"
_TREES_SCHEMA = "tree_no int, edges binary, nodes binary"


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent values that form equal-frequency bins, as far as ties allow."""
    distinct, counts = np.unique(values, return_counts=True)
    if len(distinct) <= max_bins:
        return (distinct[:-1] + distinct[1:]) / 2
    steps = np.arange(1, max_bins)
    nearest_idx = (counts.cumsum() - counts / 2).searchsorted(
        steps * len(values) / max_bins, "right"
    )
    upper_idx = np.maximum.accumulate(np.maximum(nearest_idx - steps, 0)) + steps
    upper_idx = upper_idx[upper_idx < len(distinct)]
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _binned(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    dtype = np.min_scalar_type(max(map(len, edges)))
    columns = zip(edges, np.ascontiguousarray(values.T))
    return np.column_stack(
        [
            len(cuts) - (column <= cuts[:, None]).sum(0, dtype=dtype)
            for cuts, column in columns
        ]
    )


def _concat_blocks(blocks: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(arrays) for arrays in zip(*blocks)]


def _iter_binned_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield a partition's bins, labels and id hashes in batches of bounded size."""
    blocks, row_count = [], 0
    for payload in (payload for batch in batches for payload in batch["block"]):
        blocks.append(unpack(payload.as_py()))
        if (row_count := row_count + len(blocks[-1][0])) >= _ROWS_PER_SLAB:
            yield _concat_blocks(blocks)
            blocks, row_count = [], 0
    if blocks:
        yield _concat_blocks(blocks)


def _to_node_batch(
    tree_id: int, nodes: Sequence[int], payloads: Sequence[bytes]
) -> pa.RecordBatch:
    columns = [
        pa.array([tree_id] * len(nodes), pa.int32()),
        pa.array(nodes, pa.int32()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["tree", "node", "cell"])


@dataclass(frozen=True)
class BinnedRows:
    """A staged table of training rows, packed into blocks of binned features, class labels and id hashes."""

    blocks: DataFrame
    edges: list[np.ndarray]

    @classmethod
    def of(
        cls, examples: DataFrame, id_column: str, size: int, max_bins: int
    ) -> BinnedRows:
        """Bin the encoded examples. `size` is an upper bound on their row count."""
        ship_library(examples.sparkSession)
        df = examples.select(
            col(FEATURES_COL).alias("values"),
            TARGET_COL,
            xxhash64(id_column).alias("lot"),
        )
        fraction = max(_MIN_EDGE_SAMPLE, max_bins**2) / size
        sample = (
            df.where(shiftrightunsigned("lot", 1) / 2.0**63 <= fraction)
            .select("values")
            .toArrow()
        )
        if not len(sample):
            raise ValueError("There are no rows to train on")
        edges = [
            _compute_bin_edges(column, max_bins)
            for column in _to_matrix(sample["values"].combine_chunks()).T
        ]

        def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                if not np.isfinite(values := _to_matrix(batch["values"])).all():
                    raise ValueError("Model inputs must not be NaN or infinite")
                labels = narrowed(batch[TARGET_COL].to_numpy())
                id_hashes = batch["lot"].to_numpy().view(np.uint64)
                yield pa.record_batch(
                    {"block": [pack([_binned(values, edges), labels, id_hashes])]}
                )

        return cls(stage(df.mapInArrow(to_blocks, "block binary"), "binned"), edges)


@dataclass
class _PartialTree:
    """The upper levels of a tree, split from aggregated histograms. `keys` and `counts` describe the deepest level."""

    key: np.uint64
    keys: np.ndarray
    counts: np.ndarray
    levels: list[tuple[np.ndarray, ...]] = field(default_factory=list)
    # Roots of the subtrees that are each deferred to a single task, as node id -> (key, depth, row count).
    buds: dict[int, tuple[np.uint64, int, int]] = field(default_factory=dict)

    def open_level(
        self, rule: SplitRule, max_subtree_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Append the deepest level as leaves, and return the ids and keys of the nodes that need histograms."""
        depth = len(self.levels)
        sizes = self.counts.sum(1)
        nodes = sum(len(level[0]) for level in self.levels) + np.arange(len(self.keys))
        self.levels.append(
            (np.full(len(nodes), NO_SPLIT), np.zeros(len(nodes), np.intp), self.counts)
        )
        if not depth:
            return nodes, self.keys
        splittable = rule.may_split(self.counts, depth)
        deferred = splittable & (sizes <= max_subtree_rows)
        self.buds |= {
            int(nodes[i]): (self.keys[i], depth, sizes[i])
            for i in np.flatnonzero(deferred)
        }
        return nodes[splittable & ~deferred], self.keys[splittable & ~deferred]

    def close_level(self, splits: dict[int, list[np.ndarray]]) -> None:
        """Record the split feature, threshold and child class counts of each evaluated node."""
        (feature, threshold, counts), children = self.levels[-1], [self.counts[:0]]
        offset = sum(len(level[0]) for level in self.levels[:-1])
        for node, (split, child_counts) in sorted(splits.items()):
            feature[node - offset], threshold[node - offset], counts[node - offset] = (
                *split,
                child_counts.sum(0),
            )
            if split[0] != NO_SPLIT:
                children.append(child_counts)
        self.keys, self.counts = child_keys(
            self.keys[feature != NO_SPLIT]
        ), np.concatenate(children)


# (tree id, tree key, tree built so far, ids of the leaves to evaluate, keys of those leaves)
_Frontier = tuple[int, np.uint64, Tree, np.ndarray, np.ndarray]


def _batch_frontiers(
    frontiers: Sequence[_Frontier], rule: SplitRule
) -> Iterator[list[_Frontier]]:
    """Yield the frontiers in batches whose histograms fit in a task's memory."""
    max_nodes = max(
        1, _MAX_CELLS_PER_SCAN // (rule.bins * rule.classes * rule.features_per_split)
    )
    batch, node_count = [], 0
    for *tree_info, nodes, keys in frontiers:
        for start in range(0, len(nodes), max_nodes):
            chunk = slice(start, start + max_nodes)
            if node_count + len(nodes[chunk]) > max_nodes:
                yield batch
                batch, node_count = [], 0
            batch.append((*tree_info, nodes[chunk], keys[chunk]))
            node_count += len(nodes[chunk])
    if batch:
        yield batch


def _split_by_histograms(
    blocks_df: DataFrame, rule: SplitRule, frontiers: Sequence[_Frontier]
) -> DataFrame:
    """Find the best split for every frontier leaf. Each task emits one histogram per leaf, regardless of row count."""
    node_keys = {
        (tree_id, int(node)): key
        for tree_id, _, _, *leaves in frontiers
        for node, key in zip(*leaves)
    }

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_count = rule.bins * rule.classes
        candidates = [
            rule.candidates(frontier[-1]).T.tolist() for frontier in frontiers
        ]
        histograms = [
            np.zeros((len(features), rule.features_per_split, cell_count))
            for features in candidates
        ]
        for bins, labels, id_hashes in _iter_binned_batches(batches):
            columns = to_feature_major(bins)
            weights = np.zeros(len(id_hashes))
            cell_ids = (
                columns.astype(np.min_scalar_type(cell_count)) * rule.classes + labels
            )
            for (_, key, tree, nodes, _), features, hist in zip(
                frontiers, candidates, histograms
            ):
                sample_idx, sample_weights = rule.sample(id_hashes, key)
                weights[sample_idx] = sample_weights
                leaf_rows = tree.rows_by_leaf(columns, sample_idx)
                for i, row_idx in enumerate(map(leaf_rows.get, nodes)):
                    sample_weights = take_unchecked(weights, row_idx)
                    hist[i] += [
                        np.bincount(
                            take_unchecked(cell_ids[j], row_idx),
                            sample_weights,
                            cell_count,
                        )
                        for j in features[i]
                    ]
        for (tree_id, _, _, nodes, _), hist in zip(frontiers, histograms):
            yield _to_node_batch(
                tree_id, nodes, [narrowed(counts).T.tobytes() for counts in hist]
            )

    def find_best_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (rule.bins, rule.classes, rule.features_per_split, 1)
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        for tree_id, tree_records in groupby(records, lambda record: record[0]):
            splits = {}
            for node, node_records in groupby(tree_records, lambda record: record[1]):
                hist = np.zeros(shape)
                for *_, payload in node_records:
                    hist += np.frombuffer(
                        payload, f"u{len(payload) // hist.size}"
                    ).reshape(shape)
                parent_counts = hist[:, :, 0].sum(0).T
                feature, threshold, left_counts = rule.best_splits(
                    hist, rule.candidates(np.array([node_keys[tree_id, node]]))
                )
                feature = np.where(rule.may_split(parent_counts, 0), feature, NO_SPLIT)
                splits[node] = pack(
                    [
                        np.r_[feature, threshold],
                        np.r_[left_counts, parent_counts - left_counts],
                    ]
                )
            yield _to_node_batch(tree_id, list(splits), list(splits.values()))

    hist_df = (
        blocks_df.mapInArrow(build_histograms, _CELLS_SCHEMA)
        .repartition("tree", "node")
        .sortWithinPartitions("tree", "node")
    )
    return hist_df.mapInArrow(find_best_splits, _CELLS_SCHEMA)


def _finish_buds(
    blocks_df: DataFrame,
    rule: SplitRule,
    partial_trees: Sequence[tuple[int, _PartialTree]],
) -> DataFrame:
    """Fit the deferred subtrees of each partial tree. Each group contains the rows of a single subtree."""
    roots = {
        (tree_id, node): root
        for tree_id, partial in partial_trees
        for node, root in partial.buds.items()
    }
    roots_by_size = sorted(roots, key=lambda root: -roots[root][2])
    ranks = {root: rank for rank, root in enumerate(roots_by_size)}
    upper_trees = [
        (tree_id, partial.key, Tree.of_levels(partial.levels), list(partial.buds))
        for tree_id, partial in partial_trees
    ]

    def route_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, labels, id_hashes in _iter_binned_batches(batches):
            columns, weights = to_feature_major(bins), np.zeros(
                len(id_hashes), np.uint8
            )
            for tree_id, key, tree, nodes in upper_trees:
                sample_idx, sample_weights = rule.sample(id_hashes, key)
                weights[sample_idx] = sample_weights
                leaf_rows = tree.rows_by_leaf(columns, sample_idx)
                nonempty = [node for node in nodes if len(leaf_rows[node])]
                blocks = (
                    [
                        take_unchecked(values, leaf_rows[node], 0)
                        for values in (bins, labels, weights)
                    ]
                    for node in nonempty
                )
                yield _to_node_batch(
                    tree_id,
                    [ranks[tree_id, node] for node in nonempty],
                    list(map(pack, blocks)),
                )

    def fit_subtree(group: pa.Table) -> pa.Table:
        tree_id, node = roots_by_size[group["node"][0].as_py()]
        subtree = rule.finish(
            *_concat_blocks(map(unpack, group["cell"].to_pylist())),
            *roots[tree_id, node][:2],
        )
        return pa.Table.from_batches([_to_node_batch(tree_id, [node], [pack(subtree)])])

    # These rows are small but CPU-intensive, so set the partition count explicitly instead of relying on AQE.
    # Subtrees are keyed by size rank and assigned to partitions round-robin.
    task_count = min(
        len(roots),
        math.ceil(
            sum(size for *_, size in roots.values())
            / rows_per_task(blocks_df.sparkSession)
            / 2
        ),
    )
    partitioned_df = blocks_df.mapInArrow(route_rows, _CELLS_SCHEMA).repartitionById(
        task_count, "node"
    )
    return partitioned_df.groupBy("node").applyInArrow(fit_subtree, _CELLS_SCHEMA)


def _group_by_tree(
    tables: Iterable[DataFrame], tree_count: int
) -> list[dict[int, list[np.ndarray]]]:
    nodes_by_tree = [{} for _ in range(tree_count)]
    for df in tables:
        for tree_id, node, payload in zip(*df.toArrow().to_pydict().values()):
            nodes_by_tree[tree_id][node] = unpack(payload)
    return nodes_by_tree


def fit_tree_ensemble(
    rows: BinnedRows,
    rule: SplitRule,
    tree_numbers: Sequence[int],
    seed: int,
    max_tasks: int,
) -> ArrayTreeEnsemble:
    """Fit the trees of a forest given by `tree_numbers`, scanning the rows in at most `max_tasks` tasks.

    Each tree depends on the rows, the seed and its number, but not on partitioning or cluster size.
    """
    spark = rows.blocks.sparkSession
    blocks_df = rows.blocks.coalesce(max_tasks)
    tree_keys = splitmix64(
        splitmix64(np.array([seed % 2**64], np.uint64))
        + np.array(tree_numbers, np.uint64)
    )
    partial_trees = [
        _PartialTree(key, np.array([key]), np.zeros((1, rule.classes)))
        for key in tree_keys
    ]
    max_subtree_rows = (
        rows_per_task(spark) * _BINNED_ROWS_PER_ROW
        if rule.max_depth > _LEVELS_COUNTED_IN_PLACE
        else 0
    )
    while any(len(partial.keys) for partial in partial_trees):
        open_nodes = [
            partial.open_level(rule, max_subtree_rows) for partial in partial_trees
        ]
        frontiers = [
            (i, partial.key, Tree.of_levels(partial.levels), *open_nodes[i])
            for i, partial in enumerate(partial_trees)
        ]
        split_dfs = (
            _split_by_histograms(blocks_df, rule, batch)
            for batch in _batch_frontiers(frontiers, rule)
        )
        for partial, splits in zip(
            partial_trees, _group_by_tree(split_dfs, len(partial_trees))
        ):
            partial.close_level(splits)
    pending_trees = [
        (i, partial) for i, partial in enumerate(partial_trees) if partial.buds
    ]
    subtree_dfs = (
        _finish_buds(blocks_df, rule, batch)
        for batch in batched(pending_trees, _TREES_PER_SHUFFLE)
    )
    trees = [
        Tree.of_levels(partial.levels).grafted(
            [(node, Tree(*subtrees[node])) for node in partial.buds]
        )
        for partial, subtrees in zip(
            partial_trees, _group_by_tree(subtree_dfs, len(partial_trees))
        )
    ]
    return ArrayTreeEnsemble(spark, rows.edges, trees)


@dataclass(frozen=True, eq=False)
class ArrayTreeEnsemble:
    """A group of array-backed trees and the bin edges they were trained with."""

    spark: SparkSession
    edges: list[np.ndarray]
    trees: list[Tree]

    @property
    def leaves(self) -> int:
        """The total number of leaves across all trees."""
        return sum((len(tree.left) + 1) // 2 for tree in self.trees)

    @cached_property
    def shared(self) -> Broadcast:
        """A broadcast of the bin edges and trees, sent to each executor once and reused across predictions."""
        return self.spark.sparkContext.broadcast((self.edges, self.trees))

    def save(self, path: str) -> None:
        """Write a Parquet table with one row per tree to a new directory."""
        edges = pack(self.edges)
        records = [
            {"tree_no": i, "edges": edges, "nodes": pack(tree)}
            for i, tree in enumerate(self.trees)
        ]
        trees_df = self.spark.createDataFrame(
            pa.Table.from_pylist(records), _TREES_SCHEMA
        )
        trees_df.coalesce(1).write.parquet(f"{path}/trees")

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether the tree group saved at `path` is an `ArrayTreeEnsemble`."""
        return exists(spark, f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ArrayTreeEnsemble:
        """Load the ensemble saved at `path`."""
        table = (
            spark.read.schema(_TREES_SCHEMA)
            .parquet(f"{path}/trees")
            .toArrow()
            .sort_by("tree_no")
        )
        return cls(
            spark,
            unpack(table["edges"][0].as_py()),
            [Tree(*unpack(payload.as_py())) for payload in table["nodes"]],
        )


def add_votes(rows: DataFrame, ensembles: Sequence[ArrayTreeEnsemble]) -> DataFrame:
    """Add each tree's class probabilities to the running vote total. All ensembles must belong to the same forest."""
    ship_library(rows.sparkSession)
    broadcasts = [ensemble.shared for ensemble in ensembles]

    def accumulate_votes(vectors: pa.Array, current_votes: pa.Array) -> pa.Array:
        if not len(vectors):
            return current_votes
        bins = _binned(_to_matrix(vectors), broadcasts[0].value[0])
        votes = _to_matrix(current_votes).copy()
        for tree in (tree for broadcast in broadcasts for tree in broadcast.value[1]):
            votes += tree.probabilities(bins)
        return pa.ListArray.from_arrays(
            np.arange(0, votes.size + 1, votes.shape[1], np.int32), votes.ravel()
        )

    # Marked non-deterministic so the optimizer does not duplicate the UDF call in downstream expressions.
    votes_udf = arrow_udf(accumulate_votes, "array<double>").asNondeterministic()
    return rows.withColumn(VOTES_COL, votes_udf(FEATURES_COL, VOTES_COL))
