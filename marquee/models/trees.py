"""Array-backed classification trees and the split search that runs within a single task.

Inputs are bin indices. Every random draw is a hash of a key, so results do not depend on which task computes them.
"""

from __future__ import annotations

import io
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NO_SPLIT = -1
_MIN_GAIN_FACTOR = 1 + 1e-14
_CELLS_IN_CACHE = 2**17
_VALUES_IN_CACHE = 2**15
# For nodes this small, sorting is faster than a histogram. Class counts are packed into 64 bits, one byte each.
_MAX_SORTED_ROWS = 40
_MAX_SORTED_CLASSES = 8
# Up to this many rows, float32 represents squared counts exactly.
_MAX_FLOAT32_ROWS = 2**12
# Traversal steps to run before removing rows that have reached a leaf from the active set.
_STEPS_PER_PASS = 4
# At this level of a subtree, rows are copied into node order so that each node's bins are contiguous in memory.
_REORDERED_LEVEL = 7
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)


def pack(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize arrays into a single binary value in NumPy's file format."""
    cell = io.BytesIO()
    for array in arrays:
        np.save(cell, array, allow_pickle=False)
    return cell.getvalue()


def unpack(cell: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by `pack`."""
    stream, arrays = io.BytesIO(cell), []
    while stream.tell() < len(cell):
        arrays.append(np.load(stream))
    return arrays


def narrowed(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that can hold them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Take values at indices known to be in range. NumPy is twice as fast without its bounds check."""
    return values.take(indices, axis, mode="wrap")


def to_feature_major(bins: np.ndarray) -> np.ndarray:
    """Transpose the bins to one row per feature, in cache-sized chunks."""
    columns = np.empty(bins.shape[::-1], bins.dtype)
    chunk_size = max(1, _VALUES_IN_CACHE // bins.shape[1])
    for start in range(0, len(bins), chunk_size):
        columns[:, start : start + chunk_size] = bins[start : start + chunk_size].T
    return columns


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash each 64-bit key to a distinct pseudo-random number with SplitMix64."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys ^= keys >> shift
        keys *= np.uint64(factor)
    return keys ^ (keys >> 31)


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the keys of each node's left and right children, interleaved."""
    return splitmix64(np.column_stack([keys, ~keys]).ravel())


def _class_probabilities(counts: np.ndarray) -> np.ndarray:
    counts = counts.astype(float)
    return counts / np.maximum(np.einsum("rc->r", counts), 1)[:, None]


class Tree(NamedTuple):
    """A tree rooted at node 0. A row goes to node `left`, or to `left + 1` if its `feature` exceeds threshold `cut`.

    For a leaf, `left` is negative and `~left` indexes the row of `counts` that holds its class distribution.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_levels(cls, levels: Sequence[tuple[np.ndarray, ...]]) -> Tree:
        """Build a tree from per-level features, thresholds and class counts. Pure leaves share rows of `counts`."""
        feature, threshold, counts = map(np.concatenate, zip(*levels))
        is_internal = feature != NO_SPLIT
        num_classes = counts.shape[1]
        is_impure_leaf = ~is_internal & (np.count_nonzero(counts, axis=1) != 1)
        count_indices = np.where(
            is_impure_leaf, num_classes - 1 + is_impure_leaf.cumsum(), counts.argmax(1)
        )
        left = np.where(
            is_internal, 2 * is_internal.cumsum() - 1, ~count_indices
        ).astype(np.int32)
        leaf_counts = np.concatenate([np.eye(num_classes), counts[is_impure_leaf]])
        return cls(
            narrowed(feature * is_internal),
            narrowed(threshold * is_internal),
            left,
            narrowed(leaf_counts),
        )

    def grafted(self, subtrees: Sequence[tuple[int, Tree]]) -> Tree:
        """Return a copy of the tree with the given leaves replaced by subtrees."""
        feature, threshold, left, counts = map(
            np.concatenate,
            zip(self, *(subtree.below_root() for _, subtree in subtrees)),
        )
        node_offset = len(self.left)
        count_offset = len(self.counts)
        for leaf, subtree in subtrees:
            indices = np.r_[leaf, node_offset : node_offset + len(subtree.left) - 1]
            left[indices] = np.where(
                subtree.left < 0,
                subtree.left - count_offset,
                subtree.left + node_offset - 1,
            )
            feature[leaf], threshold[leaf] = subtree.feature[0], subtree.cut[0]
            node_offset = node_offset + len(indices) - 1
            count_offset = count_offset + len(subtree.counts)
        return Tree(feature, threshold, left, counts)

    def below_root(self) -> tuple[np.ndarray, ...]:
        """Return the tree's arrays without the root node."""
        return self.feature[1:], self.cut[1:], self.left[1:], self.counts

    def leaves_of(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index for each of the given row indices."""
        leaves, active = np.zeros(len(rows), np.intp), np.arange(len(rows))
        nodes, offsets = leaves.copy(), rows * bins.shape[1]
        while len(active):
            for _ in range(_STEPS_PER_PASS):
                goes_right = take_unchecked(
                    bins, offsets + take_unchecked(self.feature, nodes)
                ) > take_unchecked(self.cut, nodes)
                # Children have higher indices than their parent, so this advances every row that is not in a leaf.
                np.maximum(
                    nodes, take_unchecked(self.left, nodes) + goes_right, out=nodes
                )
            leaves[active] = nodes
            remaining = np.flatnonzero(take_unchecked(self.left, nodes) >= 0)
            active, nodes, offsets = (
                take_unchecked(values, remaining) for values in (active, nodes, offsets)
            )
        return leaves

    def rows_by_leaf(
        self, columns: np.ndarray, rows: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Group row indices by leaf, using feature-major bins. Faster than `leaves_of` when there are few leaves."""
        leaf_rows, stack = {}, [(0, rows)]
        while stack:
            node, rows = stack.pop()
            if (left := int(self.left[node])) < 0:
                leaf_rows[node] = rows
            else:
                goes_right = (
                    take_unchecked(columns[self.feature[node]], rows) > self.cut[node]
                )
                stack += enumerate(
                    (
                        take_unchecked(rows, np.flatnonzero(mask))
                        for mask in (~goes_right, goes_right)
                    ),
                    left,
                )
        return leaf_rows

    def probabilities(self, bins: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row."""
        count_indices = ~take_unchecked(
            self.left, self.leaves_of(bins, np.arange(len(bins)))
        )
        if len(self.counts) < len(count_indices):
            return take_unchecked(_class_probabilities(self.counts), count_indices, 0)
        return _class_probabilities(take_unchecked(self.counts, count_indices, 0))


@dataclass(frozen=True)
class SplitRule:
    """Stopping criteria and split search. Each split minimizes Gini impurity over a random subset of features."""

    features: int
    features_per_split: int
    bins: int
    classes: int
    max_depth: int
    min_samples_leaf: int
    min_samples_split: int
    bootstrap: bool

    def sample(
        self, row_keys: np.ndarray, tree_key: np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a tree's sampled row indices and weights: Poisson counts when bootstrapping, otherwise all ones."""
        if not self.bootstrap:
            return np.arange(len(row_keys)), np.ones(len(row_keys))
        weights = np.empty(len(row_keys), np.uint8)
        for start in range(0, len(row_keys), _VALUES_IN_CACHE):
            chunk = slice(start, start + _VALUES_IN_CACHE)
            draws = splitmix64(row_keys[chunk] ^ tree_key)
            weights[chunk] = (
                draws
                > _POISSON_CDF_THRESHOLDS[_POISSON_CDF_THRESHOLDS < draws.max(), None]
            ).sum(0, dtype=np.uint8)
        rows = np.flatnonzero(weights > 0)
        return rows, take_unchecked(weights, rows).astype(float)

    def candidates(self, keys: np.ndarray) -> np.ndarray:
        """Sample candidate split features, returning one column per node."""
        hashes = splitmix64(
            keys[:, None] + np.arange(1, self.features + 1, dtype=np.uint64)
        )
        feature_mask = np.uint64(2 ** self.features.bit_length() - 1)
        hashes &= ~feature_mask
        hashes |= np.arange(self.features, dtype=np.uint64)
        hashes.sort()
        return (hashes[:, : self.features_per_split].T & feature_mask).astype(
            np.intp, order="C"
        )

    def may_split(self, counts: np.ndarray, depth: int) -> np.ndarray:
        """Return a mask of the nodes that are impure, large enough to split and not yet at the maximum depth."""
        has_min_samples = counts.sum(1) >= max(
            self.min_samples_split, 2 * self.min_samples_leaf
        )
        return (
            has_min_samples
            & (np.count_nonzero(counts, axis=1) > 1)
            & (depth < self.max_depth)
        )

    def histogram(
        self,
        columns: np.ndarray,
        samples: NodeSamples,
        candidates: np.ndarray,
        num_classes: int,
    ) -> np.ndarray:
        """Sum sample weights by bin, class, candidate feature and node, using feature-major bins."""
        num_candidates, num_nodes = candidates.shape
        counts = np.empty((num_candidates, num_nodes, num_classes, self.bins))
        node_ids = np.arange(num_nodes)
        offsets = (samples.each(node_ids * num_classes) + samples.labels) * self.bins
        # Iterate in feature order so that nodes with the same candidates all read the same column.
        order = candidates.argsort(0)
        for slots, features in zip(order, candidates[order, node_ids]):
            if num_nodes == 1 or num_candidates == self.features:
                values = take_unchecked(columns[features[0]], samples.rows)
            else:
                values = take_unchecked(
                    columns, samples.each(features * columns.shape[1]) + samples.rows
                )
            flat_counts = np.bincount(offsets + values, samples.weights, counts[0].size)
            counts[slots, node_ids] = flat_counts.reshape(counts.shape[1:])
        dtype = (
            np.float32 if counts[0].sum((1, 2)).max() <= _MAX_FLOAT32_ROWS else float
        )
        return counts.transpose(3, 2, 0, 1).astype(dtype, order="C")

    def best_splits(
        self, histogram: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's feature (`NO_SPLIT` if no gain), threshold and left class counts. Mutates `histogram`."""
        for bin_index in range(1, self.bins):
            histogram[bin_index] += histogram[bin_index - 1]
        left_sizes = np.einsum("bcsn->bsn", histogram)
        parent_counts = histogram[-1, :, 0].astype(float)
        child_counts = (histogram, histogram[-1] - histogram)
        child_sizes = (left_sizes, left_sizes[-1] - left_sizes)
        is_valid = np.minimum(*child_sizes) >= self.min_samples_leaf
        child_purities = [
            np.divide(
                np.einsum("bcsn,bcsn->bsn", counts, counts) * is_valid,
                np.maximum(size, 1),
                dtype=float,
            )
            for counts, size in zip(child_counts, child_sizes)
        ]
        node_ids = np.arange(candidates.shape[1])
        purity = np.add(*child_purities).reshape(-1, len(node_ids))
        best = purity.argmax(0)
        threshold, slot = np.divmod(best, len(candidates))
        has_gain = (
            purity[best, node_ids]
            > (parent_counts**2).sum(0)
            / np.maximum(parent_counts.sum(0), 1)
            * _MIN_GAIN_FACTOR
        )
        return (
            np.where(has_gain, candidates[slot, node_ids], NO_SPLIT),
            threshold,
            histogram[threshold, :, slot, node_ids],
        )

    def sorted_splits(
        self, bins: np.ndarray, samples: NodeSamples, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the same features and thresholds as `best_splits` for small nodes, evaluating only non-empty bins."""
        node_ids = np.arange(len(samples.lengths))
        offsets = samples.lengths.cumsum() - samples.lengths
        row_nodes = samples.each(node_ids)
        weights = samples.weights.astype(np.int32)
        shifts = samples.labels * np.int64(8)

        def cumsum_by_node(values: np.ndarray, totals: np.ndarray) -> np.ndarray:
            values[:, offsets[1:]] -= totals[:-1]
            return values.cumsum(1, out=values)

        row_bits = len(row_nodes).bit_length()
        dtype = np.promote_types(
            np.uint32, np.min_scalar_type(len(offsets) * self.bins << row_bits)
        )
        sort_keys = (
            take_unchecked(
                bins, samples.each(candidates) + samples.rows * self.features
            ).astype(dtype)
            << row_bits
        )
        sort_keys += (
            (row_nodes * self.bins << row_bits) + np.arange(len(row_nodes))
        ).astype(dtype)
        sort_keys.sort()
        order = (sort_keys & (2**row_bits - 1)).astype(np.intp)
        node_bins = sort_keys >> row_bits

        packed_counts = np.add.reduceat(weights << shifts, offsets)
        sizes = np.add.reduceat(weights, offsets)
        products = weights * (samples.each(packed_counts) >> shifts & 255)
        squares = np.add.reduceat(products, offsets)
        sorted_weights = take_unchecked(weights, order)
        sorted_shifts = take_unchecked(shifts, order)
        same_class_counts = (
            cumsum_by_node(sorted_weights << sorted_shifts, packed_counts)
            >> sorted_shifts
        ).astype(np.uint8)
        left_squares = cumsum_by_node(
            sorted_weights * (same_class_counts - sorted_weights + same_class_counts),
            squares,
        )
        right_squares = (
            left_squares
            - cumsum_by_node(take_unchecked(2 * products, order), 2 * squares)
            + samples.each(squares)
        )
        left_sizes = cumsum_by_node(sorted_weights, sizes)
        right_sizes = samples.each(sizes) - left_sizes
        is_valid = np.minimum(left_sizes, right_sizes) >= self.min_samples_leaf
        is_valid[:, :-1] &= node_bins[:, :-1] != node_bins[:, 1:]
        purity = (
            left_squares / left_sizes + right_squares / np.maximum(right_sizes, 1)
        ) * is_valid

        max_purity = np.maximum.reduceat(purity.max(0), offsets)
        tied_slots, tied_rows = np.divmod(
            np.flatnonzero(purity == samples.each(max_purity)), len(row_nodes)
        )
        tied_thresholds = node_bins[tied_slots, tied_rows].astype(np.intp) % self.bins
        best = np.full(len(offsets), self.bins * len(candidates))
        np.minimum.at(
            best, row_nodes[tied_rows], tied_thresholds * len(candidates) + tied_slots
        )
        threshold, slot = np.divmod(best, len(candidates))
        return (
            np.where(
                max_purity > squares / sizes * _MIN_GAIN_FACTOR,
                candidates[slot, node_ids],
                NO_SPLIT,
            ),
            threshold,
        )

    def finish(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        key: np.uint64,
        depth: int,
    ) -> Tree:
        """Grow the full subtree rooted at the node with this key and depth, given all of the node's rows."""
        columns, weights, row_bits = (
            to_feature_major(bins),
            weights.astype(float),
            len(bins).bit_length(),
        )
        rows, row_nodes = np.arange(len(bins)), np.zeros(len(bins), np.intp)
        keys = np.array([key], np.uint64)
        counts = np.bincount(labels, weights, self.classes)[None]
        levels = []
        while len(keys):
            active, group_ids, label_map = self._growing_nodes(
                counts, depth + len(levels)
            )
            node_ranks = np.full(
                len(keys),
                len(active),
                np.uint32 if len(active) < 2 ** (32 - row_bits) else np.int64,
            )
            node_ranks[active] = np.arange(len(active))
            sort_keys = take_unchecked(node_ranks << row_bits, row_nodes) | rows.astype(
                node_ranks.dtype
            )
            sort_keys.sort()
            offsets = sort_keys.searchsorted(
                np.arange(len(active) + 1, dtype=node_ranks.dtype) << row_bits
            )
            rows = (sort_keys[: offsets[-1]] & (2**row_bits - 1)).astype(np.intp)
            if len(levels) == _REORDERED_LEVEL:
                bins, labels, weights = (
                    take_unchecked(values, rows, 0)
                    for values in (bins, labels, weights)
                )
                columns, rows = to_feature_major(bins), np.arange(len(rows))
            samples = NodeSamples(
                np.diff(offsets),
                rows,
                take_unchecked(labels, rows),
                take_unchecked(weights, rows),
            )

            local_labels = take_unchecked(
                label_map,
                samples.each(np.arange(len(active)) * self.classes) + samples.labels,
            )
            feature, threshold = self._split_level(
                bins,
                columns,
                samples._replace(labels=local_labels),
                keys[active],
                group_ids,
            )
            levels.append(
                (np.full(len(keys), NO_SPLIT), np.zeros(len(keys), np.intp), counts)
            )
            levels[-1][0][active], levels[-1][1][active] = feature, threshold

            is_internal = levels[-1][0] != NO_SPLIT
            has_split = feature != NO_SPLIT
            samples = samples.where(has_split)
            goes_right = take_unchecked(
                columns, samples.each(feature * len(bins)) + samples.rows
            ) > samples.each(narrowed(threshold))
            rows, row_nodes = (
                samples.rows,
                samples.each((2 * is_internal.cumsum() - 2)[active]) + goes_right,
            )
            keys = child_keys(keys[is_internal])
            flat_indices = row_nodes * self.classes + samples.labels
            counts = np.bincount(
                flat_indices, samples.weights, len(keys) * self.classes
            ).reshape(-1, self.classes)
        return Tree.of_levels(levels)

    def _growing_nodes(self, counts: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
        """Return the splittable nodes, their group IDs and their node-local class indices, sorted by group ID.

        A node's group ID is its number of classes, or 0 if it is small enough for the sort-based split search.
        """
        active = np.flatnonzero(self.may_split(counts, depth))
        label_map = (counts[active] > 0).cumsum(1) - 1
        group_ids = label_map[:, -1] + 1
        group_ids[
            (counts[active].sum(1) <= _MAX_SORTED_ROWS)
            & (group_ids <= _MAX_SORTED_CLASSES)
        ] = 0
        order = np.argsort(narrowed(group_ids), kind="stable")
        return active[order], group_ids[order], label_map[order]

    def _split_level(
        self,
        bins: np.ndarray,
        columns: np.ndarray,
        samples: NodeSamples,
        keys: np.ndarray,
        group_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find one level's splits, batched by group ID. Deep nodes have few classes, so each counts only its own."""
        feature, threshold = np.empty((2, len(keys)), np.intp)
        offsets, start = np.r_[0, samples.lengths.cumsum()], 0
        while start < len(keys):
            group_id = group_ids[start]
            num_candidates = self.features_per_split
            max_rows = (
                _VALUES_IN_CACHE if group_id else _VALUES_IN_CACHE // num_candidates
            )
            max_nodes = (
                _CELLS_IN_CACHE // (self.bins * group_id * num_candidates)
                if group_id
                else max_rows
            )
            row_limit_end = offsets.searchsorted(offsets[start] + max_rows, "right") - 1
            end = max(
                start + 1,
                min(
                    start + max_nodes,
                    row_limit_end,
                    group_ids.searchsorted(group_id + 1),
                ),
            )
            batch = NodeSamples(
                samples.lengths[start:end],
                *(values[offsets[start] : offsets[end]] for values in samples[1:]),
            )
            candidates = self.candidates(keys[start:end])
            if group_id:
                splits = self.best_splits(
                    self.histogram(columns, batch, candidates, group_id), candidates
                )
            else:
                splits = self.sorted_splits(bins, batch, candidates)
            feature[start:end], threshold[start:end] = splits[:2]
            start = end
        return feature, threshold


class NodeSamples(NamedTuple):
    """Samples grouped by node: the row count of each node, and the index, label and weight of each row."""

    lengths: np.ndarray
    rows: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def each(self, node_values: np.ndarray) -> np.ndarray:
        """Repeat each node's value once per row in that node."""
        return node_values.repeat(self.lengths, -1)

    def where(self, node_mask: np.ndarray) -> NodeSamples:
        """Keep only the rows of the nodes selected by the mask. The other nodes remain, with zero rows."""
        if node_mask.all():
            return self
        row_mask = self.each(node_mask)
        return NodeSamples(
            self.lengths * node_mask, *(values[row_mask] for values in self[1:])
        )
