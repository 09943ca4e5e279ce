"""Codebooks for an inverted-file index with product quantisation (IVF-PQ; Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

NUM_CODEWORDS = 256
SUBSPACE_WIDTH = 4
_DISTANCES_PER_BATCH = 2**20
# Small enough for the running sums to stay in the CPU cache while accumulating over all lookup tables.
_SUMS_PER_BATCH = 2**15


def _iter_distance_scores(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield (point, centroid) score matrices in bounded batches. A point's scores increase with distance."""
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    for batch in np.array_split(
        points, 1 + len(points) * len(centroids) // _DISTANCES_PER_BATCH
    ):
        yield half_sq_norms - batch @ centroids.T


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's `k` nearest centroids, nearest first."""

    def select_nearest(distances: np.ndarray) -> np.ndarray:
        if k == 1:
            return distances.argmin(axis=1)[:, None]
        indices = np.argpartition(distances, k - 1, axis=1)[:, :k]
        return np.take_along_axis(
            indices,
            np.take_along_axis(distances, indices, axis=1).argsort(axis=1),
            axis=1,
        )

    return np.concatenate(
        [
            select_nearest(distances)
            for distances in _iter_distance_scores(points, centroids)
        ]
    )


def _fit_k_means(
    points: np.ndarray, k: int, rng: np.random.Generator, iterations: int = 8
) -> np.ndarray:
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(iterations):
        assignments = nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    """Reshape points to (subspace, point, coordinate), zero-padding the last subspace."""
    padded = np.pad(points, [(0, 0), (0, -points.shape[1] % SUBSPACE_WIDTH)])
    return padded.reshape(
        len(points), padded.shape[1] // SUBSPACE_WIDTH, SUBSPACE_WIDTH
    ).transpose(1, 0, 2)


@dataclass(frozen=True)
class ProductQuantizer:
    """An IVF-PQ quantiser with one coarse centroid per inverted list and one residual codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, rng: np.random.Generator
    ) -> ProductQuantizer:
        """Fit the coarse centroids and residual codebooks with k-means. `sample` must be in random order."""
        centroids = _fit_k_means(sample, num_lists, rng)
        subsample = sample[: 32 * NUM_CODEWORDS]
        residuals = _split_subspaces(
            subsample - centroids[nearest_centroids(subsample, centroids)[:, 0]]
        )
        return cls(
            centroids,
            np.stack(
                [
                    _fit_k_means(subvectors, NUM_CODEWORDS, rng)
                    for subvectors in residuals
                ]
            ),
        )

    def sufficient_probes(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate how many lists a unit vector must probe to reach `recall` for neighbours at exactly `cosine`.

        These neighbours are the hardest to find. They are simulated by rotating each sample vector in a random
        direction. The sample must be representative of the queries: vectors used to fit the centroids need fewer
        probes than unseen ones. If the sample is empty, all lists are probed.
        """
        if not len(sample):
            return len(self.centres)
        orthogonal = rng.standard_normal(sample.shape, np.float32)
        orthogonal -= (orthogonal * sample).sum(axis=1, keepdims=True) * sample
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-20
        )
        neighbours = cosine * sample + math.sqrt(1 - cosine**2) * orthogonal
        ranks = [
            (
                scores
                <= np.take_along_axis(
                    scores, neighbour_scores.argmin(axis=1)[:, None], axis=1
                )
            ).sum(axis=1)
            for scores, neighbour_scores in zip(
                _iter_distance_scores(sample, self.centres),
                _iter_distance_scores(neighbours, self.centres),
            )
        ]
        return int(np.quantile(np.concatenate(ranks), recall, method="higher"))

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code within its assigned inverted list, and its L2 reconstruction error."""
        residuals = _split_subspaces(points - self.centres[list_ids])
        codes = np.stack(
            [
                nearest_centroids(subvectors, codebook)[:, 0]
                for subvectors, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return np.ascontiguousarray(codes.T, np.uint8), np.sqrt(
            (errors**2).sum(axis=(0, 2))
        )

    def squared_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances, shaped (encoded point, query), using one lookup table per subspace."""
        residuals = _split_subspaces(queries - self.centres[list_id])
        query_sq_norms, codeword_sq_norms = (
            (x**2).sum(axis=2, keepdims=True) for x in (residuals, self.codebooks)
        )
        # Append the squared norms as two extra coordinates so each lookup table is a single matrix product.
        augmented = np.concatenate(
            [-2 * self.codebooks, codeword_sq_norms, np.ones_like(codeword_sq_norms)],
            axis=2,
        )
        tables = augmented @ np.concatenate(
            [residuals, np.ones_like(query_sq_norms), query_sq_norms], axis=2
        ).transpose(0, 2, 1)
        distances = np.zeros((len(codes), len(queries)), np.float32)
        num_batches = 1 + distances.size // _SUMS_PER_BATCH
        for sums, batch_codes in zip(
            np.array_split(distances, num_batches), np.array_split(codes, num_batches)
        ):
            for table, subspace_codes in zip(tables, batch_codes.T):
                sums += table.take(subspace_codes, axis=0)
        return distances
