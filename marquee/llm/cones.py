"""Detection of large, dense clusters of near-duplicate vectors that can be matched without pairwise comparisons.

Angles obey the triangle inequality. If vectors match up to an angle theta, then all vectors within theta/2 of an axis
match each other, and none of them matches a vector more than 3*theta/2 from that axis.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

NO_CONE = -1
MAX_CONES = 512
MIN_SAMPLE_ROWS = 32
# Tolerance for rounding error in double-precision cosines.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cones:
    """The unit axis and vector dimension of each cone, and the maximum angle at which two vectors match.

    Cones are only an optimization: vectors outside every cone still go through the regular search.
    """

    axes: np.ndarray
    lengths: np.ndarray
    angle: float

    @classmethod
    def fit(cls, sample: np.ndarray, lengths: np.ndarray, threshold: float) -> Cones:
        """Fit cones to shuffled unit vectors, seeding from the first rows so the largest clusters are found first."""
        angle = math.acos(threshold)
        unassigned = np.ones(len(sample), bool)
        axes = {}
        for seed in range(min(MAX_CONES, len(sample))):
            eligible = unassigned & (lengths == lengths[seed])
            is_neighbor = eligible & (sample @ sample[seed] >= threshold)
            if is_neighbor.sum() < MIN_SAMPLE_ROWS:
                continue
            axis = sample[is_neighbor].sum(axis=0)
            axis /= np.linalg.norm(axis)
            in_cone = eligible & (sample @ axis >= math.cos(angle / 2) + _TOLERANCE)
            if in_cone.sum() >= MIN_SAMPLE_ROWS:
                axes[seed] = axis
                unassigned &= ~in_cone
        return cls(
            np.reshape(list(axes.values()), (-1, sample.shape[1])),
            lengths[list(axes)],
            angle,
        )

    def place(
        self, unit_vectors: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's first containing cone (or `NO_CONE`) and a (vector, cone) mask of cones to search.

        A pair that spans two cones is searched for only in the cone with the higher index.
        """
        cosines = unit_vectors @ self.axes.T
        same_dimension = lengths[:, None] == self.lengths
        in_cone = same_dimension & (cosines >= math.cos(self.angle / 2) + _TOLERANCE)
        cone_ids = (
            np.column_stack([~in_cone.any(axis=1), in_cone]).argmax(axis=1) + NO_CONE
        )
        in_search_range = same_dimension & (
            cosines >= math.cos(3 * self.angle / 2) - _TOLERANCE
        )
        return cone_ids, in_search_range & (
            np.arange(len(self.axes)) > cone_ids[:, None]
        )
