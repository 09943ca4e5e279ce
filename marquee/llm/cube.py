"""The cube method of balanced sampling (Deville and Tillé, 2004), for two balancing totals.

Each unit's inclusion probability is a coordinate in the unit cube. The flight phase runs a zero-drift random walk on
the probabilities, preserving both expected totals, until they reach 0 or 1. The landing phase rounds the remaining few.
"""

from __future__ import annotations

import numpy as np

MAX_LANDING_UNITS = 16
# Landing-phase cost of being off by one document, as a fraction of the average document's word count.
_DOCUMENT_WEIGHT = 0.01
_PROBABILITY_TOLERANCE = 1e-9


def _null_space_directions(totals: np.ndarray) -> np.ndarray:
    """Return a direction per triple of units that preserves both totals. `totals` has axes (triple, unit, total)."""
    word_counts = totals[:, :, 0]
    doc_counts = totals[:, :, 1]
    directions = np.cross(word_counts, doc_counts)
    collinear = ~directions.any(axis=1)
    directions[collinear] = doc_counts[collinear][:, [1, 0, 2]] * [1, -1, 0]
    return directions


def run_flight_phase(
    probs: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Drive all but at most `MAX_LANDING_UNITS` probabilities to 0 or 1, preserving expectations and `probs @ totals`.

    `totals` holds each unit's word and document counts. Each step updates disjoint triples at once and decides one unit
    of each. Triples group units of similar size. The largest units go last, as only they can offset each other.
    """
    probs = probs.copy()
    undecided = np.argsort(totals[:, 0], kind="stable")
    while (
        len(undecided := undecided[(probs[undecided] > 0) & (probs[undecided] < 1)])
        > MAX_LANDING_UNITS
    ):
        triples = undecided[
            : (len(undecided) - MAX_LANDING_UNITS + 2) // 3 * 3
        ].reshape(-1, 3)
        current = probs[triples]
        directions = _null_space_directions(totals[triples].astype(float))
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(directions > 0, 1 - current, current) / np.abs(directions)
            ).min(axis=1)
            max_backward = (
                np.where(directions > 0, current, 1 - current) / np.abs(directions)
            ).min(axis=1)
        steps = np.where(
            rng.random(len(triples)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + steps[:, None] * directions
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < _PROBABILITY_TOLERANCE,
            updated.round(),
            updated,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the probabilities left by the flight phase to the 0/1 assignment that minimizes the error in the totals."""
    undecided = rng.permutation(np.flatnonzero((probs > 0) & (probs < 1)))
    if not len(undecided):
        return probs
    candidates = (
        np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    )
    num_words, num_docs = totals[undecided].sum(axis=0)
    costs = np.abs((candidates - probs[undecided]) @ totals[undecided]) @ [
        1,
        _DOCUMENT_WEIGHT * max(num_words, 1) / num_docs,
    ]
    probs = probs.copy()
    probs[undecided] = candidates[costs.argmin()]
    return probs
