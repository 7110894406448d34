"""Cube method for balanced sampling (Deville and Tillé, 2004) with two constraints: unit count and total size."""

from __future__ import annotations

import numpy as np

LANDING_UNITS = 12
# In the landing phase, a total size error of one average unit costs as much as a count error of this many units.
SIZE_PRIORITY = 100
PROBABILITY_TOLERANCE = 1e-12


def find_undecided_units(probs: np.ndarray) -> np.ndarray:
    """Return the indices of units whose inclusion probability is strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``LANDING_UNITS`` units are undecided.

    Each triple of units has an update direction that preserves its expected count and expected total size. All
    triples are updated at once by the largest feasible step, forward or backward, chosen at random so that each
    unit's expected value is unchanged. Each update decides at least one unit per triple.
    """
    probs = probs.copy()
    while len(units := find_undecided_units(probs)) > LANDING_UNITS:
        n_triples = min(len(units) // 3, len(units) - LANDING_UNITS)
        triples = rng.permutation(units)[: 3 * n_triples].reshape(n_triples, 3)
        direction = np.cross(np.ones(3), sizes[triples])
        direction[~direction.any(axis=1)] = (1, -1, 0)
        forward = _max_step_size(probs[triples], direction)
        backward = _max_step_size(probs[triples], -direction)
        step = np.where(
            rng.random(n_triples) * (forward + backward) < backward, forward, -backward
        )
        updated = probs[triples] + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < PROBABILITY_TOLERANCE,
            abs(updated.round()),
            updated,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining probabilities to 0 or 1 by exhaustive search, prioritizing total size over count."""
    units = rng.permutation(find_undecided_units(probs))
    outcomes = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
    errors = outcomes - probs[units]
    relative_sizes = sizes[units] * len(units) / max(sizes[units].sum(), 1)
    probs = probs.copy()
    probs[units] = outcomes[
        np.argmin(
            (SIZE_PRIORITY * errors @ relative_sizes) ** 2 + errors.sum(axis=1) ** 2
        )
    ]
    return probs


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each triple's largest step along ``direction`` that keeps its probabilities within [0, 1]."""
    distance = np.where(direction > 0, 1 - probs, probs)
    return np.divide(
        distance,
        abs(direction),
        out=np.full_like(distance, np.inf),
        where=direction != 0,
    ).min(axis=1)
