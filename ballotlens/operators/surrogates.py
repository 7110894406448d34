"""Local linear surrogates of a forest's predicted probability, computed in closed form instead of by sampling.

Each feature is perturbed by an independent standard normal z times its standard deviation. The intercept of
the least-squares fit on these z-scores is the expected probability, and each weight is the expectation of z
times the probability. A leaf is an axis-aligned box, so both factorize over its conditions: a condition with
z-score bounds a and b holds with probability cdf(b) - cdf(a), and the partial expectation of z over that
interval is pdf(a) - pdf(b).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ballotlens.domain import KEY
from ballotlens.operators.forest import sum_over_leaves
from ballotlens.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

ROWS_PER_BLOCK = 128
# Larger z-scores have negligible probability; probabilities have a lower bound so that dividing by them is safe.
MAX_Z_SCORE = 12.0
MIN_PROBABILITY = 1e-20
# Approximate the normal tail as a polynomial times the PDF, accurate to 7.5e-8 (Abramowitz and Stegun, 26.2.17).
_TAIL_RATE = 0.2316419
_TAIL_POLYNOMIAL = (
    1.330274429,
    -1.821255978,
    1.781477937,
    -0.356563782,
    0.319381530,
    0.0,
)


def fit_linear_surrogates(
    rows: DataFrame, nodes: DataFrame, deviations: Sequence[float]
) -> DataFrame:
    """Fit a surrogate for each row and return its key, ``weights``, ``intercept`` and the forest's ``p1``.

    The ``features`` array must have no missing values. A feature that no tree splits on, or whose standard
    deviation is 0, has a weight of exactly 0.
    """
    compute_contributions = partial(
        _compute_surrogate_contributions, np.array(deviations, dtype=float)
    )
    return sum_over_leaves(rows, nodes, compute_contributions).toDF(
        KEY, "weights", "intercept", "p1"
    )


def _normal_cdf_and_pdf(
    distance: np.ndarray, stddev: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the standard normal CDF and PDF at ``distance / stddev``, or a unit step and 0 if ``stddev`` is 0."""
    has_variance = stddev > 0
    max_distance = MAX_Z_SCORE * stddev
    z_score = np.clip(distance, -max_distance, max_distance) / np.where(
        has_variance, stddev, 1
    )
    pdf = has_variance * np.exp(-z_score * z_score / 2) / math.sqrt(2 * math.pi)
    tail = pdf * np.polyval(_TAIL_POLYNOMIAL, 1 / (1 + _TAIL_RATE * abs(z_score)))
    return np.where(distance >= 0, 1 - tail, tail), pdf


def _compute_surrogate_contributions(
    deviations: np.ndarray,
    features: np.ndarray,
    blocks: Iterator[pa.RecordBatch],
    n_trees: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the given leaves' contributions to each row's weights, intercept and ``p1``. Axes: leaf, condition, row."""
    columns = features.T.copy()
    weights = np.zeros(columns.shape)
    intercept = np.zeros(len(features))
    p1 = np.zeros(len(features))
    for leaves in blocks:
        conditions, leaf_values = (
            leaves["conditions"].flatten(),
            leaves["share"].to_numpy() / n_trees,
        )
        feature_idx, low, high = (
            conditions.field(name).to_numpy().reshape(len(leaves), -1, 1)
            for name in ("feature_idx", "low", "high")
        )
        one_hot = (np.arange(len(columns))[:, None] == feature_idx.ravel()).astype(
            float
        )
        # Leaves of the same tree share most of their bounds, so deduplicate the bounds before evaluating them.
        all_bounds = np.concatenate(
            [np.dstack([feature_idx, low]), np.dstack([feature_idx, high])]
        ).reshape(-1, 2)
        bounds, inverse_idx = np.unique(all_bounds, axis=0, return_inverse=True)
        low_idx, high_idx = inverse_idx.reshape(2, len(leaves), -1)
        bound_features = bounds[:, 0].astype(int)
        for start in range(0, len(features), ROWS_PER_BLOCK):
            batch = slice(start, start + ROWS_PER_BLOCK)
            cdf, pdf = _normal_cdf_and_pdf(
                bounds[:, 1:] - columns[bound_features, batch],
                deviations[bound_features, None],
            )
            prob = np.maximum(cdf[high_idx] - cdf[low_idx], MIN_PROBABILITY)
            partial_moment = (pdf[low_idx] - pdf[high_idx]) * (low < high)
            expectation = leaf_values[:, None] * prob.prod(axis=1)
            weights[:, batch] += one_hot @ (
                expectation[:, None] * partial_moment / prob
            ).reshape(feature_idx.size, -1)
            intercept[batch] += expectation.sum(axis=0)
            feature_values = columns[feature_idx[..., 0], batch]
            p1[batch] += leaf_values @ (
                (feature_values > low) & (feature_values <= high)
            ).all(axis=1)
    return weights.T, intercept, p1
