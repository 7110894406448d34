"""Routines for a pivot-permutation index (Chávez et al., 2008; Amato and Savino, 2008) on the unit sphere."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

MAX_PIVOTS = 1 << 15
SCORES_PER_BATCH = 1 << 22
TRIAL_PAIRS = 2000
MIN_OCCURRENCES = 4
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True, kw_only=True)
class PivotIndex:
    """Pivot-permutation index for cosine similarity search.

    A vector's signature lists its ``nearest`` pivots in order, and the vector is indexed under the first ``posted``.
    Two vectors in a posting list are candidates if their signatures have at least ``shared`` pivots in common, and
    match if their cosine similarity is at least ``threshold``. Pivots are random directions rather than sampled
    rows, so recall depends only on the angle and can be estimated in advance, and a large cluster of near
    duplicates cannot dominate the pivots.
    """

    threshold: float = 0.93
    nearest: int = 16
    posted: int = 6
    shared: int = 5
    min_recall: float = 0.99
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1.")
        if not all(
            1 <= count <= self.nearest < 256 for count in (self.posted, self.shared)
        ):
            raise ValueError(
                "Posted and shared pivots must number from 1 to nearest, which must be below 256."
            )

    def pivots(self, dimension: int, n_pivots: int) -> np.ndarray:
        """Generate ``n_pivots`` random unit vectors, seeded so that every caller gets the same ones."""
        return normalize_rows(
            np.random.default_rng(self.seed).standard_normal(
                (n_pivots, dimension), np.float32
            )
        )

    def pivot_count(self, dimension: int, n_rows: int) -> int:
        """Choose a pivot count that keeps posting lists short for ``n_rows`` vectors, subject to ``min_recall``."""
        min_pivots = max(self.posted, self.shared)
        n_pivots = max(min_pivots, min(MAX_PIVOTS, 4 * math.isqrt(n_rows)))
        while (
            n_pivots > min_pivots
            and self.recall_at_threshold(dimension, n_pivots) < self.min_recall
        ):
            n_pivots = max(min_pivots, n_pivots // 2)
        return n_pivots

    def recall_at_threshold(self, dimension: int, n_pivots: int) -> float:
        """Estimate candidate recall on random pairs exactly at the threshold. Closer pairs have higher recall."""
        if dimension == 1:
            return 1.0
        left, orthogonal = np.random.default_rng([self.seed, 1]).standard_normal(
            (2, TRIAL_PAIRS, dimension)
        )
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right = self.threshold * left + math.sqrt(1 - self.threshold**2) * orthogonal
        left_sigs, right_sigs = (
            self.signatures(side, self.pivots(dimension, n_pivots))
            for side in (left, right)
        )
        matches = left_sigs[:, :, None] == right_sigs[:, None, :]
        shares_posting_list = matches[:, : self.posted, : self.posted].any(axis=(1, 2))
        return float(
            np.mean(shares_posting_list & (matches.sum(axis=(1, 2)) >= self.shared))
        )

    def signatures(self, unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, nearest first."""
        length = min(self.nearest, len(pivots))
        chunks = []
        for chunk in np.array_split(
            unit_vectors, math.ceil(len(unit_vectors) * len(pivots) / SCORES_PER_BATCH)
        ):
            distances = -(chunk.astype(np.float32) @ pivots.T)
            top_k = np.argpartition(distances, length - 1, axis=1)[:, :length]
            chunks.append(
                np.take_along_axis(
                    top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
                )
            )
        return np.vstack(chunks).astype(np.int32)

    def candidates(self, pivot: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs to verify in the posting list of ``pivot``.

        Each pair is verified only in its lowest common posting list.
        """
        lower_left = np.where(
            left[:, : self.posted] < pivot, left[:, : self.posted], -1
        )
        return (_count_shared_pivots(lower_left, right[:, : self.posted]) == 0) & (
            _count_shared_pivots(left, right) >= self.shared
        )

    def crowd_centres(self, sample: np.ndarray, min_size: float) -> np.ndarray:
        """Return centroids of near-duplicate clusters with at least ``min_size`` members in a unit vector sample."""
        is_similar = sample @ sample.T >= self.threshold
        is_unassigned = np.ones(len(sample), bool)
        centroids = []
        for row in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            in_cluster = is_similar[row] & is_unassigned
            if in_cluster.sum() >= max(min_size, MIN_OCCURRENCES):
                centroids.append(sample[in_cluster].mean(axis=0))
                is_unassigned &= ~in_cluster
        return normalize_rows(np.reshape(centroids, (-1, sample.shape[1])))

    def crowd_of(self, unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest centroid within half the threshold angle, or -1 if none.

        Any two vectors assigned to the same centroid therefore meet the threshold.
        """
        min_cosine = np.full(
            (len(unit_vectors), 1),
            math.cos(math.acos(self.threshold) / 2) + ROUNDING_MARGIN,
        )
        return np.hstack([min_cosine, unit_vectors @ centroids.T]).argmax(axis=1) - 1


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit L2 norm without overflow."""
    scaled = vectors / abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right rows, using an inverted index of the right rows."""
    pivots, inverse = np.unique(np.vstack([left, right]), return_inverse=True)
    inverted_index = np.zeros((len(pivots), len(right)), np.uint8)
    inverted_index[inverse[len(left) :], np.arange(len(right))[:, None]] = 1
    return sum(inverted_index[column] for column in inverse[: len(left)].T)
