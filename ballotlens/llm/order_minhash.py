"""Order MinHash (Marçais et al., 2019) over word shingles, and the edit similarity it approximates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ballotlens.llm.alignment import within_distance
from ballotlens.llm.words import GOLDEN_GAMMA, mix64

HASHES_PER_BATCH = 1 << 22
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True, kw_only=True)
class OrderMinHash:
    """Order MinHash sketching and near-duplicate verification.

    Two texts are near duplicates if the edit similarity of their shingle sequences is at least ``threshold``.
    Edit similarity is ``1 - edit_distance / longer_length``. Each of the ``sketches`` is a hash of the ``picks``
    smallest occurrence-labelled shingles, taken in text order. With the defaults, a pair exactly at the threshold
    matches on a given sketch with probability 0.3, so about one such pair in 75,000 matches on none.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 3
    sketches: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.picks, self.sketches) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1] and all counts must be positive."
            )

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        """Hash each window of ``shingle_words`` words. A shorter text (at least one word) gives a single shingle."""
        width = min(self.shingle_words, len(word_hashes))
        count = len(word_hashes) - width + 1
        combined = np.zeros(count, np.uint64)
        for offset in range(width):
            combined = combined * GOLDEN_GAMMA + word_hashes[offset : offset + count]
        return mix64(combined)

    def orderings(self) -> np.ndarray:
        """Return one odd multiplier per sketch, each defining a permutation of the shingle hashes."""
        return (
            np.random.default_rng(self.seed).integers(
                1 << 64, size=self.sketches, dtype=np.uint64
            )
            | 1
        )

    def sketch(self, shingles: np.ndarray, orderings: np.ndarray) -> np.ndarray:
        """Compute a text's sketches, one per ordering."""
        labelled = with_occurrence_labels(shingles)
        step = max(1, HASHES_PER_BATCH // len(labelled))
        positions = np.empty((len(orderings), min(self.picks, len(labelled))), np.int64)
        for start in range(0, len(orderings), step):
            ranks = orderings[start : start + step, None] * labelled
            for pick in range(positions.shape[1]):
                positions[start : start + step, pick] = min_positions = ranks.argmin(
                    axis=1
                )
                ranks[np.arange(len(ranks)), min_positions] = ~np.uint64(0)
        sketches = orderings
        for selected in labelled[np.sort(positions, axis=1)].T:
            sketches = sketches * GOLDEN_GAMMA + selected
        return sketches

    def allowed_edits(self, longer_length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed between near duplicates."""
        return np.floor((1 - self.threshold) * longer_length + ROUNDING_MARGIN).astype(
            np.int64
        )

    def are_near(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Check whether two shingle sequences are near duplicates, using banded alignment."""
        return within_distance(
            first.tolist(),
            second.tolist(),
            int(self.allowed_edits(max(len(first), len(second)))),
        )


def with_occurrence_labels(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by adding each one's occurrence index and rehashing."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrence_indices = np.arange(len(sorted_shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    labelled = np.empty_like(shingles)
    labelled[order] = mix64(sorted_shingles + occurrence_indices.astype(np.uint64))
    return labelled
