"""Task-local random forest training: bootstrap and feature sampling, class histograms, and Gini splits.

All sampling is determined by the seed and a row key or node number, so a node gets the same split whether its
histograms are aggregated across the cluster or computed within a single task.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from ballotlens.operators.forest import LEAF
from ballotlens.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Node n routes bins above ``cut`` to child 2n + 1 and the rest to child 2n. ``weight`` is the total weight per class.
NODE = np.dtype(
    [
        ("tree", "i4"),
        ("number", "i4"),
        ("feature", "i4"),
        ("cut", "u2"),
        ("weight", "f8", 2),
    ]
)

_POISSON_SHARES = np.cumsum(
    [math.exp(-1) / math.factorial(count) for count in range(12)]
)
_POISSON_QUANTILES = np.searchsorted(
    _POISSON_SHARES, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each value."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def bootstrap_counts(hashed_keys: np.ndarray, tree_id: int) -> np.ndarray:
    """Return each row's count in a tree's bootstrap sample, drawn from a Poisson distribution with mean 1."""
    return _POISSON_QUANTILES.take(
        ((hashed_keys * (_splitmix64(np.array([tree_id])) | 1)) >> 48).view(np.int64)
    )


class Splitter(NamedTuple):
    """Hyperparameters and logic for splitting the nodes of a forest."""

    n_features: int
    n_bins: int
    max_depth: int
    min_leaf_weight: float
    seed: int

    def tried_features(self, nodes: np.ndarray) -> np.ndarray:
        """Sample ``floor(sqrt(n_features))`` candidate features for each node."""
        node_ids = (nodes["tree"].astype(np.int64) << 32) + nodes["number"]
        node_seeds = _splitmix64(_splitmix64(node_ids) + self.seed % 2**64)
        sort_keys = _splitmix64(
            node_seeds[:, None] + np.arange(self.n_features, dtype=np.uint64)
        )
        return sort_keys.argsort(axis=1)[:, : math.isqrt(self.n_features)]

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of nodes with both classes, enough weight for two leaves, and depth less than ``max_depth``."""
        lost, won = nodes["weight"].T
        is_impure = (lost > 0) & (won > 0)
        has_min_weight = lost + won >= 2 * self.min_leaf_weight
        return is_impure & has_min_weight & (nodes["number"] < 2**self.max_depth)

    def split(
        self, nodes: np.ndarray, feature_subsets: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each node's best split and return the updated nodes and their children, in order.

        ``histograms`` is indexed by class, node, candidate feature and bin.
        """
        left = histograms.cumsum(axis=-1).reshape(2, len(nodes), -1)
        total = left[..., -1:]
        n_left = left[0] + left[1]
        n_total = total[0] + total[1]
        n_right = n_total - n_left
        # The gain is proportional to the Gini impurity decrease, and exactly 0 for an uninformative or invalid split.
        contrast = (left[1] * n_total - total[1] * n_left) * (
            np.minimum(n_left, n_right) >= self.min_leaf_weight
        )
        gain = (
            contrast * contrast / np.maximum(n_left * n_right, self.min_leaf_weight**2)
        )
        best = gain.argmax(axis=1)
        split_idx = np.flatnonzero(
            (gain[np.arange(len(nodes)), best] > 0)
            & (nodes["number"] < 2**self.max_depth)
        )
        best = best[split_idx]

        updated = nodes.copy()
        updated["weight"] = total[..., 0].T
        updated["feature"][split_idx], updated["cut"][split_idx] = (
            feature_subsets[split_idx, best // self.n_bins],
            best % self.n_bins,
        )
        children = nodes.take(split_idx.repeat(2))
        children["number"] = 2 * children["number"] + np.arange(len(children)) % 2
        children["weight"][::2] = left[:, split_idx, best].T
        children["weight"][1::2] = (
            updated["weight"][split_idx] - children["weight"][::2]
        )
        return updated, children

    def grow_branch(
        self,
        nodes: np.ndarray,
        bins: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Grow and return the subtree rooted at the single node in ``nodes``. ``bins`` is indexed by feature and row."""
        n_rows, subtree = len(labels), []
        row_idx = np.arange(n_rows)
        node_idx = np.zeros(n_rows, np.intp)
        weights = weights.astype(float)
        while len(nodes):
            feature_subsets = self.tried_features(nodes)
            histograms = np.empty((2, *feature_subsets.shape, self.n_bins))
            hist_offsets = (2 * node_idx + labels.take(row_idx)) * self.n_bins
            for i, offsets in enumerate(feature_subsets.T * n_rows):
                counts = np.bincount(
                    hist_offsets + bins.take(offsets.take(node_idx) + row_idx),
                    weights,
                    histograms[:, :, 0].size,
                )
                histograms[:, :, i] = counts.reshape(len(nodes), 2, -1).swapaxes(0, 1)
            updated, children = self.split(nodes, feature_subsets, histograms)
            can_split = self.may_split(children)
            subtree += [updated, children[~can_split]]

            next_idx = np.full(2 * len(nodes), -1)
            next_idx[np.repeat(updated["feature"] != LEAF, 2)] = np.where(
                can_split, can_split.cumsum() - 1, -1
            )
            offsets = np.maximum(updated["feature"], 0).astype(np.intp) * n_rows
            node_idx = next_idx.take(
                2 * node_idx
                + (
                    bins.take(offsets.take(node_idx) + row_idx)
                    > updated["cut"].take(node_idx)
                )
            )
            if (next_idx < 0).any():
                active = np.flatnonzero(node_idx >= 0)
                row_idx = row_idx.take(active)
                node_idx = node_idx.take(active)
                weights = weights.take(active)
            nodes = children[can_split]
        return np.concatenate(subtree)
