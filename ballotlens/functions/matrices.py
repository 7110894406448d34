"""NumPy helpers for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ballotlens.runtime import pickle_module_by_value

pickle_module_by_value(__name__)


def to_matrix(lists: pa.Array) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix with a row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def downcast_to_uint8(counts: np.ndarray) -> np.ndarray:
    """Non-negative numbers in one byte each, if that changes none of them."""
    narrow = np.minimum(counts, 255).astype(np.uint8)
    return narrow if (narrow == counts).all() else counts


def to_probability(logits: np.ndarray) -> np.ndarray:
    """The sigmoid of log-odds, without overflow."""
    return 1 / (1 + np.exp(np.minimum(-logits, 700)))


def to_lists(matrix: np.ndarray) -> pa.Array:
    """A matrix as a column with a list per row; further axes become nested lists."""
    n_rows, width, *inner = matrix.shape
    items = (
        to_lists(matrix.reshape(n_rows * width, *inner)) if inner else matrix.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, items
    )
