"""Logistic regression classifier chain (Read et al., 2011).

Each classifier uses the probabilities predicted by the preceding classifiers as additional features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

PENALTY = 0.1
NEWTON_STEPS = 200
CONJUGATE_STEPS = 50
TOLERANCE = 1e-4


@dataclass(frozen=True)
class FeatureMatrix:
    """A matrix with ``width`` sparse columns in coordinate (COO) format, followed by the ``dense`` columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int
    dense: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        sparse_product = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.dense)
        )
        return sparse_product + self.dense @ weights[self.width :]

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Compute the transposed matrix-vector product ``X.T @ vector``."""
        return np.append(
            np.bincount(self.columns, self.values * vector[self.rows], self.width),
            vector @ self.dense,
        )

    def with_column(self, values: np.ndarray) -> FeatureMatrix:
        """Return a new matrix with ``values`` appended as a dense column."""
        return replace(self, dense=np.column_stack([self.dense, values]))


def predict_chain(chain_weights: Sequence[np.ndarray], x: FeatureMatrix) -> np.ndarray:
    """Return the predicted probabilities, with one column per classifier in the chain."""
    for weights in chain_weights:
        x = x.with_column(_sigmoid(x.times(weights)))
    return x.dense[:, -len(chain_weights) :]


def fit_chain(
    x: FeatureMatrix, labels: np.ndarray, folds: np.ndarray, scales: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Fit one classifier per column of ``labels`` and return the weights and each row's out-of-fold probabilities.

    Each classifier is trained on the out-of-fold probabilities of the preceding ones, whose errors match those
    expected on unseen text. Row ``f`` of ``scales`` scales the sparse columns when fold ``f`` is held out, and the
    last row applies to the final fit on all rows. A scale of zero excludes a column.
    """
    chain_weights = []
    for y in labels.T:
        oof_probs, weights = np.zeros(len(y)), None
        for fold, scale in enumerate(scales):
            weights = _fit_logistic(x, y, folds != fold, scale)
            oof_probs[folds == fold] = _sigmoid(x.times(weights))[folds == fold]
        chain_weights.append(weights)
        x = x.with_column(oof_probs)
    return chain_weights, x.dense[:, -len(chain_weights) :]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(
    x: FeatureMatrix, y: np.ndarray, is_train: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Minimize the L2-regularized log loss on the training rows using the truncated Newton method."""
    entry_mask = is_train[x.rows] & (scale[x.columns] != 0)
    columns = x.columns[entry_mask]
    values = x.values[entry_mask] * scale[columns]
    x_train = FeatureMatrix(
        np.cumsum(is_train)[x.rows[entry_mask]] - 1,
        columns,
        values,
        x.width,
        x.dense[is_train],
    )
    x_squared, y = (
        replace(x_train, values=values**2, dense=x_train.dense**2),
        y[is_train],
    )

    def compute_loss(weights: np.ndarray) -> float:
        logits = x_train.times(weights)
        return (
            np.logaddexp(0, logits) - y * logits
        ).sum() + PENALTY / 2 * weights @ weights

    weights = np.zeros(x.width + x.dense.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(x_train.times(weights))
        current_loss = compute_loss(weights)
        gradient = x_train.transposed_times(probs - y) + PENALTY * weights
        step = _newton_step(x_train, x_squared, probs * (1 - probs), gradient)
        if gradient @ step <= TOLERANCE * max(current_loss, 1):
            return weights * np.append(scale, np.ones(x.dense.shape[1]))
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise ArithmeticError(
        f"A link of the chain did not converge in {NEWTON_STEPS} steps."
    )


def _newton_step(
    x: FeatureMatrix,
    x_squared: FeatureMatrix,
    curvature: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Approximately solve ``hessian @ step = gradient`` by conjugate gradients with a Jacobi preconditioner."""
    hessian_diag = x_squared.transposed_times(curvature) + PENALTY
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient / hessian_diag
    error = initial_error = residual @ direction
    for _ in range(CONJUGATE_STEPS):
        if error <= 0.01 * initial_error:
            break
        hessian_product = (
            x.transposed_times(curvature * x.times(direction)) + PENALTY * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        error, previous_error = residual @ (residual / hessian_diag), error
        direction = residual / hessian_diag + error / previous_error * direction
    return step
