"""Logistic regression on a sparse sample that fits in memory."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 40
_CONJUGATE_GRADIENT_STEPS = 30


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry, plus ``shape``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector[self.columns], self.shape[0]
        ).astype(float)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], self.shape[1]
        ).astype(float)

    def where(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows selected by a boolean mask."""
        entry_mask = row_mask[self.rows]
        rows = (np.cumsum(row_mask) - 1)[self.rows[entry_mask]]
        return SparseRows(
            rows,
            self.columns[entry_mask],
            self.values[entry_mask],
            (int(row_mask.sum()), self.shape[1]),
        )

    def scaled(self, column_scales: np.ndarray) -> "SparseRows":
        values = self.values * column_scales[self.columns]
        is_nonzero = values != 0
        return SparseRows(
            self.rows[is_nonzero],
            self.columns[is_nonzero],
            values[is_nonzero],
            self.shape,
        )

    def widened(self, dense: np.ndarray) -> "SparseRows":
        """Return a copy with the columns of a dense matrix appended."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseRows(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, columns + self.shape[1]]),
            np.concatenate([self.values, dense.ravel()]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that minimise log loss + ``penalty`` / 2 * their squared L2 norm, using truncated Newton steps."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            np.logaddexp(0, logits).sum()
            - logits @ labels
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features.times(weights))
        gradient = features.transposed_times(probabilities - labels) + penalty * weights
        step = _newton_step(
            features, probabilities * (1 - probabilities), penalty, gradient
        )
        current_loss = compute_loss(weights)
        if gradient @ step <= 1e-4 * current_loss:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _newton_step(
    features: SparseRows, variances: np.ndarray, penalty: float, gradient: np.ndarray
) -> np.ndarray:
    """Approximately solve Hessian * step = gradient with the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        if (residual_norm_sq := residual @ residual) <= 0.01 * gradient @ gradient:
            break
        hessian_product = (
            features.transposed_times(variances * features.times(direction))
            + penalty * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return step
