"""Logistic regression on a bounded training set, fitted with limited-memory BFGS (L-BFGS)."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

from tillhouse.llm.arrays import segment_sums

LBFGS_HISTORY_SIZE = 6


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix stored as column indices and values in row-major order, plus the entry count of each row."""

    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> Self:
        """Convert a dense matrix, storing every cell including zeros."""
        num_rows, num_columns = matrix.shape
        return cls(
            np.tile(np.arange(num_columns), num_rows),
            matrix.ravel(),
            np.full(num_rows, num_columns),
        )

    def where(self, row_mask: np.ndarray) -> Self:
        """Filter rows by a boolean mask."""
        entry_mask = np.repeat(row_mask, self.counts)
        return type(self)(
            self.columns[entry_mask], self.values[entry_mask], self.counts[row_mask]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return segment_sums(
            weights.take(self.columns) * self.values, self.counts, np.float64
        )

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the sum of each column, weighted by `row_weights`."""
        return np.bincount(
            self.columns, np.repeat(row_weights, self.counts) * self.values, num_columns
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    examples: SparseRows,
    targets: np.ndarray,
    prior: np.ndarray,
    penalty: float,
    iterations: int = 100,
) -> np.ndarray:
    """Fit weights that minimise the mean log loss plus `penalty / 2` times their squared L2 distance from `prior`.

    Targets are probabilities, usually 0 or 1. Returns `prior` if there are no examples.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = examples.times(weights)
        delta = weights - prior
        loss = np.mean(np.logaddexp(0, logits) - targets * logits) + penalty / 2 * (
            delta @ delta
        )
        errors = (sigmoid(logits) - targets) / len(targets)
        return loss, examples.column_sums(errors, len(prior)) + penalty * delta

    return _minimise_lbfgs(objective, prior, iterations) if len(targets) else prior


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    iterations: int,
) -> np.ndarray:
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=LBFGS_HISTORY_SIZE
    )
    loss, gradient = objective(point)
    for _ in range(iterations):
        step = -_lbfgs_direction(gradient, history)
        while (expected_decrease := -(gradient @ step)) > 1e-12:
            new_loss, new_gradient = objective(point + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step = step / 2
        else:
            return point
        gradient_delta = new_gradient - gradient
        if (curvature := step @ gradient_delta) > 0:
            history.append((step, gradient_delta, curvature))
        point = point + step
        loss = new_loss
        gradient = new_gradient
    return point


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion over `history`."""
    direction, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        direction *= curvature / (gradient_delta @ gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - gradient_delta @ direction / curvature) * step
    return direction
