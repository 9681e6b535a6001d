"""L2-regularised logistic regression on soft labels, for a bounded sample of sparse rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tieout.llm.arrays import lengths_to_offsets

_NEWTON_STEPS, _SOLVER_STEPS = 10, 10

# The bias is regularised towards this prior, so the model favours label 0 in the absence of data.
_RESTING_BIAS, _BIAS_PENALTY = -3.0, 1.0


@dataclass(frozen=True)
class CsrMatrix:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lists(cls, indices: pa.ListArray, values: pa.ListArray) -> CsrMatrix:
        offsets = lengths_to_offsets(indices.value_lengths().to_numpy())
        return cls(
            offsets,
            indices.flatten().to_numpy().astype(np.intp),
            values.flatten().to_numpy(),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.offsets) - 1)
        non_empty = np.diff(self.offsets) > 0
        sums[non_empty] = np.add.reduceat(
            weights[self.slots] * self.values, self.offsets[:-1][non_empty]
        )
        return sums

    def transposed_times(self, row_weights: np.ndarray, num_cols: int) -> np.ndarray:
        return np.bincount(
            self.slots,
            np.repeat(row_weights, np.diff(self.offsets)) * self.values,
            num_cols,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: CsrMatrix, targets: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit targets in [0, 1] with the Newton conjugate gradient method and return the weights and bias."""
    num_features = len(penalties)
    squared_features = CsrMatrix(features.offsets, features.slots, features.values**2)
    penalties = np.append(penalties, _BIAS_PENALTY)

    def forward(vector: np.ndarray) -> np.ndarray:
        return features.times(vector) + vector[-1]

    def backward(row_weights: np.ndarray, matrix: CsrMatrix = features) -> np.ndarray:
        return np.append(
            matrix.transposed_times(row_weights, num_features), row_weights.sum()
        )

    def compute_loss(params: np.ndarray) -> float:
        logits = forward(params) + _RESTING_BIAS
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalties @ params**2 / 2

    def compute_newton_step(params: np.ndarray) -> np.ndarray:
        probs = sigmoid(forward(params) + _RESTING_BIAS)
        curvature = probs * (1 - probs)
        return _solve_conjugate_gradient(
            lambda vector: backward(curvature * forward(vector)) + penalties * vector,
            diagonal=backward(curvature, squared_features) + penalties,
            goal=backward(targets - probs) - penalties * params,
        )

    weights = np.zeros(num_features + 1)
    for _ in range(_NEWTON_STEPS):
        step = compute_newton_step(weights)
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss + 1e-9:
            step /= 2
        weights += step
    return weights[:-1], weights[-1] + _RESTING_BIAS


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, goal: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = goal`` by conjugate gradients with a Jacobi (diagonal) preconditioner."""
    solution = np.zeros_like(goal)
    residual = goal
    direction = goal / diagonal
    sq_norm = residual @ direction
    for _ in range(_SOLVER_STEPS):
        if sq_norm < 1e-6:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution
