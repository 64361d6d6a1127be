"""Sparse feature matrices and regularised linear classifiers trained on bounded samples."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadgate.llm.arrays import lengths_to_offsets, concat_ranges

# A loss function maps margins to per-sample losses and their derivatives.
type Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

SPARSE_ROW_SCHEMA = "array<struct<column: int, value: float>>"

_BIAS_PENALTY = 0.01
_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``r`` holds the entries in ``[offsets[r], offsets[r + 1])``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> Self:
        columns, values = (
            field.to_numpy() for field in pc.list_flatten(rows).flatten()
        )
        return cls(
            lengths_to_offsets(pc.list_value_length(rows).to_numpy()), columns, values
        )

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow array matching the Spark type ``SPARSE_ROW_SCHEMA``."""
        fields = [self.columns.astype(np.int32), self.values.astype(np.float32)]
        entries = pa.StructArray.from_arrays(fields, ["column", "value"])
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), entries)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum per-entry values within each row."""
        is_nonempty = np.diff(self.offsets) > 0
        sums = np.zeros(len(self))
        sums[is_nonempty] = np.add.reduceat(entries, self.offsets[:-1][is_nonempty])
        return sums

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def take(self, row_indices: np.ndarray) -> Self:
        lengths = np.diff(self.offsets)[row_indices]
        entries = concat_ranges(self.offsets[row_indices], lengths)
        return type(self)(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )


@dataclass(frozen=True)
class LinearClassifier:
    weights: np.ndarray
    bias: float

    def margins(self, rows: SparseRows) -> np.ndarray:
        return rows.row_sums(self.weights[rows.columns] * rows.values) + self.bias


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threading is slower here and varies rounding."""
    return np.einsum("i,i", left, right)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its derivative."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivative."""
    return np.logaddexp(0, -margins), -sigmoid(-margins)


def fit_linear(
    rows: SparseRows,
    is_positive: np.ndarray,
    num_features: int,
    loss: Loss,
    cost: float,
) -> LinearClassifier:
    """Fit a classifier minimising ``cost * loss + 0.5 * ||w||^2`` with balanced class weights."""
    signs = np.where(is_positive, 1.0, -1.0)
    sample_weights = (
        cost
        * len(rows)
        / (2 * np.where(is_positive, is_positive.sum(), (~is_positive).sum()))
    )
    penalties = np.append(np.ones(num_features), _BIAS_PENALTY)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        losses, derivatives = loss(
            signs * LinearClassifier(params[:-1], params[-1]).margins(rows)
        )
        margin_grads = sample_weights * signs * derivatives
        gradient = np.bincount(
            rows.columns, rows.per_entry(margin_grads) * rows.values, num_features
        )
        value = _dot(sample_weights, losses) + 0.5 * _dot(penalties, params**2)
        return value, np.append(gradient, margin_grads.sum()) + penalties * params

    params = _minimise(objective, np.zeros(num_features + 1))
    return LinearClassifier(params[:-1].astype(np.float32), float(params[-1]))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS on a strictly convex ``objective`` that returns its value and gradient."""
    value, gradient = objective(params)
    history = []
    for _ in range(_MAX_ITERATIONS):
        step = _quasi_newton_step(gradient, history)
        while (trial := objective(params + step))[0] > value + _TOLERANCE * _dot(
            gradient, step
        ):
            step /= 2
        params = params + step
        if value - trial[0] <= _TOLERANCE * value:
            break
        history = [*history, (step, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        value, gradient = trial
    return params


def _quasi_newton_step(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute a descent step from ``history`` using the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / max(np.sqrt(_dot(gradient, gradient)), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction
