"""Logistic regression on a bounded training sample: sparse matrices, log loss and L-BFGS."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ratefold.llm import ragged
from ratefold.llm.ragged import Ragged

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

SPARSE_ROW_SCHEMA = "columns binary, values binary"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "SparseRows":
        """Deserialize a matrix from the columns produced by `to_columns`."""
        columns = Ragged.of_bytes(table["columns"].combine_chunks(), np.int32)
        values = Ragged.of_bytes(table["values"].combine_chunks(), np.float32).values
        return cls(table.num_rows, columns.owners(), columns.values, values)

    def to_columns(self) -> dict[str, pa.Array]:
        """Serialize to Arrow columns, with one `SPARSE_ROW_SCHEMA` record per matrix row."""
        order = np.argsort(self.rows, kind="stable")
        bounds = ragged.lengths_to_bounds(np.bincount(self.rows, minlength=self.n_rows))
        return {
            "columns": Ragged(self.columns[order].astype(np.int32), bounds).to_binary(),
            "values": Ragged(self.values[order].astype(np.float32), bounds).to_binary(),
        }

    def plus(self, other: "SparseRows") -> "SparseRows":
        """Return the sum of two matrices, with duplicate entries merged and sorted by row."""
        coords = np.append(
            self.rows << 32 | self.columns, other.rows << 32 | other.columns
        )
        coords, inverse = np.unique(coords, return_inverse=True)
        values = np.bincount(inverse, np.append(self.values, other.values))
        return SparseRows(self.n_rows, *np.divmod(coords, 1 << 32), values)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, self.n_rows)

    def transposed_dot(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, row_weights[self.rows] * self.values, n_columns
        )


def count_hashed_features(
    n_rows: int, rows: np.ndarray, hashes: np.ndarray, bits: int
) -> SparseRows:
    """Count each row's features in `2**bits` hash buckets. Entries are sorted by row."""
    keys = rows << bits | (hashes >> np.uint64(64 - bits)).view(np.int64)
    keys, counts = np.unique(
        keys.astype(np.min_scalar_type(n_rows << bits)), return_counts=True
    )
    keys = keys.astype(np.int64)
    return SparseRows(n_rows, keys >> bits, keys & ((1 << bits) - 1), counts)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def logistic_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total cross-entropy for labels in [0, 1] and its gradient w.r.t. the margins."""
    return (
        float((np.logaddexp(0, margins) - labels * margins).sum()),
        sigmoid(margins) - labels,
    )


def minimize(
    objective: Objective,
    x0: np.ndarray,
    lower: np.ndarray | float = -np.inf,
    max_steps: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a smooth convex function by L-BFGS, projecting each step onto the `lower` bounds."""
    x, history = x0, deque(maxlen=8)
    loss, gradient = objective(x)
    for _ in range(max_steps):
        is_free = (x > lower) | (gradient < 0)
        direction = -_apply_inverse_hessian(gradient * is_free, history) * is_free
        for step_size in 0.5 ** np.arange(30):
            new_x = np.maximum(x + step_size * direction, lower)
            new_loss, new_gradient = objective(new_x)
            if new_loss < loss + 1e-4 * min(0, gradient @ (new_x - x)):
                break
        else:
            if not history:
                break
            history.clear()
            continue
        delta_x = new_x - x
        delta_grad = (new_gradient - gradient) * is_free
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        improvement = loss - new_loss
        x = new_x
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            break
    return x


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept mapping held-out margins to calibrated log-odds (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = logistic_loss(params[0] * margins + params[1], targets)
        return loss, np.array([gradient @ margins, gradient.sum()])

    slope, intercept = minimize(
        objective, np.array([1.0, 0.0]), np.array([0, -np.inf]), 200, 1e-10
    )
    return float(slope), float(intercept)


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, float(np.linalg.norm(gradient)))
    product, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ product / (delta_x @ delta_grad))
        product -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    product *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas), strict=True):
        product += (alpha - delta_grad @ product / (delta_x @ delta_grad)) * delta_x
    return product
