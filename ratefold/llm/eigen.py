"""Eigenvectors of a scatter matrix by pivoted Cholesky and one-sided Jacobi (Veselić, Hari, 1989).

If `A = L Lᵀ`, rotating the columns of `L` preserves the product. Once they are orthogonal, each is
an eigenvector of `A` scaled by the square root of its eigenvalue. Small eigenvalues retain their
relative accuracy even alongside very large ones (Demmel and Veselić, 1992), which matters because
whitening divides by them.
"""

from collections.abc import Iterator

import numpy as np

# Convergence is quadratic, and takes about ten sweeps.
MAX_SWEEPS = 60


def compute_eigenpairs(
    scatter: np.ndarray, noise_floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order, and their unit eigenvectors as columns.

    Each eigenvector's largest-magnitude entry is positive. See `pivoted_cholesky` for `noise_floor`.
    """
    factor, permutation = pivoted_cholesky(scatter, noise_floor)
    columns = orthogonalise_columns(factor)[np.argsort(permutation)]
    norms = np.linalg.norm(columns, axis=0)
    signs = np.where(
        columns.max(axis=0, initial=0) < -columns.min(axis=0, initial=0), -1, 1
    )
    descending_order = np.argsort(-norms, kind="stable")
    return norms[descending_order] ** 2, (columns * signs / norms)[:, descending_order]


def pivoted_cholesky(
    matrix: np.ndarray, noise_floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a lower triangular `L` and the row and column permutation giving the matrix as `L Lᵀ`.

    Each step pivots on the dimension with the largest residual variance. A dimension whose residual
    is at or below its `noise_floor` is treated as linearly dependent on earlier pivots, so the
    number of columns in `L` equals the rank of the matrix.
    """
    size = len(matrix)
    factor = np.zeros((size, size))
    permutation = np.arange(size)
    residual = matrix.diagonal().copy()
    for step in range(size):
        candidates = np.where(residual > noise_floor[permutation], residual, 0)[step:]
        if not candidates.any():
            return factor[:, :step], permutation
        pivot = step + int(candidates.argmax())
        for array in (factor, permutation, residual):
            array[[step, pivot]] = array[[pivot, step]]
        below = slice(step + 1, None)
        residual_cov = (
            matrix[permutation[below], permutation[step]]
            - factor[below, :step] @ factor[step, :step]
        )
        factor[step, step] = np.sqrt(residual[step])
        factor[below, step] = residual_cov / factor[step, step]
        residual[below] -= factor[below, step] ** 2
    return factor, permutation


def orthogonalise_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to working precision."""
    columns = factor.T.copy()
    tolerance = np.sqrt(len(factor)) * np.finfo(float).eps
    for _ in range(MAX_SWEEPS):
        if not sum(
            _apply_jacobi_rotations(columns, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError(f"The rotations did not settle within {MAX_SWEEPS} sweeps")


def _round_robin_pairs(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every index pair once, in batches of disjoint pairs that can be rotated in parallel."""
    indices = np.arange(size + size % 2)
    for _ in range(len(indices) - 1):
        lower, upper = np.sort([indices, indices[::-1]], axis=0)[:, : len(indices) // 2]
        yield lower[upper < size], upper[upper < size]
        indices[1:] = np.roll(indices[1:], 1)


def _apply_jacobi_rotations(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise column pairs in place using the smaller angle, and return the number rotated."""
    a, b = columns[left], columns[right]
    aa = np.vecdot(a, a)
    bb = np.vecdot(b, b)
    ab = np.vecdot(a, b)
    needs_rotation = np.abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb)
    cotangent = ((bb - aa)[needs_rotation] / (2 * ab[needs_rotation]))[:, None]
    tangent = np.copysign(1, cotangent) / (np.abs(cotangent) + np.hypot(1, cotangent))
    cosine = 1 / np.hypot(1, tangent)
    columns[left[needs_rotation]] = cosine * (
        a[needs_rotation] - tangent * b[needs_rotation]
    )
    columns[right[needs_rotation]] = cosine * (
        b[needs_rotation] + tangent * a[needs_rotation]
    )
    return int(needs_rotation.sum())
