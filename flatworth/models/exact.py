"""Exact rational linear algebra on small symmetric matrices, so rounding errors cannot affect comparisons."""

from fractions import Fraction

import numpy as np

to_fractions = np.frompyfunc(Fraction, 1, 1)


def symmetric_elimination(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonalize a positive semidefinite matrix by Gaussian elimination.

    Return the triangular elimination matrix ``E`` and the diagonal of ``E @ matrix @ E.T``.
    """
    size = len(matrix)
    augmented = np.hstack([matrix, to_fractions(np.eye(size))])
    for i in range(size):
        if pivot := augmented[i, i]:
            active_cols = slice(i, size + i + 1)
            augmented[i + 1 :, active_cols] -= np.outer(
                augmented[i + 1 :, i] / pivot, augmented[i, active_cols]
            )
    return augmented[:, size:], augmented.diagonal()


def solve(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite linear system."""
    elimination_matrix, pivots = symmetric_elimination(matrix)
    return elimination_matrix.T @ (elimination_matrix @ rhs / pivots)


def minimize_l1_quadratic(
    hessian: np.ndarray, linear_term: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Find the ``w`` minimizing ``w @ hessian @ w / 2 - linear_term @ w + l1 @ abs(w)`` for a positive definite Hessian.

    Uses feature-sign search (Lee et al., 2007). For fixed signs, the minimizer solves a linear system. The candidate
    is accepted only if it has those signs and no inactive weight's gradient magnitude exceeds its L1 penalty.
    """
    weights = solve(hessian, linear_term)
    signs = np.sign(weights)
    while any(l1):
        active, candidate = signs != 0, weights * 0
        candidate[active] = solve(
            hessian[np.ix_(active, active)], (linear_term - l1 * signs)[active]
        )
        if any(crosses_zero := candidate * signs < 0):
            weights = weights + (candidate - weights) * min(
                weights[crosses_zero] / (weights - candidate)[crosses_zero]
            )
            signs = np.sign(weights)
            continue
        weights = candidate
        signs = np.sign(candidate)
        neg_gradient = linear_term - hessian @ candidate
        max_violation_index = np.argmax(abs(neg_gradient) - l1)
        if abs(neg_gradient[max_violation_index]) <= l1[max_violation_index]:
            break
        signs[max_violation_index] = np.sign(neg_gradient[max_violation_index])
    return weights
