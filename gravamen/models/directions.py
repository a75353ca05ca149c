"""Truncated SVD of the narrative term matrix: its leading singular values and vectors.

Uses block Lanczos iteration on ``X^T X``. Each pass over the data multiplies a whole block of
vectors, so it needs only a few Spark jobs where a single-vector solver would need dozens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gravamen.errors import ConvergenceError
from gravamen.models.matrix import SparseRows, TermMatrix

MIN_SINGULAR_VALUE = 1e-6
_OVERSAMPLES = 10
_MAX_PASSES = 100
# Squared norms below this fraction of the largest are treated as rounding noise.
_NOISE_THRESHOLD = 1e-11


@dataclass(frozen=True)
class TruncatedSVD:
    """Singular values in descending order, each with a unit-norm row of term weights."""

    singular_values: np.ndarray
    term_weights: np.ndarray
    # Squared Frobenius norm of the matrix.
    total_squares: float

    @property
    def explained_shares(self) -> np.ndarray:
        return self.singular_values**2 / self.total_squares


def compute_truncated_svd(
    matrix: TermMatrix, n_components: int, seed: int, tolerance: float = 1e-3
) -> TruncatedSVD:
    """Compute up to ``n_components`` leading singular values and their right singular vectors.

    Each value is within a relative ``tolerance`` of a true singular value.
    """
    if not matrix.terms:
        return TruncatedSVD(np.zeros(0), np.zeros((0, 0)), 0.0)
    basis = products = np.zeros((0, matrix.terms))
    initial = np.random.default_rng(seed).standard_normal(
        (n_components + _OVERSAMPLES, matrix.terms)
    )
    block = _orthonormalize_against(initial, basis)
    for _ in range(_MAX_PASSES):
        product, total_squares = _gram_product(matrix, block)
        basis = np.vstack([basis, block])
        products = np.vstack([products, product])

        all_eigvals, eigvecs = np.linalg.eigh(basis @ products.T)
        eigvals = all_eigvals[::-1][:n_components]
        eigvecs = eigvecs.T[::-1][:n_components]
        above_noise = eigvals > max(
            MIN_SINGULAR_VALUE**2, _NOISE_THRESHOLD * eigvals[0]
        )
        eigvals = eigvals[above_noise]
        eigvecs = eigvecs[above_noise]
        vectors = eigvecs @ basis
        # Each residual norm bounds the distance from its estimate to a true eigenvalue.
        residuals = np.linalg.norm(
            eigvecs @ products - eigvals[:, None] * vectors, axis=1
        )

        block = _orthonormalize_against(product, basis)
        if not len(block) or np.all(residuals <= 2 * tolerance * eigvals):
            break
    else:
        raise ConvergenceError(
            f"the directions did not settle within {_MAX_PASSES} passes"
        )

    dominant_weights = vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)]
    return TruncatedSVD(
        np.sqrt(eigvals), vectors * np.sign(dominant_weights)[:, None], total_squares
    )


def _gram_product(matrix: TermMatrix, block: np.ndarray) -> tuple[np.ndarray, float]:
    """Compute ``block @ X^T X`` and the squared Frobenius norm of X."""
    n_terms = matrix.terms

    def compute_partial_sums(rows: SparseRows) -> np.ndarray:
        return np.append(
            rows.combine(rows.project(block), n_terms), rows.values @ rows.values
        )

    total = matrix.sum(compute_partial_sums)
    return total[:-1].reshape(block.shape), float(total[-1])


def _orthonormalize_against(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Project the orthonormal ``basis`` out of ``vectors`` and orthonormalize the remainder."""
    # The second pass removes rounding error left by the first.
    for _ in range(2):
        threshold = _NOISE_THRESHOLD * np.linalg.norm(vectors)
        _, singular_values, vt = np.linalg.svd(
            vectors - vectors @ basis.T @ basis, full_matrices=False
        )
        vectors = vt[singular_values > threshold]
    return vectors
