"""Non-negative matrix factorization (NMF), ``X ~ WH``, by alternating least squares.

Each iteration is one Spark pass. Given the current topics H, tasks solve for the topic weights W of
their own narratives and return only ``W^T X`` and ``W^T W``, which are used to update H. Neither X
nor W is collected to the driver. Both half-steps are minimizations, so the error never increases.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

from gravamen.errors import ConvergenceError
from gravamen.models.directions import TruncatedSVD
from gravamen.models.matrix import SparseRows, TermMatrix

_MAX_SWEEPS = 2_000
_SWEEP_TOLERANCE = 1e-10
_MAX_STEPS_PER_VARIABLE = 30
_ROTATION_STEPS = 200
_RANDOM_STARTS = 7
# A fit should explain this fraction of what a truncated SVD of the same rank explains.
STANDARD_SHARE = 0.95
# Add a margin because the SVD bound is estimated from below.
_TARGET_EXPLAINED_SHARE = STANDARD_SHARE + 0.005


@dataclass
class Factorization:
    """NMF result: unit-norm topics, the squared error per iteration, and the stop reason."""

    topics: np.ndarray
    errors: list[float] = field(default_factory=list)
    stop_reason: str = "iteration limit"


def factorize(
    matrix: TermMatrix,
    svd: TruncatedSVD,
    n_topics: int,
    seed: int,
    max_iterations: int,
    tolerance: float,
) -> Factorization:
    """Fit ``n_topics`` topics until an iteration's relative improvement is at most ``tolerance``.

    The truncated SVD is an upper bound on what the topics can explain. A fit well below that bound
    may be stuck in a poor local minimum, so several random restarts then share the remaining
    iterations and the best fit is returned. If the matrix has lower rank, the extra topics are empty.
    """
    topics = np.zeros((n_topics, matrix.terms))
    if not len(svd.singular_values):
        return Factorization(topics, stop_reason="empty vocabulary")
    topics[: len(svd.singular_values)] = initialize_topics(svd)
    (fit,) = _fit_from_starts(
        matrix, [topics], svd.total_squares, max_iterations, tolerance
    )

    explained = svd.total_squares - fit.errors[-1]
    iterations_left = max_iterations - len(fit.errors)
    if (
        explained >= _TARGET_EXPLAINED_SHARE * np.sum(svd.singular_values**2)
        or not iterations_left
    ):
        return fit
    random_starts = (
        np.random.default_rng(seed).exponential(size=(_RANDOM_STARTS, *topics.shape))
        ** 3
    )
    restart_fits = _fit_from_starts(
        matrix,
        map(_normalize_rows, random_starts),
        svd.total_squares,
        iterations_left,
        tolerance,
    )
    return min(fit, *restart_fits, key=lambda candidate: candidate.errors[-1])


def initialize_topics(svd: TruncatedSVD) -> np.ndarray:
    """Initialize topics by rotating the SVD components to be as nearly non-negative as possible.

    Rotation preserves what the components explain, so clipping the small remaining negative values
    gives a starting point close to the solution (Huang, Sidiropoulos and Swami, 2014).
    """
    scaled = svd.singular_values[:, None] * svd.term_weights
    topics = np.maximum(scaled, 0)
    for _ in range(_ROTATION_STEPS):
        left, _, right = np.linalg.svd(topics @ scaled.T)
        topics = np.maximum(left @ right @ scaled, 0)
    return _normalize_rows(topics)


def solve_topic_weights(
    rows: SparseRows, topics: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal non-negative weights (topics by rows) and each row's squared residual."""
    gram = topics @ topics.T
    cross = rows.project(topics)
    weights = solve_non_negative(gram, cross)
    explained = np.sum(weights * (2 * cross - gram @ weights), axis=0)
    return weights, rows.squared_norms() - explained


def solve_non_negative(
    gram: np.ndarray, cross: np.ndarray, initial: np.ndarray | None = None
) -> np.ndarray:
    """Minimize ``x^T gram x - 2 c^T x`` over x >= 0 for every column c of ``cross``.

    Uses coordinate descent (Cichocki and Phan, 2009). Convergence is checked per column, so a
    narrative's result doesn't depend on the rest of its batch. Columns that converge slowly, for
    example with nearly identical topics, fall back to an exact active-set solver.
    """
    solution = np.zeros_like(cross) if initial is None else initial.copy()
    unconverged = np.arange(cross.shape[1])
    for _ in range(_MAX_SWEEPS):
        previous = solution[:, unconverged]
        target = cross[:, unconverged]
        x = previous.copy()
        for i in np.flatnonzero(np.diag(gram) > 0):
            fitted = sum(
                coefficient * weight for coefficient, weight in zip(gram[i], x)
            )
            x[i] = np.maximum(x[i] + (target[i] - fitted) / gram[i, i], 0)
        solution[:, unconverged] = x
        unconverged = unconverged[np.abs(x - previous).max(axis=0) > _SWEEP_TOLERANCE]
        if not len(unconverged):
            break
    for column in unconverged:
        solution[:, column] = _solve_active_set(gram, cross[:, column])
    return solution


def _solve_active_set(gram: np.ndarray, cross: np.ndarray) -> np.ndarray:
    """Solve one column in finitely many steps by the active-set method (Lawson and Hanson, 1974)."""
    x = np.zeros_like(cross)
    for _ in range(_MAX_STEPS_PER_VARIABLE * len(x)):
        neg_gradient = np.where(x > 0, 0, cross - gram @ x)
        if neg_gradient.max() <= _SWEEP_TOLERANCE * max(1, np.abs(cross).max()):
            return x
        free = (x > 0) | (np.arange(len(x)) == neg_gradient.argmax())
        while True:
            candidate = np.zeros_like(x)
            candidate[free] = np.linalg.lstsq(
                gram[np.ix_(free, free)], cross[free], rcond=None
            )[0]
            if not len(blocking := np.flatnonzero(candidate < 0)):
                break
            step_sizes = x[blocking] / (x[blocking] - candidate[blocking])
            x += step_sizes.min() * (candidate - x)
            free[blocking[step_sizes.argmin()]] = False
        x = candidate
    raise ConvergenceError("the topic amounts did not settle")


def _fit_from_starts(
    matrix: TermMatrix,
    starts: Iterable[np.ndarray],
    total_squares: float,
    iterations_left: int,
    tolerance: float,
) -> list[Factorization]:
    """Fit each start until it converges or iterations run out, sharing each pass over the data."""
    fits = [Factorization(topics) for topics in starts]
    active = [(fit, fit.topics) for fit in fits]
    while active and iterations_left:
        statistics = _sufficient_statistics(
            matrix, [candidate for _, candidate in active]
        )
        evaluated, active, iterations_left = active, [], iterations_left - 1
        for (fit, candidate), (cross, gram) in zip(evaluated, statistics):
            explained = 2 * np.sum(cross * candidate) - np.sum(
                gram * (candidate @ candidate.T)
            )
            error = max(float(total_squares - explained), 0.0)
            improvement = fit.errors[-1] - error if fit.errors else np.inf
            if improvement >= 0:
                fit.topics = candidate
                fit.errors.append(error)
            if improvement <= tolerance * explained:
                fit.stop_reason = "converged"
            else:
                active.append(
                    (fit, _normalize_rows(solve_non_negative(gram, cross, fit.topics)))
                )
    return fits


def _sufficient_statistics(
    matrix: TermMatrix, candidates: list[np.ndarray]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute ``W^T X`` and ``W^T W`` using the optimal W for each candidate set of topics."""
    n_terms = matrix.terms

    def compute_partial_sums(rows: SparseRows) -> np.ndarray:
        weights = (solve_non_negative(h @ h.T, rows.project(h)) for h in candidates)
        return np.ravel(
            [np.hstack([rows.combine(w, n_terms), w @ w.T]) for w in weights]
        )

    totals = matrix.sum(compute_partial_sums).reshape(
        len(candidates), len(candidates[0]), -1
    )
    return [(total[:, :n_terms], total[:, n_terms:]) for total in totals]


def _normalize_rows(topics: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(topics, axis=1, keepdims=True)
    return topics / np.where(norms > 0, norms, 1)
