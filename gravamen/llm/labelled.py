"""Utilities for joining labels to documents and fitting logistic regression on a few features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravamen.functions.sql import identifier
from gravamen.operators.joins import lookup_join

_MAX_NEWTON_ITERATIONS = 50
_MIN_STEP_SIZE = 1e-8
# Relative tolerance for floating-point differences caused by summation order.
_ROUNDING_TOLERANCE = 1e-12


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Return whether ``crc32(str(key)) % folds`` equals ``fold``; false for null keys."""
    fold_index = F.crc32(F.col(key).cast("string").cast("binary")) % folds
    return F.coalesce(fold_index == fold, F.lit(False))


def join_labels(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``text`` and a binary ``label`` for each labelled document.

    Null keys and labels other than 0 and 1 are ignored. Conflicting labels resolve to 1.
    """
    labels_by_key = labels.filter(F.col(label).cast("int").isin(0, 1)).groupBy(
        F.col(key).alias("key")
    )
    resolved_labels = labels_by_key.agg(F.max(F.col(label).cast("int")).alias("label"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return lookup_join(texts, resolved_labels, "key").select("text", "label")


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model. The first weight is the intercept."""

    weights: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (self.weights[0] + (features * self.weights[1:]).sum(1)) / 2
        )


def fit_logistic(
    rows: DataFrame, features: Sequence[str], penalty: float = 0.1
) -> LogisticModel:
    """Fit ridge logistic regression of a binary ``label`` on a few columns using Newton's method.

    Each step runs one aggregation over all ``rows``, so the input should be cheap to rescan. Unless
    both classes are present, the model predicts a constant probability: close to the only observed
    label, or close to 0 for empty input.
    """
    weights = np.zeros(len(features) + 1)
    n_rows, n_positive = rows.selectExpr("count(*)", "count_if(label = 1)").first()
    if n_positive in (0, n_rows):
        weights[0] = np.log(n_rows + 2) * (1 if n_positive else -1)
        return LogisticModel(weights)
    design_exprs = ["1D", *map(identifier, features)]
    ridge = np.diag([1e-6, *[penalty] * len(features)])

    def compute_loss_and_step(candidate: np.ndarray) -> tuple[float, np.ndarray]:
        loss, neg_gradient, hessian = _compute_loss_and_derivatives(
            rows, design_exprs, candidate
        )
        step = np.linalg.solve(hessian + ridge, neg_gradient - ridge @ candidate)
        return loss + candidate @ ridge @ candidate / 2, step

    loss, step = compute_loss_and_step(weights)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        while np.abs(step).max() >= _MIN_STEP_SIZE:
            next_loss, next_step = compute_loss_and_step(weights + step)
            if next_loss <= loss * (1 + _ROUNDING_TOLERANCE):
                break
            step = step / 2
        else:
            return LogisticModel(weights + step)
        weights, loss, step = weights + step, next_loss, next_step
    return LogisticModel(weights)


def _compute_loss_and_derivatives(
    rows: DataFrame, design_exprs: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log loss over all rows, its negative gradient and its Hessian."""
    logit = " + ".join(
        f"({weight!r}D) * {x}" for weight, x in zip(weights.tolist(), design_exprs)
    )
    predictions = rows.selectExpr("*", f"{logit} AS _logit").selectExpr(
        "*", "0.5D + 0.5D * tanh(_logit / 2) AS _chance"
    )
    terms = [
        "greatest((1 - 2 * label) * _logit, 0D) + log1p(exp(-abs(_logit)))",
        *(f"(label - _chance) * {x}" for x in design_exprs),
        *(
            f"_chance * (1 - _chance) * {x} * {y}"
            for x in design_exprs
            for y in design_exprs
        ),
    ]
    sums = np.array(predictions.selectExpr(*(f"sum({term})" for term in terms)).first())
    n_weights = len(design_exprs)
    return (
        sums[0],
        sums[1 : n_weights + 1],
        sums[n_weights + 1 :].reshape(n_weights, n_weights),
    )
