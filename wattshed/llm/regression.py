"""Sparse logistic regression with non-negative weights, for training sets of any size.

The examples stay in Spark. Newton's method needs few passes over them, and each pass returns only
aggregates: the loss, the gradient for all terms, and the Hessian restricted to the active set.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattshed.llm.batches import sum_batches

SPARSITY, RIDGE = 0.3, 0.02

# The fit has converged once every weight update is smaller than this.
TOLERANCE = 1e-6

_DAMPING = 0.2
_MIN_NEW_ACTIVE_TERMS = 256
_BATCH_ROWS = 128
_EPSILON = 1e-9


class _LossEvaluation(NamedTuple):
    loss: float
    slope: np.ndarray
    curvature: np.ndarray


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_weights(
    examples: DataFrame, prior: np.ndarray, bias: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and the bias on all rows of the materialized ``examples`` table.

    Each row holds ``toxic, terms, amounts`` for one example. An L2 penalty shrinks the weights
    towards ``prior``. Terms with a zero prior also get an L1 penalty, which keeps most at zero.
    """
    # Treat the bias as an extra term whose value is 1 in every example.
    prior_mean = np.append(prior, bias)
    lower_bounds = np.append(np.zeros_like(prior), -np.inf)
    l1_coeffs = np.append(SPARSITY * (prior == 0), 0)

    def evaluate_objective(weights: np.ndarray, active: np.ndarray) -> _LossEvaluation:
        loss, gradient, hessian = _evaluate_loss(examples, weights, active)
        deviation = weights - prior_mean
        hessian[np.diag_indices_from(hessian)] += RIDGE
        penalty = RIDGE * deviation @ deviation / 2 + l1_coeffs @ weights
        return _LossEvaluation(
            loss + penalty, gradient + RIDGE * deviation + l1_coeffs, hessian
        )

    weights = np.maximum(prior_mean, lower_bounds)
    active = weights > lower_bounds
    current = evaluate_objective(weights, active)
    while True:
        step = np.zeros_like(weights)
        min_step = lower_bounds - weights
        step[active] = _newton_step(
            current.slope[active], current.curvature, min_step[active]
        )
        candidates = np.flatnonzero(~active & (current.slope < -RIDGE * TOLERANCE))
        if np.abs(step).max() < TOLERANCE and not len(candidates):
            weights = weights + step
            return weights[:-1], float(weights[-1])

        # Activate terms in order of steepest gradient, so most never need Hessian entries.
        active &= (weights > lower_bounds) | (step > 0) | (current.slope < 0)
        max_new_terms = max(active.sum(), _MIN_NEW_ACTIVE_TERMS)
        active[candidates[np.argsort(current.slope[candidates])[:max_new_terms]]] = True
        while (trial := evaluate_objective(weights + step, active)).loss > (
            current.loss * (1 + _EPSILON) + current.slope @ step / 100
        ):
            step /= 2
        weights, current = weights + step, trial


def _evaluate_loss(
    examples: DataFrame, weights: np.ndarray, active: np.ndarray
) -> _LossEvaluation:
    """Compute the log loss, gradient and active-set Hessian at ``weights`` in a single pass."""
    n_terms = len(weights)
    n_active = active.sum()
    hessian_index = np.cumsum(active) - 1

    def unpack_derivatives(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return sums[1 : 1 + n_terms], sums[1 + n_terms :].reshape(n_active, n_active)

    def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        gradient, hessian = unpack_derivatives(sums)
        for start in range(0, len(batch), _BATCH_ROWS):
            rows = batch.slice(start, _BATCH_ROWS)
            labels = rows["toxic"].to_numpy(zero_copy_only=False)
            terms, features = _to_dense_matrix(rows, n_terms - 1)
            log_odds = features @ weights[terms]
            probs = logistic(log_odds)
            sums[0] += np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum()
            gradient[terms] += (probs - labels) @ features
            scaled = features[:, active[terms]] * np.sqrt(probs * (1 - probs))[:, None]
            indices = hessian_index[terms[active[terms]]]
            hessian[np.ix_(indices, indices)] += scaled.T @ scaled

    sums = sum_batches(examples, accumulate, 1 + n_terms + n_active**2)
    return _LossEvaluation(sums[0], *unpack_derivatives(sums))


def _to_dense_matrix(
    rows: pa.RecordBatch, bias_term: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms in ``rows`` and their dense feature matrix, with the bias last."""
    terms, col_indices = np.unique(
        pc.list_flatten(rows["terms"]).to_numpy(), return_inverse=True
    )
    row_indices = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["terms"]).to_numpy()
    )
    features = np.zeros((len(rows), len(terms) + 1))
    features[row_indices, col_indices], features[:, -1] = (
        pc.list_flatten(rows["amounts"]).to_numpy(),
        1,
    )
    return np.append(terms, bias_term), features


def _newton_step(
    gradient: np.ndarray, hessian: np.ndarray, min_step: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step subject to ``step >= min_step``, using block principal pivoting.

    The loss is nearly linear far from its minimum, so the Hessian diagonal is damped in proportion
    to the gradient magnitude.
    """
    hessian = hessian + np.diag(_DAMPING * np.abs(gradient))
    free = min_step < 0
    min_violations = np.inf
    n_stalls = 0
    while True:
        step = np.where(free, 0, min_step)
        rhs = -(gradient + hessian @ step)
        step[free] = np.linalg.solve(hessian[np.ix_(free, free)], rhs[free])
        violations = np.flatnonzero(
            np.where(free, step - min_step, gradient + hessian @ step) < -_EPSILON
        )
        if not len(violations):
            return np.maximum(step, min_step)
        min_violations, n_stalls = (
            (len(violations), 0)
            if len(violations) < min_violations
            else (min_violations, n_stalls + 1)
        )
        # Pivoting on all violations at once can cycle; pivoting on only the last one cannot.
        free[violations if n_stalls <= 3 else violations[-1]] ^= True
