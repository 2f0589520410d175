"""In-memory logistic regression on sparse binary features and soft labels."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from farelens.llm.label_model import logistic

_MAX_STEPS = 200


def fit_weights(
    features: Sequence[Sequence[int]],
    counts: np.ndarray,
    positives: np.ndarray,
    prior_mean: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit weights on distinct feature sets, each observed `counts` times with labels that sum to `positives`.

    L2 regularisation of strength `l2_penalty` shrinks the weights towards `prior_mean`. Solved by Newton's method
    with conjugate gradients.
    """
    row_indices = np.repeat(
        np.arange(len(features)), np.array([len(active) for active in features], int)
    )
    col_indices = np.fromiter(chain.from_iterable(features), int)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, weights[col_indices], len(features))

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(col_indices, values[row_indices], len(prior_mean))

    def compute_loss(weights: np.ndarray) -> float:
        logits = compute_logits(weights)
        return (
            counts @ np.logaddexp(0, logits)
            - positives @ logits
            + l2_penalty / 2 * np.sum((weights - prior_mean) ** 2)
        )

    weights = prior_mean.astype(float)
    for _ in range(_MAX_STEPS):
        probs = logistic(compute_logits(weights))
        gradient = sum_by_feature(counts * probs - positives) + l2_penalty * (
            weights - prior_mean
        )
        curvature = counts * probs * (1 - probs)
        step = _solve_newton_step(
            lambda v: sum_by_feature(curvature * compute_logits(v)) + l2_penalty * v,
            sum_by_feature(curvature) + l2_penalty,
            gradient,
        )
        if step @ gradient < 1e-6:
            return weights
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    raise ArithmeticError(f"The classifier did not converge in {_MAX_STEPS} steps.")


def _solve_newton_step(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by Jacobi-preconditioned conjugate gradients.

    The tolerance is loose because a Newton step only needs an approximate solution.
    """
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    while sq_norm > 1e-4 * initial_sq_norm:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution
