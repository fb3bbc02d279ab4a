"""Weak supervision from noisy labeler votes (Dawid and Skene, 1979; Ratner et al., 2016).

Accuracy estimation and model fitting both use data pre-aggregated by Spark: one row per distinct
pattern, weighted by its frequency.
"""

from collections.abc import Sequence

import numpy as np

# Weight of a labeler's prior accuracy, as a pseudo-count of observed votes.
PRIOR_VOTES = 50

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 500


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return P(positive) for each row, given independent votes of 1, -1 or 0 (abstain)."""
    return _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Rows with a single vote carry no information about accuracy, so a labeler that never overlaps
    with another keeps its value in `priors`. For the rest, the data dominates as the corpus grows.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    accuracies = priors
    n_votes = counts @ np.abs(votes)
    for _ in range(_MAX_ITERATIONS):
        probs = posterior(votes, accuracies)
        correct = (counts * probs) @ (votes > 0) + (counts * (1 - probs)) @ (votes < 0)
        accuracies, prev = (correct + PRIOR_VOTES * priors) / (
            n_votes + PRIOR_VOTES
        ), accuracies
        if np.abs(accuracies - prev).max() < _TOLERANCE:
            break
    return accuracies


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float = 0.01
) -> np.ndarray:
    """Fit ridge logistic regression weights to soft targets using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    ridge = penalty * np.eye(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge @ weights
        hessian = (features.T * counts * probs * (1 - probs)) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def fit_categorical_logistic(
    columns: Sequence[np.ndarray],
    targets: np.ndarray,
    counts: np.ndarray,
    bias: float,
    penalty: float = 1.0,
) -> list[np.ndarray]:
    """Like `fit_logistic`, with a fixed bias and one weight per category, fitted column by column.

    Category 0 represents a missing value and always has zero weight.
    """
    column_weights = [np.zeros(values.max(initial=0) + 1) for values in columns]
    logits = np.full(len(targets), bias)
    for _ in range(_MAX_ITERATIONS):
        prev_logits = logits
        for values, weights in zip(columns, column_weights):
            probs = _sigmoid(logits)
            gradient = (
                np.bincount(values, counts * (probs - targets), len(weights))
                + penalty * weights
            )
            hessian = (
                np.bincount(values, counts * probs * (1 - probs), len(weights))
                + penalty
            )
            step = np.append(0, (gradient / hessian)[1:].clip(-1, 1))
            weights -= step
            logits = logits - step[values]
        if np.abs(logits - prev_logits).max(initial=0) < _TOLERANCE:
            break
    return column_weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
