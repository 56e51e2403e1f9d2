"""Brute-force reference implementations for verifying Spark results."""

from collections.abc import Sequence

import numpy as np


def average_precision(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Return the mean precision, using each fraud example's score as a threshold."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    precisions = [
        labels[scores >= threshold].mean() for threshold in scores[labels == 1]
    ]
    return float(np.mean(precisions)) if precisions else 0.0


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    """Return sample weights that give both classes the same total weight."""
    return len(labels) / (2 * np.bincount(labels)[labels])


def logistic_objective(
    features: np.ndarray, labels: np.ndarray, parameters: np.ndarray
) -> float:
    """Return class-balanced log loss plus half the coefficients' squared L2 norm. ``parameters[0]`` is the intercept."""
    log_odds = parameters[0] + features @ parameters[1:]
    loss = np.logaddexp(0, log_odds) - labels * log_odds
    return balanced_weights(labels) @ loss + parameters[1:] @ parameters[1:] / 2


def newton_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Find the parameters that minimize ``logistic_objective`` using damped Newton steps."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    weights = balanced_weights(labels)
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    parameters = np.zeros(design_matrix.shape[1])
    for _ in range(80):
        probabilities = (1 + np.tanh(design_matrix @ parameters / 2)) / 2
        gradient = (
            design_matrix.T @ (weights * (probabilities - labels))
            + penalty @ parameters
        )
        hessian = (
            design_matrix.T * (weights * probabilities * (1 - probabilities))
        ) @ design_matrix + penalty
        parameters -= np.linalg.solve(hessian, gradient) / 2
    return parameters
