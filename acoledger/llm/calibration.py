"""Probability calibration for a classifier's raw scores."""

from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 100
_RIDGE_PENALTY = 1e-3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class Calibration(NamedTuple):
    """A linear mapping from raw score to the log odds of the positive class."""

    slope: float
    intercept: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling, a logistic regression on the raw score.

    A small ridge penalty keeps the coefficients finite.
    """
    mean, std = scores.mean(), scores.std() or 1.0
    design_matrix = np.column_stack([(scores - mean) / std, np.ones(len(scores))])
    coefs = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design_matrix @ coefs)
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + _RIDGE_PENALTY * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - _RIDGE_PENALTY * coefs
        )
        coefs += newton_step / max(1.0, np.abs(newton_step).max() / 2)
    return Calibration(float(coefs[0] / std), float(coefs[1] - coefs[0] * mean / std))
