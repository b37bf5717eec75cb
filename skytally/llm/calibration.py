"""Probability calibration for raw classifier scores."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NEWTON_STEPS = 100
_RIDGE = 1e-6


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


class Calibration(NamedTuple):
    """A logistic curve that maps scores to probabilities."""

    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.asarray(scores, np.float64) + self.intercept)

    def of_column(self, score: Column) -> Column:
        """Apply the calibration to a Spark column."""
        return 0.5 + 0.5 * F.tanh((self.slope * score + self.intercept) / 2)


def fit_calibration(
    scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray | None = None
) -> Calibration:
    """Fit Platt scaling on held-out scores. Smoothed targets keep the fit finite on separable data.

    If either class is missing or the fitted slope is not positive, fall back to treating the raw
    scores as log-odds.
    """
    weights = np.ones(len(scores)) if weights is None else weights
    pos_weight = weights[is_positive].sum()
    neg_weight = weights[~is_positive].sum()
    if not pos_weight or not neg_weight:
        return Calibration()
    targets = np.where(
        is_positive, (pos_weight + 1) / (pos_weight + 2), 1 / (neg_weight + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])
    params = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ params)
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (probs - targets)))
        while loss(params - step) > loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-9:
            break
    return Calibration(*params.tolist()) if params[0] > 0 else Calibration()
