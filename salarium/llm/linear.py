"""Logistic regression on a bounded sample, solved on Spark's driver."""

from __future__ import annotations

import numpy as np


def fit_logistic(rows: np.ndarray, signs: np.ndarray, penalty: float, steps: int = 120) -> np.ndarray:
    """Weights that minimise the mean logistic loss of ``signs * (rows @ weights)`` plus an L2 penalty.

    ``signs`` may have several columns of +1 and -1, each giving a column of
    weights.  Accelerated gradient descent with the loss's own curvature bound,
    so there is no step size to choose.
    """
    signs = signs.reshape(len(signs), -1)
    weights = ahead = np.zeros((rows.shape[1], signs.shape[1]), np.float32)
    probe = np.ones(rows.shape[1], np.float32)
    for _ in range(20):
        probe = rows.T @ (rows @ probe)
        norm = np.linalg.norm(probe)
        probe /= norm
    step = 1 / (1.1 * norm / 4 / len(rows) + penalty)
    for turn in range(steps):
        slope = -signs / (1 + np.exp(np.clip(signs * (rows @ ahead), -60, 60))) / len(rows)
        new = ahead - step * (rows.T @ slope.astype(np.float32) + penalty * ahead)
        ahead = new + turn / (turn + 3) * (new - weights)
        weights = new
    return weights
