"""Small linear models, fitted on a bounded sample in the driver's memory."""

from __future__ import annotations

import numpy as np


def _with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression, the bias last (Newton's method)."""
    x, w = _with_bias(x), np.zeros(x.shape[1] + 1)
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = probability(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9), x.T @ (p - y) + penalty * w)
        w -= step * min(1.0, 5 / max(1e-12, float(np.abs(step).max())))
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 10.0, steps: int = 50) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, the bias last; ``y`` is -1 or 1."""
    x, w = _with_bias(x), np.zeros(x.shape[1] + 1)
    penalty = np.full(len(w), 1.0)
    penalty[-1] = 1e-3
    for _ in range(steps):
        active = y * (x @ w) < 1
        xa, ca = x[active], cost * weight[active]
        new = np.linalg.solve((xa * ca[:, None]).T @ xa + np.diag(penalty), xa.T @ (ca * y[active]))
        if np.abs(new - w).max() < 1e-6:
            break
        w = new if _ < 20 else (w + new) / 2
    return w


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def decision(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]
