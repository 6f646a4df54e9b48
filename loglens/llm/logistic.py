"""A small weighted logistic regression for a handful of features."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np


def fit_logistic(features: Sequence[Sequence[float]], labels: Sequence[int], weights: Sequence[float],
                 ridge: float = 1e-3, steps: int = 60) -> tuple[float, ...]:
    """Intercept and slopes by Newton's method, on standardised features with a light penalty."""
    x = np.asarray(features, dtype=float)
    y = np.asarray(labels, dtype=float)
    w = np.asarray(weights, dtype=float)
    w = w * len(w) / w.sum()
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-12
    z = np.column_stack([np.ones(len(x)), (x - centre) / spread])
    beta = np.zeros(z.shape[1])
    penalty = np.full(z.shape[1], ridge * len(x))
    penalty[0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        slope = z.T @ (w * (y - p)) - penalty * beta
        curvature = (z * (w * p * (1 - p))[:, None]).T @ z + np.diag(penalty)
        step = np.clip(np.linalg.solve(curvature, slope), -2, 2)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    slopes = beta[1:] / spread
    return (float(beta[0] - (slopes * centre).sum()), *map(float, slopes))


def probability(curve: Sequence[float], features: Sequence[float]) -> float:
    """The fitted probability of label 1."""
    z = curve[0] + sum(a * b for a, b in zip(curve[1:], features))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))
