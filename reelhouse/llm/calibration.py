"""Logistic calibration of document features from labelled counts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def fit_logistic(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (the last is the intercept) of a logistic model on rows that occur ``counts`` times.

    Without any row the model returns one half for everything.
    """
    x = np.column_stack([np.asarray(features, float).reshape(len(labels), -1), np.ones(len(labels))])
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (counts * (labels - p)) - penalty @ weights
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + penalty, gradient)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def probability(features: list[Column], weights: np.ndarray) -> Column:
    """The fitted probability as a Spark expression."""
    total = F.lit(float(weights[-1]))
    for feature, weight in zip(features, weights[:-1], strict=True):
        total = total + feature * F.lit(float(weight))
    return 1 / (1 + F.exp(-total))
