"""Positive-unlabelled learning with the non-negative risk estimator.

The learner sees rows known to be positive and rows that are not labelled at
all. With the share of positives among the unlabelled rows (the class prior),
the risk on negatives can be written without any negative row:

    risk = prior * E_pos[loss(g)] + max(0, E_unl[loss(-g)] - prior * E_pos[loss(-g)])

The maximum keeps the second part, which estimates the loss on negatives, from
going below zero, which is how a flexible model would overfit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class LinearScorer:
    """Standardised features, weights and bias of a linear model."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of ``features``."""
        return sigmoid(((features - self.mean) / self.scale) @ self.weights + self.bias)


def _descend(positive, unlabelled, risk_gradient, steps: int, rate: float, l2: float):
    """Adam on weights and bias; ``risk_gradient`` gives the loss slope of every row."""
    both = np.vstack([positive, unlabelled])
    theta = np.zeros(both.shape[1] + 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        margin = both @ theta[:-1] + theta[-1]
        slope = risk_gradient(margin[: len(positive)], margin[len(positive) :])
        gradient = np.append(both.T @ slope + l2 * theta[:-1], slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return theta[:-1], float(theta[-1])


def _standardise(unlabelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(unlabelled):
        return np.zeros(unlabelled.shape[1]), np.ones(unlabelled.shape[1])
    return unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.05


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 200, confidence: float = 0.1) -> float:
    """Share of positives among the unlabelled rows.

    A model that tells positive from unlabelled rows is fitted on half of
    each. On the other half, every score threshold bounds the prior from
    above by the ratio of unlabelled to positive rows beyond it; the bound is
    tight where no negatives score that high. The threshold with the least
    upper confidence limit is taken.
    """
    mean, scale = _standardise(unlabelled)
    pos, unl = (positive - mean) / scale, (unlabelled - mean) / scale
    if len(pos) < 4 or len(unl) < 4:  # too few to tell: every known positive counts once
        return float(np.clip(len(pos) / max(len(unl), 1), 0.01, 0.99))

    def gradient(p, u):
        return np.concatenate([(sigmoid(p) - 1) / len(p), sigmoid(u) / len(u)])

    ratios = []
    for half in (0, 1):
        weights, bias = _descend(pos[half::2], unl[half::2], gradient, steps, 0.05, 1e-3)
        p = np.sort(pos[1 - half :: 2] @ weights + bias)
        u = np.sort(unl[1 - half :: 2] @ weights + bias)
        above_p = 1 - np.searchsorted(p, p) / len(p)
        above_u = 1 - np.searchsorted(u, p) / len(u)
        slack = np.sqrt(np.log(4 / confidence) / 2) * (len(u) ** -0.5 + len(p) ** -0.5)
        best = np.argmin((above_u + slack) / above_p)
        ratios.append(above_u[best] / above_p[best])
    return float(np.clip(np.mean(ratios), 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, l2: float = 1e-4) -> LinearScorer:
    """Minimise the non-negative risk over linear models with the logistic loss.

    While the estimated loss on negatives is below zero, the step raises it
    again instead of lowering the whole risk.
    """
    mean, scale = _standardise(unlabelled)
    if not len(positive) or not len(unlabelled):
        return LinearScorer(mean, scale, np.zeros(positive.shape[1]), float(np.log(prior / (1 - prior))))

    def gradient(p, u):
        as_negative = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        low_p, low_u = -prior * sigmoid(p) / len(p), sigmoid(u) / len(u)
        if as_negative < 0:
            return np.concatenate([-low_p, -low_u])
        return np.concatenate([low_p + prior * (sigmoid(p) - 1) / len(p), low_u])

    weights, bias = _descend((positive - mean) / scale, (unlabelled - mean) / scale, gradient, steps, rate, l2)
    return LinearScorer(mean, scale, weights, bias)
