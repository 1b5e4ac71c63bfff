"""A sparse linear classifier trained one row at a time, and hashed text features for it."""

from __future__ import annotations

import numpy as np


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class FollowTheLeader:
    """Multinomial logistic regression by follow-the-regularised-leader with an elastic-net penalty.

    ``l1`` sets weights with little evidence to exactly zero; ``l2`` shrinks the others.
    """

    def __init__(self, features: int, classes: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.5, l2: float = 1.0):
        self.z = np.zeros((features, classes))
        self.n = np.zeros((features, classes))
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, values: np.ndarray, target: np.ndarray) -> None:
        """One step on a row with ``values`` at the features ``at``; ``target`` is a distribution over the classes."""
        w = self.weights(at)
        slope = np.outer(values, softmax(values @ w) - target)
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + slope**2


def temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the logits that makes the probabilities of held-back rows most likely."""
    if not len(logits):
        return 1.0
    rows = np.arange(len(logits))
    return float(min(np.geomspace(0.05, 20, 121), key=lambda t: -np.log(softmax(logits / t)[rows, classes] + 1e-12).mean()))
