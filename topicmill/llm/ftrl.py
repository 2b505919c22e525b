"""Sparse multinomial logistic regression with probability calibration.

Training uses FTRL-Proximal (McMahan et al., KDD 2013) with an elastic-net penalty, whose L1 term
sets most weights to exactly zero. Calibration uses temperature scaling (Guo et al., ICML 2017).
"""

from dataclasses import dataclass

import numpy as np

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class FtrlLearner:
    """FTRL-Proximal trainer with learning rates ``alpha`` and ``beta`` and L1/L2 regularisation."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, examples: list[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Fit feature-by-class weights on ``(distinct feature indices, values, label)`` tuples."""
        state = np.zeros((n_features, 2, n_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                features, values, label = examples[i]
                active_state = state.take(features, axis=0)
                z, sqrt_n = active_state[:, 0], active_state[:, 1]
                weights = self._weights(z, sqrt_n)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = values[:, None] * error
                new_sqrt_n = np.sqrt(sqrt_n**2 + gradient**2)
                z += gradient - (new_sqrt_n - sqrt_n) / self.alpha * weights
                sqrt_n[:] = new_sqrt_n
                state[features] = active_state
        return self._weights(state[:, 0], state[:, 1])

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (logit divisor) that minimises log loss on held-out examples.

    As in Platt scaling, labels are smoothed by one pseudo-count so that a model with no errors
    still gets a positive temperature. The loss is convex, so its derivative is bisected.
    """
    n_examples, n_classes = logits.shape
    if n_examples == 0 or n_classes < 2:
        return 1.0
    smoothing = 1 / (n_examples + 2)
    target_logit_sum = (1 - smoothing) * logits[
        np.arange(n_examples), labels
    ].sum() + smoothing * logits.mean(1).sum()
    low, high = 0.01, 100.0
    for _ in range(30):
        mid = (low * high) ** 0.5
        overconfident = (softmax(logits / mid) * logits).sum() > target_logit_sum
        low, high = (mid, high) if overconfident else (low, mid)
    return high
