"""Multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013) and calibration."""

from dataclasses import dataclass

import numpy as np

_TEMPERATURES = np.geomspace(1 / 20, 20, 241)


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularized-leader with elastic-net penalties and per-coordinate learning rates.

    The state is an array of shape ``(2, features, classes)`` holding the adjusted gradient sums and
    the squared gradient sums. A weight is exactly 0 while its sum is at most ``l1`` in magnitude.
    """

    rate: float = 3.0
    smoothing: float = 0.3
    l1: float = 0.05
    l2: float = 0.02

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss."""
        grad_sums, sq_grad_sums = state
        soft_thresholded = grad_sums - np.clip(grad_sums, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(sq_grad_sums)) / self.rate + self.l2
        )

    def learn(
        self,
        state: np.ndarray,
        feature_ids: np.ndarray,
        inputs: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        """Update ``state`` in place from a mini-batch with one column per distinct feature id."""
        grad_sums, sq_grad_sums = active_state = state[:, feature_ids]
        weights = self.weights(active_state)
        errors = softmax(inputs @ weights)
        errors[np.arange(len(labels)), labels] -= 1
        gradient = inputs.T @ errors
        new_sq_grad_sums = sq_grad_sums + gradient * gradient
        sigma = (np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums)) / self.rate
        state[:, feature_ids] = grad_sums + gradient - sigma * weights, new_sq_grad_sums


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that maximizes the likelihood of the labels.

    Label smoothing adds one pseudo-example spread uniformly over the classes, so a calibration set
    with no errors does not make the model overconfident.
    """
    num_examples, num_classes = logits.shape
    targets = np.full(logits.shape, 1 / num_classes / (num_examples + 1))
    targets[np.arange(num_examples), labels] += num_examples / (num_examples + 1)
    shifted = logits - logits.max(axis=1, keepdims=True)

    def loss(temperature: float) -> float:
        scaled = shifted / temperature
        return np.log(np.exp(scaled).sum(axis=1)).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=loss))
