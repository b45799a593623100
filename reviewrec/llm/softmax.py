"""Sparse multinomial logistic regression, for a training sample of bounded size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reviewrec.llm import ragged

_TEMPERATURES = np.geomspace(0.1, 10, 161)


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: non-zero ``values``, their ``columns``, and row offsets in ``bounds``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        indices = ragged.concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.columns[indices],
            self.values[indices],
            ragged.lengths_to_offsets(lengths),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute logits of shape (rows, classes) from ``weights`` of shape (classes, columns)."""
        products = (
            class_weights.take(self.columns) * self.values for class_weights in weights
        )
        return np.column_stack(
            [ragged.segment_sums(product, self.bounds) for product in products]
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with elastic-net penalties and per-coordinate learning rates.

    See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.05
    epochs: int = 2
    batch_rows: int = 32

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights, exactly zero where the accumulator has ``|z| <= l1``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def fit(
        self,
        features: SparseRows,
        labels: np.ndarray,
        train_indices: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit weights of ``shape`` (classes, columns) on the rows in ``train_indices``."""
        z = np.zeros(shape, np.float32)
        grad_sq_sum = np.zeros(shape, np.float32)
        rng = np.random.default_rng(0)
        order = np.concatenate(
            [rng.permutation(train_indices) for _ in range(self.epochs)]
        )
        for start in range(0, len(order), self.batch_rows):
            batch_indices = order[start : start + self.batch_rows]
            batch = features.take(batch_indices)
            active_columns, columns = np.unique(batch.columns, return_inverse=True)
            old_sq_sum = grad_sq_sum[:, active_columns]
            weights = self._weights(z[:, active_columns], old_sq_sum)
            logits = SparseRows(columns, batch.values, batch.bounds).times(weights)
            errors = np.exp(log_softmax(logits))
            errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
            row_indices = ragged.parent_indices(batch.bounds)
            gradient = np.stack(
                [np.bincount(columns, e[row_indices] * batch.values) for e in errors.T]
            )
            grad_sq_sum[:, active_columns] = new_sq_sum = old_sq_sum + gradient**2
            z[:, active_columns] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
            )
        return self._weights(z, grad_sq_sum)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out ``logits``, or 1 if empty.

    Labels are smoothed with one uniform pseudo-observation, which prevents overconfidence on a
    perfectly classified sample.
    """
    n_rows, n_classes = logits.shape
    if not n_rows:
        return 1.0
    targets = (n_rows * np.eye(n_classes)[labels] + 1 / n_classes) / (n_rows + 1)
    losses = [
        -(targets * log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
