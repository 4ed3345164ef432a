"""Logistic regression on hashed and dense features, for training sets of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import get_binary_buffers, lists_to_matrix, segment_sum

NUM_HASH_BUCKETS = 1 << 14


class Features(NamedTuple):
    """Rows of dense features (`measures`), each with hash buckets (`slots`) forming an L2-normalised sparse vector."""

    measures: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, structs: pa.StructArray) -> Features:
        """Build features from (measures, slots) structs, where `slots` packs 16-bit integers into one binary value."""
        data, offsets = get_binary_buffers(structs.field("slots"))
        return cls(
            lists_to_matrix(structs.field("measures")).astype(float),
            data.view("<u2").astype(np.intp),
            offsets // 2,
        )

    @classmethod
    def dense(cls, *columns: np.ndarray) -> Features:
        return cls(
            np.column_stack(columns),
            np.zeros(0, np.intp),
            np.zeros(len(columns[0]) + 1, np.intp),
        )

    @property
    def slot_values(self) -> np.ndarray:
        return 1 / np.sqrt(np.maximum(np.diff(self.offsets), 1))


class LogisticModel(NamedTuple):
    """Logistic regression model. `weights` is ordered as hash buckets, standardised dense features, intercept."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: Features, targets: np.ndarray, penalty: float = 1.0
    ) -> LogisticModel:
        """Minimise the log loss for targets in [0, 1], with L2 regularisation `penalty * ||weights||^2 / 2`."""
        mean = features.measures.mean(axis=0)
        scale = features.measures.std(axis=0) + 1e-2
        standardised = (features.measures - mean) / scale
        buckets_per_row = np.diff(features.offsets)

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = cls(mean, scale, weights).log_odds(features)
            errors = sigmoid(logits) - targets
            hashed_gradient = np.bincount(
                features.slots,
                np.repeat(errors * features.slot_values, buckets_per_row),
                NUM_HASH_BUCKETS,
            )
            loss = (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + penalty * weights @ weights / 2
            )
            return (
                loss,
                np.concatenate([hashed_gradient, errors @ standardised, [errors.sum()]])
                + penalty * weights,
            )

        return cls(
            mean,
            scale,
            _minimise(loss_and_gradient, np.zeros(NUM_HASH_BUCKETS + len(mean) + 1)),
        )

    def log_odds(self, features: Features) -> np.ndarray:
        hashed = (
            segment_sum(self.weights[features.slots], features.offsets)
            * features.slot_values
        )
        return (
            hashed
            + (features.measures - self.centre)
            / self.spread
            @ self.weights[NUM_HASH_BUCKETS:-1]
            + self.weights[-1]
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search.

    Stops when the relative decrease in loss is at most 1e-6.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    loss, gradient = objective(point)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction = direction * (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (trial := objective(point + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if loss - trial[0] <= 1e-6 * loss:
            return point + direction
        history.append((direction, trial[1] - gradient))
        point, (loss, gradient) = point + direction, trial
