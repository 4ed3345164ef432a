"""Good-Turing discounting for Katz backoff ("Estimation of Probabilities from Sparse Data", 1987)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

# Counts above this are treated as reliable.
MAX_DISCOUNTED_COUNT = 5

# Discount for reliable counts. Without it, a context with only reliable counts gives unseen words zero probability.
MIN_DISCOUNT = 0.01

# Discount for singletons when the corpus is too small or too repetitive for the Good-Turing estimate.
FALLBACK_DISCOUNT = 0.5


def compute_discounts(count_of_counts: Mapping[int, int]) -> list[float]:
    """Return absolute discounts indexed by n-gram count, starting at 0. The last entry applies to all larger counts.

    The discounting cutoff is lowered from MAX_DISCOUNTED_COUNT until every discount ratio lies within (0, 1).
    """
    n = [count_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if (
            not all(n[1 : cutoff + 2])
            or (correction := (cutoff + 1) * n[cutoff + 1] / n[1]) >= 1
        ):
            continue
        ratios = {
            r: ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
            for r in range(1, cutoff + 1)
        }
        if all(1e-9 < ratio < 1 - 1e-9 for ratio in ratios.values()):
            return [
                0.0,
                *(r * (1 - ratio) for r, ratio in ratios.items()),
                MIN_DISCOUNT,
            ]
    return [0.0, FALLBACK_DISCOUNT, MIN_DISCOUNT]


def apply_discounts(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    return counts - np.take(discounts, counts, mode="clip")
