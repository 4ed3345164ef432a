"""BagMinHash signatures (Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets", 2018).

Weights are integers. Each (element, weight level) pair has a rate-1 Poisson process whose points are assigned
to random signature components, and each component keeps the earliest point among the levels that the bag covers.
Two bags match on a component with probability sum(min weight) / sum(max weight), their weighted Jaccard similarity.

Levels are not simulated individually. One process represents a range of levels and is bisected only when it has
a point early enough to affect the signature. Random state is derived from the element and the range.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
)
from tillwise.llm.words import WordBatch, hash_windows

ELEMENT_BITS = 48

# Target number of points per step. When few processes remain, each draws several points at once.
POINTS_PER_STEP = 1 << 14

NO_POINT = np.iinfo(np.uint64).max
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Bags(NamedTuple):
    """The distinct elements and weights of `count` bags (multisets), sorted by bag index (`owners`)."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    count: int

    @property
    def sizes(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.count).astype(np.int64)

    @property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(np.bincount(self.owners, minlength=self.count))

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a bag index and hash per element occurrence, expanding the bags into sets with the same overlap."""
        occurrence_hashes = hash_rows(
            [np.repeat(self.elements, self.weights), concat_ranges(0, self.weights)]
        )
        return np.repeat(self.owners, self.weights), occurrence_hashes


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Build bags of hashed shingles for up to 65,536 texts, after ASCII lowercasing.

    A text shorter than `shingle_words` words yields one shingle, and a text with no words yields none.
    """
    words = WordBatch.of(pc.ascii_lower(texts))
    padding = shingle_words - 1
    padded_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(words.counts - padding, words.counts > 0)
    shingles = hash_windows(padded_hashes, shingle_words)[
        concat_ranges(words.offsets[:-1] + padding * np.arange(len(texts)), counts)
    ]
    bag_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    keys = np.sort(bag_ids << ELEMENT_BITS | shingles >> (64 - ELEMENT_BITS))
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    return Bags(
        (keys >> ELEMENT_BITS).view(np.int64),
        keys & ((1 << ELEMENT_BITS) - 1),
        np.diff(offsets),
        len(texts),
    )


def compute_signatures(bags: Bags, num_hashes: int, seed: int = 0) -> np.ndarray:
    """Return a signature of `num_hashes` 32-bit components per bag. The signature of an empty bag is undefined.

    The simulation runs up to a time horizon by which nearly every bag has a point in each component. Incomplete
    bags are retried with double the horizon, so the horizon does not affect the result.
    """
    min_points = np.full((bags.count, num_hashes), NO_POINT)
    horizons = num_hashes * (math.log(num_hashes) + 2.5) / np.maximum(bags.sizes, 1)
    bag_ids = bags.owners
    states = mix64(bags.elements ^ mix64(np.array([seed])))
    weights = bags.weights
    while len(bag_ids):
        _simulate_levels(
            *_first_points(bag_ids, states, weights, horizons), horizons, min_points
        )
        pending = np.flatnonzero((min_points == NO_POINT).any(axis=1)[bag_ids])
        bag_ids = bag_ids[pending]
        states = states[pending]
        weights = weights[pending]
        horizons = 2 * horizons
    return min_points.astype(np.uint32)


def _first_points(
    bag_ids: np.ndarray, states: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the bag index, random state and first arrival time of each level with a point within the horizon.

    The hierarchy starts from the ranges (0, 1], (1, 2], (2, 4] and so on. When a range is split, a random half
    inherits its point. The other half has had no point yet, so it draws a new waiting time from that moment.
    """
    range_counts = np.frexp(weights - 1)[1] + 1
    element = np.repeat(np.arange(len(bag_ids)), range_counts)
    range_idx = concat_ranges(0, range_counts)
    low = (1 << range_idx) >> 1
    width = np.maximum(low, 1)
    state = mix64(states[element] + range_idx.view(np.uint64))
    time = _exponential_variate(state) / width
    levels = []
    while len(element):
        within_horizon = time <= horizons[bag_ids[element]]
        leaves = np.flatnonzero(within_horizon & (width == 1))
        levels.append((bag_ids[element[leaves]], state[leaves], time[leaves]))

        parent = np.repeat(np.flatnonzero(within_horizon & (width > 1)), 2)
        half = np.arange(len(parent)) & 1
        within_weight = (
            low[parent] + half * (width[parent] >> 1) < weights[element[parent]]
        )
        parent = parent[within_weight]
        half = half[within_weight]
        inherits_point = (state[parent] & 1).view(np.int64) == half
        element = element[parent]
        width = width[parent] >> 1
        low = low[parent] + half * width
        state = mix64(state[parent] + half.view(np.uint64))
        time = time[parent] + np.where(
            inherits_point, 0, _exponential_variate(state) / width
        )
    return [np.concatenate(column) for column in zip(*levels)]


def _simulate_levels(
    bag_ids: np.ndarray,
    states: np.ndarray,
    times: np.ndarray,
    horizons: np.ndarray,
    min_points: np.ndarray,
) -> None:
    """Simulate each level up to the horizon, updating `min_points` in place with packed (time, random mark) entries."""
    num_hashes = min_points.shape[1]
    while len(bag_ids):
        horizon = horizons[bag_ids]
        num_draws = max(
            1, min(POINTS_PER_STEP // len(bag_ids), math.ceil(horizon.max()))
        )
        counters = (
            states
            + GOLDEN_GAMMA * np.arange(1, num_draws + 1, dtype=np.uint64)[:, None]
        )
        random_bits = mix64(counters)
        arrivals = np.vstack([times, _exponential_variate(random_bits)])
        arrivals = (
            np.cumsum(arrivals, axis=0)
            if num_draws > 1
            else np.vstack([times, times + arrivals[1]])
        )
        marks = random_bits & LOW_32_BITS_MASK
        entries = (
            arrivals[:-1].astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | marks
        )
        entries[arrivals[:-1] > horizon] = NO_POINT
        components = bag_ids * num_hashes + (marks * np.uint64(num_hashes) >> 32).view(
            np.int64
        )
        np.minimum.at(min_points.ravel(), components.ravel(), entries.ravel())
        active = np.flatnonzero(arrivals[-1] <= horizon)
        bag_ids = bag_ids[active]
        states = counters[-1][active]
        times = arrivals[-1][active]


def _exponential_variate(random_bits: np.ndarray) -> np.ndarray:
    """Convert the upper 32 random bits to an exponential variate with mean 1."""
    return -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32)
