"""FM-index over one shard of texts (Ferragina and Manzini, 2000), with search vectorized across query texts."""

from __future__ import annotations

import numpy as np

from tillwise.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, run_offsets

SEPARATOR = 0


class BitVector:
    """A bit vector with constant-time rank queries. Each word stores 32 bits and the count of preceding set bits."""

    def __init__(self, bits: np.ndarray) -> None:
        words = np.packbits(
            np.append(bits, np.zeros(32 - len(bits) % 32, bool)), bitorder="little"
        ).view("<u4")
        ones_before = lengths_to_offsets(np.bitwise_count(words))
        self.words = ones_before[:-1] << 32 | words
        self.zeros = len(bits) - int(ones_before[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        words = self.words.take(positions >> 5)
        return (words >> 32) + np.bitwise_count(words & ((1 << (positions & 31)) - 1))


class WaveletTree:
    """Stores a symbol sequence as one bit vector per tree level, using the wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for bit in range(int(symbols.max(initial=0)).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self.levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of all smaller symbols plus that of equal symbols before the position."""
        for bit, level in enumerate(self.levels):
            ones = level.ones_before(positions)
            zeros = positions - ones
            positions = zeros + (symbols >> bit & 1) * (level.zeros + ones - zeros)
        return positions * (symbols >> len(self.levels) == 0)


class FMIndex:
    """Finds patterns of up to `depth` symbols in a collection of texts. Symbols are positive integers.

    The texts and suffix array are not stored. The index keeps only the Burrows-Wheeler transform as a wavelet tree,
    the longest common prefix (LCP) array, and one position for each distinct substring of `depth` symbols.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, depth: int) -> None:
        text = np.append(
            np.insert(symbols.astype(np.int32), offsets[1:], SEPARATOR),
            np.int32(SEPARATOR),
        )
        suffix_array, lcp = _sort_suffixes(text, depth)
        self.depth, self.size = depth, len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self.common = np.pad(lcp, 1).astype(np.min_scalar_type(depth))
        self._intervals_by_length: dict[int, tuple[BitVector, np.ndarray]] = {}
        positions = np.cumsum(text != SEPARATOR, dtype=np.int32) - 1
        self.earliest = np.minimum.reduceat(
            positions[suffix_array], self._intervals(depth)[1][:-1]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each position of the query texts, capped at `depth`.

        The second array holds the first position of each full-depth match among the indexed symbols, and -1 elsewhere.
        Each text is scanned right to left. The match is extended by one backward search step per symbol, and is
        truncated on the right when it reaches `depth` or cannot be extended.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        match_positions = np.full(len(symbols), -1)
        cursors, starts = offsets[1:] - 1, offsets[:-1]
        bounds = np.repeat([[0], [self.size]], len(cursors), axis=1)
        length = np.zeros(len(cursors), np.int64)
        while (active := np.flatnonzero(cursors >= starts)).size:
            cursors = cursors[active]
            starts = starts[active]
            bounds = bounds.take(active, axis=1)
            length = length[active]
            next_bounds = self.transform.sorted_rank(symbols[cursors], bounds)
            is_extended = next_bounds[0] < next_bounds[1]
            bounds = np.where(is_extended, next_bounds, bounds)
            length = length + is_extended
            match_lengths[cursors] = length
            is_full_match = length == self.depth
            match_positions[cursors[is_full_match]] = self.earliest[
                self._interval_of(bounds[0, is_full_match], self.depth)
            ]

            needs_retry = ~is_extended & (length > 0)
            length = np.where(
                needs_retry, self.common[bounds].max(axis=0), length - is_full_match
            )
            truncated = np.flatnonzero(needs_retry | is_full_match)
            for prefix_length in np.flatnonzero(
                np.bincount(length[truncated])
            ).tolist():
                indices = truncated[length[truncated] == prefix_length]
                interval = self._interval_of(bounds[0, indices], prefix_length)
                bounds[:, indices] = self._intervals(prefix_length)[1][
                    [interval, interval + 1]
                ]
            cursors = cursors - ~needs_retry
        return match_lengths, match_positions

    def _intervals(self, length: int) -> tuple[BitVector, np.ndarray]:
        """Return the suffix array rows where the prefix of `length` symbols changes, as a bit vector and offsets."""
        if length not in self._intervals_by_length:
            is_boundary = self.common < length
            is_boundary[[0, -1]] = True
            self._intervals_by_length[length] = BitVector(is_boundary), np.flatnonzero(
                is_boundary
            ).astype(np.int32)
        return self._intervals_by_length[length]

    def _interval_of(self, rows: np.ndarray, length: int) -> np.ndarray:
        return self._intervals(length)[0].ones_before(rows + 1) - 1


def _sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted by the first `depth` symbols, and the LCP array capped at `depth`.

    Uses a variant of prefix doubling in which each pass packs as many ranks as fit into a 63-bit sort key.
    """
    ranks, prefix_length, passes = text, 1, []
    while not passes or prefix_length < depth:
        bits = int(ranks.max()).bit_length() or 1
        ranks_per_key = min(63 // bits, -(-depth // prefix_length))
        padded = np.pad(ranks, (0, ranks_per_key * prefix_length))
        keys = np.zeros(len(text), np.int64)
        for start in range(0, ranks_per_key * prefix_length, prefix_length):
            keys <<= bits
            keys |= padded[start : start + len(text)]
        passes.append((ranks, prefix_length, ranks_per_key))
        suffix_array = np.argsort(keys)
        ranks = np.empty(len(text), np.int32)
        prefix_length = prefix_length * ranks_per_key
        ranks[suffix_array] = offsets_to_segment_ids(
            key_offsets := run_offsets(keys[suffix_array])
        )

    lcp = np.full(len(text) - 1, depth)
    boundaries = key_offsets[1:-1]
    left = suffix_array[boundaries - 1]
    right = suffix_array[boundaries]
    matched = np.zeros(len(boundaries), np.int64)
    for ranks, prefix_length, ranks_per_key in reversed(passes):
        for _ in range(ranks_per_key - 1):
            matched += prefix_length * (
                ranks.take(left + matched, mode="clip")
                == ranks.take(right + matched, mode="clip")
            )
    lcp[boundaries - 1] = np.minimum(matched, depth)
    return suffix_array, lcp
