"""Vectorized word tokenization on ASCII whitespace (space, tab, line feed, vertical tab, form feed, carriage return)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_binary_buffers,
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    slices_by_size,
    segment_sum,
)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenized texts. Text `i` spans word indices `offsets[i]` to `offsets[i + 1]` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Tokenize texts into words. Null texts are treated as empty."""
        data, text_offsets = get_binary_buffers(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b" "
            )
        )
        boundaries = np.flatnonzero(np.diff(_is_word_byte(data), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        return to_binary_array(
            self.data[_is_word_byte(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_idx = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, tail_chunk_counts)
        chunks = (
            uint64_view[self.starts[word_idx] + byte_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + segment_sum(
                hash_rows([chunks, byte_offsets]), lengths_to_offsets(tail_chunk_counts)
            )
        )
        return hashes

    def passages(
        self, start_indices: np.ndarray, num_words: np.ndarray | int
    ) -> pa.Array:
        """Return the bytes of `num_words` consecutive words from each start index, including inner whitespace."""
        text = self.data.tobytes()
        bounds = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + num_words - 1].tolist(),
        )
        return pa.array([text[start:end] for start, end in bounds], pa.binary())


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of `window_size` words. Windows may cross text boundaries."""
    windows = hashes[: max(len(hashes) - window_size + 1, 0)].copy()
    for offset in range(1, window_size):
        windows *= GOLDEN_GAMMA
        windows += hashes[offset : offset + len(windows)]
    return mix64(windows)


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_slice in slices_by_size(texts):
            counts[row_slice] = WordBatch.of(texts[row_slice]).counts
        return pa.array(counts)

    return F.arrow_udf(count_words, "long")(text)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. On long texts this is several times faster than `translate`."""

    def lower_ascii(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    return F.arrow_udf(lower_ascii, "string")(text)
