"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per batch. Kept small because intermediate arrays take about 20x the size of the text.
BATCH_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine 64-bit columns into one 64-bit hash per row."""
    first, *rest = columns
    hashes = mix64(first)
    for column in rest:
        hashes = mix64(hashes + column.view(np.uint64))
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def argsort_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows of non-negative integers, and the run offsets of equal sorted rows.

    NumPy's sort is several times faster than its argsort, so this is a radix sort that uses the widest digits
    that can be packed into 64 bits together with the row index.
    """
    row_indices = np.arange(len(columns[0]), dtype=np.uint64)
    index_bits = len(row_indices).bit_length()
    order, digits = None, _pack_radix_digits(columns, 64 - index_bits)
    for digit in digits:
        packed = (digit if order is None else digit.take(order)) << index_bits
        packed |= row_indices
        packed.sort()
        permutation = (packed & (1 << index_bits) - 1).view(np.int64)
        order = permutation if order is None else order.take(permutation)
    packed >>= index_bits
    return order, run_offsets(packed, *(digit.take(order) for digit in digits[:-1]))


def _pack_radix_digits(columns: Sequence[np.ndarray], width: int) -> list[np.ndarray]:
    """Pack each row into the low `width` bits of as few integers as possible, from the last column's lowest bit."""
    digits, used_bits = [], width
    for column in reversed(columns):
        remainder = column.view(np.uint64)
        remaining_bits = int(column.max(initial=1)).bit_length()
        while remaining_bits > 0:
            if used_bits == width:
                digits.append(remainder)
                used_bits = 0
            else:
                digits[-1] = remainder << used_bits | digits[-1]
            chunk_bits = min(remaining_bits, width - used_bits)
            remaining_bits = remaining_bits - chunk_bits
            used_bits = used_bits + chunk_bits
            remainder = remainder >> chunk_bits if remaining_bits else None
    return digits


def segment_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each contiguous segment. Empty segments sum to 0."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(non_empty), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of `data`."""
    buffers = [
        None,
        pa.py_buffer(offsets * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def slices_by_size(texts: pa.Array, size: int = BATCH_BYTES) -> list[slice]:
    """Return slices of about `size` bytes each, without splitting any text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, dtype=np.int64
    )
    return [
        slice(*bounds) for bounds in pairwise(run_offsets(cumulative_bytes // size))
    ]


def small_batches(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `size` bytes of `text`."""
    for batch in batches:
        for row_slice in slices_by_size(batch["text"], size):
            yield batch[row_slice]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key from input sorted by `key_col`. The caller must bound the group size."""
    buffer: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch[key_col].to_numpy()
        for start, end in pairwise(run_offsets(keys)):
            if buffer and keys[start] != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
            current_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)
