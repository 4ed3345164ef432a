"""Compact serialization of integer rows, so that Spark shuffles and stores only a few bytes per n-gram.

A parcel is one Spark row that holds all rows from one sender for one logical partition (`part`) of a table. Its
`keys` and `values` contain one varint-encoded byte string per column. A sender's parcels are encoded in a single
pass and then sliced, so even the smallest parcel costs no more than an ordinary row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_binary_buffers,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    argsort_rows,
)
from tillwise.session import shuffle_partitions

Columns = Sequence[np.ndarray]
ParcelStream = Iterator[tuple[str, pa.RecordBatch]]

PARCELS_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "sender": pa.int64(),
        "keys": pa.list_(pa.binary()),
        "values": pa.list_(pa.binary()),
        "doc_ids": pa.list_(pa.int64()),
    }
)

# A partition's parcels are decoded in chunks of about this many bytes, regardless of the number of senders.
CHUNK_BYTES = 6 << 20

# Number of integers encoded at a time, chosen to keep the intermediate arrays in the CPU cache.
STRIDE = 1 << 15


class KeyValueRows(NamedTuple):
    """Columns of non-negative integers. Within a parcel, the first key column is non-decreasing."""

    keys: Columns = ()
    values: Columns = ()

    def take(self, indices: np.ndarray) -> KeyValueRows:
        return KeyValueRows(
            *([column.take(indices) for column in columns] for columns in self)
        )


def pack(
    rows: KeyValueRows,
    parts: Sequence[int],
    offsets: np.ndarray | None = None,
    sender: int = 0,
    doc_ids: pa.Array | None = None,
) -> pa.RecordBatch:
    """Encode rows into one parcel per partition in `parts`, split at `offsets`.

    A single parcel needs no `offsets` and may include `doc_ids`.
    """

    def encode_columns(columns: Columns, delta_encode_first: bool) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for i, column in enumerate(columns):
            bounds = np.array([0, len(column)]) if offsets is None else offsets
            encoded.append(
                _encode_varints(
                    (
                        _delta_encode(column, bounds)
                        if delta_encode_first and i == 0
                        else column
                    ),
                    bounds,
                )
            )
        parcel_order = (
            np.arange(len(columns) * len(parts))
            .reshape(len(columns), len(parts))
            .T.ravel()
        )
        return to_list_array(
            pa.concat_arrays(encoded).take(parcel_order),
            np.arange(len(parts) + 1) * len(columns),
        )

    doc_id_lists = (
        pa.nulls(len(parts))
        if doc_ids is None
        else to_list_array(doc_ids, np.array([0, len(doc_ids)]))
    )
    columns = [
        parts,
        np.full(len(parts), sender),
        encode_columns(rows.keys, True),
        encode_columns(rows.values, False),
        doc_id_lists,
    ]
    return pa.record_batch(columns, PARCELS_SCHEMA)


def unpack(parcels: pa.RecordBatch) -> KeyValueRows:
    """Decode one or more parcels and concatenate their rows in order."""
    return KeyValueRows(
        unpack_keys(parcels)[0],
        [_decode_varints(column)[0] for column in _split_columns(parcels["values"])],
    )


def unpack_keys(parcels: pa.RecordBatch) -> tuple[Columns, np.ndarray | None]:
    """Decode only the key columns and return them with each parcel's row offset."""
    if not (
        decoded := [
            _decode_varints(column) for column in _split_columns(parcels["keys"])
        ]
    ):
        return [], None
    (deltas, offsets), *other_keys = decoded
    prefix_sums = lengths_to_offsets(deltas)
    return [
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        *(column for column, _ in other_keys),
    ], offsets


def partition_rows(rows: KeyValueRows, parts: int, sender: int) -> pa.RecordBatch:
    """Hash-partition rows by key into one parcel per non-empty partition. Rows must be sorted by key."""
    order, partition_ids = assign_partitions(rows.keys, parts)
    offsets = run_offsets(partition_ids)
    return pack(
        rows.take(order), partition_ids[offsets[:-1]].astype(np.int64), offsets, sender
    )


def assign_partitions(keys: Columns, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row order used by `partition_rows` and the rows' partition ids in that order."""
    hashes = np.zeros(len(keys[0]), np.uint64)
    for column in keys:
        hashes ^= column.view(np.uint64)
        hashes *= GOLDEN_GAMMA
    partition_ids = ((hashes >> 32) * np.uint64(parts) >> 32).astype(
        np.min_scalar_type(parts)
    )
    order = np.argsort(partition_ids, kind="stable")
    return order, partition_ids[order]


def map_parcels(
    parcels_df: DataFrame,
    func: Callable[[int, KeyValueRows], pa.RecordBatch],
    schema: pa.Schema = PARCELS_SCHEMA,
) -> DataFrame:
    """Apply `func` to each parcel's partition id and decoded rows, without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in enumerate(batch["part"].to_pylist()):
                yield func(part, unpack(batch[row : row + 1]))

    return parcels_df.mapInArrow(process_batches, from_arrow_schema(schema))


def cogroup_parcels(
    inputs: dict[str, DataFrame],
    func: Callable[[int, ParcelStream], Iterable[pa.RecordBatch]],
    schema: pa.Schema = PARCELS_SCHEMA,
) -> DataFrame:
    """Cogroup parcels by partition. `func` gets a stream of (input name, parcels), ordered by input, then sender."""
    input_names = list(inputs)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, chunks in groupby(
            _rebatch_parcels(batches), lambda chunk: chunk["part"][0].as_py()
        ):
            yield from func(
                part,
                ((input_names[chunk["input"][0].as_py()], chunk) for chunk in chunks),
            )

    tagged = (
        parcels.withColumn("input", F.lit(i))
        for i, parcels in enumerate(inputs.values())
    )
    ordered = _repartition_round_robin(
        reduce(DataFrame.unionByName, tagged)
    ).sortWithinPartitions("part", "input", "sender")
    return ordered.mapInArrow(process_groups, from_arrow_schema(schema))


def _repartition_round_robin(parcels: DataFrame) -> DataFrame:
    """Assign logical partitions to tasks round-robin to avoid skew.

    With only a few partitions per task, hashing would give some tasks twice their share. The upper 32 bits of a
    partition id may hold a series number. Series start at golden-ratio offsets to spread them across tasks.
    """
    num_tasks = shuffle_partitions(parcels.sparkSession)
    start_task = F.floor(
        F.shiftright("part", 32) * (int(GOLDEN_GAMMA) / 2**64 * num_tasks)
    )
    return parcels.repartitionById(
        num_tasks, ((start_task + F.col("part") % 2**32) % num_tasks).cast("int")
    )


def look_up(
    requesters: DataFrame,
    wanted: Callable[[KeyValueRows], Columns],
    table: DataFrame,
    parts: int,
    width: int,
) -> DataFrame:
    """Look up the first `width` values in `table` for the keys that `wanted` extracts from each requester parcel.

    Keys are deduplicated per requester, so a hot key does not overload its partition. Missing keys return zeros.
    Decode the result with `read_lookup_responses`.
    """

    def build_requests(part: int, rows: KeyValueRows) -> pa.RecordBatch:
        return partition_rows(
            KeyValueRows(count_keys(wanted(rows)).keys), parts, sender=part
        )

    def serve_requests(part: int, stream: ParcelStream) -> Iterator[pa.RecordBatch]:
        table_rows = KeyValueRows(values=[np.zeros(0, np.int64)] * width)
        for name, parcels in stream:
            if name == "table":
                table_rows = unpack(parcels)
            else:
                yield build_lookup_responses(parcels, table_rows, part)

    lookup_table = table.withColumn("values", F.slice("values", 1, width))
    return cogroup_parcels(
        {"table": lookup_table, "questions": map_parcels(requesters, build_requests)},
        serve_requests,
    )


def build_lookup_responses(
    questions: pa.RecordBatch, table_rows: KeyValueRows, part: int
) -> pa.RecordBatch:
    """Build a response parcel for each request's sender, with the values for its keys (zeros if missing)."""
    keys, offsets = unpack_keys(questions)
    results = KeyValueRows(
        values=[np.append(column, 0) for column in table_rows.values]
    ).take(find_key_indices(keys, table_rows.keys))
    return pack(results, questions["sender"], offsets, sender=part)


def read_lookup_responses(
    wanted: Columns, responses: list[pa.RecordBatch], parts: int, width: int
) -> Columns:
    """Decode `look_up` responses into the values for each key in `wanted`, in the original key order."""
    if not responses:
        return [np.zeros(0, np.int64)] * width
    order, run_bounds = argsort_rows(wanted)
    request_order, _ = assign_partitions(
        KeyValueRows(wanted).take(order[run_bounds[:-1]]).keys, parts
    )
    response_indices = np.empty(len(request_order), np.int64)
    response_indices[request_order] = np.arange(len(request_order))
    return (
        unpack(pa.concat_batches(responses))
        .take(spread(response_indices, order, run_bounds))
        .values
    )


def count_keys(keys: Columns, weights: np.ndarray | None = None) -> KeyValueRows:
    """Return the sorted distinct keys, each with its row count or the sum of its weights."""
    order, run_bounds = argsort_rows(keys)
    counts = np.diff(
        run_bounds
        if weights is None
        else lengths_to_offsets(weights.take(order)).take(run_bounds)
    )
    return KeyValueRows(KeyValueRows(keys).take(order[run_bounds[:-1]]).keys, [counts])


def spread(
    run_values: np.ndarray, order: np.ndarray, run_bounds: np.ndarray
) -> np.ndarray:
    """Expand per-run values to per-row values, restoring the row order from before `argsort_rows`."""
    deltas = np.zeros(len(order), np.int64)
    deltas[run_bounds[:-1]] = np.diff(run_values, prepend=0)
    row_values = np.empty(len(order), np.int64)
    row_values[order] = np.cumsum(deltas, out=deltas)
    return row_values


def find_key_indices(keys: Columns, among: Columns) -> np.ndarray:
    """Return each key's index in the distinct keys `among`, or the number of those keys if it is missing."""
    if not among:
        return np.zeros(len(keys[0]), np.int64)
    # The sort is stable, so a run starts with the matching key from `among` if there is one.
    order, run_bounds = argsort_rows(
        [np.concatenate(column_pair) for column_pair in zip(among, keys)]
    )
    num_known = len(among[0])
    return spread(np.minimum(order[run_bounds[:-1]], num_known), order, run_bounds)[
        num_known:
    ]


def _rebatch_parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted parcels so that each batch has one partition, one input and at most about CHUNK_BYTES."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            run_offsets(batch["part"].to_numpy(), batch["input"].to_numpy())
        )
    )
    for _, group in groupby(runs, lambda run: (run["part"][0], run["input"][0])):
        buffer, buffered_bytes = [], 0
        for run in group:
            step = max(1, len(run) * CHUNK_BYTES // (4 * run.nbytes))
            for start in range(0, len(run), step):
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
                buffer.append(run[start : start + step])
                buffered_bytes += buffer[-1].nbytes
        yield pa.concat_batches(buffer)


def _split_columns(lists: pa.Array) -> list[pa.Array]:
    return [pc.list_element(lists, i) for i in range(len(lists[0]))]


def _delta_encode(column: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    deltas = np.diff(column, prepend=0)
    starts = offsets[offsets < len(column)]
    deltas[starts] = column[starts]
    return deltas


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode varints with seven bits per byte, least significant first. The high bit marks a value's last byte."""
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    if max_bytes == 1:
        return to_binary_array(values.astype(np.uint8) | 128, offsets)
    data = np.empty(max_bytes * len(values) + 3, np.uint8)
    starts = np.zeros(len(values) + 1, np.int64)
    for chunk_start in range(0, len(values), STRIDE):
        chunk = values[chunk_start : chunk_start + STRIDE]
        bounds = starts[chunk_start : chunk_start + STRIDE + 1]
        sizes = np.ones(len(chunk), np.uint8)
        for size in range(1, max_bytes):
            sizes += (chunk >= 1 << 7 * size).view(np.uint8)
        bounds[1:] = sizes
        np.cumsum(bounds, out=bounds)
        _write_varints(_sliding_uint32_view(data), bounds[:-1], chunk, sizes)
    return to_binary_array(data, starts[offsets])


def _decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = get_binary_buffers(encoded)
    padded = np.concatenate([np.array([128], np.uint8), data, np.zeros(3, np.uint8)])
    starts = np.flatnonzero(padded > 127)
    return _read(_sliding_uint32_view(padded[1:]).copy(), starts[:-1]), np.searchsorted(
        starts, byte_offsets
    )


def _sliding_uint32_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - 3, "<u4", data, strides=(1,))


def _write_varints(
    uint32_windows: np.ndarray,
    starts: np.ndarray,
    values: np.ndarray,
    sizes: np.ndarray,
) -> None:
    """Write varints four bytes at a time. Bytes written past a value's end are overwritten by the next value."""
    if (long_indices := np.flatnonzero(sizes > 4)).size:
        _write_varints(
            uint32_windows,
            starts[long_indices] + 4,
            values[long_indices] >> 28,
            sizes[long_indices] - 4,
        )
    bits = values.astype(np.uint32)
    bits = bits & 0x3FFF | (bits & 0x0FFFC000) << 2
    bits += bits & 0x3F803F80
    uint32_windows[starts] = bits | np.uint32(1) << 8 * sizes - 1


def _read(uint32_windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    bits = uint32_windows.take(starts)
    stop_bits = bits & 0x80808080
    bits &= (stop_bits ^ stop_bits - 1) & 0x7F7F7F7F
    bits -= (bits & 0x7F007F00) >> 1
    values = (bits & 0x3FFF | (bits & 0x3FFF0000) >> 2).astype(np.int64)
    if (long_indices := np.flatnonzero(stop_bits == 0)).size:
        values[long_indices] |= _read(uint32_windows, starts[long_indices] + 4) << 28
    return values
