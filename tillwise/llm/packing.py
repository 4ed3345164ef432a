"""Pack examples into training sequences using vector bin packing.

A sequence is a bin with three capacities: tokens, segments and loss tokens. The dot-product heuristic (Panigrahy
et al., "Heuristics for Vector Bin Packing", 2011) fills one bin at a time, always choosing the pending example
whose demand vector has the largest dot product with the remaining capacity. Each task tokenizes and packs its own
rows from a bounded pool, so there is no shuffle and only a task's last sequences can be underfilled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tillwise.llm.arrays import small_batches
from tillwise.llm.token_ids import TextEncoder, CachedWordEncoder

POOL_SIZE = 512
BATCH_BYTES = 4 << 20
TOKENS_PER_OUTPUT_BATCH = 1 << 20
ID_BYTES = 4

PIECE_FIELDS = ["doc_id", "start", "length", "loss_tokens", "doc_tokens", "offset"]
PIECE_TYPE = pa.struct([(name, pa.int64()) for name in PIECE_FIELDS])
SEQUENCES_SCHEMA = pa.schema(
    {"sequence_id": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(PIECE_TYPE)}
)


class SequenceLimits(NamedTuple):
    """Capacity limits for one sequence."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096


class Piece(NamedTuple):
    """A contiguous span of one example's token ids. The first `prompt_tokens` are masked from the loss."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    prompt_tokens: int
    doc_tokens: int

    @property
    def demand(self) -> SequenceLimits:
        return SequenceLimits(len(self.ids), 1, len(self.ids) - self.prompt_tokens)

    def cut(self, capacity: SequenceLimits) -> tuple[Piece, Piece]:
        """Split into the longest prefix that fits `capacity` and the remainder."""
        length = min(
            len(self.ids), capacity.tokens, self.prompt_tokens + capacity.loss_tokens
        )
        prompt_len = min(self.prompt_tokens, length)
        remainder = Piece(
            self.doc_id,
            self.start + length,
            self.ids[length:],
            self.prompt_tokens - prompt_len,
            self.doc_tokens,
        )
        return (
            Piece(
                self.doc_id, self.start, self.ids[:length], prompt_len, self.doc_tokens
            ),
            remainder,
        )


def pack_sequences(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    fill_gaps: bool = False,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize and pack (doc_id, text) rows into (sequence_id, ids, pieces) sequences. Other columns are ignored.

    An example consists of its prompt tokens (masked from the loss), its text tokens and `end_id`. `ids` holds a
    sequence's tokens as little-endian unsigned 32-bit integers, without padding. Each entry of `pieces` records a
    span of an example and its offset in the sequence; its last `loss_tokens` tokens contribute to the loss.

    An example is split only if it exceeds a limit on its own or, with `fill_gaps`, to fill remaining capacity that
    no whole example fits. No tokens are dropped. `by_word` is much faster, but is only correct for tokenizers that
    discard whitespace.

    A null text or prompt is treated as empty. Every row is an example, including duplicates and rows with a null
    id. Sequence ids are unique but not consecutive, and are deterministic for the same input partitions.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1.")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    input_df = examples.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(prompt_column or F.lit("")).alias("prompt"),
        F.make_valid_utf8("text").alias("text"),
    )
    tokenizer_broadcast = examples.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer, "by_word": by_word}
    )
    pack_fn = partial(
        _pack_partition,
        shared=tokenizer_broadcast,
        end_id=end_id,
        limits=limits,
        fill_gaps=fill_gaps,
    )
    # Sort so that a retried task processes its rows in the same order.
    return input_df.sortWithinPartitions(*input_df.columns).mapInArrow(
        pack_fn, from_arrow_schema(SEQUENCES_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with `ids` sliced to that piece's tokens."""
    start_byte = (F.col("offset") * ID_BYTES + 1).cast("int")
    num_bytes = (F.col("length") * ID_BYTES).cast("int")
    pieces = sequences.select("sequence_id", F.inline("pieces"), "ids")
    return pieces.withColumn("ids", F.substring("ids", start_byte, num_bytes))


def pack_bins(
    examples: Iterable[Piece], limits: SequenceLimits, fill_gaps: bool
) -> Iterator[list[Piece]]:
    """Pack a stream of examples into bins using the dot-product heuristic."""
    incoming = _split_to_limits(examples, limits)
    pool: dict[int, Piece] = {}
    demands = np.zeros((len(limits), POOL_SIZE))
    # Normalise both vectors of the dot product by the bin capacity.
    scale = 1 / np.square(np.array(limits, float))
    while True:
        for slot, piece in zip(np.flatnonzero(demands[0] == 0).tolist(), incoming):
            pool[slot], demands[:, slot] = piece, piece.demand
        if not pool:
            return
        remaining, packed = limits, []
        while pool and remaining.tokens and remaining.segments:
            scores = (scale * remaining) @ demands
            feasible_scores = scores * (
                (demands[0] <= remaining.tokens) & (demands[2] <= remaining.loss_tokens)
            )
            slot = int(feasible_scores.argmax())
            if feasible_scores[slot] > 0:
                piece, demands[:, slot] = pool.pop(slot), 0
            elif fill_gaps and remaining.loss_tokens:
                slot = int(scores.argmax())
                piece, pool[slot] = pool[slot].cut(remaining)
                demands[:, slot] = pool[slot].demand
            else:
                break
            packed.append(piece)
            remaining = SequenceLimits(
                *(available - used for available, used in zip(remaining, piece.demand))
            )
        yield packed


def _split_to_limits(
    examples: Iterable[Piece], limits: SequenceLimits
) -> Iterator[Piece]:
    for remainder in examples:
        while len(remainder.ids):
            piece, remainder = remainder.cut(limits)
            yield piece


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    end_id: int,
    limits: SequenceLimits,
    fill_gaps: bool,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    state = shared.value
    encoder = state.setdefault(
        "encoder",
        (CachedWordEncoder if state["by_word"] else TextEncoder)(state["tokenizer"]),
    )
    bins = pack_bins(_tokenize_examples(batches, encoder, end_id), limits, fill_gaps)
    bins_with_ids = enumerate(bins, TaskContext.get().partitionId() << 32)
    while sequences := list(
        islice(bins_with_ids, TOKENS_PER_OUTPUT_BATCH // limits.tokens + 1)
    ):
        yield pa.RecordBatch.from_pylist(
            [_sequence_row(*sequence) for sequence in sequences], SEQUENCES_SCHEMA
        )


def _tokenize_examples(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder | CachedWordEncoder,
    end_id: int,
) -> Iterator[Piece]:
    end_token = np.array([end_id], np.uint32)
    for batch in small_batches(batches, BATCH_BYTES):
        prompt_ids, prompt_offsets = encoder.encode(batch["prompt"])
        text_ids, text_offsets = encoder.encode(batch["text"])
        # Arrow's memory pool would otherwise retain the encoder's freed buffers for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            prompt = prompt_ids[prompt_offsets[row] : prompt_offsets[row + 1]]
            ids = np.concatenate(
                [
                    prompt,
                    text_ids[text_offsets[row] : text_offsets[row + 1]],
                    end_token,
                ],
                dtype="<u4",
            )
            yield Piece(doc_id, 0, ids, len(prompt), len(ids))


def _sequence_row(sequence_id: int, pieces: list[Piece]) -> dict:
    offsets = accumulate((len(piece.ids) for piece in pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "ids": b"".join(piece.ids for piece in pieces),
        "pieces": [
            (
                piece.doc_id,
                piece.start,
                len(piece.ids),
                piece.demand.loss_tokens,
                piece.doc_tokens,
                offset,
            )
            for piece, offset in zip(pieces, offsets)
        ],
    }
