"""Substring deduplication: remove passages that occurred earlier in the corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content. A window's anchor
is its minimizer, the word n-gram with the smallest hash. Equal windows have equal anchors, and adjacent windows
usually share an anchor, so each text splits into segments with one anchor each.

1. Segments whose anchor occurs only once cannot contain duplicates and are skipped.
2. The rest are partitioned by anchor. Each shard is indexed and queried with its own segments, and intervals are
   emitted where the matching statistics show an earlier occurrence of a full window.
3. Skewed anchors are salted across multiple shards. Their unmatched windows are then compared in a second pass,
   partitioned by a hash of the full window.

Hashes are only used for partitioning. The indexes compare the actual words, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.arrays import (
    to_binary_array,
    hash_rows,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    small_batches,
    segment_sum,
)
from tillwise.llm.fm_index import FMIndex
from tillwise.llm.prefilter import might_contain
from tillwise.llm.words import WordBatch, hash_windows
from tillwise.sources.scratch import checkpoint, release_checkpoints

# Identifies and orders documents: the id, plus a text hash to distinguish documents that share an id.
DOCUMENT_KEY = ["place", "variant"]
MAX_DOC_ID = 2**63 - 1

# An interval is `windows` consecutive windows of a document, beginning at word index `start`.
INTERVAL_FIELDS = {
    "place": pa.int64(),
    "variant": pa.int32(),
    "start": pa.int32(),
    "windows": pa.int32(),
}
ANCHORS_SCHEMA = pa.schema({**INTERVAL_FIELDS, "anchor": pa.int64()})
SEGMENTS_SCHEMA = pa.schema(
    {**INTERVAL_FIELDS, "anchor": pa.int64(), "shards": pa.int32(), "text": pa.binary()}
)
SPAN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64()})
CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(SPAN_TYPE),
        "text": pa.string(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    separator: str | None = None,
    crowded_from: int = 1024,
) -> DataFrame:
    """Return (doc_id, n_words, n_removed, spans, text) for every row of (doc_id, text); other columns are ignored.

    A word is removed if it is part of `window` consecutive words that also occur earlier, either in a document with
    a smaller id or in the same document. Windows are matched against the original input. `spans` lists the positions
    of the removed words. `text` holds the remaining words, with their original trailing whitespace or joined by
    `separator` if given. An anchor with more than `crowded_from` segments is salted across several shards, which
    does not change the result.

    A null text has no words and is returned as an empty string. Null ids sort last. Different texts with the same id
    are ordered by their hash. Duplicate rows count as one document, and each gets an output row.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(
        doc_id, F.coalesce(doc_id, F.lit(MAX_DOC_ID)).alias("place"), "text"
    )
    texts = texts.withColumn("variant", F.hash("text"))

    candidates = _find_candidate_segments(texts, window, crowded_from)
    candidate_docs = texts.where(
        might_contain(F.col("place"), candidates.select("place"))
    ).join(candidates, DOCUMENT_KEY)
    segments = candidate_docs.mapInArrow(
        partial(_extract_segments, window=window), from_arrow_schema(SEGMENTS_SCHEMA)
    )
    by_anchor = _find_repeated_intervals(segments, window)
    is_unresolved = F.col("anchor").isNotNull()
    by_content = _find_repeated_intervals(by_anchor.where(is_unresolved), window)
    matches = by_anchor.where(~is_unresolved).unionByName(by_content)
    repeats = checkpoint(
        matches.groupBy(DOCUMENT_KEY).agg(
            F.collect_list(F.struct("start", "windows")).alias("repeats")
        )
    )
    release_checkpoints(candidates, by_anchor, by_content)

    may_have_repeats = might_contain(F.col("place"), repeats.select("place"))
    annotated_docs = texts.where(may_have_repeats).join(repeats, DOCUMENT_KEY, "left")
    all_docs = annotated_docs.unionByName(
        texts.where(~may_have_repeats), allowMissingColumns=True
    )
    return all_docs.mapInArrow(
        partial(_remove_repeated_words, window=window, separator=separator),
        from_arrow_schema(CLEANED_SCHEMA),
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, crowded_from: int
) -> DataFrame:
    """Return each document's segments whose anchor occurs more than once, with the shard count for that anchor."""
    anchors = checkpoint(
        texts.mapInArrow(
            partial(_find_anchors, window=window), from_arrow_schema(ANCHORS_SCHEMA)
        )
    )
    repeated_anchors = anchors.groupBy("anchor").count().where(F.col("count") > 1)
    shard_counts = checkpoint(
        repeated_anchors.select(
            "anchor", F.ceil(F.col("count") / crowded_from).cast("int").alias("shards")
        )
    )
    segments = anchors.where(
        might_contain(F.col("anchor"), shard_counts.select("anchor"))
    ).join(shard_counts, "anchor")
    segments_agg = F.collect_set(
        F.struct("start", "windows", "anchor", "shards")
    ).alias("segments")
    candidates = checkpoint(segments.groupBy(DOCUMENT_KEY).agg(segments_agg))
    release_checkpoints(anchors, shard_counts)
    return candidates


def _find_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    # Longer anchors repeat less often by chance; shorter ones produce fewer segments.
    anchor_length = max(1, 2 * window // 5)
    position_mask = np.uint64(0xFFFFFFFF)
    for batch in small_batches(batches):
        words = WordBatch.of(batch["text"])
        ngram_hashes = hash_windows(words.hashes(), anchor_length)
        # Break ties by the earliest position, so two windows in the same segment are never equal.
        packed_keys = ngram_hashes & ~position_mask | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        min_keys = _sliding_minimum(packed_keys, window - anchor_length + 1)
        doc_idx, starts = _get_window_starts(words, window)
        anchor_positions = (min_keys[starts] & position_mask).view(np.int64)
        offsets = run_offsets(anchor_positions)
        run_starts = offsets[:-1]
        position_cols = _build_position_columns(
            batch,
            doc_idx[run_starts],
            starts[run_starts] - words.offsets[doc_idx[run_starts]],
        )
        yield pa.record_batch(
            [
                *position_cols,
                np.diff(offsets),
                ngram_hashes[anchor_positions[run_starts]].view(np.int64),
            ],
            ANCHORS_SCHEMA,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _get_window_starts(words: WordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of every window."""
    counts = np.maximum(words.counts - window + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        words.offsets[:-1], counts
    )


def _build_position_columns(
    batch: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray
) -> list:
    return [*batch.select(DOCUMENT_KEY).take(row_idx).columns, starts]


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words = WordBatch.of(batch["text"])
        doc_idx = batch["segments"].value_parent_indices().to_numpy()
        start, n_windows, anchor, n_shards = (
            field.to_numpy() for field in batch["segments"].flatten().flatten()
        )
        text = words.passages(words.offsets[doc_idx] + start, n_windows + window - 1)
        yield pa.record_batch(
            [
                *_build_position_columns(batch, doc_idx, start),
                n_windows,
                anchor,
                n_shards,
                text,
            ],
            SEGMENTS_SCHEMA,
        )


def _find_repeated_intervals(segments: DataFrame, window: int) -> DataFrame:
    """Return the repeated intervals (with a null anchor) and a new segment for each unresolved window."""
    salt = F.pmod(F.hash("place", "start"), "shards")
    partitioned = segments.repartition("anchor", salt).sortWithinPartitions(
        "anchor", *DOCUMENT_KEY, "start"
    )
    return checkpoint(
        partitioned.mapInArrow(
            partial(_search_shards, window=window), from_arrow_schema(SEGMENTS_SCHEMA)
        )
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Index and search a partition shard by shard, carrying over first occurrences for an anchor that spans batches."""
    carryover: list[pa.RecordBatch] = []
    for batch in small_batches(batches):
        shard = pa.concat_batches([*carryover, batch])
        anchor, n_shards, *key_cols = (
            shard[name].to_numpy()
            for name in ["anchor", "shards", *DOCUMENT_KEY, "start"]
        )
        words = WordBatch.of(shard["text"])
        symbols = words.values().dictionary_encode().indices.to_numpy() + np.int64(1)
        match_lengths, earliest_match = FMIndex(
            symbols, words.offsets, window
        ).matching_statistics(symbols, words.offsets)

        # Equal windows share an anchor, whose segments are in corpus order. A duplicate row is not an earlier match.
        key_offsets = run_offsets(*key_cols)
        first_copy_start = np.repeat(
            words.offsets[key_offsets[:-1]], np.diff(key_offsets)
        )
        segment_idx, positions = _get_window_starts(words, window)
        is_repeat = (match_lengths[positions] >= window) & (
            earliest_match[positions] < first_copy_start[segment_idx]
        )
        start = key_cols[-1][segment_idx] + positions - words.offsets[segment_idx]
        in_current_batch = segment_idx >= len(shard) - len(batch)

        matched = np.flatnonzero(is_repeat & in_current_batch)
        runs = run_offsets(segment_idx[matched], matched - np.arange(len(matched)))
        run_starts = matched[runs[:-1]]
        null_cols = [pa.nulls(len(run_starts))] * 3
        yield pa.record_batch(
            [
                *_build_position_columns(
                    shard, segment_idx[run_starts], start[run_starts]
                ),
                np.diff(runs),
                *null_cols,
            ],
            SEGMENTS_SCHEMA,
        )

        unresolved = np.flatnonzero(~is_repeat & (n_shards[segment_idx] > 1))
        text = words.passages(positions[unresolved], window)
        ones = np.ones(len(unresolved), np.int32)
        content_hashes = hash_rows(
            WordBatch.of(text).hashes().reshape(-1, window).T.copy()
        ).view(np.int64)
        position_cols = _build_position_columns(
            shard, segment_idx[unresolved], start[unresolved]
        )
        yield pa.record_batch(
            [*position_cols, ones, content_hashes, ones, text], SEGMENTS_SCHEMA
        )

        may_span_batches = (anchor[segment_idx] == anchor[-1]) & (
            n_shards[segment_idx] == 1
        )
        carryover = [
            shard.take(
                np.unique(
                    segment_idx[
                        may_span_batches
                        & ~is_repeat
                        & (first_copy_start == words.offsets[:-1])[segment_idx]
                    ]
                )
            )
        ]


def _remove_repeated_words(
    batches: Iterator[pa.RecordBatch], window: int, separator: str | None
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words = WordBatch.of(batch["text"])
        start, n_windows = (
            field.to_numpy() for field in batch["repeats"].flatten().flatten()
        )
        repeat_starts = (
            words.offsets[batch["repeats"].value_parent_indices().to_numpy()] + start
        )
        keep_mask = np.ones(len(words.starts), bool)
        keep_mask[concat_ranges(repeat_starts, n_windows + window - 1)] = False
        n_kept = segment_sum(keep_mask, words.offsets, np.int64)

        if separator is None:
            words_with_whitespace = to_binary_array(
                words.data, np.append(words.starts, len(words.data))
            )
            text = pc.ascii_rtrim_whitespace(
                _join_words(words_with_whitespace.filter(keep_mask), n_kept, "")
            )
            text = pc.if_else(n_kept == words.counts, batch["text"].fill_null(""), text)
        else:
            text = _join_words(words.values().filter(keep_mask), n_kept, separator)
        spans = _get_removed_spans(np.flatnonzero(~keep_mask), words.offsets)
        yield pa.record_batch(
            [batch["doc_id"], words.counts, words.counts - n_kept, spans, text],
            CLEANED_SCHEMA,
        )


def _join_words(words: pa.Array, counts: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(
        to_list_array(words.view(pa.string()), lengths_to_offsets(counts)), separator
    )


def _get_removed_spans(removed_idx: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the (start, length) spans of consecutive removed words in each text."""
    doc_idx = np.searchsorted(offsets, removed_idx, "right") - 1
    runs = run_offsets(doc_idx, removed_idx - np.arange(len(removed_idx)))
    run_starts = runs[:-1]
    spans = pa.StructArray.from_arrays(
        [removed_idx[run_starts] - offsets[doc_idx[run_starts]], np.diff(runs)],
        fields=list(SPAN_TYPE),
    )
    return to_list_array(
        spans, np.searchsorted(doc_idx[run_starts], np.arange(len(offsets)))
    )
