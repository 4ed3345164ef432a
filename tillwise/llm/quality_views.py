"""Feature extraction for the quality classifier's two views of a document. The feature sets are disjoint.

`content` covers the words in the text and how often they repeat. `metadata` covers surface properties that a
crawler would record: the page's origin, size, layout and character class distribution.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    offsets_to_segment_ids,
    concat_ranges,
    matrix_to_lists,
    run_offsets,
    small_batches,
)
from tillwise.llm.logistic import NUM_HASH_BUCKETS
from tillwise.llm.words import WordBatch, hash_windows

VIEWS = ("content", "metadata")
VIEW_TYPE = "struct<measures: array<float>, slots: binary>"

# Unlisted bytes, such as lowercase letters and non-ASCII bytes, form one additional class.
BYTE_CLASSES = [
    "\n",
    " \t",
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
]


def extract_features(
    docs: DataFrame, origin_cols: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Return (doc_id, has_words, content, metadata) for every row. `origin_cols` describe where a page is from."""
    origin_buckets = [
        F.pmod(F.xxhash64(F.lit(name), name), NUM_HASH_BUCKETS) for name in origin_cols
    ]
    inputs = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.array(*origin_buckets).cast("array<short>").alias("origin"),
    )
    return inputs.mapInArrow(
        _extract_batch_features,
        f"doc_id long, has_words boolean, content {VIEW_TYPE}, metadata {VIEW_TYPE}",
    )


def _extract_batch_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words = WordBatch.of(pc.ascii_lower(batch["text"]))
        views = [_content_features(words), _metadata_features(batch, words.counts)]
        yield pa.record_batch(
            [batch["doc_id"], words.counts > 0, *views],
            names=["doc_id", "has_words", *VIEWS],
        )


def _content_features(words: WordBatch) -> pa.StructArray:
    hashes, n_docs = words.hashes(), len(words.counts)
    repeat_counts = []
    for n in (3, 2, 1):
        ngram_counts = np.maximum(words.counts - n + 1, 0)
        ngram_hashes = hash_windows(hashes, n)[
            concat_ranges(words.offsets[:-1], ngram_counts)
        ]
        keys = np.sort(
            np.repeat(np.arange(n_docs), ngram_counts) << 32
            | (ngram_hashes >> 32).view(np.int64)
        )
        runs = run_offsets(keys)
        distinct_keys = keys[runs[:-1]]
        max_frequency = np.ones(n_docs, np.int64)
        np.maximum.at(max_frequency, distinct_keys >> 32, np.diff(runs))
        repeat_counts += [
            ngram_counts - np.bincount(distinct_keys >> 32, minlength=n_docs),
            max_frequency - 1,
        ]
    doc_idx = offsets_to_segment_ids(words.offsets)
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    repeat_counts.append(np.bincount(doc_idx[1:][is_adjacent_repeat], minlength=n_docs))
    # Smooth the denominator so that one chance repeat does not inflate the ratio for a short text.
    repeat_ratios = np.column_stack(repeat_counts) / (words.counts[:, None] + 5)

    bucket_keys = distinct_keys // (2**32 // NUM_HASH_BUCKETS)
    bucket_keys = bucket_keys[run_offsets(bucket_keys)[:-1]]
    return _build_view(
        repeat_ratios,
        bucket_keys % NUM_HASH_BUCKETS,
        np.searchsorted(bucket_keys, np.arange(n_docs + 1) * NUM_HASH_BUCKETS),
    )


def _metadata_features(
    batch: pa.RecordBatch, word_counts: np.ndarray
) -> pa.StructArray:
    data, offsets = get_binary_buffers(batch["text"].fill_null(""))
    n_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_id, characters in enumerate(BYTE_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    n_bytes = np.diff(offsets)
    bin_idx = np.repeat(
        np.arange(len(batch)) * n_classes, n_bytes
    ) + byte_to_class.take(data)
    class_counts = np.bincount(bin_idx, minlength=len(batch) * n_classes).reshape(
        -1, n_classes
    )[:, :-1]
    class_ratios = class_counts / (n_bytes[:, None] + 20)
    n_lines = class_counts[:, 0] + 1
    layout = np.log1p(
        [n_bytes, n_lines, n_bytes / n_lines, n_bytes / np.maximum(word_counts, 1)]
    ).T
    origin = batch["origin"].flatten().to_numpy()
    return _build_view(
        np.hstack([class_ratios, layout]),
        origin,
        np.arange(len(batch) + 1) * (len(origin) // len(batch)),
    )


def _build_view(
    dense_features: np.ndarray, bucket_ids: np.ndarray, offsets: np.ndarray
) -> pa.StructArray:
    fields = [
        matrix_to_lists(dense_features.astype(np.float32)),
        to_binary_array(bucket_ids.astype("<u2"), offsets),
    ]
    return pa.StructArray.from_arrays(fields, ["measures", "slots"])
