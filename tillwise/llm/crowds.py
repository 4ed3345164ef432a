"""Prefix filtering for oversized LSH buckets of distinct texts, such as pages that share a long template.

Comparing all pairs in a bucket is quadratic, so its shingles are counted and sorted by ascending frequency (Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). If two texts have a similarity of at least
t, their least frequent shared shingle is either:

- Rare. All their other shared shingles sort after it, so it is in the prefix of both texts, and they become a
  candidate pair in a small bucket for that shingle.
- Common. Then all their shared shingles are common, and make up at least a fraction t of both texts and
  2t / (1 + t) of the smaller one. Only such texts need to be compared in the oversized bucket.

Neither case loses a matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.arrays import small_batches
from tillwise.llm.bag_minhash import build_shingle_bags
from tillwise.llm.prefilter import might_contain
from tillwise.sources.scratch import checkpoint, release_checkpoints

# Rows in a bucket that have the same `settled` value do not need to be compared.
CANDIDATE_COLUMNS = ["bucket", "band", "doc_id", "size", "class_id", "settled"]

# Prevents floating-point error from excluding a text that lies exactly on a threshold.
ROUNDING_TOLERANCE = 1e-9


def thin_crowds(
    crowds: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    max_rare: int,
) -> DataFrame:
    """Prune the oversized buckets in `crowds`, keeping each matching cross-class pair together in some bucket.

    Returns a checkpointed DataFrame with CANDIDATE_COLUMNS. `texts` provides (doc_id, text) for the bucket members.
    A shingle is rare if it occurs in at most `max_rare` of them; rare-shingle buckets have a null band.
    Null texts and texts with no words are never paired. Texts that share an id are evaluated independently.
    """
    threshold -= ROUNDING_TOLERANCE
    docs = texts.join(crowds.select("doc_id", "class_id").distinct(), "doc_id")
    profiles = _build_shingle_profiles(docs, threshold, shingle_words, max_rare)

    # Adjacent shingles usually occur in the same documents, so key buckets by document set to deduplicate them.
    shingle_window = Window.partitionBy("shingle")
    rare_candidates = profiles.withColumn("shingle", F.explode("rarest")).withColumns(
        {
            "bucket": F.bit_xor(F.xxhash64("doc_id", "variant")).over(shingle_window),
            "is_mixed": F.min("class_id").over(shingle_window)
            < F.max("class_id").over(shingle_window),
            "band": F.lit(None).cast("int"),
            "settled": F.col("class_id").cast("string"),
        }
    )

    common_share = F.col("common_share")
    doc_shares = (
        profiles.where(common_share >= threshold)
        .groupBy("doc_id", "size")
        .agg(F.max(common_share).alias("common_share"))
    )
    large_classes = checkpoint(
        crowds.groupBy("bucket", "class_id").count().where(F.col("count") > max_rare)
    )
    is_probe_only = (common_share < 2 * threshold / (1 + threshold)) & F.col(
        "count"
    ).isNull()
    common_candidates = crowds.join(doc_shares, ["doc_id", "size"]).join(
        large_classes, ["bucket", "class_id"], "left"
    )
    common_candidates = common_candidates.withColumn(
        "settled", F.when(is_probe_only, "apart").otherwise(F.col("settled"))
    )

    candidates = checkpoint(
        rare_candidates.where("is_mixed")
        .select(CANDIDATE_COLUMNS)
        .distinct()
        .union(common_candidates.select(CANDIDATE_COLUMNS))
    )
    release_checkpoints(profiles, large_classes)
    return candidates


def _build_shingle_profiles(
    docs: DataFrame, threshold: float, shingle_words: int, max_rare: int
) -> DataFrame:
    """Compute each text's fraction of common shingles (`common_share`) and the rare shingles in its prefix (`rarest`).

    `variant` distinguishes different texts that share an id.
    """
    exploded_df = docs.withColumn("variant", F.xxhash64("text")).mapInArrow(
        partial(_explode_shingles, shingle_words=shingle_words),
        "doc_id long, class_id long, variant long, size long, shingle long",
    )
    shingles = checkpoint(exploded_df)
    counts = checkpoint(shingles.groupBy("shingle").count().where(F.col("count") > 1))
    shared_shingles = shingles.where(
        might_contain(F.col("shingle"), counts.select("shingle"))
    ).join(counts, "shingle")

    is_rare = F.col("count") <= max_rare
    rare_shingles = F.sort_array(
        F.collect_list(F.when(is_rare, F.struct("count", "shingle")))
    )["shingle"]
    prefix_length = F.greatest(
        F.count("*") - F.ceil(threshold * F.col("size")) + 1, F.lit(0)
    )
    profiles = checkpoint(
        shared_shingles.groupBy("doc_id", "class_id", "variant", "size").agg(
            (F.count_if(~is_rare) / F.col("size")).alias("common_share"),
            F.slice(rare_shingles, 1, prefix_length.cast("int")).alias("rarest"),
        )
    )
    release_checkpoints(shingles, counts)
    return profiles


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1 << 19):
        bags = build_shingle_bags(batch["text"], shingle_words)
        row_indices, shingles = bags.occurrences()
        doc_batch = batch.select(["doc_id", "class_id", "variant"]).append_column(
            "size", bags.sizes
        )
        yield doc_batch.take(row_indices).append_column(
            "shingle", shingles.view(np.int64)
        )
