"""Near-duplicate document detection using BagMinHash, LSH banding and exact verification.

Two documents are linked if the weighted Jaccard similarity of their bags of word shingles reaches a threshold. A
class is a connected component of those links. Candidates are documents whose signatures match in at least one band.

1. Exact duplicates (identical bags) are linked up front and reduced to one representative.
2. Each bucket's members are verified against its pivot, the member with the smallest id. This takes linear time
   and links most of the bucket.
3. If a bucket still appears to contain several classes, all cross-class pairs are screened in tiles, and those
   whose full signatures are similar enough are verified too. Hot buckets with very many classes are first pruned
   using exact bounds (see the `crowds` module). No bucket is capped or skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    hash_rows,
    lists_to_matrix,
    matrix_to_lists,
    mix64,
    small_batches,
    iter_sorted_groups,
    segment_sum,
)
from tillwise.llm.bag_minhash import build_shingle_bags, compute_signatures
from tillwise.llm.crowds import CANDIDATE_COLUMNS, thin_crowds
from tillwise.llm.prefilter import might_contain
from tillwise.llm.tiles import (
    by_tile,
    count_shared_items,
    explode_block_ids,
    assign_blocks,
    replicate_to_tiles,
    find_component_min_nodes,
    find_component_roots,
)
from tillwise.sources.scratch import checkpoint, release_checkpoints

BLOCK_SHINGLES = 400_000

# Once a bucket's classes fill more blocks than this, counting its shingles is cheaper than pairwise comparison.
HOT_BUCKET_BLOCKS = 4

# Probability that signature screening rejects a pair whose similarity is exactly at the threshold.
SCREENING_FALSE_NEGATIVE_RATE = 1e-6

SIGNATURES_SCHEMA = (
    "doc_id long, size long, fingerprint binary, buckets array<long>, sketch binary"
)


def find_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return (doc_id, class_id, kept) for every (doc_id, text) row. A class's smallest id is its id and is kept.

    Options are passed to `link_near_duplicates`. A text that is null or has no words forms a singleton class.
    A row with a null id has no class and is kept. Rows that share an id get the same result, based on the links
    of all their texts. Other columns are ignored.
    """
    classes = link_near_duplicates(docs, **options)
    class_id = F.coalesce("class_id", "doc_id")
    labelled = docs.select("doc_id").join(classes, "doc_id", "left")
    return labelled.select(
        "doc_id",
        class_id.alias("class_id"),
        class_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the full rows that `find_near_duplicates` marks as kept, including all rows that share a kept id."""
    classes = link_near_duplicates(docs, **options)
    duplicate_ids = checkpoint(
        classes.where(F.col("doc_id") != F.col("class_id")).select("doc_id")
    )
    maybe_duplicate = might_contain(F.col("doc_id").cast("long"), duplicate_ids)
    return docs.where(~maybe_duplicate).unionByName(
        docs.where(maybe_duplicate).join(duplicate_ids, "doc_id", "anti")
    )


def link_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_rows: int = 5,
    seed: int = 0,
    block_documents: int = 512,
) -> DataFrame:
    """Return (doc_id, class_id) for each document that has at least one near-duplicate.

    Every link meets the threshold. A pair of similarity s is missed with probability (1 - s ** band_rows) ** bands:
    by default 1 in 20,000 at 0.8. `block_documents` bounds the work per task.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        F.col("doc_id").isNotNull()
    )
    signature_fn = partial(
        _compute_batch_signatures,
        shingle_words=shingle_words,
        bands=bands,
        band_rows=band_rows,
        seed=seed,
    )
    signatures = checkpoint(texts.mapInArrow(signature_fn, SIGNATURES_SCHEMA))

    exact_groups = signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("source"), F.count("*").alias("copies")
    )
    exact_groups = checkpoint(exact_groups.where(F.col("copies") > 1).drop("copies"))
    exact_duplicates = checkpoint(
        signatures.join(exact_groups, "fingerprint").distinct()
    )
    is_first = F.col("doc_id") == F.col("source")
    deduplicated = signatures.join(exact_groups, "fingerprint", "anti").unionByName(
        exact_duplicates.where(is_first).drop("source")
    )
    members = _find_shared_buckets(deduplicated)

    is_candidate = might_contain(F.col("doc_id"), members.select("doc_id"))
    candidates = checkpoint(texts.where(is_candidate).distinct())
    verify = partial(
        _verify_candidates,
        texts=candidates,
        threshold=threshold,
        shingle_words=shingle_words,
    )
    block_fraction = F.greatest(
        F.lit(1 / block_documents), F.col("size") / BLOCK_SHINGLES
    )
    pivot_links = verify(_build_pivot_tiles(members, block_fraction))

    unresolved = _find_unresolved_candidates(members, pivot_links)
    is_hot_bucket = F.col("classes") > HOT_BUCKET_BLOCKS * block_documents
    if not (hot_members := unresolved.where(is_hot_bucket)).isEmpty():
        pruned = thin_crowds(
            hot_members, candidates, threshold, shingle_words, max_rare=block_documents
        )
        unresolved = (
            unresolved.where(~is_hot_bucket).select(CANDIDATE_COLUMNS).union(pruned)
        )
    tiles = _assign_tiles(
        unresolved.select(CANDIDATE_COLUMNS),
        signatures.where(is_candidate).distinct(),
        block_fraction,
    )
    screen_fn = partial(
        _screen_candidates,
        threshold=threshold,
        min_agreement=_min_agreement(threshold, bands * band_rows),
    )
    pairwise_links = verify(
        by_tile(tiles).mapInArrow(screen_fn, "tile long, doc_id long")
    )

    classes = find_component_min_nodes(
        pivot_links.union(pairwise_links).union(
            exact_duplicates.select("source", "doc_id")
        )
    )
    release_checkpoints(
        signatures,
        exact_groups,
        exact_duplicates,
        members,
        candidates,
        pivot_links,
        pairwise_links,
    )
    return classes.toDF("doc_id", "class_id")


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch],
    shingle_words: int,
    bands: int,
    band_rows: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each non-empty bag's size, 128-bit hash, bucket per band and sketch (one byte per signature component)."""
    for batch in small_batches(batches, 1 << 19):
        bags = build_shingle_bags(batch["text"], shingle_words)
        signatures = compute_signatures(bags, bands * band_rows, seed)
        banded = signatures.astype(np.uint64).reshape(len(batch), band_rows, bands)
        buckets = hash_rows([np.arange(bands), *banded.swapaxes(0, 1)]).view(np.int64)
        entry_hashes = hash_rows([bags.elements, bags.weights])
        fingerprint = np.column_stack(
            [
                segment_sum(hashes, bags.offsets)
                for hashes in (entry_hashes, mix64(entry_hashes))
            ]
        )
        row_offsets = np.arange(len(batch) + 1)
        columns = {
            "doc_id": batch["doc_id"],
            "size": bags.sizes,
            "fingerprint": to_binary_array(fingerprint.ravel(), row_offsets * 2),
            "buckets": matrix_to_lists(buckets),
            "sketch": to_binary_array(
                signatures.astype(np.uint8).ravel(), row_offsets * bands * band_rows
            ),
        }
        yield pa.record_batch(columns).filter(columns["size"] > 0)


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, size, band, pivot, members) for each member of a bucket with multiple members."""
    entries = checkpoint(
        signatures.select(
            "doc_id", "size", F.posexplode("buckets").alias("band", "bucket")
        )
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("members")
    )
    shared = checkpoint(bucket_stats.where(F.col("members") > 1))
    members = checkpoint(
        entries.where(might_contain(F.col("bucket"), shared.select("bucket"))).join(
            shared, "bucket"
        )
    )
    release_checkpoints(entries, shared)
    return members


def _build_pivot_tiles(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Return (tile, doc_id) rows that pair each pivot with blocks of the documents sharing a bucket with it."""
    non_pivots = (
        members.where(F.col("doc_id") != F.col("pivot"))
        .select("pivot", "doc_id", "size")
        .distinct()
    )
    assigned, group_sizes = assign_blocks(
        checkpoint(non_pivots), ["pivot"], "doc_id", block_fraction
    )
    return assigned.selectExpr("block as tile", "doc_id").union(
        group_sizes.select(explode_block_ids(["pivot"]), "pivot")
    )


def _find_unresolved_candidates(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return the members of buckets that may contain several classes, with an estimated count in `classes`.

    A document's class is approximated by the smallest id it was linked to in any tile. One class can therefore get
    two ids, causing some redundant comparisons, but that is cheaper than computing connected components twice.
    """
    classes = links.groupBy(F.col("target").alias("doc_id")).agg(
        F.min("source").alias("class_id")
    )
    labelled = members.where(F.col("members") > 2).join(classes, "doc_id", "left")
    labelled = labelled.select(
        "bucket",
        "band",
        "doc_id",
        "size",
        F.coalesce("class_id", "doc_id").alias("class_id"),
    )
    bucket_stats = labelled.groupBy("bucket").agg(
        (F.min("class_id") < F.max("class_id")).alias("is_mixed"),
        F.count_if(F.col("class_id") == F.col("doc_id")).alias("classes"),
    )
    mixed_buckets = checkpoint(bucket_stats.where("is_mixed").drop("is_mixed"))
    return checkpoint(labelled.join(mixed_buckets, "bucket")).withColumn(
        "settled", F.col("class_id").cast("string")
    )


def _assign_tiles(
    candidates: DataFrame, signatures: DataFrame, block_fraction: Column
) -> DataFrame:
    """Replicate candidates to their tiles and join their signatures."""
    tiled = replicate_to_tiles(
        candidates, "bucket", "doc_id", block_fraction, settled="settled"
    )
    is_member = F.col("band").isNull() | (
        F.get("buckets", F.col("band")) == F.col("bucket")
    )
    with_signatures = tiled.join(signatures, ["doc_id", "size"]).where(is_member)
    return with_signatures.select(
        "tile",
        "is_left",
        "is_right",
        "doc_id",
        "class_id",
        "size",
        "band",
        "buckets",
        "sketch",
    )


def _min_agreement(threshold: float, num_components: int) -> int:
    """Return the number of matching signature components required to pass screening.

    This is the binomial quantile at SCREENING_FALSE_NEGATIVE_RATE for a pair exactly at the threshold.
    """
    pmf = (
        math.comb(num_components, k)
        * threshold**k
        * (1 - threshold) ** (num_components - k)
        for k in range(num_components)
    )
    return sum(cdf <= SCREENING_FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))


def _screen_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float, min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each tile that may match a member of another class in that tile.

    A pair is only considered in the first band it shares.
    """
    for tile in iter_sorted_groups(batches, "tile"):
        left, right = (np.flatnonzero(tile[side]) for side in ("is_left", "is_right"))
        sketches = get_binary_buffers(tile["sketch"])[0].reshape(len(tile), -1).T
        agreement = np.zeros((len(left), len(right)), np.min_scalar_type(len(sketches)))
        for left_bytes, right_bytes in zip(
            sketches.take(left, axis=1), sketches.take(right, axis=1)
        ):
            agreement += (left_bytes[:, None] == right_bytes).view(np.uint8)
        class_ids = tile["class_id"].to_numpy()
        sizes = tile["size"].to_numpy()
        left_idx, right_idx = np.nonzero(
            (agreement >= min_agreement) & (class_ids[left, None] != class_ids[right])
        )
        pairs = np.array([left[left_idx], right[right_idx]])
        pairs = pairs[
            :, sizes[pairs].min(axis=0) / sizes[pairs].max(axis=0) >= threshold
        ]
        for earlier_buckets in (
            lists_to_matrix(tile["buckets"]).T[: tile["band"][0].as_py() or 0]
            if pairs.size
            else []
        ):
            pairs = pairs[:, earlier_buckets[pairs[0]] != earlier_buckets[pairs[1]]]
        if pairs.size:
            yield tile.select(["tile", "doc_id"]).take(
                np.flatnonzero(np.bincount(pairs.ravel()))
            )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compute exact similarities within each tile and return (source, target) links.

    `target` is a linked document and `source` is the smallest id in its connected component within the tile.
    """

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            tile = tile.sort_by("doc_id")
            bags = build_shingle_bags(tile["text"], shingle_words)
            intersection = count_shared_items(*bags.occurrences(), len(tile))
            union = np.maximum(np.add.outer(bags.sizes, bags.sizes) - intersection, 1)
            roots = find_component_roots(
                *np.nonzero(np.triu(intersection / union >= threshold, 1)), len(tile)
            )
            linked = np.flatnonzero(roots != np.arange(len(tile)))
            doc_ids = tile["doc_id"].to_numpy()
            yield pa.record_batch(
                {"source": doc_ids[roots[linked]], "target": doc_ids[linked]}
            )

    return checkpoint(
        by_tile(tiles.join(texts, "doc_id")).mapInArrow(
            verify_tiles, "source long, target long"
        )
    )
