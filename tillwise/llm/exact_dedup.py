"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Only ids and hashes are shuffled for the full corpus. A text is shuffled only if its hash may be duplicated, and
map-side aggregation combines equal texts first, so even a heavily skewed text is shuffled once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.prefilter import might_contain
from tillwise.sources.scratch import checkpoint

ColumnTransform = Callable[[Column], Column]


def content_hash(content: Column) -> Column:
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: ColumnTransform | None = None,
    keep_largest_id: bool = False,
    describe: Mapping[str, ColumnTransform] | None = None,
    digest: ColumnTransform = content_hash,
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept) for each (doc_id, text) row. Other input columns are ignored.

    Texts are compared bytewise after `normalise`. Each group keeps its smallest id (largest if `keep_largest_id`).
    `describe` adds columns computed from the normalised bytes, in the same pass as the hash.

    Null text is treated as empty. A row with a null id counts towards its group and is kept only if all ids in the
    group are null. Repeated rows are each counted and get the same result. Empty input gives empty output.
    """
    extra_cols = [
        transform(F.col("content")).alias(name)
        for name, transform in (describe or {}).items()
    ]

    def hash_documents(df: DataFrame) -> DataFrame:
        normalised_df = df.select(
            "doc_id", _normalised_bytes(normalise).alias("content")
        )
        return normalised_df.select(
            "*", digest(F.col("content")).alias("digest"), *extra_cols
        )

    hashes = checkpoint(hash_documents(docs).drop("content"))
    candidates = hash_documents(docs.where(_may_share_hash(hashes)))
    canonical_id = F.max("doc_id") if keep_largest_id else F.min("doc_id")
    distinct_texts = candidates.groupBy("digest", "content").agg(
        canonical_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    groups = checkpoint(distinct_texts.drop("content"))

    joined_df = hashes.join(groups, "digest", "left")
    collisions = _find_duplicate_digests(groups)
    if not collisions.isEmpty():
        resolved_df = (
            candidates.join(collisions, "digest", "semi")
            .join(distinct_texts, ["digest", "content"])
            .drop("content")
        )
        joined_df = joined_df.join(collisions, "digest", "anti").unionByName(
            resolved_df
        )
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        *(describe or {}),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: ColumnTransform | None = None,
    digest: ColumnTransform = content_hash,
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the smallest doc_id.

    Null text is treated as empty, null ids sort last, and only one copy of a repeated row is kept.
    """
    content = _normalised_bytes(normalise)
    is_candidate = _may_share_hash(
        checkpoint(docs.select("doc_id", digest(content).alias("digest")))
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    candidates = docs.where(is_candidate).select(
        content.alias("content"), sort_key.alias("order"), F.struct("*").alias("row")
    )
    deduplicated_df = candidates.groupBy(digest(F.col("content")), "content").agg(
        F.min_by("row", "order").alias("row")
    )
    return docs.where(~is_candidate).union(deduplicated_df.select("row.*"))


def _normalised_bytes(normalise: ColumnTransform | None) -> Column:
    text = F.coalesce("text", F.lit(""))
    return (normalise(text) if normalise else text).cast("binary")


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    """Return the digests that occur more than once.

    Checkpointed because Spark cannot split a skewed key in a join that shares a stage with the aggregation.
    """
    return checkpoint(
        df.groupBy("digest").count().where(F.col("count") > 1).select("digest")
    )


def _may_share_hash(hashes: DataFrame) -> Column:
    candidate_ids = hashes.join(
        _find_duplicate_digests(hashes), "digest", "semi"
    ).select("doc_id")
    return might_contain(F.col("doc_id"), checkpoint(candidate_ids))
