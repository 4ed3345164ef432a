"""Mixing sources to target weights by capped water-filling.

`plan_mix` uses only document ids and sizes and returns one row per source. That row determines how many times each
of the source's documents is sampled, so applying the plan is a single join. Neither a source's documents nor the
list of sources is ever collected to the driver or a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.words import word_count
from tillwise.sources.scratch import checkpoint

# Hash prefix lengths used to progressively refine each source's sampling cutoff, which avoids a large sort.
LEADING_BITS = (8, 16, 24, 64)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return checkpointed (doc_id, source, size) rows, where size is the word count, or 0 for a null text."""
    return checkpoint(docs.select("doc_id", "source", word_count("text").alias("size")))


def cycle_weights(df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `weights` round-robin to the sources in code point order, nulls last."""
    ordered = df.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    indexed = checkpoint(
        ordered.withColumns(
            {"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("part").agg(
        F.count("*").alias("sources"), F.min("id").alias("first_id")
    )
    preceding_count = F.sum("sources").over(Window.orderBy("part")) - F.col("sources")
    offsets = partition_stats.select(
        "part", (preceding_count - F.col("first_id")).alias("shift")
    )
    weight_index = ((F.col("id") + F.col("shift")) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
    return indexed.join(offsets, "part").select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return (source, source_size, weight, target, whole_epochs, last_lot, seed) for each source in `sizes`.

    `sizes` has columns (doc_id, source, size) and `weights` has (source, weight). A total of `budget` times the
    corpus size is allocated by weight. Each source is capped at `max_epochs` times its own size, and the excess is
    redistributed by weight until no source exceeds its cap. Any budget beyond the sum of the caps is unused.

    Each document is repeated `whole_epochs` times. For the remaining fractional epoch, documents whose seeded hash
    is at most `last_lot` are sampled once more. This meets the target to within half a document.

    A null source is treated as a regular source, and a null size as 0. Sources without a positive weight or size
    get no allocation, and multiple weights for a source are summed. Rows with the same id share a sampling hash,
    as do rows with a null id.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("The budget and the number of epochs cannot be negative.")
    sizes = sizes.select("doc_id", "source", F.coalesce("size", F.lit(0)).alias("size"))
    sizes_and_weights = sizes.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = sizes_and_weights.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight"),
    )
    sources = checkpoint(sources.where(F.col("source_size").isNotNull()))
    targets = sources.withColumn("target", _water_fill(sources, budget, max_epochs))
    targets = targets.withColumn(
        "whole_epochs",
        F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
    )
    doc_hashes = sizes.select(
        "source", "size", _sampling_hash(F.col("doc_id"), F.lit(seed)).alias("lot")
    )
    return checkpoint(
        _join_source(
            targets, _find_sampling_cutoffs(doc_hashes, targets), "left"
        ).withColumn("seed", F.lit(seed))
    )


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute the number of copies and the total sampled size (`taken`) for each row of `sizes`.

    Returns (doc_id, size, source_size, target, taken, source, copies).
    """
    sampled_size = F.col("row.size") * F.col("copies")
    return _with_copies(sizes, plan).select(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        sampled_size.alias("taken"),
        "source",
        "copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, repeating each row as many times as the plan specifies and preserving all columns."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return _with_copies(docs, plan).select("row", repeats).select("row.*")


def _water_fill(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Compute each source's target size, raising the allocation per unit of weight until no more sources are capped."""
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    level, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = weight * level < cap
        total_size, capped_size, uncapped_weight, num_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(~is_uncapped, cap)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if num_uncapped in (0, prev_num_uncapped):
            return F.least(weight * level, cap)
        level = max(
            level, (budget * total_size - (capped_size or 0.0)) / uncapped_weight
        )
        prev_num_uncapped = num_uncapped


def _find_sampling_cutoffs(doc_hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (source, last_lot), the inclusive hash cutoff for each source's fractional epoch.

    Documents are accumulated in hash order, up to the last one whose midpoint falls within the remaining target size.
    """
    remaining, size = F.col("wanted"), F.col("size")
    candidates = _join_source(
        doc_hashes,
        targets.selectExpr("source", "target - whole_epochs * source_size as wanted"),
    )
    preceding_size = (
        F.sum(size).over(Window.partitionBy("source").orderBy("slice")) - size
    )
    for bits in LEADING_BITS:
        candidates = candidates.withColumn("slice", F.shiftright("lot", 64 - bits))
        buckets = candidates.groupBy("source", "slice", "wanted").agg(
            F.sum(size).alias("size")
        )
        cutoffs = checkpoint(
            buckets.withColumn("wanted", remaining - preceding_size).where(
                (remaining > 0) & (remaining <= size)
            )
        )
        candidates = _join_source(doc_hashes, cutoffs.drop("size")).where(
            F.shiftright("lot", 64 - bits) == F.col("slice")
        )
    cutoff_hash = F.when(size / 2 <= remaining, F.col("slice")).otherwise(
        F.try_subtract("slice", F.lit(1))
    )
    return cutoffs.select("source", cutoff_hash.alias("last_lot"))


def _sampling_hash(doc_id: Column, seed: Column) -> Column:
    return F.xxhash64(seed, doc_id)


def _join_source(df: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    right = per_source.withColumnRenamed("source", "same_source")
    return df.join(right, F.col("source").eqNullSafe(F.col("same_source")), how).drop(
        "same_source"
    )


def _with_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    joined = _join_source(df.select(F.struct("*").alias("row"), "source"), plan, "left")
    extra_copy = F.when(
        _sampling_hash(F.col("row.doc_id"), F.col("seed")) <= F.col("last_lot"), 1
    ).otherwise(0)
    return joined.withColumn(
        "copies", F.coalesce("whole_epochs", F.lit(0)) + extra_copy
    )
