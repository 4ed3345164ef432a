"""Pairwise comparison within groups of any size using bounded tasks, and clustering of the resulting edges.

Each group is split into blocks, and a tile pairs a block with itself or another block of the same group. Members
are compared within a tile using matrix products. A tile emits only a spanning forest of its edges, never all pairs.

Per-group aggregates are checkpointed before being joined back; otherwise Spark cannot split a skewed join key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import offsets_to_segment_ids, run_offsets
from tillwise.operators.graphs import connected_components
from tillwise.sources.scratch import checkpoint

MAX_MATRIX_CELLS = 1 << 22


def assign_blocks(
    members: DataFrame, group_cols: list[str], id_col: str, weight: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the members with a `block` id, and the groups with their number of `blocks`.

    `weight` is the fraction of a block's capacity that a member uses.
    """
    n_blocks = F.greatest(F.ceil(_deterministic_sum(weight)).cast("long"), F.lit(1))
    block_counts = checkpoint(members.groupBy(group_cols).agg(n_blocks.alias("blocks")))
    block_id = F.xxhash64(*group_cols, F.pmod(F.xxhash64(id_col), "blocks"))
    return (
        members.join(block_counts, group_cols)
        .withColumn("block", block_id)
        .drop("blocks"),
        block_counts,
    )


def explode_block_ids(group_cols: list[str], count_col: str = "blocks") -> Column:
    """Generate one row for each block id of a group."""
    return F.explode(
        F.transform(
            F.sequence(F.lit(0), F.col(count_col) - 1),
            lambda idx: F.xxhash64(*group_cols, idx),
        )
    )


def replicate_to_tiles(
    members: DataFrame, group_col: str, id_col: str, weight: Column, settled: str
) -> DataFrame:
    """Replicate each member to every `tile` of its block, with `is_left` and `is_right` marking its side.

    Any two members of a group are paired in exactly one tile, unless they have the same `settled` value, which
    means they need no comparison. Such members get dedicated blocks once they can fill one, and those blocks are
    not paired with each other. The cost is therefore linear for a group dominated by one cluster.
    """
    clusters = members.groupBy(group_col, settled).agg(
        (_deterministic_sum(weight) >= 1).alias("is_large")
    )
    pool = F.struct(F.when(F.col("is_large"), F.col(settled)).alias("own"))
    with_pools = members.join(
        checkpoint(clusters.where("is_large")), [group_col, settled], "left"
    ).withColumn("pool", pool)
    with_blocks, pools = assign_blocks(
        with_pools.drop("is_large"), [group_col, "pool"], id_col, weight
    )

    pool_pairs = pools.join(
        pools.toDF(group_col, "other_pool", "other_blocks"), group_col
    )
    pool_pairs = pool_pairs.where(
        F.coalesce(F.col("pool.own") != F.col("other_pool.own"), F.lit(True))
    )
    # Repartition by block first, so block pairs are generated already partitioned for the join with the members.
    blocks = pool_pairs.withColumn(
        "block", explode_block_ids([group_col, "pool"])
    ).repartition("block")
    tile_assignments = blocks.withColumn(
        "other", explode_block_ids([group_col, "other_pool"], "other_blocks")
    ).select(
        "block",
        F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias(
            "tile"
        ),
        (F.col("block") <= F.col("other")).alias("is_left"),
        (F.col("block") >= F.col("other")).alias("is_right"),
    )
    return with_blocks.join(tile_assignments, "block").drop("pool", "block")


def _deterministic_sum(weight: Column) -> Column:
    """Sum as decimals so that the result is order-independent and reruns produce the same blocks."""
    return F.sum(weight.cast("decimal(18,9)"))


def by_tile(members: DataFrame) -> DataFrame:
    """Partition and sort the members by tile, as `arrays.iter_sorted_groups` requires."""
    return members.repartition("tile").sortWithinPartitions("tile")


def find_component_min_nodes(edges: DataFrame) -> DataFrame:
    """Return (node, smallest), mapping each node of the (source, target) edges to its component's smallest node."""
    components = checkpoint(connected_components(edges))
    min_nodes = checkpoint(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return components.join(min_nodes, "component").drop("component")


def count_shared_items(
    member_idx: np.ndarray, items: np.ndarray, members: int
) -> np.ndarray:
    """Count the items shared by each pair of distinct members. The (member, item) pairs must be unique."""
    order = np.argsort(items)
    offsets = run_offsets(items[order])
    item_counts = np.diff(offsets)
    member_idx = member_idx[order[np.repeat(item_counts > 1, item_counts)]]
    offsets = np.append(0, np.cumsum(item_counts[item_counts > 1]))

    shared_counts = np.zeros((members, members))
    chunk_size = max(1, MAX_MATRIX_CELLS // members)
    for start in range(0, len(offsets) - 1, chunk_size):
        chunk = offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(chunk) - 1, members), np.float32)
        incidence[offsets_to_segment_ids(chunk), member_idx[chunk[0] : chunk[-1]]] = 1
        shared_counts += incidence.T @ incidence
    return shared_counts


def find_component_roots(
    left: np.ndarray, right: np.ndarray, members: int
) -> np.ndarray:
    """Return the smallest member index in each member's connected component."""
    root = np.arange(members)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    return root
