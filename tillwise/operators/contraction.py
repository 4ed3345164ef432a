"""Graph contraction that bypasses low-degree nodes with shortcut edges.

Long chains slow down graph algorithms that advance one hop per iteration. Each contraction pass removes about
a third of the nodes in every chain, directed or bidirectional, so a chain of any length takes tens of passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.scratch import checkpoint, release_checkpoints


def select_nodes_to_contract(
    edges: DataFrame, max_bypasses: int, seed: int
) -> DataFrame | None:
    """Return a checkpointed independent set of nodes that each need 1 to `max_bypasses` shortcut edges to contract.

    The (source, target) edges must be distinct and contain no self-loops. Return None if no node qualifies.
    """
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("end", "node")
    )
    bypass_count = F.count_if(F.col("end") == 0).cast("double") * F.count_if(
        F.col("end") == 1
    )
    node_costs = endpoints.groupBy("node").agg(bypass_count.alias("bypasses"))
    candidates = checkpoint(
        node_costs.where(F.col("bypasses").between(1, max_bypasses)).select("node")
    )
    conflicts = edges.join(candidates.toDF("source"), "source", "semi").join(
        candidates.toDF("target"), "target", "semi"
    )
    exclude_source = F.xxhash64("source", F.lit(seed)) > F.xxhash64(
        "target", F.lit(seed)
    )
    excluded = conflicts.select(
        F.when(exclude_source, F.col("source")).otherwise(F.col("target")).alias("node")
    )
    selected = (
        None
        if candidates.isEmpty()
        else checkpoint(candidates.join(excluded, "node", "anti"))
    )
    release_checkpoints(candidates)
    return selected
