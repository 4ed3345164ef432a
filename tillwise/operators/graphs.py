"""Connected components and shortest-path hop counts over a (source, target) edge list.

Both algorithms are iterative, and neither needs one pass per edge on long chains.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.contraction import select_nodes_to_contract
from tillwise.sources.scratch import checkpoint, release_checkpoints

log = logging.getLogger(__name__)

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Enough for a page with bidirectional links to its two list neighbors and a hub (3 incoming x 3 outgoing edges).
MAX_BYPASSES = 9


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node connected to another. A component's ID is one of its node IDs.

    Each pass runs union-find within each partition, then merges the results across partitions. Redundant
    edges are dropped, so the remaining edges occupy fewer partitions with each pass.
    """
    node_type = edges.schema["source"].dataType.simpleString()
    edges = edges.select("source", "target").where(F.col("source") != F.col("target"))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        roots = edges.hint("rebalance", "source").mapInArrow(
            partial(_find_local_roots, seed=len(mappings)),
            f"node {node_type}, root {node_type}",
        )
        # A node has at most one root per partition, so the set stays small even for high-degree nodes. Assign
        # the node to its first root and connect that root to the others so the next pass merges them.
        roots = checkpoint(
            roots.groupBy("node").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            )
        )
        first_root = F.col("roots")[0]
        other_roots = F.slice("roots", 2, F.size("roots"))
        mappings.append(roots.select("node", first_root.alias("component")))
        edges = roots.select(
            first_root.alias("source"), F.explode(other_roots).alias("target")
        ).distinct()
    return reduce(_relabel_components, reversed(mappings))


def _relabel_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    component_mapping = later.selectExpr(
        "node as component", "component as merged_into"
    )
    return earlier.join(component_mapping, "component", "left").select(
        "node", F.coalesce("merged_into", "component").alias("component")
    )


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to its component root using union-find on this partition's edges."""
    if not (edge_batches := list(batches)):
        return
    nodes, sources, targets = _index_nodes(pa.Table.from_batches(edge_batches))
    # Choose roots by a hash that is consistent across tasks. Using the smallest ID instead would shorten a
    # chain of ascending IDs by only one node per pass.
    hashes = pd.util.hash_array(
        pd.util.hash_array(nodes.to_numpy(zero_copy_only=False)) + np.uint64(seed)
    )
    hash_order = np.argsort(hashes)
    hash_rank = np.argsort(hash_order)
    parent = np.arange(len(nodes))
    left = hash_rank[sources]
    right = hash_rank[targets]
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    yield pa.record_batch(
        {"node": nodes.take(hash_order), "root": nodes.take(hash_order[parent])}
    )


def compute_hop_counts(edges: DataFrame, origin: int | str) -> DataFrame:
    """Return (node, hops) with the shortest directed path length from `origin` to every other reachable node.

    Chains are contracted first. Each pass then joins only the frontier to the same checkpointed edges.
    """
    edges = edges.where(
        (F.col("source") != F.col("target")) & (F.col("target") != origin)
    )
    edges = _contract_chains(edges.select("source", "target").distinct())

    def propagate_distances(
        distances: DataFrame, weighted_edges: DataFrame
    ) -> DataFrame:
        outgoing_edges = weighted_edges.join(
            distances.withColumnRenamed("node", "source"), "source"
        )
        return _min_hops_per_node(
            outgoing_edges.selectExpr("target as node", "hops + length as hops")
        )

    core_edges = edges.where(~F.col("is_spur"))
    start = edges.where(F.col("source") == origin).selectExpr(
        "source as node", "0 as hops", "true as is_frontier"
    )
    distances = checkpoint(start.distinct())
    while not (frontier := distances.where("is_frontier")).isEmpty():
        log.debug("Advancing the frontier")
        joined = distances.join(
            propagate_distances(frontier, core_edges).toDF("node", "found"),
            "node",
            "full",
        )
        hops = F.least("hops", "found")
        updated = joined.select(
            "node",
            hops.alias("hops"),
            (~hops.eqNullSafe(F.col("hops"))).alias("is_frontier"),
        )
        previous_distances, distances = distances, checkpoint(updated)
        release_checkpoints(previous_distances)
    reached = distances.drop("is_frontier")
    return reached.where(F.col("node") != origin).union(
        propagate_distances(reached, edges.where("is_spur"))
    )


def _contract_chains(edges: DataFrame) -> DataFrame:
    """Replace chains with shortcuts weighted by `length`. Contracted nodes keep only incoming edges (`is_spur`)."""
    edges = checkpoint(edges.withColumns({"is_spur": F.lit(False), "length": F.lit(1)}))
    for iteration in count(1):
        if (
            selected := select_nodes_to_contract(
                edges.where(~F.col("is_spur")), MAX_BYPASSES, seed=iteration
            )
        ) is None:
            return edges
        log.debug("Contracting chains, pass %d", iteration)
        incoming_edges = edges.selectExpr(
            "target as via", "source as start", "length as lead"
        ).join(selected.toDF("via"), "via")
        grouped_edges = (
            edges.join(incoming_edges, F.col("source") == F.col("via"), "left")
            .join(selected, F.col("target") == F.col("node"), "left")
            .selectExpr(
                "coalesce(start, source) as source",
                "target",
                "is_spur or node is not null as is_spur",
                "length + coalesce(lead, 0) as length",
            )
            .where(F.col("source") != F.col("target"))
            .groupBy("source", "target", "is_spur")
        )
        previous_edges = edges
        edges = checkpoint(grouped_edges.agg(F.min("length").alias("length")))
        release_checkpoints(previous_edges, selected)


def _min_hops_per_node(distances: DataFrame) -> DataFrame:
    return distances.groupBy("node").agg(F.min("hops").alias("hops"))


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the edges, returning the distinct nodes and each edge's source and target indices."""
    endpoints = pa.chunked_array(edges["source"].chunks + edges["target"].chunks)
    encoded = endpoints.dictionary_encode().combine_chunks()
    sources, targets = np.split(encoded.indices.to_numpy(), 2)
    return encoded.dictionary, sources, targets
