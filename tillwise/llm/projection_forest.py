"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane, and vectors close to the plane go to both children (Liu et
al., "An Investigation of Practical Approximate Nearest Neighbor Algorithms", 2004). The planes are derived from the
seed, so leaves are assigned locally and no tree is ever materialised. Vectors that share a leaf are compared
exactly. A pair is counted only in its first shared leaf, so links can be counted without materialising them.

Hyperplanes cannot split a dense cluster, so its leaves are large and are compared in tiles. By the triangle
inequality, all vectors within half the threshold angle of such a leaf's centroid are linked to each other, so
those pairs are counted without being compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    hash_rows,
    to_list_array,
    lists_to_matrix,
    run_offsets,
    mix64,
    iter_sorted_groups,
)
from tillwise.llm.tiles import (
    by_tile,
    count_shared_items,
    replicate_to_tiles,
    find_component_min_nodes,
    find_component_roots,
)
from tillwise.sources.scratch import checkpoint, release_checkpoints

# All nodes at a level choose from a shared set of this many planes, so each level costs one matrix multiplication.
PLANES_PER_LEVEL = 128


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    leaf_size: int = 128,
    spill: float = 0.3,
    seed: int = 0,
    block_vectors: int = 768,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every (vec_id, embedding, label) row, ignoring other columns.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity reaches the
    threshold. A connected component's smallest id is its id and is kept. For each label, tree depth is chosen to
    target `leaf_size`, and the number of trees so that a pair exactly at the threshold shares a leaf with
    probability `recall`. `spill` is the margin on each side of a plane, as a fraction of such a pair's distance.

    A row has no links if its id, label or vector is null, or if the vector is zero or has a null or non-finite
    element. Each row counts as a separate vector, so duplicate rows are linked to each other.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and spill >= 0):
        raise ValueError(
            "The threshold and the recall must lie in (0, 1), and the spill cannot be negative."
        )
    input_df = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        is_finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    )
    input_df = input_df.withColumn(
        "embedding", F.when(is_valid & F.col("vec_id").isNotNull(), F.col("embedding"))
    )

    exact_groups = input_df.where(F.col("embedding").isNotNull()).groupBy(
        "label", "embedding"
    )
    points = exact_groups.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    points = checkpoint(points.withColumn("point", F.monotonically_increasing_id()))

    with_leaves = _assign_leaves(points, threshold, recall, leaf_size, spill, seed)
    with_balls = _assign_balls(with_leaves, threshold, crowded_from=block_vectors)
    # Replicate only the ids to tiles, then join the vectors back.
    members = with_balls.select(
        "point", "ball", F.posexplode("leaves").alias("number", "leaf")
    )
    tiled = replicate_to_tiles(
        members, "leaf", "point", F.lit(1 / block_vectors), settled="ball"
    ).join(with_leaves, "point")
    tiles = tiled.withColumn("earlier", F.slice("leaves", 1, F.col("number"))).drop(
        "leaf", "leaves", "number"
    )
    compare_fn = partial(_compare_tile_vectors, threshold=threshold)
    tile_links = checkpoint(
        by_tile(tiles).mapInArrow(
            compare_fn, "point long, links long, source long, target long"
        )
    )

    ball_stats = checkpoint(
        with_balls.groupBy("ball").agg(
            F.min("node").alias("source"), F.sum("copies").alias("in_ball")
        )
    )
    ball_members = checkpoint(
        with_balls.join(ball_stats, "ball").select("point", "source", "node", "in_ball")
    )
    components = find_component_min_nodes(
        tile_links.select("source", "target").union(
            ball_members.select("source", "node")
        )
    )
    degrees = tile_links.groupBy("point").agg(F.sum("links").alias("links"))
    release_checkpoints(with_leaves, with_balls, ball_stats)

    point_stats = ball_members.join(degrees, "point", "left").join(
        components, "node", "left"
    )
    with_stats = points.drop("node").join(point_stats, "point")
    n_links = F.coalesce(F.col("in_ball") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    component_id = F.coalesce("smallest", "node", "vec_id")
    return input_df.join(with_stats, ["label", "embedding"], "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def separation_probability(cosine: float, margin: float) -> float:
    """Return the probability that a standard Gaussian projection puts two unit vectors beyond opposite margins."""
    normal, step = NormalDist(), 1e-3
    stddev = math.sqrt(1 - cosine**2)
    projections = (margin + stddev * step * (i + 0.5) for i in range(10_000))
    return (
        2
        * stddev
        * step
        * sum(
            normal.pdf(x) * normal.cdf((-margin - cosine * x) / stddev)
            for x in projections
        )
    )


def _assign_leaves(
    points: DataFrame,
    threshold: float,
    recall: float,
    leaf_size: int,
    spill: float,
    seed: int,
) -> DataFrame:
    """Add a `leaves` column with each point's sorted leaf ids across all trees in its label's forest."""
    margin = spill * math.sqrt(2 - 2 * threshold)
    collision_probability = 1 - separation_probability(threshold, margin)
    with_forest = points.withColumn(
        "forest", F.xxhash64("label", F.size("embedding"))
    ).drop("label")
    depth = F.greatest(F.ceil(F.log2(F.count("*") / leaf_size)), F.lit(1))
    miss_probability = F.greatest(1 - F.pow(collision_probability, depth), F.lit(1e-12))
    num_trees = F.ceil(math.log(1 - recall) / F.log(miss_probability))
    forest_params = checkpoint(
        with_forest.groupBy("forest").agg(
            depth.alias("depth"), num_trees.alias("trees")
        )
    )
    with_params = with_forest.join(forest_params, "forest")
    descend_fn = partial(_descend_trees, margin=margin, seed=seed)
    with_leaves = with_params.mapInArrow(
        descend_fn, f"{with_params.schema.toDDL()}, leaves array<long>"
    )
    return checkpoint(with_leaves.drop("forest", "depth", "trees"))


def _assign_balls(points: DataFrame, threshold: float, crowded_from: int) -> DataFrame:
    """Assign each point to a `ball`, a group whose members are all linked to each other, and drop the embeddings.

    A hot leaf has more than `crowded_from` points. Each point is assigned to the ball of its largest hot leaf whose
    centroid is close enough, or otherwise to a singleton ball.
    """
    members = points.select("point", F.explode("leaves").alias("leaf"))
    hot_leaves = checkpoint(
        members.groupBy("leaf").count().where(F.col("count") > crowded_from)
    )
    hot_members = checkpoint(members.join(hot_leaves, "leaf")).join(points, "point")
    dim_means = (
        hot_members.select("leaf", F.posexplode("embedding"))
        .groupBy("leaf", "pos")
        .agg(F.avg("col").alias("mean"))
    )
    centroids = dim_means.groupBy("leaf").agg(
        F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias("centre")
    )

    def dot(left_col: str, right_col: str) -> Column:
        return F.aggregate(
            F.zip_with(left_col, right_col, lambda x, y: x.cast("double") * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    cosine = F.try_divide(
        dot("embedding", "centre"),
        F.sqrt(dot("embedding", "embedding") * dot("centre", "centre")),
    )
    near_centroid = hot_members.join(checkpoint(centroids), "leaf").where(
        cosine.between(math.sqrt((1 + threshold) / 2) + 1e-9, 2)
    )
    assignments = near_centroid.groupBy("point").agg(
        F.max(F.struct("count", "leaf"))["leaf"].alias("ball")
    )
    with_balls = points.drop("embedding").join(assignments, "point", "left")
    return checkpoint(with_balls.withColumn("ball", F.coalesce("ball", "point")))


def _descend_trees(
    batches: Iterator[pa.RecordBatch], margin: float, seed: int
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        group_keys = np.array(
            [input_batch["embedding"].value_lengths(), input_batch["depth"]]
        )
        order = np.lexsort(group_keys)
        for start, end in pairwise(run_offsets(*group_keys[:, order])):
            batch = input_batch.take(order[start:end])
            unit_vectors = _l2_normalise(batch["embedding"])
            num_trees = batch["trees"][0].as_py()
            row, tree = np.divmod(np.arange(len(batch) * num_trees), num_trees)
            node = hash_rows([batch["forest"].to_numpy()[row], tree])
            for level in range(batch["depth"][0].as_py()):
                planes = np.random.default_rng([seed, level]).standard_normal(
                    (unit_vectors.shape[1], PLANES_PER_LEVEL)
                )
                projection = (unit_vectors @ planes)[row, node % PLANES_PER_LEVEL]
                parent, side = np.nonzero(
                    np.column_stack([projection <= margin, projection >= -margin])
                )
                row = row[parent]
                node = mix64(node[parent] + side.astype(np.uint64))
            leaves = node.view(np.int64)
            offsets = np.searchsorted(row, np.arange(len(batch) + 1))
            yield batch.append_column(
                "leaves", to_list_array(leaves[np.lexsort([leaves, row])], offsets)
            )


def _l2_normalise(embeddings: pa.Array) -> np.ndarray:
    matrix = lists_to_matrix(embeddings).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_tile_vectors(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compare the vectors in each tile and yield each linked point's link count and a spanning forest edge.

    Pairs that share an earlier leaf are skipped to avoid double counting.
    """
    for tile in iter_sorted_groups(batches, "tile"):
        unit_vectors = _l2_normalise(tile["embedding"])
        left, right = (np.flatnonzero(tile[side]) for side in ("is_left", "is_right"))
        ball_ids = tile["ball"].to_numpy()
        is_match = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
            ball_ids[left, None] != ball_ids[right]
        )
        if len(left) == len(tile):
            is_match = np.triu(is_match, 1)
        if not is_match.any():
            continue
        matched = np.union1d(left[is_match.any(axis=1)], right[is_match.any(axis=0)])
        earlier_leaves = tile["earlier"].take(matched)
        shared_leaf_counts = count_shared_items(
            matched[earlier_leaves.value_parent_indices()],
            earlier_leaves.flatten().to_numpy(),
            len(tile),
        )
        left_idx, right_idx = np.nonzero(
            is_match & (shared_leaf_counts[np.ix_(left, right)] == 0)
        )
        left_idx = left[left_idx]
        right_idx = right[right_idx]

        points, nodes, copies = (
            tile[name].to_numpy() for name in ("point", "node", "copies")
        )
        link_counts = np.bincount(left_idx, copies[right_idx], len(tile)) + np.bincount(
            right_idx, copies[left_idx], len(tile)
        )
        roots = nodes[find_component_roots(left_idx, right_idx, len(tile))]
        columns = {
            "point": points,
            "links": link_counts.astype(np.int64),
            "source": roots,
            "target": nodes,
        }
        yield pa.record_batch(columns).filter(link_counts > 0)
