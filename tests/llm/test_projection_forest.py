import math

import numpy as np
import pytest

from tests.llm.corpora import min_component_ids, table
from tests.support import assert_same_rows, rows
from tillwise.llm import projection_forest
from tillwise.llm.projection_forest import find_similar_vectors, separation_probability

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def rotate_vectors(rng, vectors, cosines):
    """Return random unit vectors with exactly the given cosine similarities to the input vectors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    noise = rng.standard_normal(vectors.shape)
    noise -= (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )


def brute_force_adjacency(vectors, labels):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def create_vectors_df(spark, vectors, labels):
    return table(
        spark,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
        VECTORS_SCHEMA,
    )


def test_links_are_counted_once_across_trees_spill_and_tiles(spark, scattered):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((300, 16))
    cluster = rotate_vectors(
        rng, base_vectors[[0] * 200], rng.uniform(0.93, 1, (200, 1))
    )
    neighbours = 7 * rotate_vectors(rng, base_vectors, rng.uniform(0.9, 1, (300, 1)))
    vectors = np.vstack([base_vectors, neighbours, cluster, cluster[[0] * 50]]).astype(
        np.float32
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = brute_force_adjacency(vectors, labels)
    component_ids = min_component_ids(len(labels), np.argwhere(adjacency))
    result_df = find_similar_vectors(
        create_vectors_df(spark, vectors, labels),
        recall=1 - 1e-7,
        leaf_size=32,
        block_vectors=40,
    )
    assert_same_rows(
        result_df,
        [
            (i, adjacency[i].sum(), min_id, i == min_id)
            for i, min_id in enumerate(component_ids)
        ],
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    tile_row_counts = []
    original_by_tile = projection_forest.by_tile
    monkeypatch.setattr(
        projection_forest,
        "by_tile",
        lambda tiles: tile_row_counts.append(tiles.count()) or original_by_tile(tiles),
    )
    vectors = rotate_vectors(
        rng, np.ones((3_000, 32)), np.full((3_000, 1), 0.9999)
    ).astype(np.float32)
    result_df = find_similar_vectors(
        create_vectors_df(spark, vectors, np.zeros(3_000, int)), block_vectors=50
    )
    assert set(rows(result_df.select("n_links", "component_id"))) == {(2_999, 0)}
    assert tile_row_counts[0] < 3_000


def test_deep_trees_recall_pairs_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((2_000, 64))
    cosines = np.where(np.arange(2_000) < 1_500, 0.9301, 0.9299)[:, None]
    vectors = np.vstack(
        [base_vectors, rotate_vectors(rng, base_vectors, cosines)]
    ).astype(np.float32)
    labels = np.zeros(4_000, int)
    result_df = find_similar_vectors(
        create_vectors_df(spark, vectors, labels), leaf_size=16
    )
    actual = np.array([n_links for _, n_links, *_ in sorted(rows(result_df))])
    expected = brute_force_adjacency(vectors, labels).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum()


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    unmatched_rows = [
        *((i, vector, 1) for i, vector in enumerate(invalid_vectors)),
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    unmatched_rows += [
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    matched_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e38, 2e38], 1),
        (32, [1e-40, 2e-40], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows] + [
        (row[0], 3, 30, row[0] == 30) for row in matched_rows
    ]
    assert_same_rows(
        find_similar_vectors(
            table(spark, unmatched_rows + matched_rows, VECTORS_SCHEMA)
        ),
        expected,
    )


def test_empty_input(spark):
    assert find_similar_vectors(table(spark, [], VECTORS_SCHEMA)).isEmpty()


def test_separation_probability_with_zero_margin_is_angle_over_pi():
    assert separation_probability(0.93, 0) == pytest.approx(
        math.acos(0.93) / math.pi, rel=1e-4
    )
