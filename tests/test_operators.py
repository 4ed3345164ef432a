"""Test the distributed operators against plain Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.shops import at
from tests.support import assert_same_rows, get_physical_plan, rows
from tillwise.operators.baskets import (
    collect_baskets,
    count_co_occurrences,
    deduplicate_baskets,
)
from tillwise.operators.batches import split_into_batches
from tillwise.operators.graphs import connected_components, compute_hop_counts
from tillwise.operators.hot_keys import find_hot_keys, left_join_children
from tillwise.operators.quantiles import with_quantile_scores
from tillwise.operators.random_walks import compute_hitting_probabilities
from tillwise.operators.timeline import (
    SLICE,
    Timeline,
    next_non_null,
    minimum,
    previous_non_null,
    row_number,
    running_sum,
    with_window_measures,
    total,
)
from tillwise.sources.literals import create_literal_table


def make_skewed_df(spark, num_rows=600_000):
    """Return a DataFrame where a third of the rows have key -1 and all rows share one timestamp."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50_000)
    return spark.range(num_rows).select(
        key.alias("key"),
        F.lit(str(at("01-01 00:00:00.000123"))).cast("timestamp_ntz").alias("time"),
        "id",
    )


def test_only_high_frequency_keys_are_hot(spark):
    assert find_hot_keys(make_skewed_df(spark), "key") == {
        -1: pytest.approx(200_000, rel=0.3)
    }
    assert find_hot_keys(make_skewed_df(spark, 60_000), "key") == {}


def test_hot_key_count_is_capped_at_partition_count(spark, sliced):
    assert (
        len(
            find_hot_keys(
                spark.range(1000).select((F.col("id") % 100).alias("key")), "key"
            )
        )
        == 8
    )


def test_hot_key_is_sliced_evenly_despite_identical_timestamps(spark):
    timeline = Timeline.of(make_skewed_df(spark), "key", ["time", "id"])
    assert (
        timeline.rows.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < 10_000
    )
    numbered = timeline.with_measures(number=row_number()).rows.where("key = -1")
    assert numbered.where("number != id / 3 + 1").isEmpty()


def test_partition_and_sort_keys_support_special_characters(spark, sliced):
    texts = sorted(
        f"{prefix}{number}"
        for prefix in ("", '"', "\\", "\n", "～", "🧩")
        for number in range(40)
    )
    timeline = Timeline.of(
        create_literal_table(
            spark, [("'\\", text) for text in texts], "a string, b string"
        ),
        "a",
        ["b"],
    )
    numbered = timeline.with_measures(number=row_number()).rows
    assert numbered.select(SLICE).distinct().count() > 8
    assert_same_rows(numbered.select("number", "b"), enumerate(texts, 1))


def test_timeline_with_hot_keys_scans_source_once(spark):
    timeline = Timeline.of(make_skewed_df(spark), "key", ["time", "id"])
    chained = timeline.with_measures(number=row_number()).with_measures(
        next=next_non_null(F.col("number"))
    )
    assert get_physical_plan(chained.rows).count("Range (") == 1


def test_measures_without_hot_keys_use_single_window(spark):
    measures = {
        "number": row_number(),
        "of": total(F.lit(1)),
        "next": next_non_null(F.col("id")),
    }
    plan = get_physical_plan(
        with_window_measures(
            make_skewed_df(spark, 100), "key", ["time", "id"], **measures
        )
    )
    assert (plan.count("Exchange"), plan.count("Window "), plan.count("Join")) == (
        1,
        1,
        0,
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, 1, 1, 1, 2, 3]), st.none() | st.integers(-5, 5)
        ),
        max_size=40,
    ),
    st.integers(1, 12),
)
def test_window_measures_match_python_reference(spark, sliced, pattern, repeats):
    records = [
        (key, position, value)
        for position, (key, value) in enumerate(pattern * repeats)
    ]
    expected = []
    for key, position, current in records:
        non_null = [
            (index, value)
            for row_key, index, value in records
            if row_key == key and value is not None
        ]
        preceding = [value for index, value in non_null if index < position]
        following = [value for index, value in non_null if index > position]
        prefix = preceding + ([] if current is None else [current])
        row_num = sum(row_key == key for row_key, _, _ in records[: position + 1])
        sums = [
            sum(values) if values else None for values in (prefix, prefix + following)
        ]
        neighbours = [
            preceding[-1] if preceding else None,
            following[0] if following else None,
        ]
        expected.append(
            (
                key,
                position,
                current,
                row_num,
                *sums,
                min(prefix + following, default=None),
                *neighbours,
            )
        )

    value = F.col("value")
    actual = with_window_measures(
        create_literal_table(spark, records, "key long, place int, value long"),
        "key",
        ["place"],
        number=row_number(),
        so_far=running_sum(value),
        whole=total(value),
        lowest=minimum(value),
        before=previous_non_null(value),
        after=next_non_null(value),
    )
    assert_same_rows(actual, expected)


def test_skew_join_matches_plain_left_join(spark, sliced):
    parents = create_literal_table(
        spark,
        [(1, "hot"), (2, "cold"), (3, "childless"), (None, "null")],
        "key long, name string",
    )
    children = create_literal_table(
        spark, enumerate([1] * 9 + [2, None] + [404] * 9), "child int, key long"
    )
    joined = left_join_children(parents, children, "key")
    assert "Union" in get_physical_plan(joined)
    assert_same_rows(joined, rows(parents.join(children, "key", "left")))


def make_graph_edges():
    rng = random.Random(0)
    chain = list(pairwise(range(2**62, 2**62 + 600)))
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [
        (rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(250)
    ]
    return chain + star + random_edges + random_edges[:9] + [(5000, 5000)]


def test_connected_components_of_chain_star_and_random_graphs_across_partitions(
    spark, scattered
):
    edges = make_graph_edges()
    actual = defaultdict(list)
    for node, component in rows(
        connected_components(
            create_literal_table(spark, edges, "source long, target long")
        )
    ):
        actual[component].append(node)
    expected = [group for group in brute_force.components(edges) if len(group) > 1]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual.items())


def test_hop_counts_when_paths_cross_partitions(spark, scattered):
    rng = random.Random(0)
    edges = [(0, 1), *((rng.randrange(80), rng.randrange(80)) for _ in range(170))]
    expected = brute_force.hop_counts(edges, 0)
    del expected[0]
    assert max(expected.values()) > 5
    assert (
        dict(
            rows(
                compute_hop_counts(
                    create_literal_table(spark, edges, "source long, target long"), 0
                )
            )
        )
        == expected
    )


def test_hop_counts_have_no_depth_limit_and_converge_in_few_passes(
    spark, scattered, passes
):
    chain = spark.range(5000).selectExpr("id as source", "id + 1 as target")
    partly_bidirectional = chain.union(
        chain.where("source > 2500").select("target", "source")
    )
    assert dict(rows(compute_hop_counts(partly_bidirectional, 0))) == {
        node: node for node in range(1, 5001)
    }
    assert 0 < passes() < 40


TRANSITIONS = [
    *[
        ("ping", "pong", 10**6),
        ("pong", "ping", 10**6),
        ("ping", "ping", 5),
        ("pong", "won", 1),
        ("ping", "c0", 1),
    ],
    *[(f"c{index}", f"c{index + 1}", 1) for index in range(40)],
    *[("c40", "lost", 97), ("c40", "rare", 2), ("c40", "pong", 1)],
    *[("rare", "c40", 1), ("rare", "won", 9), ("doomed", "lost", 1)],
]


TRANSITIONS_SCHEMA = "state string, next_state string, moves long"


def assert_exact_probabilities(
    spark, transitions: list[tuple], targets: list[str], **options
) -> None:
    counts = {(state, next_state): count for state, next_state, count in transitions}
    expected = [
        (state, target, probability)
        for target in targets
        for state, probability in brute_force.absorption_probabilities(
            counts, target
        ).items()
    ]
    query_pairs = create_literal_table(
        spark, [row[:2] for row in expected], "state string, goal string"
    )
    actual = compute_hitting_probabilities(
        create_literal_table(spark, transitions, TRANSITIONS_SCHEMA),
        ["won", "lost"],
        query_pairs,
        **options,
    )
    assert_same_rows(actual, expected)


def test_hitting_probabilities_are_exact_for_high_weight_cycles_and_long_chains(spark):
    assert_exact_probabilities(spark, TRANSITIONS, ["won", "rare", "pong"])


def test_dense_graph_is_solved_across_multiple_blocks(spark):
    rng = random.Random(0)
    states = [f"s{number}" for number in range(14)]
    transitions = [(*pair, rng.randrange(1, 4)) for pair in permutations(states, 2)]
    transitions += [
        (state, terminal, rng.randrange(20, 60))
        for state in states
        for terminal in ("won", "lost")
    ]
    assert_exact_probabilities(spark, transitions, ["won", *states], block_states=6)


def test_slowly_absorbing_chain_is_solved_in_few_passes(spark, passes):
    pages = [f"p{page}" for page in random.Random(0).choices(range(40), k=50_000)]
    counts = Counter(pairwise([*pages, "lost"])) + Counter([("p0", "won")])
    assert_exact_probabilities(
        spark,
        [(*edge, count) for edge, count in counts.items()],
        ["won", "p1"],
        block_states=16,
    )
    assert passes() < 30


def test_large_graph_with_long_bidirectional_chain_is_solved_in_few_passes(
    spark, scattered, passes
):
    rng, num_pages = random.Random(0), 5_000
    won, lost = num_pages, num_pages + 1
    counts = Counter(pairwise([0, *range(100, 300), *range(298, 99, -1), 1, won]))
    for page in range(300, num_pages):
        path = [
            *rng.sample(range(100), 2),
            page,
            rng.randrange(100),
            rng.choice([won, lost, lost]),
        ]
        counts.update(pairwise(path))
    count_matrix = np.zeros((num_pages, num_pages + 2))
    count_matrix[tuple(zip(*counts))] = list(counts.values())
    expected = np.linalg.solve(
        np.diag(count_matrix.sum(axis=1)) - count_matrix[:, :num_pages],
        count_matrix[:, won],
    )

    transitions = create_literal_table(
        spark,
        [(*map(str, edge), count) for edge, count in counts.items()],
        TRANSITIONS_SCHEMA,
    )
    query_pairs = transitions.select("state", F.lit(str(won)).alias("goal")).distinct()
    actual = compute_hitting_probabilities(
        transitions, [str(won), str(lost)], query_pairs
    ).selectExpr("int(state)", "chance")
    assert_same_rows(actual, enumerate(expected))
    assert 0 < passes() < 30


def test_co_occurrence_counts_with_duplicate_and_large_baskets(spark):
    baskets = [[1, 2, 2], [2, 1], [3], list(range(70))]
    basket_items = create_literal_table(
        spark,
        [(key, item) for key, basket in enumerate(baskets) for item in basket],
        "key int, member int",
    )
    expected = Counter(
        pair for basket in baskets for pair in permutations(set(basket), 2)
    )
    actual = count_co_occurrences(
        deduplicate_baskets(collect_baskets(basket_items, "key", "member"))
    )
    assert_same_rows(actual, [(*pair, count) for pair, count in expected.items()])


def test_quantile_scores_skip_buckets_spanned_by_ties(spark):
    values = create_literal_table(spark, zip([1] * 7 + [2, 3, 4]), "value int")
    scored = with_quantile_scores(values, 5, score=F.col("value"))
    assert dict(rows(scored)) == {1: 1, 2: 4, 3: 5, 4: 5}


@pytest.mark.parametrize(
    "keys", [[], [5], [7, 7, 7, 7], [-(2**62), 0, 1, 2**62 + 1, 2**62 + 3, 2**63 - 1]]
)
def test_batches_contain_every_row_exactly_once(spark, keys):
    batches = split_into_batches(
        create_literal_table(spark, zip(keys), "key long"), "key", 3
    )
    assert [key for batch in batches for (key,) in sorted(rows(batch))] == keys
