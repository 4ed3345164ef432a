import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, table, words_of
from tests.support import assert_same_rows, rows
from tillwise.llm import mixing

SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"
DOCS_SCHEMA = "doc_id long, source string, text string"


def reference_mix_targets(sizes, weights, budget, max_epochs):
    targets, remaining = {}, budget * sum(sizes.values())
    while unassigned := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in unassigned)
            for source in unassigned
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in unassigned
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


@pytest.mark.parametrize("budget, epochs", [(1.5, 2), (0.3, 1), (3.4, 3.5), (5, 2)])
def test_targets_match_water_filling_and_are_met_within_half_a_document(
    spark, scattered, budget, epochs
):
    rng = random.Random(1)
    doc_counts = {"hot": 3_000, "b": 900, "c": 400, "d": 60, "e": 3, None: 200}
    doc_sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = [
        (doc_id, source, rng.randrange(200))
        for doc_id, source in enumerate(doc_sources)
    ]
    weights = {"hot": 1.0, "b": 3.0, "c": 1.0, "d": 2.0, "e": 0.001, None: 0.2}
    sizes_df = table(spark, docs, SIZES_SCHEMA)
    plan = mixing.plan_mix(
        sizes_df, table(spark, weights.items(), WEIGHTS_SCHEMA), budget, epochs
    )

    rows_by_source = defaultdict(list)
    for row in mixing.count_copies(sizes_df, plan).collect():
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(size for _, doc_source, size in docs if doc_source == source)
        for source in doc_counts
    }
    for source, target in reference_mix_targets(
        source_sizes, weights, budget, epochs
    ).items():
        source_rows = rows_by_source[source]
        assert len(source_rows) == doc_counts[source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            source_sizes[source],
            pytest.approx(target),
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 100
        assert all(
            abs(row.copies - target / source_sizes[source]) < 1 for row in source_rows
        )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    sizes_df = table(
        spark, [(doc_id, "only", 10) for doc_id in range(400)], SIZES_SCHEMA
    )

    def sample_doc_ids(df, seed):
        plan = mixing.plan_mix(df, mixing.cycle_weights(df, [1]), 0.5, 2, seed)
        return sorted(rows(mixing.apply_mix(df, plan).select("doc_id")))

    baseline = sample_doc_ids(sizes_df, 0)
    assert len(baseline) == 200
    assert (
        baseline
        == sample_doc_ids(sizes_df.repartition(7), 0)
        != sample_doc_ids(sizes_df, 1)
    )


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(
    spark, scattered
):
    sources = sorted(
        ["", "Z", "a", "é", "～", "😀", *(f"src{i}" for i in range(300))]
    ) + [None]
    weights_df = mixing.cycle_weights(
        table(spark, [(source,) for source in sources * 2], "source string"), [3, 1, 2]
    )
    assert_same_rows(
        weights_df,
        [(source, [3.0, 1.0, 2.0][rank % 3]) for rank, source in enumerate(sources)],
    )


def test_preserves_edge_case_rows_and_drops_unweighted_sources(spark):
    input_rows = [(doc_id, None, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    input_rows += [(50, "a", "b c"), (50, "a", "b c"), (None, "a", "d")]
    docs = table(
        spark, [*input_rows, (60, "unweighted", "e"), (61, "wordless", "")], DOCS_SCHEMA
    )
    sizes_df = mixing.compute_document_sizes(docs)
    weights_df = table(
        spark,
        [
            (None, 1.0),
            ("a", 1.0),
            ("wordless", 1.0),
            ("absent", 9.0),
            ("unweighted", None),
        ],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mixing.apply_mix(docs, mixing.plan_mix(sizes_df, weights_df, 3, 2))
    assert_same_rows(
        sizes_df.where("doc_id < 50"),
        [(i, None, len(words_of(text))) for i, text in enumerate(EDGE_CASE_TEXTS)],
    )
    assert mixed_df.columns == docs.columns
    assert Counter(rows(mixed_df.select("doc_id", "source", "text"))) == Counter(
        input_rows * 2
    )


def test_empty_input(spark):
    sizes_df = mixing.compute_document_sizes(table(spark, [], DOCS_SCHEMA))
    assert mixing.count_copies(
        sizes_df, mixing.plan_mix(sizes_df, mixing.cycle_weights(sizes_df, [1]), 1.5, 2)
    ).isEmpty()
