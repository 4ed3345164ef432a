import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    lower_ascii,
    random_text,
    min_component_ids,
    table,
    words_of,
)
from tests.support import assert_same_rows
from tillwise.llm import near_dedup
from tillwise.llm.bag_minhash import Bags, compute_signatures
from tillwise.llm.crowds import thin_crowds
from tillwise.llm.near_dedup import drop_near_duplicates, find_near_duplicates

CANDIDATES_SCHEMA = (
    "bucket long, band int, doc_id long, size long, class_id long, settled string"
)


def weighted_jaccard(left, right):
    return (left & right).total() / max((left | right).total(), 1)


def count_shingles(text):
    words = words_of(lower_ascii(text))
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def as_bags(*counters):
    entries = [
        (bag_id, *entry)
        for bag_id, counter in enumerate(counters)
        for entry in counter.items()
    ]
    bag_ids, elements, weights = np.array(entries).T.copy()
    return Bags(bag_ids, elements.astype(np.uint64), weights, len(counters))


@pytest.mark.parametrize(
    "one, other",
    [
        ({1: 1}, {1: 2}),
        ({1: 700}, {1: 1_000}),
        ({1: 3, 2: 30}, {1: 20, 2: 7}),
        ({1: 5, 2: 1, 3: 100_000}, {1: 6, 3: 80_000, 4: 9}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1_000), 1)),
        ({1: 4}, {2: 4}),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    bags = as_bags(one, other)
    expected = weighted_jaccard(Counter(one), Counter(other))
    estimates = [
        np.equal(*compute_signatures(bags, 128, seed)).mean() for seed in range(200)
    ]
    variance = expected * (1 - expected) / 128
    assert np.mean(estimates) == pytest.approx(
        expected, abs=4 * (variance / 200) ** 0.5
    )
    assert np.var(estimates) == pytest.approx(variance, rel=0.35)


def test_signature_is_independent_of_batch():
    bag = {1: 3, 2: 1, 9: 40}
    batch_signatures = compute_signatures(
        as_bags(dict.fromkeys(range(50_000), 1), {}, bag, {5: 1}), 125
    )
    assert (batch_signatures[2] == compute_signatures(as_bags(bag), 125)[0]).all()


@pytest.mark.parametrize("block_documents", [512, 6])
def test_clusters_match_brute_force(spark, scattered, block_documents):
    rng = random.Random(5)
    borderline = random_text(rng, 150)
    boilerplate = random_text(rng, 80)
    edit_chain = [random_text(rng, 200)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    divergent_text = apply_random_edits(rng, edit_chain[0], 7)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *(
            apply_random_edits(rng, borderline, rng.choice([1, 2, 3, 4, 5]))
            for _ in range(70)
        ),
        *(apply_random_edits(rng, divergent_text, 1) for _ in range(30)),
        *(f"{boilerplate} {random_text(rng, rng.randrange(8, 40))}" for _ in range(50)),
        *[random_text(rng, 30)] * 40,
        *(random_text(rng, rng.randrange(1, 9)) for _ in range(20)),
        *["la " * 2_500, "la " * 50, "ONE", "a b c d e f g h", "a b c d e f g h i"],
    ]
    rng.shuffle(texts)
    bags = [count_shingles(text) for text in texts]
    duplicate_pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if weighted_jaccard(bags[pair[0]], bags[pair[1]]) >= 0.8
    ]
    expected = [
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in enumerate(min_component_ids(len(texts), duplicate_pairs))
    ]
    assert_same_rows(
        find_near_duplicates(
            table(spark, enumerate(texts)), block_documents=block_documents
        ),
        expected,
    )


def make_templated_pages():
    """Return texts, mostly not near duplicates, and their near-duplicate pairs. Pair (0, 1) is at the threshold."""
    rng = random.Random(7)
    template = random_text(rng, 124)
    suffix_lengths = [
        30,
        *range(1, 30, 2),
        *(rng.randrange(16, 30) for _ in range(80)),
        *[36, 40, 45] * 60,
    ]
    texts = [
        template,
        *(f"{template} {random_text(rng, length)}" for length in suffix_lengths),
    ]
    texts += [
        apply_random_edits(rng, text, rng.choice([1, 3, 4])) for text in texts[-30:]
    ]
    texts += [
        f"{text.rsplit(maxsplit=17)[0]} {random_text(rng, 17)}"
        for text in texts[-90:-60]
    ]
    bags = [count_shingles(text) for text in texts]
    return texts, {
        pair
        for pair in combinations(range(len(texts)), 2)
        if weighted_jaccard(*(bags[i] for i in pair)) >= 0.8
    }


def test_bucket_pruning_keeps_all_duplicate_pairs_with_few_false_positives(
    spark, scattered
):
    texts, duplicate_pairs = make_templated_pages()
    candidate_rows = [
        (1, 0, doc_id, count_shingles(text).total(), doc_id, str(doc_id))
        for doc_id, text in enumerate(texts)
    ]
    docs = table(spark, enumerate(texts)).select("doc_id", "text")
    buckets = defaultdict(list)
    for row in (
        thin_crowds(
            table(spark, candidate_rows, CANDIDATES_SCHEMA), docs, 0.8, 5, max_rare=8
        )
        .orderBy("doc_id")
        .collect()
    ):
        buckets[row.bucket].append(row)
    pairs = (pair for bucket in buckets.values() for pair in combinations(bucket, 2))
    candidate_pairs = {
        (left.doc_id, right.doc_id)
        for left, right in pairs
        if left.settled != right.settled
    }
    assert (0, 1) in duplicate_pairs and duplicate_pairs <= candidate_pairs
    assert len(candidate_pairs) < 6 * len(texts)


def test_bucket_pruning_handles_edge_case_texts_and_duplicate_ids(spark):
    rng = random.Random(3)
    text_a = random_text(rng, 20_000)
    text_b = random_text(rng, 20_000)
    doc_rows = [
        (1, text_a),
        (1, text_b),
        (1, None),
        (2, apply_random_edits(rng, text_a, 50)),
        (3, apply_random_edits(rng, text_b, 50)),
    ]
    doc_rows += enumerate(EDGE_CASE_TEXTS, 4)
    candidates_df = table(
        spark,
        [
            (1, 0, doc_id, count_shingles(text).total(), doc_id, str(doc_id))
            for doc_id, text in doc_rows
        ],
        CANDIDATES_SCHEMA,
    )
    buckets = defaultdict(list)
    for row in thin_crowds(
        candidates_df,
        table(spark, doc_rows).select("doc_id", "text"),
        0.8,
        5,
        max_rare=8,
    ).collect():
        buckets[row.bucket].append(row.doc_id)
    assert sorted(map(sorted, buckets.values())) == [[1, 2], [1, 3]]


def test_clusters_in_oversized_bucket_match_brute_force(spark, monkeypatch):
    texts, duplicate_pairs = make_templated_pages()
    monkeypatch.setattr(
        near_dedup, "thin_crowds", pruning_spy := Mock(wraps=thin_crowds)
    )
    expected = [
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in enumerate(min_component_ids(len(texts), duplicate_pairs))
    ]
    assert_same_rows(
        find_near_duplicates(table(spark, enumerate(texts)), block_documents=8),
        expected,
    )
    pruning_spy.assert_called_once()


def test_null_ids_and_duplicate_rows(spark):
    text = random_text(random.Random(0), 100)
    docs = table(
        spark,
        [
            (None, text),
            (3, text),
            (3, text),
            (4, text + " end"),
            (4, "other"),
            (5, "OTHER"),
            (6, None),
        ],
    )
    expected = [
        (None, None, True),
        *[(3, 3, True), (4, 3, False)] * 2,
        (5, 3, False),
        (6, 6, True),
    ]
    assert_same_rows(find_near_duplicates(docs), expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id"), [(None,), (3,), (3,), (6,)])


def test_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()
