import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, lower_ascii, table, words_of
from tests.support import assert_same_rows, rows
from tillwise.llm import parcels
from tillwise.llm.good_turing import FALLBACK_DISCOUNT, compute_discounts
from tillwise.llm.katz import KatzModel

END_TOKEN = " "


def extract_ngrams(text, order):
    """Return the longest n-gram, up to `order`, that ends at each token."""
    tokens = [END_TOKEN, *words_of(lower_ascii(text)), END_TOKEN]
    return [
        tuple(tokens[max(0, end - order) : end]) for end in range(2, len(tokens) + 1)
    ]


def reference_katz(texts, min_counts):
    """Fit a Katz backoff model and return its P(token | context) function, n-gram counts and unseen word count."""
    longest_ngrams = [
        ngram for text in texts for ngram in extract_ngrams(text, len(min_counts))
    ]
    counts = Counter(
        ngram[start:] for ngram in longest_ngrams for start in range(len(ngram) + 1)
    )
    orders = range(1, len(min_counts) + 1)
    discounts_by_order = {
        n: compute_discounts(
            Counter(c for ngram, c in counts.items() if len(ngram) == n)
        )
        for n in orders
    }
    seen_probs = defaultdict(dict)
    for ngram, count in counts.items():
        if ngram and count >= min_counts[len(ngram) - 1]:
            discounts = discounts_by_order[len(ngram)]
            seen_probs[ngram[:-1]][ngram[-1]] = (
                count - discounts[min(count, len(discounts) - 1)]
            ) / counts[ngram[:-1]]
    unseen_mass = 1 - sum(seen_probs[()].values())
    num_unseen_words = math.ceil(
        2 * unseen_mass * counts[()] / (1 - discounts_by_order[1][1]) - 1e-9
    )

    @cache
    def backoff_weight(context):
        lower_order_mass = sum(
            probability((*context[1:], word)) for word in seen_probs[context]
        )
        return (1 - sum(seen_probs[context].values())) / (1 - lower_order_mass)

    def probability(ngram):
        if ngram[-1] in seen_probs[ngram[:-1]]:
            return seen_probs[ngram[:-1]][ngram[-1]]
        return (
            backoff_weight(ngram[:-1]) * probability(ngram[1:])
            if ngram[1:]
            else unseen_mass / num_unseen_words
        )

    return probability, counts, num_unseen_words


def zipf_texts(num_texts, seed):
    rng = random.Random(seed)
    lengths = rng.choices(range(60), k=num_texts)
    return [
        " ".join(
            f"{rng.choice('wW')}{int(rng.paretovariate(0.5))}" for _ in range(length)
        )
        for length in lengths
    ]


@pytest.mark.parametrize("min_counts", [(1,), (1, 1, 2), (1, 1, 1, 1)])
def test_scores_match_normalised_reference_model(
    spark, scattered, monkeypatch, min_counts
):
    monkeypatch.setattr(parcels, "CHUNK_BYTES", 2_000)
    train_texts = [*zipf_texts(500, 1), *EDGE_CASE_TEXTS, "one"]
    texts = [*train_texts, *zipf_texts(60, 2), *EDGE_CASE_TEXTS, "never seen w1 before"]
    docs = table(spark, enumerate(texts))
    model = KatzModel.fit(
        docs, min_counts, held_out=docs.doc_id >= len(train_texts), block_tokens=1_500
    )
    actual = sorted(rows(model.score_corpus()))
    assert_same_rows(model.score(docs, block_tokens=700), actual)

    probability, counts, num_unseen_words = reference_katz(train_texts, min_counts)
    vocabulary = [ngram for ngram in counts if len(ngram) == 1]
    assert (model.parameters.tokens, model.parameters.vocabulary) == (
        counts[()],
        len(vocabulary),
    )
    for (_, n_tokens, n_known, base_score, score), text in zip(
        actual, texts, strict=True
    ):
        ngrams = extract_ngrams(text, len(min_counts))
        unigram_probs = [
            (counts[ngram[-1:]] + 0.5) / (counts[()] + 0.5 * (len(vocabulary) + 1))
            for ngram in ngrams
        ]
        assert (n_tokens, n_known) == (
            len(ngrams),
            sum(ngram[-1:] in counts for ngram in ngrams),
        )
        assert base_score == pytest.approx(
            sum(map(math.log10, unigram_probs)), rel=1e-12
        )
        assert score == pytest.approx(
            sum(math.log10(probability(ngram)) for ngram in ngrams), rel=1e-6
        )
    for context in [
        (),
        (END_TOKEN,),
        ("w1",),
        ("la", "la"),
        ("w1", "w2"),
        (END_TOKEN, "w1"),
        ("new", "w3"),
    ]:
        seen_mass = sum(probability((*context, *word)) for word in vocabulary)
        assert seen_mass + num_unseen_words * probability(
            (*context, "new")
        ) == pytest.approx(1, abs=1e-9)


def test_save_and_load_preserves_scores_for_null_and_duplicate_ids(spark, tmp_path):
    docs = table(spark, [(None, "a b"), (1, "A B"), (1, "A B"), (2, None)])
    model = KatzModel.fit(docs)
    model.save(str(tmp_path))
    scores = rows(model.score(docs))
    assert_same_rows(KatzModel.load(spark, str(tmp_path)).score(docs), scores)
    assert Counter(row[:3] for row in scores) == {
        (None, 3, 3): 1,
        (1, 3, 3): 2,
        (2, 1, 1): 1,
    }


def test_empty_corpora(spark):
    model = KatzModel.fit(table(spark, []))
    assert rows(model.score(table(spark, [(1, "a b")]))) == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(table(spark, [])).isEmpty()


def test_scores_corpus_of_empty_texts_with_no_trigrams(spark):
    docs = table(spark, [(1, ""), (2, None)])
    assert [
        round(row.score, 2) for row in KatzModel.fit(docs).score(docs).collect()
    ] == [0, 0]


def test_total_discount_equals_singleton_mass():
    counts_of_counts = {1: 10_000, 2: 2_500, 3: 1_100, 4: 620, 5: 400, 6: 280}
    discounts = compute_discounts(counts_of_counts)
    assert sum(
        counts_of_counts[count] * discounts[count] for count in range(1, 6)
    ) == pytest.approx(counts_of_counts[1])
    assert compute_discounts({1: 3, 2: 50, 3: 1})[1] == FALLBACK_DISCOUNT


@given(
    st.lists(st.tuples(*[st.integers(0, 2**63 - 1)] * 3), min_size=1), st.integers(1, 9)
)
def test_partition_and_unpack_round_trip(input_rows, num_partitions):
    first_key, second_key, value = np.array(sorted(input_rows)).T.copy()
    keys, values = parcels.unpack(
        parcels.partition_rows(
            parcels.KeyValueRows([first_key, second_key], [value]),
            num_partitions,
            sender=0,
        )
    )
    assert sorted(zip(*keys, *values)) == sorted(input_rows)
