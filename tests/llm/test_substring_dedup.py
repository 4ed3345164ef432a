import random
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    table,
    words_of,
)
from tests.support import assert_same_rows
from tillwise.llm import substring_dedup
from tillwise.llm.arrays import lengths_to_offsets, small_batches
from tillwise.llm.fm_index import FMIndex
from tillwise.llm.substring_dedup import remove_repeated_passages


def reference_substring_dedup(texts, window):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def as_symbols(texts):
    return np.array(
        [ord(c) - 96 for c in "".join(texts)], np.int64
    ), lengths_to_offsets([len(text) for text in texts])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", max_size=50), max_size=5),
    st.lists(st.text("abcz", max_size=20), max_size=4),
    st.integers(1, 40),
)
def test_matching_statistics_match_brute_force_search(
    indexed_texts, other_texts, depth
):
    query_texts = other_texts + indexed_texts
    lengths, first_positions = FMIndex(
        *as_symbols(indexed_texts), depth
    ).matching_statistics(*as_symbols(query_texts))
    corpus = "|".join(indexed_texts)
    patterns = [
        text[start : start + depth]
        for text in query_texts
        for start in range(len(text))
    ]
    for pattern, length, first_position in zip(
        patterns, lengths, first_positions, strict=True
    ):
        assert length == max(
            size for size in range(len(pattern) + 1) if pattern[:size] in corpus
        )
        assert first_position == (
            len(corpus[: corpus.find(pattern)].replace("|", ""))
            if length == depth
            else -1
        )


@pytest.mark.parametrize(
    "window, crowded_from, shard_bytes",
    [(20, 1024, 1 << 20), (20, 5, 3_000), (3, 40, 3_000), (1, 3, 9_000)],
)
def test_dedup_matches_reference_implementation(
    spark, scattered, monkeypatch, window, crowded_from, shard_bytes
):
    monkeypatch.setattr(
        substring_dedup, "small_batches", partial(small_batches, size=shard_bytes)
    )
    rng = random.Random(3)
    passage = random_text(rng, 60)
    line = random_text(rng, 19)
    original = random_text(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(rng, rng.randrange(30))}\n{passage}\t{random_text(rng, rng.randrange(30))}"
            for _ in range(40)
        ),
        *(
            f"{random_text(rng, 9, 3)} {line} {random_text(rng, 9, 3)}"
            for _ in range(40)
        ),
        *(apply_random_edits(rng, original, rng.randrange(12)) for _ in range(15)),
        *(random_text(rng, 200, 2) for _ in range(10)),
        passage.replace(" ", " \r\n"),
        passage.upper(),
        "ho " * 21,
    ]
    rng.shuffle(texts)
    result_df = remove_repeated_passages(
        table(spark, enumerate(texts)), window, " ", crowded_from
    )
    assert_same_rows(result_df.drop("spans"), reference_substring_dedup(texts, window))


def test_reports_removed_spans_and_preserves_whitespace(spark):
    docs = table(
        spark, [(-5, " a b c\n"), (2**40, "x\ty\na b c\nz  w a b c"), (7, None)]
    )
    actual = {
        row.doc_id: (row.spans, row.text)
        for row in remove_repeated_passages(docs, window=3).collect()
    }
    assert actual == {
        -5: ([], " a b c\n"),
        2**40: ([(2, 3), (7, 3)], "x\ty\nz  w"),
        7: ([], ""),
    }


@pytest.mark.parametrize("crowded_from", [1, 1024])
def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(
    spark, crowded_from
):
    docs = table(
        spark,
        [
            (None, "a b c d"),
            (1, "a b c a b"),
            (1, "a b c a b"),
            (2, "e f"),
            (2, "g b c"),
        ],
    )
    result_df = remove_repeated_passages(
        docs, window=2, crowded_from=crowded_from
    ).select("doc_id", "text")
    assert_same_rows(
        result_df, [(None, "d"), (1, "a b c"), (1, "a b c"), (2, "e f"), (2, "g")]
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(table(spark, [])).isEmpty()
