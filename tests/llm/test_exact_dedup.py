import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, lower_ascii, table
from tests.support import assert_same_rows
from tillwise.llm.exact_dedup import (
    content_hash,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillwise.llm.words import ascii_lower

TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    "Same",
    "same",
    "some",
    "É",
    "é",
    "x" * 69_999 + "y",
    *["hot"] * 300,
    "unique text",
]


def colliding_hash(content):
    return F.length(content) % 3


@pytest.mark.parametrize("digest", [content_hash, colliding_hash])
def test_groups_byte_identical_texts_regardless_of_hash_collisions(
    spark, scattered, digest
):
    docs = table(spark, enumerate(TEXTS))
    texts = [text or "" for text in TEXTS]
    expected = [
        (i, texts.index(text), texts.count(text), i == texts.index(text))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(find_exact_duplicates(docs, digest=digest), expected)
    deduped_df = drop_exact_duplicates(docs, digest=digest)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df,
        docs.where(F.col("doc_id").isin([row[1] for row in expected])).collect(),
    )


def test_can_keep_largest_id_per_normalised_text(spark):
    texts = [lower_ascii(text) for text in TEXTS]
    max_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    result_df = find_exact_duplicates(
        table(spark, enumerate(TEXTS)), ascii_lower, True, {"bytes": F.length}
    )
    expected = [
        (i, max_ids[text], texts.count(text), i == max_ids[text], len(text.encode()))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(result_df, expected)


def test_null_ids_and_duplicate_rows(spark):
    docs = table(
        spark, [(None, "a"), (5, "a"), (None, "b"), (6, "c"), (6, "c"), (6, "d")]
    )
    expected = [
        (None, 5, 2, False),
        (5, 5, 2, True),
        (None, None, 1, True),
        *[(6, 6, 2, True)] * 2,
        (6, 6, 1, True),
    ]
    assert_same_rows(find_exact_duplicates(docs), expected)
    assert_same_rows(
        drop_exact_duplicates(docs).select("doc_id", "text"),
        [(5, "a"), (None, "b"), (6, "c"), (6, "d")],
    )


def test_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).isEmpty()
    assert drop_exact_duplicates(table(spark, [])).isEmpty()
