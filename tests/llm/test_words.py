import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, lower_ascii, table, words_of
from tests.support import assert_same_rows
from tillwise.llm.arrays import iter_sorted_groups
from tillwise.llm.prefilter import might_contain
from tillwise.llm.words import WordBatch, ascii_lower, word_count


@given(
    st.lists(
        st.none() | st.text("ab\x00é \t\n\x0b\x0c\r\x1c ", max_size=60), max_size=6
    )
)
def test_tokenization_matches_reference_with_one_hash_per_distinct_word(texts):
    words = WordBatch.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert [word.decode() for word in words.values().to_pylist()] == expected
    assert (
        len(set(zip(words.hashes(), expected)))
        == len(set(words.hashes()))
        == len(set(expected))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(WordBatch.of(pa.array(variants)).hashes())) == 100


def test_groups_are_merged_across_batches():
    batches = [
        pa.record_batch({"key": np.array(keys, int)})
        for keys in ([1, 1, 2], [], [2], [2, 3])
    ]
    assert [
        group["key"].to_pylist() for group in iter_sorted_groups(batches, "key")
    ] == [[1, 1], [2, 2, 2], [3]]


def test_column_functions_handle_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "MiXed İ ß"]
    result_df = table(spark, enumerate(texts)).select(
        word_count("text"), ascii_lower("text")
    )
    assert_same_rows(
        result_df, [(len(words_of(text)), text and lower_ascii(text)) for text in texts]
    )


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(20_000).select(F.nullif("id", F.lit(0)).alias("id"))
    is_key = F.coalesce(F.col("id") % 40 == 0, F.lit(True))
    filtered_df = values_df.where(might_contain(F.col("id"), values_df.where(is_key)))
    assert filtered_df.where(is_key).count() == 500
    assert filtered_df.count() < 1_500
