"""Tests for the LLM queries with production settings and the pipeline on the sample corpus."""

import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, table, words_of
from tests.support import assert_same_rows
from tillwise.llm import queries, statements
from tillwise.sources.parquet import read_table
from tillwise.sources.scratch import checkpoint


@pytest.fixture(scope="module")
def documents(spark, sample_shop):
    return {
        row.doc_id: row for row in read_table(spark, sample_shop, "documents").collect()
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicates, statements.EXACT_DUPLICATES_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact_duplicates", "repeated_passages"],
)
def test_queries_match_reference_sql(spark, sample_shop, query, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_shop}/documents.parquet").create_view("documents")
    result_df = query(spark, sample_shop)
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_language_detection_is_accurate_on_held_out_documents(
    spark, sample_shop, documents
):
    held_out = (
        queries.detect_document_languages(spark, sample_shop)
        .where("held_out")
        .collect()
    )
    assert {row.doc_id for row in held_out} == {
        i for i in documents if zlib.crc32(str(i).encode()) % 4 == 2
    }
    assert (
        np.mean([row.lang_pred == documents[row.doc_id].lang for row in held_out])
        > 0.97
    )


def test_language_model_is_fit_on_training_fold_only(spark, sample_shop, documents):
    scores = queries.compute_language_model_scores(spark, sample_shop).toPandas()
    train_texts = [
        row.text for i, row in documents.items() if zlib.crc32(str(i).encode()) % 5 != 1
    ]
    assert set(scores.train_tokens) == {
        sum(len(words_of(text)) + 1 for text in train_texts)
    }
    assert (scores.held_out | (scores.n_known == scores.n_tokens)).all()
    assert (
        len(scores) == len(documents) and scores.score.between(-1e9, 0, "neither").all()
    )


def test_sequence_packing_covers_all_tokens_with_low_padding(
    spark, sample_shop, documents
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    tokens_by_doc = {
        i: [*tokenizer.encode(row.text, add_special_tokens=False).ids, 2]
        for i, row in documents.items()
    }
    packed_counts = Counter()
    sequence_lengths = Counter()
    for chunk in (
        queries.pack_training_sequences(spark, sample_shop).orderBy("start").collect()
    ):
        token_ids = np.array(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.start, chunk.ids_crc32) == (
            packed_counts[chunk.doc_id],
            zlib.crc32(token_ids),
        )
        packed_counts[chunk.doc_id] += chunk.length
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 4096 and sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)


def test_each_pipeline_stage_takes_effect(spark, sample_shop, documents):
    original = next(
        row for row in documents.values() if len(set(words_of(row.text))) > 300
    )
    injected_texts = [
        original.text,
        original.text + " end",
        "123 456",
        *EDGE_CASE_TEXTS,
    ]
    injected_rows = [
        (10_000 + i, text, None, None, None) for i, text in enumerate(injected_texts)
    ]
    docs = table(
        spark,
        [*documents.values(), *injected_rows],
        read_table(spark, sample_shop, "documents").schema,
    )
    columns, doc_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = checkpoint(stage(spark, docs, sample_shop))
        doc_level_df = docs.where(F.col("start") == 0) if name == "packing" else docs
        doc_counts[name] = Counter(
            row.doc_id for row in doc_level_df.select("doc_id").collect()
        )

    assert len(doc_counts["language_id"]) > 0.99 * len(documents)
    assert not {10_002, 10_003, 10_004} & set(doc_counts["language_id"])
    assert 10_000 in doc_counts["language_id"] - doc_counts["exact_dedup"]
    assert 10_001 in doc_counts["exact_dedup"] - doc_counts["near_dedup"]
    assert set(doc_counts["source_mix"]) <= set(doc_counts["near_dedup"]) and set(
        doc_counts["source_mix"].values()
    ) == {1, 2}
    assert doc_counts["packing"] == doc_counts["source_mix"]


def test_pipeline_handles_empty_input(spark, sample_shop, tmp_path):
    read_table(spark, sample_shop, "documents").limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
