"""Queries that apply the corpus operators to a folder of tables using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import exact_dedup, mixing, near_dedup, packing, url_filter
from tillwise.llm.katz import KatzModel
from tillwise.llm.language_id import LanguageIdentifier
from tillwise.llm.projection_forest import find_similar_vectors
from tillwise.llm.quality import score_quality
from tillwise.llm.substring_dedup import remove_repeated_passages
from tillwise.llm.words import ascii_lower
from tillwise.sources.literals import create_literal_table
from tillwise.sources.parquet import read_table

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_LIMITS = packing.SequenceLimits(tokens=4096, segments=64, loss_tokens=4096)

URL_RULES = [
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
]


def plan_source_mix(sizes: DataFrame) -> DataFrame:
    """Plan the production source mix from the output of `mixing.compute_document_sizes`."""
    return mixing.plan_mix(
        sizes, mixing.cycle_weights(sizes, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def pack_for_training(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack production sequences and return their pieces. The tokenizer is in `tokenizer_folder` or TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    sequences = packing.pack_sequences(
        docs,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        SEQUENCE_LIMITS,
        fill_gaps=True,
        by_word=True,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document for a mix of 150% of the corpus, capped at two epochs per source."""
    sizes = mixing.compute_document_sizes(read_table(spark, folder, "documents"))
    return mixing.count_copies(sizes, plan_source_mix(sizes))


def compute_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz trigram model fitted with 20% of documents held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=5)
    model = KatzModel.fit(docs, held_out=held_out)
    train_tokens = F.lit(model.parameters.tokens).cast("long").alias("train_tokens")
    return model.score_corpus().select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages of 20 or more words and return word counts and a checksum per document."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=20, separator=" "
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find each document's exact duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    checksum = {"text_sha256": lambda content: F.sha2(content, 256)}
    docs = read_table(spark, folder, "documents")
    return exact_dedup.find_exact_duplicates(
        docs, ascii_lower, keep_largest_id=True, describe=checksum
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents that share at least 80% of their five-word shingles, counting repeated shingles."""
    return near_dedup.find_near_duplicates(read_table(spark, folder, "documents"))


def find_similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link same-label vectors with a cosine similarity of at least 0.93 and find their connected components."""
    return find_similar_vectors(read_table(spark, folder, "embeddings"), threshold=0.93)


def classify_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's link graph scores."""
    rules = create_literal_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return url_filter.filter_urls(read_table(spark, folder, "pages"), rules)


def compute_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good prose and whether to keep it."""
    return score_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its tokens."""
    return pack_for_training(read_table(spark, folder, "documents")).drop("ids")


def detect_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model fitted with 25% of documents held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in `fold`, out of `of` deterministic hash-based folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
