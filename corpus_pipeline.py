"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT

Each stage's output is checkpointed as Parquet in the cluster's shared directory and read back by the next stage.

Stages process batches of a few megabytes. Calling a stage directly leaves the batch size settings on the session,
because its output is evaluated lazily when the caller writes it. `run` restores the original settings.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import mixing
from tillwise.llm.exact_dedup import drop_exact_duplicates
from tillwise.llm.language_id import LanguageIdentifier
from tillwise.llm.near_dedup import drop_near_duplicates
from tillwise.llm.queries import pack_for_training, plan_source_mix
from tillwise.session import build_session, temporary_settings
from tillwise.sources.parquet import read_table
from tillwise.sources.scratch import checkpoint, release_checkpoints

# Spark's defaults suit narrow rows. Batches of full documents reach tens of megabytes, and an executor's native buffers
# and Python workers hold on to their peak allocation through all later stages. These settings do not affect results.
SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Vectored reads retain a native buffer per thread.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def _get_batch_settings(spark: SparkSession) -> dict[str, str]:
    """Return the small-batch settings that are not already set on the session."""
    return {
        key: value
        for key, value in SMALL_BATCH_CONFIG.items()
        if spark.conf.get(key, None) is None
    }


def _apply_small_batch_settings(spark: SparkSession) -> None:
    for key, value in _get_batch_settings(spark).items():
        spark.conf.set(key, value)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or cannot be confidently assigned to one of the corpus's languages."""
    _apply_small_batch_settings(spark)
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate byte-identical documents, keeping the one with the smallest ID."""
    _apply_small_batch_settings(spark)
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest ID in each cluster."""
    _apply_small_batch_settings(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the word count."""
    _apply_small_batch_settings(spark)
    return mixing.apply_mix(docs, plan_source_mix(mixing.compute_document_sizes(docs)))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its pieces into training sequences."""
    _apply_small_batch_settings(spark)
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the pieces of the packed training sequences."""
    docs = source_df = read_table(spark, sf_dir, "documents")
    with temporary_settings(spark, _get_batch_settings(spark)):
        for _, stage in STAGES:
            previous_df, docs = docs, checkpoint(stage(spark, docs, sf_dir))
            if previous_df is not source_df:
                release_checkpoints(previous_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder).write.parquet(arguments.output)
