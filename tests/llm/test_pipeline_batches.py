"""Check that pipeline tasks hold only a few megabytes of text at a time, regardless of partition size."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import random_text
from tillwise.sources.literals import create_literal_table
from tillwise.sources.parquet import read_table

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SCAN_BATCH_ROWS_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
TEXT_BYTES = 4_000
MAX_BATCH_BYTES = 3 << 20


@pytest.fixture
def session(spark):
    """Return a fresh session in which no pipeline stage has run."""
    return spark.newSession()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    # The texts are synthetic.
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [random_text(rng, 30) for _ in range(8)]
    docs = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    create_literal_table(spark, docs, schema).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_uses_small_batches(session, corpus, name):
    def measure_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    result_df = dict(corpus_pipeline.STAGES)[name](
        session, read_table(session, corpus, "documents"), corpus
    )
    texts_df = result_df.sparkSession.range(5_000, numPartitions=1).select(
        F.repeat(F.lit("x"), TEXT_BYTES)
    )
    batch_sizes = [
        row.size
        for row in texts_df.mapInArrow(measure_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) >= 5_000 * TEXT_BYTES and max(batch_sizes) < MAX_BATCH_BYTES
    assert (
        int(result_df.sparkSession.conf.get(SCAN_BATCH_ROWS_SETTING)) * TEXT_BYTES
        < MAX_BATCH_BYTES
    )


def test_stage_preserves_user_configured_batch_size(session, corpus):
    session.conf.set(ARROW_BATCH_BYTES_SETTING, "65536")
    corpus_pipeline.pack_documents(
        session, read_table(session, corpus, "documents"), corpus
    )
    assert session.conf.get(ARROW_BATCH_BYTES_SETTING) == "65536"


def test_run_restores_session_config(session, corpus):
    original_conf = session.conf.getAll
    assert not corpus_pipeline.run(session, corpus).isEmpty()
    assert session.conf.getAll == original_conf
