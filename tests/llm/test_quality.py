import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, table, words_of
from tests.support import assert_same_rows
from tillwise.llm.logistic import Features, LogisticModel, sigmoid
from tillwise.llm.quality import QualityClassifier, score_quality
from tillwise.llm.quality_views import extract_features
from tillwise.sources.parquet import read_table
from tillwise.sources.scratch import checkpoint

DOCS_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def test_co_training_with_few_labels_is_calibrated_on_held_out_data(spark, large_shop):
    features_df = checkpoint(
        extract_features(read_table(spark, large_shop, "documents"))
    )
    labels_df = read_table(spark, large_shop, "labels")
    is_held_out = F.col("doc_id") % 2 == 0
    model = QualityClassifier.fit(
        features_df, labels_df.where(~is_held_out), max_labelled=400, per_exchange=200
    )
    scores_pdf = (
        model.score(features_df).join(labels_df.where(is_held_out), "doc_id").toPandas()
    )

    assert all(400 < count <= 600 for count in model.received.values())
    for score_col in ("score", "content_score", "metadata_score"):
        assert ((scores_pdf[score_col] >= 0.5) == scores_pdf.quality).mean() > 0.9
        assert scores_pdf[score_col].mean() == pytest.approx(
            scores_pdf.quality.mean(), abs=0.04
        )
    assert (scores_pdf.score[scores_pdf.quality == 1] >= 0.5).mean() > 0.98
    assert (scores_pdf.score[scores_pdf.quality == 0] < 0.5).mean() > 0.75


@pytest.mark.parametrize(
    "labels",
    [
        [(3, 1)],
        [(3, 1), (3, 0), (4, 1), (5, 0), (6, 0), (0, 1), (9, None), (None, 1), (77, 0)],
    ],
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, labels):
    docs = [(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [(9, "a b", "s", "en"), (9, "a b", "s", "en"), (None, "c", "s", None)]
    scores_df = score_quality(
        table(spark, docs, DOCS_SCHEMA), table(spark, labels, LABELS_SCHEMA)
    )
    range_checks_df = scores_df.select(
        "doc_id", (F.col("score") > 0) & (F.col("score") <= 1), F.col("score") == 0
    )
    assert_same_rows(
        range_checks_df,
        [(row[0], bool(words_of(row[1])), not words_of(row[1])) for row in docs],
    )


def test_empty_labels_or_documents(spark):
    scores_df = score_quality(
        table(spark, [(1, "a", "s", "en"), (2, "", "s", "en")], DOCS_SCHEMA),
        table(spark, [], LABELS_SCHEMA),
    )
    assert_same_rows(
        scores_df.select("doc_id", "score", "keep"), [(1, 0.5, True), (2, 0.0, False)]
    )
    assert score_quality(
        table(spark, [], DOCS_SCHEMA), table(spark, [(1, 1)], LABELS_SCHEMA)
    ).isEmpty()


def test_logistic_regression_recovers_known_log_odds():
    features = Features.dense(
        *np.random.default_rng(0).normal([[5], [0]], [[1], [30]], (2, 2_000))
    )
    log_odds = features.measures @ [2, -0.05] - 9
    assert LogisticModel.fit(features, sigmoid(log_odds), penalty=1e-6).log_odds(
        features
    ) == pytest.approx(log_odds, abs=0.02)
