import math
from collections import Counter

import pytest

from tests.llm.corpora import table
from tests.support import assert_same_rows, rows
from tillwise.llm import language_id
from tillwise.llm.language_id import LanguageIdentifier
from tillwise.sources.parquet import read_table

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    ("en", "the cat"),
    ("en", "the cat"),
    ("en", "then that"),
    ("de", "die tür"),
    ("ru", "это кот"),
]


def ngrams(text):
    padded = f" {text} "
    return [
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    ]


def test_posteriors_match_reference_naive_bayes(spark):
    invalid_rows = [(None, "the"), ("fr", None), ("fr", "123")]
    model = LanguageIdentifier.fit(
        table(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA),
        hash_bits=20,
        smoothing=0.5,
    )
    texts = {"tür": "tür", "t": "t", "КОТ,  42 the!": "кот the", "e": "e"}
    expected = []
    for doc_id, normalised_text in enumerate(texts.values()):
        joint = {}
        for language, doc_count in Counter(
            language for language, _ in TRAINING_ROWS
        ).items():
            counts = Counter(
                ngram
                for label, text in TRAINING_ROWS
                if label == language
                for ngram in ngrams(text)
            )
            likelihoods = [
                (counts[ngram] + 0.5) / (counts.total() + 2**19)
                for ngram in ngrams(normalised_text)
            ]
            joint[language] = doc_count * math.prod(likelihoods)
        best_language = max(joint, key=joint.get)
        unknown_mass = (
            language_id.UNKNOWN_ODDS
            * len(TRAINING_ROWS)
            * 2.0 ** (-20 * len(ngrams(normalised_text)))
        )
        expected.append(
            (
                doc_id,
                best_language,
                pytest.approx(
                    joint[best_language] / (sum(joint.values()) + unknown_mass), 1e-4
                ),
            )
        )
    assert sorted(rows(model.identify(table(spark, enumerate(texts))))) == expected


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(spark):
    model = LanguageIdentifier.fit(table(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    non_alpha_rows = list(enumerate([None, "", " \n", "12 + 3 = 15!", "😀 ́"]))
    alpha_rows = [
        (None, "the cat"),
        (7, "кот"),
        (7, "кот"),
        (8, "the cat " * 40_000 + "die tür " * 90_000),
    ]
    docs = table(spark, non_alpha_rows + alpha_rows)
    predictions_df = model.identify(docs)
    assert_same_rows(
        predictions_df.where("score = 0"),
        [(doc_id, "und", 0.0) for doc_id, _ in non_alpha_rows],
    )
    assert_same_rows(
        predictions_df.where("score > 0.9").drop("score"),
        [(None, "en"), (7, "ru"), (7, "ru"), (8, "de")],
    )
    identified_df = model.keep_identified(docs)
    assert identified_df.columns == docs.columns
    assert_same_rows(identified_df.select("doc_id", "text"), alpha_rows)
    assert rows(model.keep_identified(docs, wanted=["de"]).select("doc_id")) == [(8,)]


def test_rejects_unseen_scripts_and_gibberish_but_keeps_training_corpus(
    spark, sample_shop
):
    corpus = read_table(spark, sample_shop, "documents")
    model = LanguageIdentifier.fit(corpus)
    # Synthetic texts; the last one is deliberate gibberish.
    texts = [
        "Это написано совсем другими буквами. ",
        "これは日本語の文章です。",
        "qzx vvkj wqpf zzkx jjqv ",
    ]
    unknown_docs = table(
        spark, enumerate(text * repeats for text in texts for repeats in (1, 50))
    )
    assert all(
        row.lang_pred in model.languages and row.score < 0.01
        for row in model.identify(unknown_docs).collect()
    )
    assert model.keep_identified(unknown_docs).isEmpty()
    assert model.keep_identified(corpus).count() == corpus.count()


def test_tie_resolves_to_first_language_and_is_dropped_as_low_confidence(spark):
    model = LanguageIdentifier.fit(
        table(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    )
    assert rows(model.identify(table(spark, [(1, "same")]))) == [(1, "a", 0.5)]
    assert model.keep_identified(table(spark, [(1, "same")])).isEmpty()


def test_likelihood_matrix_respects_max_cells(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_CELLS", 4_096)
    model = LanguageIdentifier.fit(table(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    assert model.log_likelihoods.size <= 4_096
    assert model.identify(table(spark, [(1, "die tür")])).first().lang_pred == "de"


def test_empty_input(spark):
    model = LanguageIdentifier.fit(table(spark, [], LABELLED_SCHEMA))
    assert rows(model.identify(table(spark, [(1, "text")]))) == [(1, "und", 0.0)]
    assert model.keep_identified(table(spark, [(1, "text")])).isEmpty()
    assert model.identify(table(spark, [])).isEmpty()
