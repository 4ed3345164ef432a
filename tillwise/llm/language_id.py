"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-grams are counted per partition and the partial counts are aggregated, so no text is shuffled. The
log-probability matrix is broadcast and applied to whole texts in batches.

With only the training languages as candidates, the top posterior is close to 1 for any long text, even one in a
script that none of them uses. The model therefore adds an unknown-language class with a uniform n-gram distribution.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    get_binary_buffers,
    lengths_to_offsets,
    slices_by_size,
    small_batches,
    segment_sum,
)

UNDETERMINED = "und"

# Caps the matrix at 32 MB. With very many languages, each gets fewer hash buckets.
MAX_CELLS = 1 << 23

# About four times the number of languages in the world.
MAX_LANGUAGES = 1 << 15

# Prior odds that a text is in none of the training languages.
UNKNOWN_ODDS = 0.01

BATCH_BYTES = 1 << 18
SPACE = ord(" ")
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Naive Bayes language classifier.

    `log_likelihoods` has one row per language and one column per hash bucket, plus a final column of zeros for
    positions without a complete n-gram.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_order: int = 3,
        hash_bits: int = 17,
        smoothing: float = 0.1,
    ) -> LanguageIdentifier:
        """Fit the classifier on (text, lang) rows, using character n-grams of length 1 to `max_order`.

        Rows with a null language or no letters are ignored. Rows are not deduplicated.
        """
        labelled = docs.where(F.col("lang").isNotNull()).select(
            "lang", F.make_valid_utf8("text").alias("text")
        )
        languages = [
            row.lang
            for row in labelled.select("lang")
            .distinct()
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        ]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"`lang` has over {MAX_LANGUAGES} values, so it cannot be a column of languages."
            )
        bits = min(hash_bits, (MAX_CELLS // max(len(languages), 1)).bit_length() - 1)

        count_fn = partial(
            _count_ngrams, languages=languages, max_order=max_order, bits=bits
        )
        cells = (
            labelled.mapInArrow(count_fn, "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((len(languages), (1 << bits) + 1))
        counts.ravel()[cells["cell"].to_numpy()] = cells["n"].to_numpy()
        nonempty_rows = np.flatnonzero(counts[:, -1])
        ngram_counts = counts[nonempty_rows, :-1] + smoothing
        doc_counts = counts[nonempty_rows, -1]
        log_likelihoods = np.pad(
            np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)),
            [(0, 0), (0, 1)],
        )
        log_priors = np.log(doc_counts / doc_counts.sum())
        return cls(
            [languages[row] for row in nonempty_rows],
            log_priors,
            log_likelihoods.astype(np.float32),
            max_order,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language from its text alone and return (doc_id, lang_pred, score).

        The score is the posterior probability. A text unlike any training language gets the closest one, with a
        score near 0. Null texts and texts without letters get `und` with score 0, as does every text if the model
        is empty. Ties are broken by language name. Ids are passed through, including nulls and duplicates.
        """
        return docs.select(
            "doc_id", self._guess(docs.sparkSession).alias("guess")
        ).select("doc_id", "guess.*")

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.65, wanted: list[str] | None = None
    ) -> DataFrame:
        """Filter to rows whose predicted language is in `wanted` with a score of at least `min_score`.

        `wanted` defaults to all of the model's languages. Matching rows are returned unchanged.
        """
        wanted = self.languages if wanted is None else wanted
        scored = docs.select(
            F.struct("*").alias("row"), self._guess(docs.sparkSession).alias("guess")
        )
        return scored.where(
            F.col("guess.lang_pred").isin(wanted) & (F.col("guess.score") >= min_score)
        ).select("row.*")

    def _guess(self, spark: SparkSession) -> Column:
        broadcast_matrix = spark.sparkContext.broadcast(self.log_likelihoods)
        labels = [*self.languages, UNDETERMINED]
        log_priors = self.log_priors
        max_order = self.max_order

        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            char_map = _build_char_map()
            for texts in batches:
                label_ids = np.full(len(texts), len(log_priors))
                scores = np.zeros(len(texts))
                for rows in (
                    slices_by_size(texts, BATCH_BYTES) if len(log_priors) else []
                ):
                    label_ids[rows], scores[rows] = _predict_languages(
                        texts[rows],
                        char_map,
                        broadcast_matrix.value,
                        log_priors,
                        max_order,
                    )
                yield pa.StructArray.from_arrays(
                    [pa.array(labels).take(label_ids), scores], ["lang_pred", "score"]
                )

        return F.arrow_udf(predict_language, "lang_pred string, score double")(
            F.make_valid_utf8("text")
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], max_order: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero cells of a language-by-bucket count matrix whose last column holds document counts."""
    char_map = _build_char_map()
    width = (1 << bits) + 1
    counts = np.zeros(len(languages) * width, np.int64)
    doc_counts = np.zeros(len(languages), np.int64)
    for batch in small_batches(batches, BATCH_BYTES):
        batch = batch.filter(_has_letter(batch["text"]))
        buckets, offsets = _hash_ngrams(batch["text"], char_map, max_order, bits)
        label_ids = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        buckets += np.repeat(label_ids * width, np.diff(offsets))
        np.add.at(counts, buckets.ravel(), 1)
        np.add.at(doc_counts, label_ids, 1)
    counts[width - 1 :: width] = doc_counts
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts[cells]})


def _predict_languages(
    texts: pa.Array,
    char_map: np.ndarray,
    log_likelihoods: np.ndarray,
    log_priors: np.ndarray,
    max_order: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index and posterior by multiplying sparse n-gram counts with `log_likelihoods`."""
    bits = (log_likelihoods.shape[1] - 1).bit_length() - 1
    buckets, offsets = _hash_ngrams(texts, char_map, max_order, bits)
    text_log_likelihoods = [
        segment_sum(row.take(buckets).sum(axis=0), offsets, np.float64)
        for row in log_likelihoods
    ]
    log_joint = np.column_stack(text_log_likelihoods) + log_priors
    num_ngrams = np.maximum(np.diff(offsets)[:, None] - np.arange(max_order), 0).sum(
        axis=1
    )
    log_unknown = np.log(UNKNOWN_ODDS) - num_ngrams * np.log(1 << bits)
    posterior = np.exp(
        -np.logaddexp.reduce(
            np.column_stack([log_joint, log_unknown]) - log_joint.max(axis=1)[:, None],
            axis=1,
        )
    )
    has_letter = _has_letter(texts)
    return (
        np.where(has_letter, log_joint.argmax(axis=1), len(log_priors)),
        posterior * has_letter,
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([any(map(str.isalpha, text or "")) for text in texts.to_pylist()])


def _hash_ngrams(
    texts: pa.Array, char_map: np.ndarray, max_order: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets, indexed by order (row) and end position (column), and the text offsets."""
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )
    characters = char_map.take(
        np.frombuffer(
            str(get_binary_buffers(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    keep_mask = characters != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    characters = characters[keep_mask]
    offsets = lengths_to_offsets(segment_sum(keep_mask, offsets, np.int64))

    buckets = np.empty((max_order, len(characters)), np.int64)
    hashes = np.zeros(len(characters), np.uint32)
    for prefix_len in range(max_order):
        hashes = (np.roll(hashes ^ (hashes >> 15), 1) + characters) * HASH_MULTIPLIER
        buckets[prefix_len] = hashes >> (32 - bits)
        invalid_ends = (offsets[:-1, None] + np.arange(prefix_len)).ravel()
        buckets[prefix_len, invalid_ends[invalid_ends < len(characters)]] = 1 << bits
    return buckets, offsets


def _build_char_map() -> np.ndarray:
    """Build the lookup table used to normalise code points.

    In the Basic Multilingual Plane, letters are lowercased, marks are preserved and everything else maps to a
    space. Other code points are unchanged.
    """
    char_map = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    bmp_chars = map(chr, range(0x10000))
    char_map[:0x10000] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else SPACE
        for c in bmp_chars
    ]
    return char_map
