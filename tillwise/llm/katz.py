"""Text scoring with a Katz back-off language model.

    P(w | h) = discounted count(h w) / count(h)       if the model contains the n-gram h w
             = weight(h) * P(w | h without its first word)       otherwise

The back-off weight `weight(h)` normalises the probabilities for each context. The model consists of a word-to-id
dictionary and one table per n-gram order. Each table is hash-partitioned on the full n-gram, so frequent words or
contexts do not cause skew, and no table is broadcast or collected. Texts are grouped into blocks; each block looks
up its distinct n-grams in the tables and then evaluates the recursion for each token.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token, which also serves as the context
of a text's first word.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.arrays import run_offsets, small_batches, segment_sum
from tillwise.llm.good_turing import (
    MAX_DISCOUNTED_COUNT,
    apply_discounts,
    compute_discounts,
)
from tillwise.llm.parcels import (
    PARCELS_SCHEMA,
    ParcelStream,
    Columns,
    KeyValueRows,
    build_lookup_responses,
    count_keys,
    partition_rows,
    map_parcels,
    cogroup_parcels,
    find_key_indices,
    look_up,
    pack,
    read_lookup_responses,
    unpack,
)
from tillwise.llm.words import WordBatch
from tillwise.sources import files
from tillwise.sources.scratch import checkpoint, release_checkpoints

UNKNOWN, END, FIRST_WORD = 0, 1, 2

# Target number of tokens per block. Also caps the average number of n-gram occurrences per table partition.
BLOCK_TOKENS = 600_000

# Sentinel sender ids that distinguish the other two outputs of count aggregation from lookup responses:
# a table partition, and that partition's count histogram (how many n-grams occur once, twice and so on).
TABLE, TALLY = -1, -2

SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


class KatzParameters(NamedTuple):
    """Model parameters whose size is independent of the corpus size."""

    parts: int
    tokens: int
    vocabulary: int
    withheld: list[list[float]]
    unseen_words: int
    unseen_probability: float


class EncodedCorpus(NamedTuple):
    """Texts encoded as blocks of token ids, with the model's counts for their highest-order n-grams."""

    blocks: DataFrame
    longest: DataFrame


@dataclass(frozen=True)
class KatzModel:
    """Katz back-off model. `tables[n - 1]` holds n-gram counts and, below the highest order, back-off weights."""

    dictionary: DataFrame
    tables: list[DataFrame]
    parameters: KatzParameters
    corpus: EncodedCorpus | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        min_counts: Sequence[int] = (1, 1, 2),
        held_out: Column | None = None,
        block_tokens: int = BLOCK_TOKENS,
        min_partitions: int = 1,
    ) -> KatzModel:
        """Fit the model on (doc_id, text) rows, excluding those where `held_out` is true.

        `min_counts` has one count cutoff per order. Following Katz, n-grams below the cutoff are counted but then
        discounted to zero, which reserves their probability mass for back-off. The mass discounted from unigrams
        is spread evenly over just enough unseen words that each is at most half as likely as a word seen once.

        A single task serves all lookups for a table partition, so increase `min_partitions` if a small model will
        score a much larger corpus. Null texts are treated as empty, and rows are not deduplicated.
        """
        if (
            not min_counts
            or min_counts[0] != 1
            or sorted(min_counts) != list(min_counts)
        ):
            raise ValueError("The minimum counts must start at 1 and never fall.")
        tokenized = _tokenize_blocks(
            docs,
            F.lit(True) if held_out is None else ~held_out.eqNullSafe(True),
            block_tokens,
        )
        total_tokens, train_tokens = (
            total or 0
            for total in tokenized.agg(F.sum("tokens"), F.sum("taught")).first()
        )
        parts = max(math.ceil(total_tokens / block_tokens), min_partitions)
        word_counts = map_parcels(
            tokenized.select(PARCELS_SCHEMA.names),
            partial(_partition_word_counts, parts=parts),
        )
        dictionary = checkpoint(
            cogroup_parcels(
                {"words": word_counts}, partial(_assign_word_ids, parts=parts)
            )
        )
        blocks = _encode(tokenized, dictionary, parts)

        aggregates = []
        for order, min_count in enumerate(min_counts, 1):
            # Highest-order n-grams need no back-off weights, so return their totals to the blocks in the same pass.
            is_max_order = order == len(min_counts)
            ngrams = map_parcels(
                blocks,
                partial(
                    _partition_ngram_counts,
                    order=order,
                    parts=parts,
                    held_out_too=is_max_order,
                ),
            )
            aggregate_fn = partial(
                _aggregate_ngram_counts, min_count=min_count, replies=is_max_order
            )
            aggregates.append(
                checkpoint(cogroup_parcels({"grams": ngrams}, aggregate_fn))
            )
        parameters = _estimate_parameters(
            parts, train_tokens, [_read_count_histogram(table) for table in aggregates]
        )

        tables = [table.where(F.col("sender") == TABLE) for table in aggregates]
        for order in range(2, len(tables) + 1):
            tables[order - 2] = checkpoint(
                _add_backoff_weights(tables[:order], parameters)
            )
            release_checkpoints(aggregates[order - 2])
        return cls(
            dictionary,
            tables,
            parameters,
            EncodedCorpus(blocks, aggregates[-1].where(F.col("sender") >= 0)),
        )

    def score(self, docs: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, base_score, score) for each (doc_id, text) row.

        `score` is the log10 probability of the whole text. `base_score` is the same measure under a unigram baseline
        with add-0.5 smoothing. Null texts are treated as empty and so have one token. Ids are passed through,
        including nulls and duplicates. A model fitted on no rows scores every text 0.
        """
        blocks = _encode(
            _tokenize_blocks(docs, F.lit(False), block_tokens),
            self.dictionary,
            self.parameters.parts,
        )
        return self._score(
            EncodedCorpus(blocks, self._look_up(blocks, len(self.tables), width=1))
        )

    def score_corpus(self) -> DataFrame:
        """Score all rows passed to `fit`, including held-out rows, at about half the cost of calling `score`."""
        if not self.corpus:
            raise ValueError("A loaded model has no corpus.")
        return self._score(self.corpus)

    def _score(self, corpus: EncodedCorpus) -> DataFrame:
        lower_orders = {
            str(order): self._look_up(corpus.blocks, order, width=2)
            for order in range(1, len(self.tables))
        }
        inputs = {
            "block": corpus.blocks,
            **lower_orders,
            str(len(self.tables)): corpus.longest,
        }
        return cogroup_parcels(
            inputs, partial(_score_block, model=self.parameters), SCORES_SCHEMA
        )

    def _look_up(self, blocks: DataFrame, order: int, width: int) -> DataFrame:
        key_fn = partial(_extract_block_ngrams, order=order)
        return checkpoint(
            look_up(
                blocks, key_fn, self.tables[order - 1], self.parameters.parts, width
            )
        )

    def save(self, model_dir: str) -> None:
        """Save the model to a new directory. The parameters file is written last and acts as the success marker."""
        for order, table in enumerate([self.dictionary, *self.tables]):
            table.write.parquet(_table_path(model_dir, order), compression="zstd")
        parameters = json.dumps(self.parameters._asdict())
        files.write_text(
            self.dictionary.sparkSession, f"{model_dir}/parameters.json", parameters
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> KatzModel:
        parameters = KatzParameters(
            **json.loads(files.read_text(spark, f"{model_dir}/parameters.json"))
        )
        paths = [
            _table_path(model_dir, order)
            for order in range(len(parameters.withheld) + 1)
        ]
        dictionary, *tables = map(spark.read.parquet, paths)
        return cls(dictionary, tables, parameters)


def _table_path(model_dir: str, order: int) -> str:
    return f"{model_dir}/{order}-grams" if order else f"{model_dir}/dictionary"


def _tokenize_blocks(docs: DataFrame, is_train: Column, block_tokens: int) -> DataFrame:
    """Tokenize texts into blocks, never splitting a text across blocks.

    Each block has three value arrays: the distinct word hashes, each token's 1-based index into those hashes
    (0 for the end-of-text token), and a per-text flag marking training texts.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, chunks in enumerate(
            _fill_blocks(batches, block_tokens), TaskContext.get().partitionId() << 32
        ):
            doc_ids, *arrays = zip(*chunks)
            hashes, counts, train_flags = map(np.concatenate, arrays)
            words = pa.array((hashes >> 1).view(np.int64)).dictionary_encode()
            tokens = np.insert(words.indices.to_numpy() + 1, np.cumsum(counts), 0)
            rows = KeyValueRows(
                values=[words.dictionary.to_numpy(), tokens, train_flags]
            )
            parcel = pack(rows, [block_id], doc_ids=pa.concat_arrays(doc_ids))
            yield parcel.append_column("tokens", [len(tokens)]).append_column(
                "taught", [(counts + 1) @ train_flags]
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), "text", is_train.cast("int").alias("taught")
    )
    schema = (
        from_arrow_schema(PARCELS_SCHEMA).add("tokens", "long").add("taught", "long")
    )
    return checkpoint(texts.mapInArrow(tokenize_partition, schema))


def _fill_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[list[tuple]]:
    chunks, num_tokens = [], 0
    for batch in small_batches(batches, block_tokens // 2):
        words = WordBatch.of(pc.ascii_lower(batch["text"]))
        chunks.append(
            (batch["doc_id"], words.hashes(), words.counts, batch["taught"].to_numpy())
        )
        num_tokens += len(words.starts) + len(batch)
        if num_tokens >= block_tokens:
            yield chunks
            chunks, num_tokens = [], 0
    if chunks:
        yield chunks


def _encode(spelled: DataFrame, dictionary: DataFrame, parts: int) -> DataFrame:
    """Encode tokenized blocks as two value arrays, dictionary ids and training flags, and release the input."""

    def encode_block(block: int, arrivals: ParcelStream) -> Iterator[pa.RecordBatch]:
        parcels_by_input = _group_by_input(arrivals)
        (parcel,) = parcels_by_input["block"]
        words, tokens, train_flags = unpack(parcel).values
        (ids,) = read_lookup_responses([words], parcels_by_input["ids"], parts, 1)
        yield pack(
            KeyValueRows(values=[np.append(END, ids)[tokens], train_flags]),
            [block],
            doc_ids=parcel["doc_ids"].flatten(),
        )

    parcels = spelled.select(PARCELS_SCHEMA.names)
    word_hashes = parcels.withColumn("values", F.slice("values", 1, 1))
    ids = look_up(word_hashes, lambda words: words.values, dictionary, parts, 1)
    blocks = checkpoint(cogroup_parcels({"block": parcels, "ids": ids}, encode_block))
    release_checkpoints(spelled)
    return blocks


def _group_by_input(arrivals: ParcelStream) -> dict[str, list[pa.RecordBatch]]:
    parcels_by_input = defaultdict(list)
    for name, parcels in arrivals:
        parcels_by_input[name].append(parcels)
    return parcels_by_input


def _partition_word_counts(
    block: int, spelled: KeyValueRows, parts: int
) -> pa.RecordBatch:
    words, tokens, train_flags = spelled.values
    is_train = np.repeat(train_flags > 0, np.diff(_text_offsets(tokens == 0)))
    counts = np.bincount(tokens[is_train], minlength=len(words) + 1)[1:]
    return partition_rows(
        count_keys([words[counts > 0]], counts[counts > 0]), parts, block
    )


def _assign_word_ids(
    part: int, arrivals: ParcelStream, parts: int
) -> Iterator[pa.RecordBatch]:
    """Assign ids that are unique across partitions. Frequent words get smaller ids, which pack into fewer bytes."""
    words, (counts,) = _merge_counts(parcels for _, parcels in arrivals)
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    yield pack(KeyValueRows(words, [FIRST_WORD + ranks * parts + part]), [part])


def _ngram_end_selector(tokens: np.ndarray, order: int) -> np.ndarray | slice:
    """Select valid n-gram end positions. An n-gram may start at the END token before its text, but no earlier."""
    within_text_masks = [np.roll(tokens != END, lag) for lag in range(1, order - 1)]
    return (
        np.logical_and.reduce(within_text_masks) if within_text_masks else slice(None)
    )


def _text_offsets(is_end: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(is_end) + 1)


def _extract_block_ngrams(block: KeyValueRows, order: int) -> Columns:
    tokens = block.values[0]
    padded = np.append(np.full(order - 1, END), tokens)
    ends = _ngram_end_selector(tokens, order)
    return [padded[start : start + len(tokens)][ends] for start in range(order)]


def _partition_ngram_counts(
    part: int, block: KeyValueRows, order: int, parts: int, held_out_too: bool
) -> pa.RecordBatch:
    """Hash-partition a block's distinct n-grams, along with their counts in the training texts."""
    tokens, train_flags = block.values
    is_train = np.repeat(train_flags > 0, np.diff(_text_offsets(tokens == END)))
    if held_out_too:
        return partition_rows(
            count_keys(
                _extract_block_ngrams(block, order),
                is_train[_ngram_end_selector(tokens, order)],
            ),
            parts,
            part,
        )
    return partition_rows(
        count_keys(
            _extract_block_ngrams(KeyValueRows(values=[tokens[is_train]]), order)
        ),
        parts,
        part,
    )


def _merge_counts(chunks: Iterable[pa.RecordBatch]) -> KeyValueRows:
    merged = None
    for keys, (counts,) in map(unpack, chunks):
        if merged:
            keys, counts = [
                np.concatenate(pair) for pair in zip(keys, merged.keys)
            ], np.append(counts, *merged.values)
        merged = count_keys(keys, counts)
    return merged


def _aggregate_ngram_counts(
    part: int, arrivals: ParcelStream, min_count: int, replies: bool
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's n-gram counts and yield its table, count histogram and, if `replies`, lookup responses.

    Responding requires buffering the input parcels until the totals are known. The buffer contains each n-gram
    at most once per block.
    """
    chunks = (parcels for _, parcels in arrivals)
    buffered = list(chunks) if replies else []
    ngrams = _merge_counts(buffered or chunks)
    (counts,) = ngrams.values
    frequent_ngrams = ngrams.take(np.flatnonzero(counts >= min_count))
    yield pack(frequent_ngrams, [part], sender=TABLE)
    yield pack(
        KeyValueRows(
            values=[np.bincount(np.minimum(counts, MAX_DISCOUNTED_COUNT + 2))]
        ),
        [part],
        sender=TALLY,
    )
    yield from (
        build_lookup_responses(parcels, frequent_ngrams, part) for parcels in buffered
    )


def _read_count_histogram(aggregated: DataFrame) -> dict[int, int]:
    """Return the number of n-grams with each occurrence count. The last bin also includes all higher counts."""

    def to_record_batch(_: int, histogram: KeyValueRows) -> pa.RecordBatch:
        return pa.record_batch(
            {"times": np.arange(len(histogram.values[0])), "grams": histogram.values[0]}
        )

    schema = pa.schema({"times": pa.int64(), "grams": pa.int64()})
    histograms = map_parcels(
        aggregated.where(F.col("sender") == TALLY), to_record_batch, schema
    )
    return dict(
        histograms.where(F.col("times") > 0).groupBy("times").sum("grams").collect()
    )


def _estimate_parameters(
    parts: int, num_tokens: int, histograms: list[dict[int, int]]
) -> KatzParameters:
    discounts = [compute_discounts(histogram) for histogram in histograms]
    if not num_tokens:
        return KatzParameters(parts, 0, 0, discounts, 1, 1.0)
    unseen_mass = sum(
        num_words * discounts[0][min(count, len(discounts[0]) - 1)]
        for count, num_words in sorted(histograms[0].items())
    )
    unseen_words = math.ceil(2 * unseen_mass / (1 - discounts[0][1]))
    return KatzParameters(
        parts,
        num_tokens,
        sum(histograms[0].values()),
        discounts,
        unseen_words,
        unseen_mass / num_tokens / unseen_words,
    )


def _add_backoff_weights(tables: list[DataFrame], model: KatzParameters) -> DataFrame:
    """Return `tables[-2]` with a back-off weight for each of its n-grams, which are the contexts of `tables[-1]`.

    The weight is the probability mass that a context reserves for unseen words, divided by the mass that the
    lower-order context assigns to those words. Both are computed from sums over the observed words.
    """
    order = len(tables)
    ngrams = tables[-1]
    contexts = tables[-2]

    def sum_by_context(part: int, arrivals: ParcelStream) -> Iterator[pa.RecordBatch]:
        parcels_by_input = _group_by_input(arrivals)
        words, (counts, *_) = unpack(*parcels_by_input["grams"])
        (suffix_counts,) = read_lookup_responses(
            words[1:], parcels_by_input["shorter"], model.parts, 1
        )
        (total,) = (
            read_lookup_responses(
                words[1:-1], parcels_by_input["totals"], model.parts, 1
            )
            if order > 2
            else [model.tokens]
        )
        terms = (
            apply_discounts(counts, model.withheld[order - 1]),
            apply_discounts(suffix_counts, model.withheld[order - 2]) / total,
        )
        offsets = run_offsets(*words[:-1])
        sums = [segment_sum(term, offsets).view(np.int64) for term in terms]
        yield partition_rows(
            KeyValueRows([column[offsets[:-1]] for column in words[:-1]], sums),
            model.parts,
            part,
        )

    def compute_weights(part: int, arrivals: ParcelStream) -> Iterator[pa.RecordBatch]:
        words, (counts,) = unpack(next(arrivals)[1])
        discounted_counts, lower_order_mass = totals = np.zeros((2, len(counts)))
        for _, parcels in arrivals:
            partial_sums = unpack(parcels)
            indices = find_key_indices(partial_sums.keys, words)
            for total, summands in zip(totals, partial_sums.values):
                np.add.at(total, indices, summands.view(np.float64))
        weights = (1 - discounted_counts / counts) / np.maximum(
            1 - lower_order_mass, np.finfo(float).eps
        )
        yield pack(KeyValueRows(words, [counts, _encode_weights(weights)]), [part])

    inputs = {
        "grams": ngrams,
        "shorter": look_up(
            ngrams, lambda rows: rows.keys[1:], contexts, model.parts, 1
        ),
    }
    if order > 2:
        inputs["totals"] = look_up(
            ngrams, lambda rows: rows.keys[1:-1], tables[-3], model.parts, 1
        )
    return cogroup_parcels(
        {"contexts": contexts, "sums": cogroup_parcels(inputs, sum_by_context)},
        compute_weights,
    )


def _encode_weights(weights: np.ndarray) -> np.ndarray:
    """Encode float32 weights as integers. A weight of 1 encodes to 0, the lookup default for a missing context."""
    return (
        weights.astype(np.float32).view(np.int32) ^ np.float32(1).view(np.int32)
    ).astype(np.int64)


def _decode_weights(bits: np.ndarray) -> np.ndarray:
    return (bits.astype(np.int32) ^ np.float32(1).view(np.int32)).view(np.float32)


def _score_block(
    _: int, arrivals: ParcelStream, model: KatzParameters
) -> Iterator[pa.RecordBatch]:
    parcels_by_input = _group_by_input(arrivals)
    (parcel,) = parcels_by_input["block"]
    block = unpack(parcel)
    tokens = block.values[0]
    max_order = len(model.withheld)

    # Row n describes the n-gram that ends at each token; row 0 is the empty context.
    counts = np.zeros((max_order + 1, len(tokens)), np.int64)
    counts[0] = model.tokens
    weights = np.ones((max_order, len(tokens)), np.float32)
    for order in range(1, max_order + 1):
        ends = _ngram_end_selector(tokens, order)
        lookup_values = read_lookup_responses(
            _extract_block_ngrams(block, order),
            parcels_by_input.pop(str(order), []),
            model.parts,
            2,
        )
        counts[order][ends] = lookup_values[0]
        if order < max_order:
            weights[order][ends] = _decode_weights(lookup_values[1])

    offsets = _text_offsets(tokens == END)
    baseline_probs = (counts[1] + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
    backoff_probs = _backoff_probability(
        np.arange(len(tokens)), max_order, counts, weights, model
    )
    scores = [
        segment_sum(np.log10(probs), offsets)
        for probs in (baseline_probs, backoff_probs)
    ]
    num_known = segment_sum(counts[1] > 0, offsets, np.int64)
    yield pa.record_batch(
        [parcel["doc_ids"].flatten(), np.diff(offsets), num_known, *scores],
        SCORES_SCHEMA,
    )


def _backoff_probability(
    positions: np.ndarray,
    order: int,
    counts: np.ndarray,
    weights: np.ndarray,
    model: KatzParameters,
) -> np.ndarray:
    """Return the probability of the token at each position, given up to `order - 1` preceding tokens."""
    if order == 0:
        return np.full(len(positions), model.unseen_probability)
    count = counts[order][positions]
    seen = np.flatnonzero(count)
    unseen = np.flatnonzero(count == 0)
    probs = np.empty(len(positions))
    probs[seen] = (
        apply_discounts(count[seen], model.withheld[order - 1])
        / counts[order - 1][positions[seen] - 1]
    )
    probs[unseen] = weights[order - 1][positions[unseen] - 1] * _backoff_probability(
        positions[unseen], order - 1, counts, weights, model
    )
    return probs
