import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, table
from tests.support import rows
from tillwise.llm import token_ids
from tillwise.llm.packing import (
    SequenceLimits,
    Piece,
    pack_bins,
    explode_pieces,
    pack_sequences,
)

WORD_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
FRAGMENTS = [
    *"aZ9'sİΣé́  \x1c\x85 \t\n\x00😀.",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "don't",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(WORD_VOCABULARY)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_word_encoder_matches_text_encoder(tokenizer, texts):
    word_encoder = token_ids.CachedWordEncoder(tokenizer, max_remembered=4)
    for batch in (texts[:1], texts, texts[::-1]):
        expected = token_ids.TextEncoder(tokenizer).encode(pa.array(batch, pa.string()))
        assert all(
            map(
                np.array_equal,
                word_encoder.encode(pa.array(batch, pa.string())),
                expected,
            )
        )


@pytest.mark.parametrize(
    "vocabulary, fill_gaps", [(WORD_VOCABULARY, True), (BYTE_VOCABULARY, False)]
)
def test_instruction_examples_round_trip_within_sequence_limits(
    spark, vocabulary, fill_gaps
):
    # The prompts and answers are synthetic.
    rng = random.Random(4)
    pairs = [
        (
            random_text(rng, rng.randrange(40)),
            random_text(rng, rng.choice([0, 1, 5, 30])),
        )
        for _ in range(900)
    ]
    pairs += [*zip(EDGE_CASE_TEXTS, reversed(EDGE_CASE_TEXTS))]
    examples_df = table(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id long, question string, text string",
    )
    limits = SequenceLimits(tokens=512, segments=8, loss_tokens=200)
    sequences_df = pack_sequences(
        examples_df,
        vocabulary,
        2,
        limits,
        "question",
        fill_gaps,
        vocabulary == WORD_VOCABULARY,
    )

    for sequence in sequences_df.collect():
        lengths = [piece.length for piece in sequence.pieces]
        assert [piece.offset for piece in sequence.pieces] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        assert (
            len(sequence.ids) // 4 == sum(lengths) <= limits.tokens
            and len(lengths) <= limits.segments
        )
        assert sum(piece.loss_tokens for piece in sequence.pieces) <= limits.loss_tokens
    pieces_by_doc = defaultdict(list)
    for piece in explode_pieces(sequences_df).orderBy("start").collect():
        pieces_by_doc[piece.doc_id].append(piece)
    reference_tokenizer = Tokenizer.from_file(vocabulary)
    for doc_id, pair in enumerate(pairs):
        prompt_ids, answer_ids = (
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in pair
        )
        doc_pieces = pieces_by_doc[doc_id]
        assert np.frombuffer(
            b"".join(piece.ids for piece in doc_pieces), "<u4"
        ).tolist() == [*prompt_ids, *answer_ids, 2]
        assert [piece.start for piece in doc_pieces] == np.cumsum(
            [0, *(piece.length for piece in doc_pieces[:-1])]
        ).tolist()
        assert sum(piece.loss_tokens for piece in doc_pieces) == len(answer_ids) + 1
        assert (
            fill_gaps
            or len(doc_pieces) == 1
            or doc_pieces[0].doc_tokens > limits.tokens
        )


def test_dot_product_heuristic_pairs_complementary_examples():
    def make_example(num_tokens, num_loss_tokens):
        return Piece(
            0, 0, np.zeros(num_tokens), num_tokens - num_loss_tokens, num_tokens
        )

    examples = [make_example(50, 45)] * 100 + [make_example(50, 5)] * 100
    assert (
        len(
            list(
                pack_bins(
                    examples,
                    SequenceLimits(tokens=100, segments=4, loss_tokens=50),
                    fill_gaps=False,
                )
            )
        )
        == 100
    )


def test_packing_null_ids_and_duplicate_rows_is_order_independent(spark):
    input_rows = [(None, "a b"), (1, "c d"), (1, "c d"), (2, None)]
    forward_result, reversed_result = (
        rows(
            explode_pieces(
                pack_sequences(
                    table(spark, ordered_rows).coalesce(1), WORD_VOCABULARY, 2
                )
            )
        )
        for ordered_rows in (input_rows, input_rows[::-1])
    )
    assert forward_result == reversed_result
    assert Counter(row[1] for row in forward_result) == {None: 1, 1: 2, 2: 1}


def test_empty_input(spark):
    assert pack_sequences(table(spark, []), WORD_VOCABULARY, 2).isEmpty()
