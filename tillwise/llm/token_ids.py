"""Encode batches of texts as token ids with a trained `tokenizers` vocabulary."""

from __future__ import annotations

from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import to_list_array, lengths_to_offsets
from tillwise.llm.words import WordBatch

if TYPE_CHECKING:
    from tokenizers import Tokenizer

WORDS_PER_CALL = 2_000


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and each text's offset. Nulls have no tokens."""
        ids = [
            self.tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )


class CachedWordEncoder:
    """Caches token ids per word. Matches the output of `TextEncoder` for tokenizers that discard whitespace.

    When the cache is full, it keeps the oldest half of its entries, which includes the frequent words.
    """

    def __init__(self, tokenizer: Tokenizer, max_remembered: int = 1 << 20) -> None:
        self.tokenizer = tokenizer
        self.max_remembered = max_remembered
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.of(texts)
        dict_encoded = words.values().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[words.offsets],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return self.ids[:0]
        if len(self.words) > self.max_remembered:
            self.words, self.ids = (
                self.words[: self.max_remembered // 2],
                self.ids[: self.max_remembered // 2],
            )
        # Probing the batch's small word set with the cached words is cheaper than rebuilding a hash table of the cache.
        batch_idx = pc.index_in(self.words, words).fill_null(len(words)).to_numpy()
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[batch_idx] = np.arange(len(self.words))
        cache_misses = np.flatnonzero(cache_idx[:-1] < 0)
        cache_idx[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        chunks = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        self.ids = pa.concat_arrays([self.ids, *map(self._tokenize, chunks)])
        self.words = pa.concat_arrays([self.words, new_words])
        return self.ids.take(cache_idx[:-1])

    def _tokenize(self, words: pa.Array) -> pa.Array:
        word_strings = words.cast(pa.string()).to_pylist()
        encoding = self.tokenizer.encode(
            word_strings, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.fromiter(encoding.word_ids, np.int64), np.arange(len(words) + 1)
        )
        return to_list_array(np.fromiter(encoding.ids, np.uint32), offsets)
