"""Tokenisation with a word-level cache.

A small set of words accounts for most of a corpus. Texts are split at boundaries that no token can span, only
words missing from the worker's cache are encoded, and each text's token ids are assembled from a lookup table.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillbook.llm.arrays import RaggedArray, slice_texts

TOKEN_ID = np.dtype("<u4")
WORD_CACHE_SIZE = 600_000
# In scripts without spaces, a word can be a whole paragraph, which would waste memory and never get a cache hit.
_MAX_CACHED_BYTES = 64

_CUT_BEFORE_PAIR, _CUT_INSIDE_PAIR = 1, 2
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = "It's a  test,\tisn't it?\n\nYes... of the (first) 1,234.5 kind!\r\n Café déjà-vu: x_y.com/a 'q' "


class WordSplitter:
    """Splits text before the last whitespace character preceding a word, and between a letter and punctuation.

    Pre-tokenisers that separate letters, digits and other characters never merge across these boundaries.
    Splitting is disabled if it changes how the tokenizer encodes a probe text.
    """

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        added_token_bytes = [token.content.encode() for token in added_tokens]
        word_lead_bytes = {*range(0x21, 0x7F), *range(0xC2, 0xF5)} - {
            *_UNICODE_SPACE_LEAD_BYTES,
            *(text[0] for text in added_token_bytes),
        }
        rules = np.zeros((256, 256), np.uint8)
        rules[np.ix_(list(b" \t\n"), list(word_lead_bytes))] = _CUT_BEFORE_PAIR
        rules[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = _CUT_INSIDE_PAIR
        for token_bytes in added_token_bytes:
            for pair in pairwise(token_bytes):
                rules[pair] = 0
        self._rules = rules.ravel()

        probe = _PROBE_TEXT + "".join(
            f"a{token.content} b  {token.content}c" for token in added_tokens
        )
        words, _ = self.cut(pa.array([probe]))
        expected_ids, *ids_per_word = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in [probe, *words.to_pylist()]
        )
        if expected_ids != [
            token_id for token_ids in ids_per_word for token_id in token_ids
        ]:
            self._rules[:] = 0

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts losslessly, returning a flat array of words and each text's offset into it."""
        text_bytes = RaggedArray.from_arrow(texts)
        pair_rules = self._rules.take(
            text_bytes.values.astype(np.uint16) << 8 | np.roll(text_bytes.values, -1)
        )
        # Ignore byte pairs that span two texts.
        pair_rules[text_bytes.offsets[text_bytes.offsets > 0] - 1] = 0
        is_boundary = np.append(pair_rules == _CUT_BEFORE_PAIR, True)
        is_boundary[1:] |= pair_rules == _CUT_INSIDE_PAIR
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(text_bytes.values, boundaries).to_arrow().view(
            pa.string()
        ), np.searchsorted(boundaries, text_bytes.offsets)


class WordEncoder:
    """Encodes texts with ``encode_words``, caching the token ids of the ``capacity`` most frequent short words."""

    def __init__(
        self,
        splitter: WordSplitter,
        encode_words: Callable[[pa.Array], RaggedArray],
        capacity: int = WORD_CACHE_SIZE,
    ):
        self._cutter = splitter
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = RaggedArray.of_lengths(np.empty(0, TOKEN_ID), [])
        self._uses = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield consecutive slices of ``texts``, each with one row of token ids per text."""
        slices = list(slice_texts(texts))
        split_batches = [self._cutter.cut(texts[batch_slice]) for batch_slice in slices]
        token_table, row_indices = self._look_up([words for words, _ in split_batches])
        for batch_slice, (words, text_offsets) in zip(slices, split_batches):
            ids_per_word = token_table.take(row_indices[: len(words)])
            row_indices = row_indices[len(words) :]
            yield batch_slice, RaggedArray(
                ids_per_word.values, ids_per_word.offsets[text_offsets]
            )

    def _look_up(self, chunks: list[pa.Array]) -> tuple[RaggedArray, np.ndarray]:
        """Return a lookup table of token ids and the row index of each word in ``chunks``, encoding cache misses."""
        dict_encoded = (
            pa.chunked_array(chunks, pa.string()).dictionary_encode().combine_chunks()
        )
        words = dict_encoded.dictionary
        word_indices = dict_encoded.indices.to_numpy()
        counts = np.bincount(word_indices, minlength=len(words))
        # Build the hash table on the batch's words and probe it with the cache; the reverse needs a larger table.
        batch_positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.flatnonzero(batch_positions >= 0)
        hits = batch_positions[cache_indices]
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = (
            self._encode_words(words.take(misses))
            if len(misses)
            else self._ids.take(misses)
        )

        token_table = RaggedArray.stack([self._ids.take(cache_indices), new_ids])
        word_to_row = np.empty(len(words), np.int32)
        word_to_row[np.concatenate([hits, misses])] = np.arange(len(words))
        self._uses[cache_indices] += counts[hits]
        self._remember(words.take(misses), new_ids, counts[misses])
        return token_table, word_to_row[word_indices]

    def _remember(self, words: pa.Array, ids: RaggedArray, counts: np.ndarray) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_BYTES
        )
        words = pa.concat_arrays([self._words, words.take(cacheable)])
        ids = RaggedArray.stack([self._ids, ids.take(cacheable)])
        counts = np.concatenate([self._uses, counts[cacheable]])
        if len(words) > self._capacity:
            keep_mask = np.zeros(len(words), bool)
            keep_mask[np.argpartition(-counts, self._capacity)[: self._capacity]] = True
            words = words.filter(keep_mask)
            ids = ids.filter(keep_mask)
            counts = counts[keep_mask]
        self._words, self._ids, self._uses = words, ids, counts
