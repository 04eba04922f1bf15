"""Byte-pair encoding (BPE) using a pair occurrence index, and the corresponding decoder.

Instead of merging word by word, each task concatenates the distinct words in its partition and indexes
the positions of every mergeable pair. It then processes the indexed ranks in ascending order, applies
each merge at all its positions at once, and adds the newly formed pairs to the index.

This module implements merging and decoding. It reuses the tokenizer's own normaliser and pre-tokenizer
so that their Unicode tables apply.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.arrays import RaggedArray, positions_in_runs, slice_texts
from tillbook.llm.columns import text_or_empty
from tillbook.llm.tasks import Batches, map_batches
from tillbook.llm.words import TOKEN_ID, WordSplitter, WordEncoder

_BOUNDARY_ID = -1
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(
    docs: DataFrame, tokenizer: Tokenizer, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each full ``text`` and return ``doc_id`` and ``ids``, without adding BOS or EOS tokens.

    ``with_decoded`` adds ``decoded``, the result of :func:`decode`, in the same pass. Each input row produces one
    output row, even with a null or duplicate ID. Null or empty text produces no tokens. Other columns are ignored.
    """
    model = BytePairModel(tokenizer)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (model, WordEncoder(WordSplitter(tokenizer), model.encode_words))
    )

    def encode_batches(batches: Batches) -> Batches:
        decoder, encoder = broadcast.value
        for batch in batches:
            for rows, ids in encoder.encode(batch["text"]):
                decoded = {"decoded": decoder.decode(ids)} if with_decoded else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "ids": ids.to_arrow(), **decoded}
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(
        texts,
        encode_batches,
        "doc_id long, ids binary" + (", decoded string" if with_decoded else ""),
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``decoded``.

    Null ``ids`` decode to an empty string, out-of-vocabulary IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast = encoded.sparkSession.sparkContext.broadcast(BytePairModel(tokenizer))

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_texts(batch["ids"]):
                texts = broadcast.value.decode(
                    RaggedArray.from_arrow(batch["ids"][rows], TOKEN_ID)
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "decoded": texts}
                )

    ids = encoded.select(F.col("doc_id").cast("long"), "ids")
    return map_batches(ids, decode_batches, "doc_id long, decoded string")


class MergeTable:
    """BPE merge rules as rows of (left ID, right ID, merged ID), ordered by rank."""

    def __init__(self, merges: np.ndarray):
        rank_by_id = {merged: rank for rank, merged in enumerate(merges[:, 2].tolist())}
        forward_refs = (
            rank_by_id.get(part, -1) >= rank
            for rank, row in enumerate(merges.tolist())
            for part in row[:2]
        )
        if len(rank_by_id) < len(merges) or any(forward_refs):
            raise ValueError(
                "each merge must make a token of its own from tokens of lower ranks"
            )
        self.merges = merges
        keys = self._key(merges[:, 0], merges[:, 1])
        self._ranks = np.argsort(keys)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a boolean mask of the mergeable pairs and the ranks of those pairs."""
        keys = self._key(left, right)
        indices = np.searchsorted(self._keys, keys)
        found = self._keys[indices] == keys
        return found, self._ranks[indices[found]]

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class PairIndex:
    """Pre-tokenized pieces as one doubly linked list of symbols, with mergeable pair positions indexed by rank."""

    def __init__(self, pieces: RaggedArray, table: MergeTable):
        self._table = table
        self._symbols = np.insert(
            pieces.values.astype(np.int32), pieces.offsets, _BOUNDARY_ID
        )
        self._breaks = pieces.offsets + np.arange(len(pieces.offsets))
        positions = np.arange(len(self._symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._list_pairs(positions[:-1])

    def merge_all(self) -> RaggedArray:
        """Apply all merges in rank order and return the token IDs of each piece."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        remaining = np.flatnonzero(self._symbols != _BOUNDARY_ID)
        return RaggedArray(
            self._symbols[remaining].astype(TOKEN_ID),
            np.searchsorted(remaining, self._breaks),
        )

    def _merge(self, rank: int) -> None:
        left, right, merged = self._table.merges[rank].tolist()
        candidates = np.concatenate(self._occurrences.pop(rank))
        # Filter out stale entries: a position stays indexed after another merge consumes one of its symbols.
        left_pos = candidates[
            (self._symbols[candidates] == left)
            & (self._symbols[self._next[candidates]] == right)
        ]
        if left == right:
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            left_pos.sort()
            run_ids = np.cumsum(self._symbols[self._previous[left_pos]] != left)
            left_pos = left_pos[positions_in_runs(run_ids) % 2 == 0]
        right_pos = self._next[left_pos]
        next_pos = self._next[right_pos]
        self._symbols[left_pos], self._symbols[right_pos] = merged, _BOUNDARY_ID
        self._next[left_pos], self._previous[next_pos] = next_pos, left_pos
        prev_pos = self._previous[left_pos]
        self._list_pairs(
            np.concatenate([left_pos, prev_pos[self._symbols[prev_pos] != merged]])
        )

    def _list_pairs(self, positions: np.ndarray) -> None:
        found, ranks = self._table.find(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        if not len(ranks):
            return
        order = np.argsort(ranks)
        ranks = ranks[order]
        positions = positions[found][order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._occurrences:
                heapq.heappush(self._active_ranks, rank)
            self._occurrences.setdefault(rank, []).append(positions[start:end])


class BytePairModel:
    """The vocabulary and merges of a byte-level BPE tokenizer, with an optional end-of-word suffix."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        _require_supported(config)
        model = config["model"]
        vocabulary = tokenizer.get_vocab()
        alphabet = _byte_alphabet()
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        merges = [
            [vocabulary[token] for token in (left, right, left + right)]
            for left, right in model["merges"]
        ]
        self._table = MergeTable(np.array(merges, np.int32).reshape(-1, 3))

        # Map each added token to a one-character placeholder outside the byte alphabet, so it is never merged.
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._stand_ins = {
            token: chr(ord(max(alphabet)) + offset)
            for offset, token in enumerate(added_tokens, 1)
        }
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        self._inner_ids, self._final_ids = np.zeros(
            (2, ord(max(alphabet)) + len(added_tokens) + 1), np.int32
        )
        for character in alphabet:
            self._inner_ids[ord(character)] = vocabulary[character]
            self._final_ids[ord(character)] = vocabulary[
                character + (model["end_of_word_suffix"] or "")
            ]
        for token, character in self._stand_ins.items():
            self._final_ids[ord(character)] = vocabulary[token]

        # Without a decoder, a tokenizer joins the raw token strings with spaces.
        has_decoder = config["decoder"] is not None
        token_bytes: list[bytes | None] = [None] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            is_byte_level = has_decoder and alphabet.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())
        self._separator = b"" if has_decoder else b" "
        self._is_token = np.array([value is not None for value in token_bytes])

    def encode_words(self, words: pa.Array) -> RaggedArray:
        return RaggedArray.stack(
            [
                self._encode(words[rows].to_numpy(zero_copy_only=False))
                for rows in slice_texts(words)
            ]
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        valid_positions = np.flatnonzero(self._is_token.take(ids.values, mode="clip"))
        offsets = np.searchsorted(valid_positions, ids.offsets)
        tokens = pa.LargeListArray.from_arrays(
            offsets, self._spellings.take(ids.values[valid_positions])
        )
        texts = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode(self, words: np.ndarray) -> RaggedArray:
        pieces, word_offsets = [], [0]
        for word in words:
            pieces.extend(self._pieces(word))
            word_offsets.append(len(pieces))
        codepoints = RaggedArray.of_lengths(
            np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4"),
            [*map(len, pieces)],
        )
        symbols = self._inner_ids[codepoints.values]
        last_positions = codepoints.offsets[1:] - 1
        symbols[last_positions] = self._final_ids[codepoints.values[last_positions]]
        ids = PairIndex(
            RaggedArray(symbols, codepoints.offsets), self._table
        ).merge_all()
        return RaggedArray(ids.values, ids.offsets[word_offsets])

    def _pieces(self, word: str) -> Iterator[str]:
        for part in self._added_pattern.split(word):
            if part in self._stand_ins:
                yield self._stand_ins[part]
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                    yield piece


def _byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte. Printable Latin-1 maps to its own code point."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + offset): byte for offset, byte in enumerate(unprintable)
    }


def _require_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("the tokenizer is not a byte-level BPE")
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[option] for t in config["added_tokens"])
    ]
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses {', '.join(unsupported)}, which this encoder does not offer"
        )
