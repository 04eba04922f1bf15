"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    serialize_token_ids,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import content, create_df, values
from tillbook.llm import bpe, queries
from tillbook.llm.arrays import RaggedArray
from tillbook.llm.words import WordSplitter, WordEncoder

# Characters likely to expose bugs in word splitting or BPE merges.
EDGE_CASE_FRAGMENTS = [
    *"aab st'.,<|>1 \n\n\t\r\x1c ́ éΣ漢",
    "<|endoftext|>",
    "  ",
    "'ll",
]
texts = strategies.one_of(
    strategies.text(),
    strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
)


def ragged_to_lists(ids: RaggedArray) -> list[list[int]]:
    return [row.tolist() for row in np.split(ids.values, ids.offsets[1:-1])]


@pytest.fixture(scope="module")
def model(tokenizer) -> bpe.BytePairModel:
    return bpe.BytePairModel(tokenizer)


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer, model) -> WordEncoder:
    return WordEncoder(WordSplitter(tokenizer), model.encode_words, capacity=20)


@given(batch=strategies.lists(texts, min_size=1, max_size=8))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_encode_and_decode_match_reference_tokenizer(
    tokenizer, model, forgetful_encoder, batch
):
    ((_, ids),) = forgetful_encoder.encode(pa.array(batch))
    expected = [reference_token_ids(tokenizer, text) for text in batch]
    assert ragged_to_lists(ids) == expected
    assert model.decode(ids).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_encode_returns_one_row_per_edge_case_row(spark, tokenizer):
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        tokenizer,
        with_decoded=True,
    )
    expected = [
        (doc_id, reference_token_ids(tokenizer, text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert content(encoded_df) == Counter(
        (doc_id, serialize_token_ids(ids), tokenizer.decode(ids, False))
        for doc_id, ids in expected
    )


def test_byte_level_tokenizer_round_trip_is_lossless(spark, byte_tokenizer):
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_ROWS), byte_tokenizer), byte_tokenizer
    )
    assert content(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_decode_handles_null_unknown_and_truncated_ids(spark, byte_tokenizer):
    partial_char_ids = reference_token_ids(byte_tokenizer, "漢")[:1]
    rows = enumerate(
        [
            None,
            serialize_token_ids([64, 2**32 - 1, 65]),
            serialize_token_ids(partial_char_ids),
        ]
    )
    encoded_df = create_df(
        spark,
        [{"doc_id": doc_id, "ids": ids} for doc_id, ids in rows],
        "doc_id long, ids binary",
    )
    assert values(bpe.decode(encoded_df, byte_tokenizer)) == [
        (0, ""),
        (1, "ab"),
        (2, "�"),
    ]


def test_replaces_invalid_utf8_bytes(spark, byte_tokenizer):
    # Synthetic input containing deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert values(
        bpe.encode(invalid_df, byte_tokenizer, with_decoded=True), "decoded"
    ) == ["a�b"]


def test_empty_input_returns_no_rows(spark, word_tokenizer):
    assert bpe.encode(documents(spark, []), word_tokenizer).collect() == []


@pytest.mark.parametrize(
    ("run", "merged"), [(1, [0]), (3, [1, 0]), (4, [2]), (7, [2, 1, 0])]
)
def test_overlapping_pairs_merge_left_to_right_within_each_piece(run, merged):
    merge_table = bpe.MergeTable(np.array([[0, 0, 1], [1, 1, 2]]))
    pieces = RaggedArray.of_lengths(np.zeros(2 * run, np.int32), [run, 0, run])
    assert ragged_to_lists(bpe.PairIndex(pieces, merge_table).merge_all()) == [
        merged,
        [],
        merged,
    ]


def test_rejects_out_of_order_merges_and_unsupported_models():
    with pytest.raises(ValueError, match="lower ranks"):
        bpe.MergeTable(np.array([[1, 1, 2], [0, 0, 1]]))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairModel(Tokenizer(models.WordLevel({"a": 0}, "a")))


def test_text_is_not_split_when_tokens_span_words():
    vocab = {
        symbol: token_id
        for token_id, symbol in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))
    }
    cross_word_tokenizer = Tokenizer(models.BPE(vocab | {"fĠ": 256}, [("f", "Ġ")]))
    cross_word_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    words, _ = WordSplitter(cross_word_tokenizer).cut(pa.array(["of the"]))
    assert words.to_pylist() == ["of the"]


def test_round_trip_query_returns_digests_for_every_sample_document(
    spark, sample_dir, word_tokenizer
):
    expected = []
    for row in read_sample_table(sample_dir, "documents"):
        ids = reference_token_ids(word_tokenizer, row["text"])
        decoded = word_tokenizer.decode(ids, False).encode()
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (serialize_token_ids(ids), decoded)
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert values(queries.bpe_round_trip(spark, sample_dir)) == sorted(expected)
