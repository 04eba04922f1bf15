"""Tests for sequence packing: each token is placed exactly once, and sequences are contiguous and nearly full."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import Row

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    serialize_token_ids,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import create_df, values
from tillbook.llm import queries
from tillbook.llm.packing import (
    assemble_sequences,
    pack,
    pack_documents,
    shortest_pack_first,
)
from tillbook.operators import joins


def sequence_lengths(pieces: list[Row], capacity: int) -> list[int]:
    """Check that the pieces fill sequences 0, 1, ... without gap, overlap or overflow, and return sequence lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert list(lengths) == list(range(len(lengths)))
    assert all(0 < length <= capacity for length in lengths.values())
    return list(lengths.values())


def cut(doc_id: int | None, ids: list[int], capacity: int) -> list[tuple]:
    return [
        (doc_id, start, len(ids), serialize_token_ids(ids[start : start + capacity]))
        for start in range(0, len(ids), capacity)
    ]


def plan_placements(histogram: dict[int, int], capacity: int) -> list[Row]:
    return [
        Row(
            **placement._asdict(),
            rank=placement.first_rank + step,
            sequence_id=placement.first_sequence + step,
        )
        for placement in shortest_pack_first(histogram, capacity)
        for step in range(placement.places)
    ]


def create_tokens_df(spark, token_lists: list[list[int] | None]):
    records = [
        {"doc_id": doc_id, "ids": None if ids is None else serialize_token_ids(ids)}
        for doc_id, ids in enumerate(token_lists)
    ]
    return create_df(spark, records, "doc_id long, ids binary")


@given(strategies.dictionaries(strategies.integers(1, 24), strategies.integers(1, 60)))
@settings(deadline=None, database=None, derandomize=True)
def test_plan_has_one_placement_per_length_and_rank(histogram):
    placements = plan_placements(histogram, 24)
    sequence_lengths(placements, 24)
    assert sorted((placement.length, placement.rank) for placement in placements) == [
        (length, rank)
        for length in sorted(histogram)
        for rank in range(histogram[length])
    ]


def test_plan_fills_shortest_sequence_first_and_packs_equal_lengths_together():
    assert sequence_lengths(plan_placements({8: 1, 6: 1, 2: 1}, 10), 10) == [8, 8]
    assert len(sequence_lengths(plan_placements({3: 30}, 10), 10)) == 10


def test_plan_size_is_bounded_for_large_corpus():
    plan = list(
        shortest_pack_first(
            {length: 10**12 // length for length in range(1, 1025)}, 1024
        )
    )
    assert len(plan) < 50_000


def test_packs_edge_case_rows_without_losing_tokens(spark, byte_tokenizer):
    pieces = pack_documents(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), byte_tokenizer, 0
    ).collect()
    sequence_lengths(pieces, 1024)
    assert Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids) for piece in pieces
    ) == Counter(
        piece
        for doc_id, text in EDGE_CASE_ROWS
        for piece in cut(doc_id, [*reference_token_ids(byte_tokenizer, text), 0], 1024)
    )


@pytest.mark.parametrize("broadcast_limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_equal_length_documents_fill_all_sequences_across_partitions(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    pieces = pack(
        create_tokens_df(spark, [[7, 7]] * 400 + [None, []]).repartition(9), 8
    ).collect()
    assert sequence_lengths(pieces, 8) == [8] * 100
    assert sorted(piece.doc_id for piece in pieces) == list(range(400))


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    sequences_df = assemble_sequences(
        pack(create_tokens_df(spark, [[1] * 7, [2] * 3, [3]]), 8),
        pad_id=300,
        capacity=8,
    )
    assert values(sequences_df) == [
        (0, serialize_token_ids([1] * 7 + [300]), 7, [0]),
        (1, serialize_token_ids([2, 2, 2, 3]), 4, [0, 3]),
    ]


def test_empty_input_returns_no_pieces(spark, byte_tokenizer):
    assert pack_documents(documents(spark, []), byte_tokenizer, 0).collect() == []


def test_packed_pieces_query_packs_sample_with_under_one_percent_padding(
    spark, sample_dir, byte_tokenizer
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    lengths = sequence_lengths(pieces, 1024)
    assert sum(lengths) > 0.99 * 1024 * len(lengths)
    assert sorted(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids_crc32)
        for piece in pieces
    ) == sorted(
        (*metadata, zlib.crc32(ids))
        for row in read_sample_table(sample_dir, "documents")
        for *metadata, ids in cut(
            row["doc_id"], [*reference_token_ids(byte_tokenizer, row["text"]), 0], 1024
        )
    )
