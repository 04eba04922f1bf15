"""Round-trip tests for Elias-Fano encoding and token files."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tests import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    serialize_token_ids,
    read_sample_table,
    with_conflicting_columns,
)
from tillbook.errors import TableExistsError
from tillbook.llm import queries
from tillbook.llm.elias_fano import EliasFano
from tillbook.llm.token_files import Shard, read_token_files, write_token_files


@given(
    strategies.lists(
        strategies.integers(0, 2**64 - 1) | strategies.integers(0, 5)
    ).map(sorted)
)
@settings(deadline=None, database=None, derandomize=True)
def test_elias_fano_round_trips_sorted_sequences(numbers):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(numbers, np.uint64)).to_bytes()
    )
    assert encoded.take(np.arange(len(numbers))).tolist() == numbers


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    rng = np.random.default_rng(0)
    offsets = np.append(rng.integers(1, 2000, 50_000), 2**33)[
        rng.permutation(50_001)
    ].cumsum()
    encoded = EliasFano.encode(offsets)
    sample_indices = rng.integers(0, len(offsets), 999)
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < np.log2(offsets[-1] / len(offsets)) + 2.2
    )
    assert (encoded.take(sample_indices) == offsets[sample_indices]).all()


def test_elias_fano_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).take(np.array([2]))


def test_edge_case_rows_round_trip_across_shards_in_id_order(
    spark, word_tokenizer, tmp_path
):
    output_dir = str(tmp_path / "with space")
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
            output_dir,
            word_tokenizer,
            2,
            2,
        )
    assert max(support.values(manifest_df, "documents")) == 2

    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = Counter(
        (doc_id, serialize_token_ids([*reference_token_ids(word_tokenizer, text), 2]))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.ids) for row in stored) == expected
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) // 4 for row in stored[:-1]),
    ]


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_shard_stores_flat_token_array_with_random_access(
    spark, word_tokenizer, tmp_path, end_id, id_type
):
    texts = ["one text", "another", "and the last one"]
    write_token_files(
        documents(spark, enumerate(texts, 10)), str(tmp_path), word_tokenizer, end_id
    )
    (path,) = tmp_path.glob("*.tokens")
    expected = [[*reference_token_ids(word_tokenizer, text), end_id] for text in texts]
    assert np.fromfile(path, id_type, sum(map(len, expected))).tolist() == sum(
        expected, []
    )

    shard = Shard(pa.BufferReader(path.read_bytes()))
    assert (
        len(shard),
        shard.doc_ids(1, 2).to_pylist(),
        shard.ids(1, 2).values.tolist(),
    ) == (3, [11], expected[1])
    with pytest.raises(ValueError, match="not a complete"):
        Shard(pa.BufferReader(path.read_bytes()[:-1]))


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, word_tokenizer, tmp_path
):
    assert write_token_files(
        documents(spark, []), str(tmp_path), word_tokenizer, 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(TableExistsError):
        write_token_files(documents(spark, []), str(tmp_path), word_tokenizer, 2)


def test_round_trip_query_returns_all_sample_documents(
    spark, sample_dir, word_tokenizer
):
    expected, start = [], 0
    for row in sorted(
        read_sample_table(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*reference_token_ids(word_tokenizer, row["text"]), 2]
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(serialize_token_ids(ids)))
        )
        start += len(ids)
    assert support.values(queries.token_file_round_trip(spark, sample_dir)) == expected
