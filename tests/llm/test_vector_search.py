"""Tests for multi-index hashing and histogram-based top-k selection against brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.support import read_sample_table, run_sql, with_conflicting_columns
from tests.support import create_df, values
from tillbook.llm import queries, queries_sql
from tillbook.llm.hamming import BinaryCoder, SubstringTables
from tillbook.llm.neighbours import MultiIndex
from tillbook.llm.top_k import top_inner_products
from tillbook.llm.vectors import Tiling

SMALL_TILES = Tiling(queries=7, candidates=90)
INVALID_VECTORS = [
    (900, None),
    (910, [1.0, None]),
    (920, [math.nan, 1.0]),
    (930, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def create_vectors_df(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return with_conflicting_columns(
        create_df(spark, records, "vec_id long, embedding array<double>")
    )


def brute_force_top_k(
    vectors: dict[int, list], query_stride: int, score_fn
) -> list[tuple]:
    expected = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        ranked = sorted(
            (-score_fn(vectors[query_id], vectors[other_id]), other_id)
            for other_id in vectors
            if other_id != query_id
        )
        expected += [
            (query_id, rank, other_id, -neg_score)
            for rank, (neg_score, other_id) in enumerate(ranked[:5], 1)
        ]
    return expected


def cosine(first: list[float], second: list[float]) -> float:
    return math.fsum(x * y for x, y in zip(first, second)) / (
        math.hypot(*first) * math.hypot(*second)
    )


def quantised_product(first: list[float], second: list[float]) -> int:
    return max(
        min(
            sum(
                math.floor(256 * x) * math.floor(256 * y) for x, y in zip(first, second)
            ),
            2**63 - 1,
        ),
        -(2**63),
    )


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_probing_retrieves_all_codes_within_hamming_radius():
    codes = np.random.default_rng(0).integers(0, 2**6, (500, 4)).astype("<u2")
    radii = np.arange(-1, 26)
    distances = np.bitwise_count(codes[: len(radii), None] ^ codes[None]).sum(axis=2)
    query_indices, row_indices, actual_distances = SubstringTables(codes, 6).within(
        codes[: len(radii)], radii
    )
    assert np.array_equal(
        [query_indices, row_indices], np.nonzero(distances <= radii[:, None])
    )
    assert (actual_distances == distances[query_indices, row_indices]).all()


def test_learned_rotation_is_orthogonal_and_reduces_quantisation_error():
    rng = np.random.default_rng(1)
    vertices = (
        np.sign(rng.normal(size=(600, 8)))
        @ np.linalg.qr(rng.normal(size=(8, 8)))[0]
        / 8**0.5
    )
    learned, initial = (
        BinaryCoder.fit(sample, 2, 4).rotation for sample in (vertices, vertices[:0])
    )
    assert learned.T @ learned == pytest.approx(np.eye(8))
    assert np.abs(vertices @ learned).sum() > 1.05 * np.abs(vertices @ initial).sum()


@pytest.mark.parametrize("shape", ["even", "clustered", "narrow_cone"])
def test_recall_is_high_across_multiple_tiles(spark, shape):
    rng = np.random.default_rng(2)
    centres = {
        "even": 0,
        "clustered": 3 * rng.normal(size=(30, 24))[np.arange(900) % 30],
        "narrow_cone": 5,
    }[shape]
    vectors = dict(enumerate((centres + rng.normal(size=(900, 24))).tolist()))
    df = create_vectors_df(spark, vectors.items())
    actual = values(
        MultiIndex.build(df).nearest(
            df.filter("vec_id % 11 = 0"), tiling=Tiling(50, 500)
        )
    )
    assert recall(actual, brute_force_top_k(vectors, 11, cosine)) >= 0.95
    exact_scores = [
        cosine(vectors[query_id], vectors[other_id])
        for query_id, _, other_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, 1e-14)


def test_nearest_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [3.0, 4.0]),
        (7, [6e300, 8e300]),
        *[(3, [3.0, 4.0])] * 2,
        (5, [-3.0]),
        (5, [9.0]),
        (10, [0.0]),
    ]
    df = create_vectors_df(spark, [*rows, (20, []), *INVALID_VECTORS])
    actual = values(MultiIndex.build(df).nearest(df.filter("vec_id % 10 = 0")))
    assert actual == [(0, 1, 3, 1.0), (0, 2, 7, pytest.approx(1)), (0, 3, 5, -0.6)]


def test_ties_among_duplicate_vectors_are_broken_by_smallest_id(spark):
    rng = np.random.default_rng(3)
    vectors = {
        vec_id: [0.5] * 6 if vec_id % 3 == 0 else rng.uniform(-0.4, 0.4, 6).tolist()
        for vec_id in range(300)
    }
    df = create_vectors_df(spark, [*vectors.items(), *INVALID_VECTORS])
    nearest_df = MultiIndex.build(df).nearest(
        df.filter("vec_id % 30 = 0"), tiling=SMALL_TILES
    )
    assert recall(values(nearest_df), brute_force_top_k(vectors, 30, cosine)) == 1
    top_k_df = top_inner_products(df.filter("vec_id % 10 = 0"), df, tiling=SMALL_TILES)
    assert values(top_k_df) == brute_force_top_k(vectors, 10, quantised_product)


@pytest.mark.parametrize(
    "vectors",
    [
        {0: [0.0, 0.0], 1: [-0.001], 2: [], 3: [0.003, 0.004, 0.01]},
        {
            0: [1e6, 1 / 256],
            2: [9e9, -9e9],
            4: [-9e9, 9e9],
            **{i: [1e6, i / 256] for i in range(1, 14, 2)},
        },
    ],
    ids=["few, zero and of unequal lengths", "beyond doubles and beyond 64 bits"],
)
def test_top_inner_products_are_exact_for_edge_case_vectors(spark, vectors):
    df = create_vectors_df(
        spark, [*vectors.items(), *vectors.items(), *INVALID_VECTORS]
    )
    top_k_df = top_inner_products(df.filter("vec_id % 2 = 0"), df)
    assert values(top_k_df) == brute_force_top_k(vectors, 2, quantised_product)


@pytest.mark.parametrize("rows", [[], [(0, [0.001])]])
def test_empty_or_single_vector_input_returns_no_matches(spark, rows):
    df = create_vectors_df(spark, rows)
    for result in (MultiIndex.build(df).nearest(df), top_inner_products(df, df)):
        assert (result.columns, result.collect()) == (
            ["query_id", "rank", "vec_id", "score"],
            [],
        )


def test_nearest_neighbours_query_has_high_recall_on_sample(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_table(sample_dir, "embeddings")
    }
    actual = values(queries.nearest_neighbours(spark, sample_dir))
    expected = brute_force_top_k(vectors, 50, cosine)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.95


def test_inner_product_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.HIGHEST_INNER_PRODUCTS, sample_dir, "embeddings")
    assert values(queries.highest_inner_products(spark, sample_dir)) == expected
