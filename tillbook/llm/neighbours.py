"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Each index shard answers a query by retrieving all codes within a Hamming radius and reranking their vectors.
The radius grows until it covers, with the target probability, any vector closer than the current k-th match.
Clustered vectors are therefore found in a few probes, while on unclustered data the search degrades towards
a full scan of the codes rather than losing recall.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.arrays import RaggedArray, positions_in_runs
from tillbook.llm.hamming import SUBSTRING, BinaryCoder, SubstringTables
from tillbook.llm.tasks import prepare_tasks
from tillbook.llm.vectors import (
    Tiling,
    as_matrix,
    top_k_per_query,
    rank_matches,
    filter_valid_vectors,
)
from tillbook.runtime.staging import (
    release_staged,
    stage,
    stage_and_count,
    stage_and_measure,
)

_QUERY_BATCH_SIZE = 16
_PAIR_BATCH_SIZE = 2**12
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class MultiIndex:
    """An index of ``size`` vectors, whose ``vec_id``, ``embedding`` and ``code`` are stored in ``entries``."""

    coder: BinaryCoder
    entries: DataFrame
    size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        substrings: int = 12,
        substring_bits: int = 12,
        sample_size: int = 8192,
    ) -> MultiIndex:
        """Fit the coder on up to ``sample_size`` rows and index the non-zero vectors from :func:`filter_valid_vectors`.

        Short vectors are zero-padded. Columns other than ``vec_id`` and ``embedding`` are ignored.
        """
        prepare_tasks(vectors.sparkSession)
        valid_vectors, stats = stage_and_measure(
            _filter_nonzero_vectors(vectors),
            "vectors",
            rows=F.count("*"),
            dimensions=F.max(F.size("embedding")),
        )
        dimensions = stats["dimensions"] or 1
        sample = (
            valid_vectors.orderBy(F.xxhash64("vec_id"))
            .limit(sample_size)
            .toArrow()["embedding"]
        )
        coder = BinaryCoder.fit(
            _ScaledVectors(sample, dimensions).directions(), substrings, substring_bits
        )

        @F.arrow_udf("binary")
        def encode_embeddings(embeddings: pa.Array) -> pa.Array:
            codes = coder.encode(_ScaledVectors(embeddings, dimensions).directions())
            return RaggedArray(
                codes.ravel(), np.arange(len(codes) + 1) * substrings
            ).to_arrow()

        entries = stage(
            valid_vectors.withColumn("code", encode_embeddings("embedding")), "codes"
        )
        release_staged(valid_vectors)
        return cls(coder, entries, stats["rows"])

    def nearest(
        self,
        queries: DataFrame,
        k: int = 5,
        recall: float = 0.95,
        tiling: Tiling = Tiling(least_queries=300),
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id``, exact cosine ``score``.

        ``recall`` is the target minimum probability of finding each true neighbour. A query never matches its own
        id, and matches all other vectors if there are fewer than ``k``. Ties go to the smaller id. Invalid or
        zero query vectors return no rows, as does any query against an empty index.
        """
        valid_queries, count = stage_and_count(
            _filter_nonzero_vectors(queries), "queries"
        )
        search = partial(_search_tile, self.coder, k, NormalDist().inv_cdf(recall))
        matches = tiling.apply(
            search,
            valid_queries,
            self.entries,
            (count, self.size),
            from_arrow_schema(_MATCH_SCHEMA),
        )
        return rank_matches(matches, k)


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_valid_vectors(
        df.where(F.exists("embedding", lambda component: component != 0))
    )


class _ScaledVectors:
    """Vectors scaled by powers of two, which preserves cosine similarity and keeps their squares in float64 range."""

    def __init__(self, embeddings: pa.Array | pa.ChunkedArray, dimensions: int):
        matrix = as_matrix(embeddings, dimensions).astype(float)
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((matrix * matrix).sum(axis=1))
        self.matrix = matrix[:, :dimensions]

    def directions(self) -> np.ndarray:
        return self.matrix / self.norms[:, None]

    def cosines(
        self, rows: np.ndarray, others: _ScaledVectors, other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute cosine similarity pair by pair, so equal vectors get identical scores regardless of position."""
        dot_products = np.empty(len(rows))
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            dot_products[batch] = (
                self.matrix[rows[batch]] * others.matrix[other_rows[batch]]
            ).sum(axis=1)
        return dot_products / (self.norms[rows] * others.norms[other_rows])


class _Shard:
    """The substring tables and vectors for one shard of the index."""

    def __init__(self, coder: BinaryCoder, entries: pa.Table):
        self._coder = coder
        self._ids = entries["vec_id"].to_numpy()
        self._vectors = _ScaledVectors(entries["embedding"], len(coder.centre))
        codes = RaggedArray.from_arrow(
            entries["code"].combine_chunks(), SUBSTRING
        ).values
        self._tables = SubstringTables(
            codes.reshape(-1, coder.substrings), coder.substring_bits
        )

    def nearest(self, queries: pa.RecordBatch, k: int, margin: float) -> pa.RecordBatch:
        query_ids = queries["vec_id"].to_numpy()
        vectors = _ScaledVectors(queries["embedding"], len(self._coder.centre))
        codes = self._coder.encode(vectors.directions())
        top_k = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        searched = np.full(len(codes), -1)
        required = np.full(len(codes), self._coder.bits)
        while (searched < required).any():
            # Each iteration widens the radius by one bit per substring; finished queries are not probed.
            radii = np.where(
                searched < required,
                np.minimum(searched + self._coder.substrings, required),
                -1,
            )
            query_idx, row_idx, distances = self._tables.within(codes, radii)
            is_new = (distances > searched[query_idx]) & (
                query_ids[query_idx] != self._ids[row_idx]
            )
            query_idx = query_idx[is_new]
            row_idx = row_idx[is_new]
            candidates = (
                query_idx,
                self._ids[row_idx],
                vectors.cosines(query_idx, self._vectors, row_idx),
            )
            top_k = [np.concatenate(columns) for columns in zip(top_k, candidates)]
            selected = top_k_per_query(*top_k, k)
            query_idx, vec_ids, scores = top_k = [column[selected] for column in top_k]
            searched = np.maximum(searched, radii)
            is_kth = positions_in_runs(query_idx) == k - 1
            required[query_idx[is_kth]] = self._radius(
                vectors.directions()[query_idx[is_kth]], scores[is_kth], margin
            )
        return pa.record_batch(
            [query_ids[query_idx], vec_ids, scores], schema=_MATCH_SCHEMA
        )

    def _radius(
        self, unit_vectors: np.ndarray, cosines: np.ndarray, margin: float
    ) -> np.ndarray:
        """Return the expected Hamming distance at each cosine similarity, plus ``margin`` standard deviations.

        The probability that a bit differs is the angle between the two centred vectors divided by pi.
        """
        half_chord = np.sqrt(np.maximum(1 - cosines, 0) / 2)
        centred_norms = np.linalg.norm(self._coder.centred(unit_vectors), axis=1)
        flip_probability = (
            2
            * np.arcsin(np.minimum((half_chord + 1e-9) / (centred_norms + 1e-9), 1))
            / np.pi
        )
        mean = self._coder.bits * flip_probability
        return np.ceil(mean + margin * np.sqrt(mean * (1 - flip_probability))).clip(
            0, self._coder.bits
        )


def _search_tile(
    coder: BinaryCoder, k: int, margin: float, queries: pa.Table, entries: pa.Table
) -> pa.Table:
    shard = _Shard(coder, entries)
    batches = (batch for batch in queries.to_batches(_QUERY_BATCH_SIZE) if len(batch))
    return pa.Table.from_batches(
        [shard.nearest(batch, k, margin) for batch in batches], _MATCH_SCHEMA
    )
