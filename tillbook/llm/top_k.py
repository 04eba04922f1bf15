"""Exact top-k search by distributed histogram selection.

Every query is scored against every candidate, but the scores are never materialised. Each pass builds a
histogram of each query's scores over an interval, sums it across tiles, and narrows the interval to the bin
containing the k-th score. Once the bin width is 1 that score is known, and a final pass emits the rows at or above it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.vectors import (
    Tiling,
    as_matrix,
    top_k_per_query,
    rank_matches,
    filter_valid_vectors,
)
from tillbook.runtime.staging import stage, stage_and_measure

_BIN_BITS = 6
_BINS = 2**_BIN_BITS
_SCORE_BATCH_SIZE = 2**20
_LONG = np.iinfo(np.int64)
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: float = 256,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return the top ``k`` inner products per query, with each component ``x`` quantised to ``floor(scale * x)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``. Self-matches are excluded, ties are broken by the smaller id, and all
    candidates are returned if there are fewer than ``k``. Inputs are filtered by :func:`filter_valid_vectors`,
    shorter vectors are zero-padded, and components and scores saturate at 64 bits. The result is empty if
    either input is empty.
    """
    (queries, query_stats), (candidates, candidate_stats) = (
        _quantise_vectors(df, scale) for df in (queries, candidates)
    )
    row_counts = (query_stats["rows"], candidate_stats["rows"])
    if not all(row_counts):
        return rank_matches(queries.sparkSession.createDataFrame([], _MATCH_SCHEMA), k)

    # By the Cauchy-Schwarz inequality, every score fits in a signed integer of this many bits.
    score_bound = math.sqrt(query_stats["square"] * candidate_stats["square"]) * (
        1 + 1e-9
    )
    bits = min(int(score_bound).bit_length() + 1, 64)
    state = queries.withColumns(
        {"low": F.lit(-(2 ** (bits - 1))).cast("long"), "wanted": F.lit(k).cast("long")}
    )
    while bits:
        bin_bits = max(bits - _BIN_BITS, 0)
        compute_histograms = partial(_compute_score_histograms, bits, bin_bits)
        histograms = tiling.apply(
            compute_histograms,
            state,
            candidates,
            row_counts,
            "vec_id long, counts array<long>",
        )
        state = stage(_narrow_intervals(state, histograms, bin_bits), "intervals")
        bits = bin_bits
    return rank_matches(
        tiling.apply(
            partial(_filter_by_threshold, k),
            state,
            candidates,
            row_counts,
            _MATCH_SCHEMA,
        ),
        k,
    )


def _quantise_vectors(df: DataFrame, scale: float) -> tuple[DataFrame, dict]:
    """Quantise and stage the valid vectors, returning them with their row count and maximum squared norm."""
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = filter_valid_vectors(df).withColumn("embedding", quantised)
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    return stage_and_measure(
        vectors, "quantised", rows=F.count("*"), square=F.max(squared_norm)
    )


def _narrow_intervals(
    state: DataFrame, histograms: DataFrame, bin_bits: int
) -> DataFrame:
    """Narrow each query's interval, which starts at ``low``, to the bin containing its ``wanted``-th highest score.

    A query with too few scores always gets the lowest bin, so all of its scores pass the final threshold.
    """
    total_counts = F.expr(
        f"array({', '.join(f'sum(counts[{i}])' for i in range(_BINS))}) AS counts"
    )
    find_bin_sql = f"""aggregate(
        sequence({_BINS - 1}, 1),
        named_struct('bin', {_BINS - 1}L, 'above', 0L),
        (at, bin) -> if(
            at.bin = bin AND at.above + counts[bin] < wanted,
            named_struct('bin', at.bin - 1, 'above', at.above + counts[bin]),
            at))"""
    with_bin = state.join(
        histograms.groupBy("vec_id").agg(total_counts), "vec_id"
    ).withColumn("at", F.expr(find_bin_sql))
    lower_bound = F.expr(f"bigint(low + at.bin * {2**bin_bits}BD) AS low")
    return with_bin.select(
        "vec_id", "embedding", lower_bound, F.expr("wanted - at.above AS wanted")
    )


def _compute_score_histograms(
    bits: int, bin_bits: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Compute each query's score histogram over its interval of ``2 ** bits`` values."""
    counts = np.zeros((len(queries), _BINS), np.int64)
    lower_bounds = queries["low"].to_numpy()
    for batch_slice, scores, non_self_mask in _iter_score_batches(queries, candidates):
        score_offsets = (scores - lower_bounds[batch_slice, None]).view(np.uint64)
        in_range_indices = np.flatnonzero(
            non_self_mask & (score_offsets <= 2**bits - 1)
        )
        flat_bins = in_range_indices // scores.shape[1] * _BINS + (
            score_offsets.take(in_range_indices) >> bin_bits
        ).view(np.int64)
        counts[batch_slice] = np.bincount(
            flat_bins, minlength=len(scores) * _BINS
        ).reshape(-1, _BINS)
    histograms = pa.FixedSizeListArray.from_arrays(counts.ravel(), _BINS).cast(
        pa.list_(pa.int64())
    )
    return pa.table({"vec_id": queries["vec_id"], "counts": histograms})


def _filter_by_threshold(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return each query's top ``k`` matches scoring at least ``low``. Any number may tie; the smallest ids are kept."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    thresholds = queries["low"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    for batch_slice, scores, non_self_mask in _iter_score_batches(queries, candidates):
        query_indices, candidate_indices = np.nonzero(
            non_self_mask & (scores >= thresholds[batch_slice, None])
        )
        matches = np.stack(
            [
                query_ids[batch_slice][query_indices],
                vec_ids[candidate_indices],
                scores[query_indices, candidate_indices],
            ]
        )
        results.append(matches[:, top_k_per_query(*matches, k)])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each query batch's slice, its scores against all candidates, and a mask that excludes self-matches."""
    left, right = as_matrix(queries["embedding"], 0), as_matrix(
        candidates["embedding"], 0
    )
    common_dims = min(left.shape[1], right.shape[1])
    score_bound = math.prod(
        np.linalg.norm(matrix.astype(float), axis=1).max(initial=0)
        for matrix in (left, right)
    )
    # float64 is fastest and is exact for small integers; beyond 64 bits, only Python integers are exact.
    dtype = (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )
    left, right = (
        left[:, :common_dims].astype(dtype),
        right[:, :common_dims].astype(dtype).T,
    )
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    batch_size = _SCORE_BATCH_SIZE // (len(candidates) + 1) + 1
    for start in range(0, len(queries) if len(candidates) else 0, batch_size):
        batch_slice = slice(start, start + batch_size)
        scores = left[batch_slice] @ right
        if dtype is object:
            scores = scores.clip(_LONG.min, _LONG.max)
        yield batch_slice, scores.astype(np.int64), query_ids[
            batch_slice, None
        ] != vec_ids
