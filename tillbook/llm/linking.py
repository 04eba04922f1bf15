"""Link similar texts within candidate buckets, avoiding an all-pairs comparison per bucket.

Each member is first compared with one *pivot* from its bucket, which links a group of near-duplicates in linear
time. A bucket is resolved once its remaining members are in one connected component. In unresolved buckets,
additional pivots are compared with the members outside their own component until every bucket is resolved.

A passage shared by many texts produces oversized buckets that would never resolve. Their members are rebucketed
by their rarest shingles (prefix filtering; Xiao et al., 2008). This adds no false negatives: under any global
ordering of shingles, the prefixes of two similar sets have at least one shingle in common.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import RaggedArray, slice_texts
from tillbook.llm.setsketch import REGISTER, JointEstimate
from tillbook.llm.shingles import shingle_hashes, shingle_set
from tillbook.llm.tasks import Batches, map_batches
from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import join_aggregate, broadcast_if_small
from tillbook.runtime.staging import (
    release_staged,
    stage,
    stage_and_count,
    stage_and_measure,
)

# Up to this rank, Spark applies the per-bucket window limit within each task before the shuffle.
_MAX_PIVOTS_PER_STEP = 1000
_MEMBER_COLUMNS = ("bucket", "node", "size", "depth")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``shingle_words``-word shingle sets reach ``percent`` Jaccard similarity.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_registers) ** bands``: by
    default five in a million at the threshold, and far lower above it. Buckets with more than ``crowd``
    members are rebucketed, which affects performance but drops no links.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 4
    crowd: int = 16

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_registers, self.crowd) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and the other settings positive"
            )

    def largest_partner(self) -> Column:
        """Return the maximum size of a similar set with none of the first ``depth`` of a set's ``size`` shingles."""
        return F.expr(
            f"(size - depth) * {100 + self.percent} DIV {self.percent} - size"
        )


def link_buckets(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Link all similar members of each bucket and return a ``component`` label for each ``node`` in ``sketches``.

    ``members`` has the columns ``bucket``, ``node``, ``size``, ``members`` (bucket size) and ``pivot`` (initial pivot).
    """
    linker = _Linker(sketches, texts, similarity)
    non_pivots = members.filter("node <> pivot")
    linker.link(
        non_pivots.selectExpr(
            "pivot", "node", "pivot AS source", "node AS target"
        ).distinct()
    )

    members, counts = linker.still_open(
        non_pivots.filter("members > 2").withColumn("depth", F.lit(0).cast("long"))
    )
    if counts["crowded"]:
        to_rebucket = join_aggregate(
            texts,
            members.filter("crowded").select("node").distinct(),
            "node",
            "left_semi",
        )
        rebucketed = _bucket_by_rarest_shingles(to_rebucket, similarity)
        members, counts = linker.still_open(
            members.filter("NOT crowded").select(*_MEMBER_COLUMNS).union(rebucketed)
        )

    pivot_limit = 0
    while counts["rows"]:
        pivots = broadcast_if_small(
            stage(_select_pivots(members, similarity.crowd, pivot_limit), "pivots")
        )
        linker.link(_generate_candidate_pairs(members, pivots))
        if not counts["crowded"]:
            break
        members, counts = linker.still_open(
            members.filter("crowded").join(pivots, ["bucket", "node"], "left_anti")
        )
        pivot_limit = min(max(4 * pivot_limit, similarity.crowd), _MAX_PIVOTS_PER_STEP)
    return linker.labels


class _Linker:
    """Tracks the connected components formed by the links verified so far."""

    def __init__(
        self, sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
    ):
        self._sketches = sketches.select("node", "size", "registers")
        self._texts = texts
        self._similarity = similarity
        self.labels = sketches.selectExpr("node", "node AS component")

    def link(self, pairs: DataFrame) -> None:
        """Merge the ``source`` and ``target`` components of each pair whose ``pivot`` and ``node`` are similar."""
        candidates, count = stage_and_count(self._plausible(pairs), "plausible")
        if count:
            merged = connected_components(
                self._verified(broadcast_if_small(candidates))
            )
            relabelled = join_aggregate(
                self.labels, merged.toDF("component", "merged"), "component"
            )
            self.labels = stage(
                relabelled.selectExpr("node", "nvl(merged, component) AS component"),
                "labels",
            )

    def still_open(self, members: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Return the members of buckets that span multiple components, with the total and ``crowded`` row counts.

        A bucket's ``anchor`` is its most representative member: the one with the fewest rarer shingles. Members
        whose size bound rules out a match with even the bucket's smallest member are pruned.
        """
        labelled = members.select(*_MEMBER_COLUMNS).join(
            broadcast_if_small(self.labels), "node"
        )
        bucket_stats = labelled.groupBy("bucket").agg(
            (F.min("component") < F.max("component")).alias("is_open"),
            (F.count("*") > self._similarity.crowd).alias("crowded"),
            F.min("size").alias("smallest"),
            F.min(F.struct("depth", "size", "node", "component")).alias("anchor"),
        )
        unresolved = join_aggregate(
            labelled, bucket_stats.filter("is_open"), "bucket", "inner"
        )
        candidates = unresolved.withColumn(
            "reach", self._similarity.largest_partner()
        ).filter("reach >= smallest")
        return stage_and_measure(
            candidates, "open", rows=F.count("*"), crowded=F.count_if("crowded")
        )

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        may_match = _build_likelihood_filter(self._similarity)
        sketches = broadcast_if_small(self._sketches)
        joined = pairs.join(sketches, "node").join(
            sketches.toDF("pivot", "pivot_size", "pivot_registers"), "pivot"
        )
        return joined.filter(
            may_match("registers", "pivot_registers", "size", "pivot_size")
        ).select(pairs.columns)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        pivot_texts = self._texts.toDF("pivot", "pivot_text").join(
            pairs, "pivot", "left_semi"
        )
        joined = self._texts.join(pairs, "node").join(
            pivot_texts.hint("merge"), "pivot"
        )
        return map_batches(
            joined, partial(_verify_pairs, self._similarity), "source long, target long"
        )


def _select_pivots(members: DataFrame, max_bucket_size: int, limit: int) -> DataFrame:
    """Select each bucket's anchor and the members outside its component, capped at ``limit`` in oversized buckets."""
    candidates = members.filter("component <> anchor.component").filter(
        ~F.col("crowded") | F.lit(limit > 0)
    )
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("depth", "node"))
    selected = (
        candidates.withColumn("turn", rank)
        .filter(F.col("turn") <= max(max_bucket_size, limit))
        .drop("turn")
    )
    return (
        members.filter("node = anchor.node")
        .union(selected)
        .select("bucket", "node", "size", "reach", "component")
    )


def _generate_candidate_pairs(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return the distinct pivot-member pairs that share a bucket, pass the size filter and are not yet connected."""
    pairs = members.join(
        pivots.toDF("bucket", "pivot", "pivot_size", "pivot_reach", "source"), "bucket"
    )
    return (
        pairs.filter(
            "component <> source AND size <= pivot_reach AND pivot_size <= reach"
        )
        .withColumns(
            {"lower": F.least("pivot", "node"), "upper": F.greatest("pivot", "node")}
        )
        .dropDuplicates(["lower", "upper"])
        .selectExpr("pivot", "node", "source", "component AS target")
    )


def _bucket_by_rarest_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each text to a bucket for each of its rarest shingles. Any similar text must contain at least one."""
    exploded = map_batches(
        texts,
        partial(_explode_shingles, similarity),
        "bucket long, node long, size long",
    )
    shingles = stage(exploded, "shingles")
    shared = join_aggregate(
        shingles,
        shingles.groupBy("bucket").count().filter("count > 1"),
        "bucket",
        "inner",
    )
    # Rank by descending frequency, so that shingles unique to one text do not need to be ranked.
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    )
    ranked = shared.withColumn("depth", F.col("size") - frequency_rank).select(
        *_MEMBER_COLUMNS
    )
    prefix_shingles = stage(
        ranked.filter(f"100 * depth <= {100 - similarity.percent} * size"), "rarest"
    )
    release_staged(shingles)
    return prefix_shingles


def _explode_shingles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in batches:
        for rows in slice_texts(batch["text"]):
            hash_arrays = [
                shingle_hashes(text, similarity.shingle_words)
                for text in batch["text"][rows].to_pylist()
            ]
            sizes = np.array([len(hashes) for hashes in hash_arrays])
            node_columns = {
                "node": batch["node"][rows].to_numpy().repeat(sizes),
                "size": sizes.repeat(sizes),
            }
            yield pa.record_batch(
                {"bucket": np.concatenate(hash_arrays).view(np.int64), **node_columns}
            )


def _build_likelihood_filter(similarity: SimilarityConfig) -> Callable[..., Column]:
    @F.arrow_udf("boolean")
    def may_match(
        left: pa.Array, right: pa.Array, left_sizes: pa.Array, right_sizes: pa.Array
    ) -> pa.Array:
        sketches = (
            RaggedArray.from_arrow(side, REGISTER).values.reshape(len(side), -1)
            for side in (left, right)
        )
        estimate = JointEstimate(
            *sketches, left_sizes.to_numpy(), right_sizes.to_numpy()
        )
        return pa.array(estimate.may_reach(similarity.percent / 100))

    return may_match


def _verify_pairs(similarity: SimilarityConfig, batches: Batches) -> Batches:
    # Pairs with the same pivot are contiguous, so a single cache entry is enough.
    get_pivot_shingles = lru_cache(maxsize=1)(shingle_set)

    def is_similar(pivot_text: pa.Scalar, text: pa.Scalar) -> bool:
        pivot_shingles = get_pivot_shingles(
            pivot_text.as_py(), similarity.shingle_words
        )
        node_shingles = shingle_set(text.as_py(), similarity.shingle_words)
        overlap = len(pivot_shingles & node_shingles)
        return 100 * overlap >= similarity.percent * (
            len(pivot_shingles) + len(node_shingles) - overlap
        )

    for batch in batches:
        match_mask = pa.array(
            map(is_similar, batch["pivot_text"], batch["text"]), pa.bool_()
        )
        yield batch.select(["source", "target"]).filter(match_mask)
