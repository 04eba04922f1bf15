"""Shared vector search utilities: vector validation, query/candidate tiling, and final ranking.

Queries are hash-partitioned into blocks and candidates into shards. A *tile* pairs one block with one shard and
is the unit of work, so task memory is independent of either table's size and identical vectors do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.arrays import positions_in_runs
from tillbook.llm.tasks import prepare_tasks
from tillbook.runtime.session import shuffle_partitions


@dataclass(frozen=True)
class Tiling:
    """Target row counts per tile. Each vector is replicated once per block or shard of the other table.

    If there are fewer tiles than shuffle partitions, the block size is reduced, down to ``least_queries``.
    """

    queries: int = 2**15
    candidates: int = 2**15
    least_queries: int = 2**12

    def apply(
        self,
        search: Callable[[pa.Table, pa.Table], pa.Table],
        queries: DataFrame,
        candidates: DataFrame,
        row_counts: tuple[int, int],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``search`` to every tile. ``row_counts`` holds the number of queries and of candidates."""
        spark = queries.sparkSession
        prepare_tasks(spark)
        num_shards = row_counts[1] // self.candidates + 1
        blocks_for_parallelism = min(
            shuffle_partitions(spark) // num_shards, row_counts[0] // self.least_queries
        )
        num_blocks = max(row_counts[0] // self.queries + 1, blocks_for_parallelism)
        num_tasks = min(num_blocks * num_shards, shuffle_partitions(spark))

        def group_by_tile(
            df: DataFrame,
            num_buckets: int,
            bucket_stride: int,
            num_replicas: int,
            replica_stride: int,
        ):
            first_tile = (
                F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)) * bucket_stride
            )
            tile_ids = F.sequence(
                first_tile,
                first_tile + (num_replicas - 1) * replica_stride,
                F.lit(replica_stride),
            )
            # Assign tiles round-robin: hashing a few tiles would give some tasks several and leave others idle.
            tiled = df.withColumn("tile", F.explode(tile_ids)).withColumn(
                "task", F.expr(f"int(tile % {num_tasks})")
            )
            return tiled.repartitionById(num_tasks, "task").groupBy("task", "tile")

        cogrouped = group_by_tile(
            queries, num_blocks, num_shards, num_shards, 1
        ).cogroup(group_by_tile(candidates, num_shards, 1, num_blocks, num_shards))
        return cogrouped.applyInArrow(lambda block, shard: search(block, shard), schema)


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping rows with a null id, null vector, or null or non-finite component.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors = df.select(F.col("vec_id").cast("long"), "embedding")
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    return (
        vectors.filter(F.isnotnull("vec_id") & is_finite)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_dims: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to at least ``min_dims`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros(
        (len(vectors), max(min_dims, lengths.max(initial=0))), components.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def top_k_per_query(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` scores, highest first, breaking ties by the smaller id."""
    order = np.lexsort((~vec_ids, scores, ~query_ids))[::-1]
    return order[positions_in_runs(query_ids[order]) < k]


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query across all tiles. Each task prunes its matches before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
