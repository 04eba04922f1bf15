"""Join helpers that handle skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.arguments import sql_name
from tillbook.operators.sieve import Sieve
from tillbook.runtime.staging import stage

# A table is broadcast only if it is within both limits. The byte limit applies to its compressed size on disk.
BROADCAST_LIMIT_BYTES = 32 * 2**20
BROADCAST_LIMIT_ROWS = 500_000
# Distinct keys take at least a byte each, so the row count can be skipped up to this size.
_UNCOUNTED_BYTES = BROADCAST_LIMIT_ROWS
FEW_ROWS = 20_000


def estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def within_broadcast_limits(rows: int, size: int) -> bool:
    return rows <= BROADCAST_LIMIT_ROWS and size <= BROADCAST_LIMIT_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored or staged table with one row per key is small enough to broadcast."""
    size = estimate_size_bytes(df)
    return size <= BROADCAST_LIMIT_BYTES and (
        size <= _UNCOUNTED_BYTES or df.count() <= BROADCAST_LIMIT_ROWS
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes :func:`fits_broadcast`; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def coalesce_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Coalesce a staged table with few ``rows`` to one partition, avoiding shuffles in a loop's final iterations."""
    return df.coalesce(1) if rows <= FEW_ROWS else df


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to an aggregate with one row per key.

    The aggregate is staged first to get its actual size. A small one is broadcast, so ``rows`` is not
    shuffled. For a large one, adaptive query execution splits the skewed partitions of the shuffle join,
    but only if no upstream or downstream aggregation shares the join's partitioning. Staging prevents
    that upstream, and adding the keys' hash as an extra join key prevents it downstream.
    """
    keys = [on] if isinstance(on, str) else list(on)
    staged = stage(aggregate, "per-key")
    if fits_broadcast(staged):
        return rows.join(F.broadcast(staged), keys, how)
    left, right = (df.withColumn("_hash", F.xxhash64(*keys)) for df in (rows, staged))
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def exclude_keys(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti-join ``rows`` to the staged table ``excluded`` on ``key``. Most dropped rows shuffle only their key."""
    excluded_keys = excluded.select(key)
    if fits_broadcast(excluded_keys):
        return rows.join(F.broadcast(excluded_keys), key, "left_anti")
    bloom_filter = Sieve.of(rows.select(key).join(excluded_keys, key, "left_anti"), key)
    return bloom_filter.passing(rows, key).join(excluded_keys, key, "left_anti")


def look_up(
    rows: DataFrame, lookup: DataFrame, key: str, value: str, output: str, default: str
) -> DataFrame:
    """Add an ``output`` column with the lookup ``value`` for each row's ``key``, falling back to ``default``."""
    lookup_value = F.min(value).alias("_found")
    # Provably unique keys prevent join fan-out and let Spark eliminate the join if ``output`` is unused.
    if fits_broadcast(lookup):
        entries = F.broadcast(lookup.coalesce(1).groupBy(key).agg(lookup_value))
    else:
        entries = stage(lookup.groupBy(key).agg(lookup_value), "lookup")
    joined = rows.join(
        entries.withColumnRenamed(key, "_key"), F.col(key) == F.col("_key"), "left"
    )
    return joined.withColumn(output, F.coalesce("_found", F.lit(default))).drop(
        "_key", "_found"
    )


def mark_new_ids(
    deduplicated: DataFrame, tables: Mapping[str, DataFrame], batch: DataFrame
) -> DataFrame:
    """Add a boolean column per entry of ``tables``, true if the row's id is non-null and absent from that table.

    ``deduplicated`` is ``batch`` after deduplication, so it is already partitioned on the join key.
    """
    if not tables:
        return deduplicated
    existing_ids = _known_ids(list(tables.values()), batch).withColumnRenamed(
        "transaction_id", "_known"
    )
    is_new = {
        column: F.expr(
            f"transaction_id IS NOT NULL AND bit_get(nvl(_holders, 0), {index}) = 0"
        )
        for index, column in enumerate(tables)
    }
    joined = deduplicated.join(existing_ids, F.expr("transaction_id = _known"), "left")
    return joined.withColumns(is_new).drop("_known", "_holders")


def new_rows_only(
    deduplicated: DataFrame, stored: DataFrame, batch: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``deduplicated`` (one per id) whose id is non-null and absent from ``stored``.

    If ``deduplicated`` is expensive to compute, pass the ``batch`` it was derived from.
    """
    existing_ids = _known_ids([stored], deduplicated if batch is None else batch)
    new_rows = deduplicated.filter("transaction_id IS NOT NULL").join(
        existing_ids, "transaction_id", "left_anti"
    )
    return new_rows.selectExpr(*map(sql_name, deduplicated.columns))


def _known_ids(tables: Sequence[DataFrame], batch: DataFrame) -> DataFrame:
    """Return distinct ids from ``tables`` (at least those also in ``batch``) with one ``_holders`` bit per table.

    The history can be far larger than a batch, so it is filtered before the shuffle. The batch's id range is
    pushed down to the scan, which skips old files when ids increase over time, and a small batch is broadcast.
    """
    ids = reduce(
        DataFrame.union,
        (
            table.selectExpr("transaction_id", f"{1 << index} AS holder")
            for index, table in enumerate(tables)
        ),
    )
    is_small_batch = False
    if estimate_size_bytes(ids) > BROADCAST_LIMIT_BYTES:
        batch_ids = batch.select("transaction_id")
        ((min_id, max_id, row_count, size_bytes),) = batch_ids.selectExpr(
            "min(transaction_id)",
            "max(transaction_id)",
            "count(*)",
            "nvl(sum(octet_length(transaction_id)), 0)",
        ).collect()
        ids = ids.filter(F.col("transaction_id").between(min_id, max_id))
        if is_small_batch := within_broadcast_limits(row_count, size_bytes):
            ids = ids.join(F.broadcast(batch_ids), "transaction_id", "left_semi")
    existing_ids = ids.groupBy("transaction_id").agg(
        F.bit_or("holder").alias("_holders")
    )
    return F.broadcast(existing_ids) if is_small_batch else existing_ids
