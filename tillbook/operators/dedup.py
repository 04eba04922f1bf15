"""Deduplication by transaction id, keeping the first row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.arguments import sql_name, quote_identifiers
from tillbook.schemas import TRANSACTION_COLUMNS

# Sequence columns for the feed, CSV files and the warehouse, respectively.
_SEQUENCE_COLUMN_SETS = (["feed_seq"], ["file_id", "line_no"], ["transaction_key"])


def get_sequence_columns(batch: DataFrame) -> list[str]:
    """Return the source's sequence columns in ``batch``, or an empty list if there are none."""
    existing_columns = set(batch.columns)
    return next(
        (
            columns
            for columns in _SEQUENCE_COLUMN_SETS
            if existing_columns.issuperset(columns)
        ),
        [],
    )


def resolve_order_columns(
    batch: DataFrame, order: Sequence[str] | None = None
) -> list[str]:
    """Return the columns that define row order: ``order`` if given, otherwise the source's sequence columns.

    A source without sequence columns, such as a database query, is ordered by timestamp and then by the other
    transaction columns, so the result is deterministic regardless of partitioning.
    """
    value_columns = (name for name in TRANSACTION_COLUMNS if name in batch.columns)
    return list(
        order
        or get_sequence_columns(batch)
        or sorted(value_columns, key=lambda name: name != "transaction_date")
    )


def dedup_first(
    batch: DataFrame, order: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per transaction id within each ``by`` group. Null ids are treated as a single id.

    Partial aggregation reduces each id to one row per task before the shuffle, however many duplicates it has.
    """
    keys = ["transaction_id", *by]
    value_columns = [name for name in batch.columns if name not in keys]
    first_row = F.expr(
        f"min_by(struct({quote_identifiers(value_columns)}), struct({quote_identifiers(resolve_order_columns(batch, order))}))"
    )
    select_exprs = (
        sql_name(name) if name in keys else f"_first.{sql_name(name)}"
        for name in batch.columns
    )
    return batch.groupBy(*keys).agg(first_row.alias("_first")).selectExpr(*select_exprs)
