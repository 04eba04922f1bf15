"""Idempotent maintenance jobs that correct existing warehouse data."""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField, StructType

from tillbook import schemas
from tillbook.operators.alerts import apply_changes, latest_changes, unusable_reviews
from tillbook.operators.filters import filter_dates, filter_loaded_since
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.reconciliation import find_duplicate_rows
from tillbook.operators.summaries import daily_summary
from tillbook.runtime.staging import stage_and_count
from tillbook.runtime.threads import run_concurrently
from tillbook.sources.folders import overwrite_folder
from tillbook.warehouse import Warehouse, loads
from tillbook.warehouse.table import Table, TableSpec

log = logging.getLogger(__name__)

_REMOVED_DUPLICATES = TableSpec(
    "removed_copies",
    StructType(
        [
            *schemas.STORED,
            StructField("kept_key", schemas.BIGINT),
            StructField("same_values", BooleanType()),
        ]
    ),
    key="transaction_key",
    partition_column="transaction_month",
    partition_date="trunc(to_date(transaction_date), 'month')",
    lanes=16,
)
_APPLIED_REVIEWS = TableSpec(
    "applied_reviews",
    schemas.ALERT_REVIEW,
    key="review_id",
    partition_column="review_month",
    partition_date="trunc(to_date(reviewed_at), 'month')",
)


def refresh_summaries(
    warehouse: Warehouse, loaded_since: datetime, stored: DataFrame | None = None
) -> list[date]:
    """Recompute summaries only for days with rows loaded at or after ``loaded_since``, and return those days.

    Pass ``stored`` to summarise external transactions instead of the warehouse's own.
    """
    with warehouse.exclusive():
        stored = warehouse.transactions.read() if stored is None else stored
        days = loads.get_transaction_dates(filter_loaded_since(stored, loaded_since))
        warehouse.summaries.overwrite(daily_summary(filter_dates(stored, days)))
    log.info("refreshed the summaries of %d days", len(days))
    return days


def compact_daily_partitions(warehouse: Warehouse, days: Collection[date]) -> None:
    """Compact the transaction partitions for ``days`` into a few large files. Best run after late data has arrived."""
    with warehouse.exclusive():
        warehouse.transactions.overwrite(warehouse.transactions.read(days))


def merge_reviews(warehouse: Warehouse, reviews: DataFrame, run_time: datetime) -> int:
    """Merge the latest analyst changes into the alerts and return the number of alerts updated.

    Applied reviews are kept in a history table, so a late-arriving review cannot overwrite a newer decision.
    """
    history = Table(warehouse.folder, _APPLIED_REVIEWS)
    with warehouse.exclusive():
        alerts = warehouse.alerts.read()
        valid_reviews = reviews.filter("reviewed_at IS NOT NULL").join(
            alerts, "alert_id", "left_semi"
        )
        history.create()
        history.append_missing(valid_reviews.dropDuplicates(["review_id"]))
        affected_alert_reviews = history.read().join(
            reviews.select("alert_id").distinct(), "alert_id", "left_semi"
        )
        (updated_alerts, updated_count), rejected_count = run_concurrently(
            warehouse.spark,
            lambda: stage_and_count(
                apply_changes(alerts, latest_changes(affected_alert_reviews)), "alerts"
            ),
            lambda: overwrite_folder(
                unusable_reviews(reviews, alerts),
                warehouse.set_aside_folder("reviews", run_time),
            ),
        )
        warehouse.alerts.replace_rows(updated_alerts, updated_alerts)
    log.info(
        "updated %d alerts and set aside %d unusable reviews",
        updated_count,
        rejected_count,
    )
    return updated_count


def removed_copies(warehouse: Warehouse) -> Table:
    """Return the quarantine table for rows deleted by :func:`remove_duplicate_loads`."""
    return Table(warehouse.folder / "set_aside", _REMOVED_DUPLICATES)


def remove_duplicate_loads(warehouse: Warehouse) -> int:
    """Keep only the first stored row of each id, correct the summaries and return the number of duplicates removed."""
    table = warehouse.transactions
    quarantine_table = removed_copies(warehouse)
    with warehouse.exclusive():
        quarantine_table.create()
        duplicates, removed_count = stage_and_count(
            find_duplicate_rows(table.read().to(schemas.STORED)), "copies"
        )
        partitions = table.partitions_of(duplicates)
        deduplicated = table.read(partitions).join(
            broadcast_if_small(duplicates.select("transaction_key")),
            "transaction_key",
            "left_anti",
        )
        run_concurrently(
            warehouse.spark,
            lambda: quarantine_table.append_missing(duplicates),
            lambda: warehouse.summaries.overwrite(
                daily_summary(deduplicated), partitions - {None}
            ),
        )
        # Delete the duplicates last, so a retry after a failure finds them again and repeats the steps above.
        table.replace_rows(duplicates)
    log.info("removed %d copies from %d days", removed_count, len(partitions))
    return removed_count
