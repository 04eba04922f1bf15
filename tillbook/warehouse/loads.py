"""Idempotent write steps for warehouse loads.

Each step checks storage for what is still missing, so repeating it has no effect and an
interrupted run can be completed by rerunning it.
"""

import logging
from collections.abc import Collection
from contextlib import nullcontext
from datetime import date, datetime

from pyspark.sql import Column, DataFrame

from tillbook.functions.clock import instant
from tillbook.operators.alerts import alert_candidates, due_alerts
from tillbook.operators.columns import coerce_types, require_columns
from tillbook.operators.dedup import dedup_first
from tillbook.operators.joins import new_rows_only
from tillbook.operators.summaries import daily_summary, get_affected_dates
from tillbook.runtime.threads import run_concurrently
from tillbook.sources.folders import overwrite_folder
from tillbook.warehouse.layout import Warehouse
from tillbook.warehouse.table import Table

log = logging.getLogger(__name__)

ALERT_SEARCH = "alert_search"


def quarantine_rows_without_id(
    warehouse: Warehouse, batch_df: DataFrame, run_time: datetime
) -> int:
    """Quarantine rows with a null ``transaction_id``, which no table accepts, and return the row count."""
    folder = warehouse.set_aside_folder("without_id", run_time)
    return overwrite_folder(batch_df.filter("transaction_id IS NULL"), folder)


def get_existing_ids(warehouse: Warehouse, batch_df: DataFrame) -> dict[str, DataFrame]:
    """Look up the batch's IDs in the transaction and raw tables, as ``new_to`` for ``to_store`` and ``to_audit``."""
    transformed_ids_df, raw_ids_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.transactions.stored_ids(batch_df),
        lambda: warehouse.raw.stored_ids(batch_df),
    )
    return {"to_store": transformed_ids_df, "to_audit": raw_ids_df}


def append_new_ids(
    table: Table, df: DataFrame, load_time: Column, batch_df: DataFrame | None = None
) -> int:
    """Append rows whose ID is not yet in ``table`` and return the row count. Expects one row per ID.

    If ``df`` is expensive to compute, pass the batch it was derived from as ``batch_df``.
    """
    timestamped_df = df.drop("transaction_key").withColumn("load_timestamp", load_time)
    if table.is_empty():
        return table.append(timestamped_df.filter("transaction_id IS NOT NULL"))
    return table.append(
        new_rows_only(
            timestamped_df,
            table.stored_ids(df if batch_df is None else batch_df),
            batch_df,
        )
    )


def load_raw(
    warehouse: Warehouse,
    batch_df: DataFrame,
    load_time: datetime,
    *,
    strict: bool = False
) -> int:
    """Deduplicate a batch by ID, append its new rows to the raw table and return the number inserted.

    With ``strict``, reject the whole batch if an ID is duplicated within it or already exists in the table.
    """
    typed_df = coerce_types(require_columns(batch_df))
    with warehouse.exclusive():
        if strict:
            warehouse.raw.check_new_keys(typed_df.filter("transaction_id IS NOT NULL"))
        inserted_count, quarantined_count = run_concurrently(
            warehouse.spark,
            lambda: append_new_ids(
                warehouse.raw, dedup_first(typed_df), instant(load_time), typed_df
            ),
            lambda: quarantine_rows_without_id(warehouse, batch_df, load_time),
        )
    log.info(
        "audited %d rows and set aside %d without an id",
        inserted_count,
        quarantined_count,
    )
    return inserted_count


def load_transformed(
    warehouse: Warehouse,
    transformed_df: DataFrame,
    load_time: datetime,
    batch_df: DataFrame | None = None,
) -> int:
    """Append transformed rows with new IDs, assigning new surrogate keys, and return the number inserted."""
    with warehouse.exclusive():
        return append_new_ids(
            warehouse.transactions, transformed_df, instant(load_time), batch_df
        )


def get_transaction_dates(transactions_df: DataFrame) -> list[date]:
    """Return the sorted distinct transaction dates. With one row per day, the result is safe to collect."""
    return sorted(
        row.summary_date for row in get_affected_dates(transactions_df).collect()
    )


def upsert_daily_summary(warehouse: Warehouse, dates: Collection[date]) -> None:
    """Recompute the summaries for ``dates`` from all their stored rows. Dates without rows are left unchanged."""
    if not dates:
        return
    with warehouse.exclusive():
        warehouse.summaries.overwrite(daily_summary(warehouse.transactions.read(dates)))


def load_alerts(warehouse: Warehouse, transactions_df: DataFrame | None = None) -> int:
    """Open an alert for each qualifying transaction that has none in any status, and return the number opened.

    Without ``transactions_df``, process the table incrementally, reading only rows written since the last such call.
    """
    source = (
        warehouse.transactions.unread(ALERT_SEARCH)
        if transactions_df is None
        else nullcontext(transactions_df)
    )
    with warehouse.exclusive(), source as df:
        candidates_df = alert_candidates(df)
        alerted_ids_df = warehouse.alerts.stored_ids(candidates_df)
        return warehouse.alerts.append(
            new_rows_only(due_alerts(df), alerted_ids_df, candidates_df)
        )
