"""Backfill jobs that load each selected day as a separate batch, without writing audit rows or alerts."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.columns import coerce_timestamp, require_columns
from tillbook.operators.dedup import dedup_first
from tillbook.operators.filters import filter_date, filter_days
from tillbook.operators.transformation import (
    DEFAULT_OPTIONS,
    TransformedBatch,
    TransformOptions,
    transform_in_stages,
)
from tillbook.runtime.threads import run_concurrently
from tillbook.warehouse import Warehouse, loads

log = logging.getLogger(__name__)


def run_backfill(
    feed: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    day: date | None = None,
    options: TransformOptions = DEFAULT_OPTIONS,
) -> int:
    """Load one day (yesterday by default), refresh its summary and return the number of rows stored.

    Deduplication, imputation and time gaps use only that day's rows. A day without feed rows is a no-op.
    """
    day = day or run_time.date() - timedelta(days=1)
    day_df = filter_date(coerce_timestamp(require_columns(feed)), day)
    if day_df.isEmpty():
        log.info("the feed has nothing for %s", day)
        return 0
    with warehouse.exclusive():
        batch = transform_in_stages(day_df, options)
        return _store(warehouse, batch, batch.rows, run_time)


def run_backfill_range(
    feed: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    first_day: date | None = None,
    last_day: date | None = None,
    options: TransformOptions = DEFAULT_OPTIONS,
) -> int:
    """Backfill a date range (all days by default), equivalent to :func:`run_backfill` on each day in order.

    Runs as a single job regardless of the number of days, because the day is part of every grouping key.
    """
    range_df = filter_days(coerce_timestamp(require_columns(feed)), first_day, last_day)
    with warehouse.exclusive():
        with_batch_day = range_df.withColumn("batch_day", F.to_date("transaction_date"))
        batch = transform_in_stages(with_batch_day, options, by=["batch_day"])
        deduplicated = dedup_first(batch.rows, ["transaction_date"])
        return _store(warehouse, batch, deduplicated, run_time)


def _store(
    warehouse: Warehouse, batch: TransformedBatch, df: DataFrame, run_time: datetime
) -> int:
    warehouse.create_tables()
    stored_count, days = run_concurrently(
        warehouse.spark,
        lambda: loads.load_transformed(
            warehouse, df, run_time, batch.staged.first_rows
        ),
        lambda: loads.get_transaction_dates(batch.staged.first_rows),
    )
    loads.upsert_daily_summary(warehouse, days)
    log.info("backfilled %d rows on %d days", stored_count, len(days))
    return stored_count
