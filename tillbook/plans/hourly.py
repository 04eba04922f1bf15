"""Hourly pipeline: load the recent feed, check data freshness and report on the current day."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.errors import StaleWarehouseError
from tillbook.operators.summaries import daily_report, freshness
from tillbook.operators.transformation import DEFAULT_OPTIONS, TransformOptions
from tillbook.plans.recent import run_recent
from tillbook.warehouse import Warehouse, WarehouseReader
from tillbook.warehouse.layout import TRANSACTIONS

log = logging.getLogger(__name__)


def check_freshness(warehouse: WarehouseReader, as_of: datetime) -> Row:
    """Return the freshness metrics at ``as_of``, or raise if nothing was loaded within the freshness limit."""
    return _require_fresh(freshness(warehouse.read(TRANSACTIONS.name), as_of), as_of)


def status_report(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return one row of freshness metrics and daily report columns; the latter are null if the day has no summary."""
    day = as_of.date()
    daily_metrics = (
        daily_report(warehouse.summaries.read([day]), day)
        .select(F.struct("*"))
        .scalar()
    )
    freshness_df = freshness(warehouse.transactions.read(), as_of)
    return freshness_df.withColumn("today", daily_metrics).select(
        *freshness_df.columns, "today.*"
    )


def run_hourly(
    feed: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    options: TransformOptions = DEFAULT_OPTIONS,
) -> Row:
    """Run the pipeline and return its :func:`status_report`. A failed stage stops all downstream stages.

    A retry with the same ``run_time`` returns the same report. Concurrent runs are rejected.
    """
    with warehouse.exclusive():
        run_recent(feed, warehouse, run_time, options=options)
        report = _require_fresh(status_report(warehouse, run_time), run_time)
    if report.summary_date is None:
        log.warning("there is no summary for %s", run_time.date())
    return report


def _require_fresh(metrics: DataFrame, as_of: datetime) -> Row:
    (row,) = metrics.collect()
    if not row.is_fresh:
        raise StaleWarehouseError(
            f"nothing was loaded since {as_of - rules.FRESHNESS_LIMIT}"
        )
    log.info("%s", row)
    return row
