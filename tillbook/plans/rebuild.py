"""Rebuild the warehouse's transactions from its audit trail."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.clock import instant
from tillbook.operators.cleaning import ValidationMetrics
from tillbook.operators.sieve import Sieve
from tillbook.operators.summaries import daily_summary
from tillbook.operators.transformation import (
    DEFAULT_OPTIONS,
    TransformOptions,
    transform_in_stages,
)
from tillbook.runtime.staging import stage
from tillbook.runtime.threads import run_concurrently
from tillbook.warehouse import Warehouse, loads

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RebuildReport:
    """Validation metrics for the audit trail, with counts of cleaned rows, restored rows and new alerts."""

    validation: ValidationMetrics
    cleaned_rows: int
    restored_rows: int
    new_alerts: int


def min_key_per_id(stored: DataFrame) -> DataFrame:
    """Return the minimum ``transaction_key`` for each id."""
    return stored.groupBy("transaction_id").agg(
        F.min("transaction_key").alias("transaction_key")
    )


def with_previous_keys(
    rebuilt: DataFrame, audit_df: DataFrame, previous: DataFrame
) -> DataFrame:
    """Return the ``rebuilt`` rows whose id is in ``audit_df``, with ``earlier_key`` added.

    ``earlier_key`` is the id's minimum key in ``previous``, or null if it has none. A first pass over ids and keys
    finds the rows that are unaudited or lack that key; only those rows are shuffled with all their columns.
    """
    on = "transaction_id"
    columns = ("transaction_id", "earlier_key")
    with_id = rebuilt.filter(F.isnotnull(on))
    joined = with_id.join(
        min_key_per_id(previous).toDF(*columns).join(audit_df, on, "left_semi"),
        on,
        "left",
    )
    mismatches = Sieve.of(
        joined.filter("earlier_key IS NULL OR NOT earlier_key <=> transaction_key"), on
    )
    same = mismatches.held_back(with_id, on).withColumn(
        "earlier_key", F.col("transaction_key")
    )
    to_check = mismatches.passing(with_id, on).join(
        mismatches.passing(audit_df, on), on, "left_semi"
    )
    return same.unionByName(
        to_check.join(
            min_key_per_id(mismatches.passing(previous, on)).toDF(*columns), on, "left"
        )
    )


def run_rebuild(
    warehouse: Warehouse,
    run_time: datetime,
    options: TransformOptions = DEFAULT_OPTIONS,
) -> RebuildReport:
    """Reprocess the audit trail as one batch and replace the stored rows of every audited id.

    This restores missing transactions, reverts modified ones and removes duplicates. Each id keeps its minimum key,
    and unaudited rows and existing alerts are preserved. Summaries are recomputed for every day with rows, and
    missing alerts are created. Rerunning with the same ``run_time`` is idempotent and completes an interrupted run.
    """
    table = warehouse.transactions
    with warehouse.exclusive():
        raw_df = warehouse.raw.read()
        stored = table.read()
        batch = transform_in_stages(
            raw_df,
            replace(options, order=["transaction_id"]),
            per_id=min_key_per_id(stored),
        )
        rebuilt = stage(
            batch.rows.withColumn("load_timestamp", instant(run_time)),
            "rebuilt",
            compact=True,
        )
        superseded = stored.join(raw_df, "transaction_id", "left_semi").select(
            "transaction_key", "transaction_date"
        )

        table.replace_rows(
            stage(superseded, "superseded"),
            rebuilt.filter("transaction_key IS NOT NULL"),
        )
        restored_count = table.append(
            rebuilt.filter("transaction_key IS NULL").drop("transaction_key")
        )
        new_alert_count, _ = run_concurrently(
            warehouse.spark,
            lambda: loads.load_alerts(warehouse),
            lambda: warehouse.summaries.overwrite(daily_summary(table.read())),
        )
    report = RebuildReport(
        batch.staged.validation,
        batch.cleaned.rows_after,
        restored_count,
        new_alert_count,
    )
    log.info("%s", report)
    return report
