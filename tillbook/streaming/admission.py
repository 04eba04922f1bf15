"""Validation rules for streamed feed rows. Lateness depends on a row's own arrival time, never on other rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import rules

# Columns required to validate rows and deduplicate them by ID.
ADMISSION_COLUMNS = ("transaction_id", "feed_seq", "transaction_date", "arrived_at")


def is_too_late() -> Column:
    """Return a predicate for rows that arrived more than ``RECENT_DAYS`` days late; only a backfill can load them."""
    return F.col("transaction_date") < F.col("arrived_at") - timedelta(
        days=rules.RECENT_DAYS
    )


def _rejection_reason() -> Column:
    return (
        F.when(F.isnull("transaction_id"), "without_id")
        .when(F.isnull("transaction_date"), "undated")
        .when(is_too_late(), "too_late")
    )


def accepted(batch: DataFrame) -> DataFrame:
    """Return the rows that have an ID and a date and are within the lateness threshold."""
    return batch.filter(_rejection_reason().isNull())


def get_rejected_rows(batch: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their rejection ``reason``."""
    return batch.withColumn("reason", _rejection_reason()).filter("reason IS NOT NULL")


def drop_negative_amounts(df: DataFrame) -> DataFrame:
    """Drop rows with a negative amount, keeping null amounts."""
    return df.filter("amount IS NULL OR amount >= 0")
