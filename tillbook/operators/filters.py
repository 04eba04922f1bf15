"""Time range filters. Each compares a bare column with literals to allow predicate pushdown."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.functions.clock import instant, start_of_day


def filter_recent(
    df: DataFrame, as_of: datetime, days: int = rules.RECENT_DAYS
) -> DataFrame:
    """Return rows dated at or after ``as_of`` minus ``days``. Future dates are kept; null dates are dropped."""
    return df.filter(F.col("transaction_date") >= instant(as_of - timedelta(days=days)))


def filter_days(
    df: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Return rows with a non-null date from ``start_date`` to ``end_date`` inclusive. None means unbounded."""
    timestamp = F.col("transaction_date")
    df = df.filter(timestamp.isNotNull())
    if start_date is not None:
        df = df.filter(timestamp >= start_of_day(start_date))
    if end_date is not None:
        df = df.filter(timestamp <= instant(datetime.combine(end_date, time.max)))
    return df


def filter_date(df: DataFrame, day: date) -> DataFrame:
    """Return rows dated on the given calendar day."""
    return filter_days(df, day, day)


def filter_dates(df: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return rows dated on any of ``dates``."""
    if "date_part_date" in df.columns:
        return df.filter(F.col("date_part_date").isin(list(dates)))
    in_range = filter_days(df, min(dates, default=None), max(dates, default=None))
    return in_range.filter(F.to_date("transaction_date").isin(list(dates)))


def expand_with_lookback_days(dates: Collection[date], lookback_days: int) -> set[date]:
    """Return ``dates`` plus the ``lookback_days`` days before each, clamped to ``date.min``."""
    return {
        date.fromordinal(max(day.toordinal() - offset, 1))
        for day in dates
        for offset in range(lookback_days + 1)
    }


def filter_report_window(
    df: DataFrame, run_date: date, days: int = rules.REPORT_DAYS
) -> DataFrame:
    """Return rows dated on or after ``run_date`` minus ``days``, adding ``date_part_date`` if it is missing."""
    start_date = run_date - timedelta(days=days)
    if "date_part_date" in df.columns:
        # The warehouse is partitioned by this column, so partition pruning skips older days.
        return df.filter(F.col("date_part_date") >= start_date)
    return filter_days(df, start_date).withColumn(
        "date_part_date", F.to_date("transaction_date")
    )


def filter_loaded_since(df: DataFrame, since: datetime) -> DataFrame:
    """Return rows loaded into the warehouse at or after ``since``."""
    return df.filter(F.col("load_timestamp") >= instant(since))
