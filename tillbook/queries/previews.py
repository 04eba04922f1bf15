"""Individual steps of the scheduled jobs, for previewing a run's input or output without running the job."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.labels import count_label, format_money
from tillbook.operators import alerts, dedup, filters, joins, summaries
from tillbook.queries.sandbox import EXTRACT_TIME
from tillbook.sources.dataset import Dataset

_TODAY = EXTRACT_TIME.date()
_YESTERDAY = _TODAY - timedelta(days=1)


def filter_recent(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the feed rows that a load at ``run_time`` would process."""
    return filters.filter_recent(Dataset(spark, data_dir).feed(), run_time)


def filter_date(
    spark: SparkSession, data_dir: str, day: date = _YESTERDAY
) -> DataFrame:
    """Return the feed rows that a backfill of ``day`` would process."""
    return filters.filter_date(Dataset(spark, data_dir).feed(), day)


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first row for each transaction ID unchanged."""
    return dedup.dedup_first(Dataset(spark, data_dir).feed())


def new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first feed row for each transaction ID that is not yet in the warehouse."""
    dataset = Dataset(spark, data_dir)
    feed = dataset.feed()
    return joins.new_rows_only(dedup.dedup_first(feed), dataset.stored(), feed)


def touched_dates(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the summary dates that a load at ``run_time`` could affect."""
    return summaries.get_affected_dates(filter_recent(spark, data_dir, run_time))


def alert_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored rows that match the alert rule, including those that already have an alert."""
    return alerts.alert_candidates(Dataset(spark, data_dir).stored(), "transaction_key")


def daily_report(spark: SparkSession, data_dir: str, day: date = _TODAY) -> DataFrame:
    """Build one day's report with display labels from the stored rows, since the saved summary may be stale."""
    fresh_summary = summaries.daily_summary(
        filters.filter_date(Dataset(spark, data_dir).stored(), day)
    )
    labels = {
        "count_label": count_label("total_transactions"),
        "amount_label": format_money("total_amount"),
    }
    return summaries.daily_report(fresh_summary, day).withColumns(labels)
