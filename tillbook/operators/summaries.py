"""Summary metrics that loads maintain and report: daily aggregates, run statistics and data freshness."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.functions import money
from tillbook.functions.classify import is_completed, is_failed, is_high_risk
from tillbook.functions.labels import format_money
from tillbook.operators.filters import filter_loaded_since
from tillbook.schemas import MONEY, MONEY_TOTAL


def daily_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by day. Users are distinct senders; fraud attempts are counted regardless of status."""
    return (
        transactions.filter("transaction_date IS NOT NULL")
        .groupBy(F.to_date("transaction_date").alias("summary_date"))
        .agg(
            F.count("*").alias("total_transactions"),
            F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
            F.sum("fee").cast(MONEY).alias("total_fees"),
            money.mean().alias("avg_transaction_amount"),
            F.max("amount").alias("max_transaction_amount"),
            F.count_distinct("sender_phone").alias("unique_users"),
            F.count_if(is_high_risk()).alias("fraud_attempts"),
            F.count_if(is_completed()).alias("successful_transactions"),
            F.count_if(is_failed()).alias("failed_transactions"),
        )
    )


def get_affected_dates(transactions: DataFrame) -> DataFrame:
    """Return the distinct dates in ``transactions`` as ``summary_date``. Their summaries need refreshing."""
    return (
        transactions.select(F.to_date("transaction_date").alias("summary_date"))
        .dropna()
        .distinct()
    )


def run_summary(cleaned: DataFrame) -> DataFrame:
    """Summarise a cleaned batch in one row: row count, date range, number of types and total amount."""
    return cleaned.agg(
        F.count("*").alias("total_transactions"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count_distinct("transaction_type").alias("transaction_types"),
        money.total().alias("total_amount"),
    ).withColumn("amount_label", format_money("total_amount"))


def freshness(
    transactions: DataFrame, as_of: datetime, max_age: timedelta = rules.FRESHNESS_LIMIT
) -> DataFrame:
    """Return one row with the count, date range and ``is_fresh`` flag for rows loaded since ``as_of - max_age``."""
    return filter_loaded_since(transactions, as_of - max_age).selectExpr(
        "count(*) AS total_records",
        "min(transaction_date) AS earliest_date",
        "max(transaction_date) AS latest_date",
        "count(*) > 0 AS is_fresh",
    )


def daily_report(summaries: DataFrame, report_date: date) -> DataFrame:
    """Select the report metrics for ``report_date`` from the summary table. Returns at most one row."""
    return summaries.filter(F.col("summary_date") == report_date).select(
        "summary_date",
        "total_transactions",
        "total_amount",
        "fraud_attempts",
        "successful_transactions",
        "failed_transactions",
    )
