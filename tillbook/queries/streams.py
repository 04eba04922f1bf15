"""Streaming jobs run against a replay of the feed. Each stops mid-stream, resumes, and returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries.sandbox import Sandbox
from tillbook.runtime.staging import staging_folder
from tillbook.sources.dataset import Dataset
from tillbook.streaming.ingest import AuditStream, WarehouseStream
from tillbook.streaming.live_flags import AlertStream, VelocityStream
from tillbook.streaming.live_totals import (
    DailySummaryStream,
    FeedQualityStream,
    HourlyVolumeStream,
)
from tillbook.warehouse.layout import RAW


def stream_ingest_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an empty warehouse and return the stored transactions with a ``has_alert`` flag."""
    dataset = Dataset(spark, data_dir)
    warehouse = Sandbox(dataset)
    WarehouseStream(
        warehouse, staging_folder(spark, "stream"), dataset.regions()
    ).replay(dataset.feed())
    alerts = warehouse.alerts.read().select("transaction_id", "alert_id")
    return (
        warehouse.transactions.read()
        .join(alerts, "transaction_id", "left")
        .selectExpr(
            "transaction_id",
            "transaction_date",
            "date_part_date",
            "hour_of_day",
            "fraud_risk_score",
            "fraud_category",
            "sender_phone",
            "amount",
            "status",
            "is_suspicious_velocity",
            "alert_id IS NOT NULL AS has_alert",
        )
    )


def stream_raw_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the exported audit trail and return the appended rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Sandbox(dataset, layered=[RAW])
    AuditStream(warehouse, staging_folder(spark, "stream")).replay(dataset.feed())
    return warehouse.written(RAW)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily summaries from the stream, updating a day's summary when late data arrives."""
    job = DailySummaryStream(spark, staging_folder(spark, "stream"))
    job.replay(Dataset(spark, data_dir).feed())
    return job.table.read()


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into transaction count, total amount and high-risk count per hour and category."""
    dataset = Dataset(spark, data_dir)
    job = HourlyVolumeStream(
        spark, staging_folder(spark, "stream"), dataset.categories()
    )
    job.replay(dataset.feed())
    return job.table.read()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid amounts, duplicates and late rows in the stream per arrival hour."""
    job = FeedQualityStream(spark, staging_folder(spark, "stream"))
    job.replay(Dataset(spark, data_dir).feed())
    return job.table.read()


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised as completed high-risk transactions arrive, one per transaction."""
    dataset = Dataset(spark, data_dir)
    job = AlertStream(dataset, staging_folder(spark, "stream"))
    job.replay(dataset.feed())
    return job.table.read()


def stream_velocity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions flagged on arrival for occurring too soon after the sender's previous transaction."""
    job = VelocityStream(spark, staging_folder(spark, "stream"))
    job.replay(Dataset(spark, data_dir).feed())
    return job.table.read()
