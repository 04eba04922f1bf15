"""Validate, clean and enrich the feed as a single batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators import cleaning, quality, summaries
from tillbook.operators.dedup import dedup_first
from tillbook.operators.enrichment import enrich
from tillbook.operators.filters import filter_recent
from tillbook.operators.imputation import imputation_report, impute_median
from tillbook.operators.transformation import transform
from tillbook.queries.sandbox import EXTRACT_TIME, get_transform_options
from tillbook.runtime.staging import stage
from tillbook.sources.dataset import Dataset


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, column types, duplicate ids and negative amounts in the raw feed."""
    return quality.validate(Dataset(spark, data_dir).feed())


def resent_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's duplicate ids and any conflicts that keeping only the first row would hide."""
    return quality.find_duplicate_ids(Dataset(spark, data_dir).feed())


def column_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that a database would reject for exceeding the declared column widths."""
    return quality.find_overlong_values(Dataset(spark, data_dir).feed(), ["feed_seq"])


def category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows whose category differs from the one expected for their transaction type."""
    dataset = Dataset(spark, data_dir)
    feed_categories = dataset.feed().select("feed_seq", "transaction_type", "category")
    return quality.find_category_mismatches(feed_categories, dataset.categories())


def clean_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by id, impute missing values, drop negative amounts and clamp scores."""
    return cleaning.clean(Dataset(spark, data_dir).feed()).selectExpr(
        "feed_seq", *schemas.TRANSACTION_COLUMNS
    )


def batch_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the medians and modes imputed when cleaning the feed, and how many nulls each replaces."""
    return imputation_report(
        cleaning.stage_batch(Dataset(spark, data_dir).feed()).first_rows
    )


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id's first amount and fee, with nulls flagged and imputed using single-pass approximate medians."""
    amounts = (
        Dataset(spark, data_dir)
        .feed()
        .select("feed_seq", "transaction_id", "amount", "fee")
    )
    deduplicated = stage(dedup_first(amounts), "first-rows")
    flagged = deduplicated.selectExpr(
        "*", "amount IS NULL AS amount_was_null", "fee IS NULL AS fee_was_null"
    )
    return impute_median(flagged, approximate=True)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that cleaning keeps, drops, imputes and clamps, per arrival day."""
    return cleaning.audit_cleaning(Dataset(spark, data_dir).feed())


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar, size, risk, region and velocity features for every stored transaction."""
    dataset = Dataset(spark, data_dir)
    return enrich(dataset.stored(), regions=dataset.regions()).selectExpr(
        "transaction_key",
        "date_part_date",
        "year",
        "month",
        "day_of_week",
        "hour_of_day",
        "is_weekend",
        "transaction_volume_category",
        "fraud_category",
        "sender_region",
        "receiver_region",
        "time_since_prev_transaction",
        "is_suspicious_velocity",
    )


def transform_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean and enrich the full feed, and conform it to the warehouse schema."""
    dataset = Dataset(spark, data_dir)
    return transform(dataset.feed(), get_transform_options(dataset))


def feed_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily volume, fees, senders and fraud attempts directly from the cleaned feed."""
    return summaries.daily_summary(cleaning.clean(Dataset(spark, data_dir).feed()))


def run_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Summarise a load of the recent feed: row counts, time range, number of types and total value."""
    input_columns = (
        "feed_seq",
        "transaction_id",
        "transaction_date",
        "transaction_type",
        "amount",
    )
    recent = filter_recent(Dataset(spark, data_dir).feed(), run_time).select(
        *input_columns
    )
    extracted_rows = recent.select(F.count("*")).scalar().alias("extracted_rows")
    return summaries.run_summary(cleaning.clean(recent)).select(extracted_rows, "*")
