"""Reports over the full history: senders, regions, service levels and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import sketches
from tillbook.reports import operations, segmentation
from tillbook.reports.clustering import segment_senders
from tillbook.runtime.staging import staging_folder
from tillbook.sources.dataset import Dataset


def sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one behavioural profile per sender."""
    return segmentation.sender_profiles(Dataset(spark, data_dir).stored())


def sender_segments(
    spark: SparkSession, data_dir: str, centres_folder: str | None = None
) -> DataFrame:
    """Cluster senders into five segments, write the cluster centres and sizes, and return the assignments."""
    centres_folder = centres_folder or staging_folder(spark, "segments")
    return segment_senders(Dataset(spark, data_dir).stored(), centres_folder).members


def region_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, fees and senders by region, category and day, with subtotals and a grand total."""
    dataset = Dataset(spark, data_dir)
    return segmentation.region_category_rollup(dataset.stored(), dataset.regions())


def top_merchants_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants in each region by completed payment value."""
    dataset = Dataset(spark, data_dir)
    return segmentation.top_merchants_by_region(dataset.stored(), dataset.regions())


def channel_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's hourly failure rate with its trailing 24-hour baseline to detect outages."""
    return operations.channel_failure_rates(Dataset(spark, data_dir).stored())


def load_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion latency statistics per load day."""
    return operations.load_lag_by_day(Dataset(spark, data_dir).stored())


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for the raw feed's risk scores."""
    return operations.describe_scores(Dataset(spark, data_dir).feed())


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active senders for each day."""
    return sketches.estimate_active_senders(Dataset(spark, data_dir).stored())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of the amount per category."""
    return sketches.estimate_amount_quantiles(Dataset(spark, data_dir).stored())


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's heavy-hitter senders, receivers and merchants, which determine the imputed modes."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).feed())
