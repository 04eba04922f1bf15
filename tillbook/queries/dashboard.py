"""Dashboard queries over stored transactions from 30 days before ``run_date`` onwards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.filters import filter_report_window
from tillbook.plans.dashboard import main_figures, publish_dashboard
from tillbook.queries.sandbox import EXTRACT_TIME
from tillbook.reports import panels
from tillbook.reports.cells import as_cells
from tillbook.runtime.staging import staging_folder
from tillbook.sources.dataset import Dataset

RUN_DATE = EXTRACT_TIME.date()


def _load_report_cells(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    return as_cells(filter_report_window(Dataset(spark, data_dir).stored(), run_date))


def dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    report_folder: str | None = None,
) -> DataFrame:
    """Publish the ten panels and the headline KPIs, and return the key metrics from the published tables."""
    report_folder = report_folder or staging_folder(spark, "dashboard")
    return main_figures(
        publish_dashboard(Dataset(spark, data_dir), run_date, report_folder)
    )


def analytics_view(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the dashboard base table: each transaction joined to its stored daily summary."""
    data = Dataset(spark, data_dir)
    return panels.analytics_view(data.stored(), data.summaries(), run_date)


def daily_volume(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Trend panel: the total amount per day."""
    return panels.daily_volume(_load_report_cells(spark, data_dir, run_date))


def type_distribution(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Trend panel: the number and percentage of transactions per type."""
    return panels.type_distribution(_load_report_cells(spark, data_dir, run_date))


def hourly_pattern(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Trend panel: the number of transactions per hour of the day."""
    return panels.hourly_pattern(_load_report_cells(spark, data_dir, run_date))


def risk_distribution(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Trend panel: the number of transactions per risk band."""
    return panels.risk_distribution(_load_report_cells(spark, data_dir, run_date))


def high_risk_by_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fraud panel: the number of high-risk transactions per day."""
    return panels.high_risk_by_day(_load_report_cells(spark, data_dir, run_date))


def amount_vs_risk(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fraud panel: the number of transactions per amount bin and risk score."""
    return panels.amount_vs_risk(_load_report_cells(spark, data_dir, run_date))


def volume_distribution(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Segmentation panel: the number of transactions per amount band."""
    return panels.volume_distribution(_load_report_cells(spark, data_dir, run_date))


def channel_distribution(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Segmentation panel: the number and percentage of transactions per channel."""
    return panels.channel_distribution(_load_report_cells(spark, data_dir, run_date))


def top_locations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Segmentation panel: the top ten locations by transaction count."""
    return panels.top_locations(_load_report_cells(spark, data_dir, run_date))


def amount_box_stats(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Segmentation panel: box-plot statistics of the amount per category."""
    return panels.amount_box_stats(_load_report_cells(spark, data_dir, run_date))


def amount_outliers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return transactions whose amount is outside their category's IQR fences."""
    return panels.amount_outliers(_load_report_cells(spark, data_dir, run_date))


def headline_kpis(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the headline KPIs with their display labels."""
    cells = _load_report_cells(spark, data_dir, run_date)
    return panels.headline_kpis(by_type=cells, by_hour=cells, by_location=cells)
