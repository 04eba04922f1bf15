"""Warehouse load jobs, each returning the rows it wrote or a summary of them."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.clock import instant
from tillbook.plans.backfill import run_backfill, run_backfill_range
from tillbook.plans.hourly import run_hourly, status_report
from tillbook.plans.rebuild import run_rebuild, with_previous_keys
from tillbook.plans.recent import run_csv, run_recent, store_recent
from tillbook.queries.sandbox import (
    EXTRACT_TIME,
    Sandbox,
    get_transform_options,
    with_daily_total,
)
from tillbook.runtime.staging import staging_folder
from tillbook.sources.dataset import Dataset
from tillbook.warehouse import Warehouse, loads
from tillbook.warehouse.layout import ALERTS, RAW, SUMMARIES, TABLE_NAMES, TRANSACTIONS
from tillbook.warehouse.table import Table

# One run, an outage of almost four days, and two runs an hour apart.
RUN_TIMES = (
    EXTRACT_TIME - timedelta(days=4),
    EXTRACT_TIME - timedelta(hours=1),
    EXTRACT_TIME,
)


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from the export and return per-table stats. Setup runs twice to exercise idempotency."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, staging_folder(spark, "warehouse"))
    exported_tables = {name: data.read(name) for name in TABLE_NAMES}
    warehouse.set_up(exported_tables)
    warehouse.set_up(exported_tables)
    return reduce(DataFrame.union, map(_table_stats, warehouse.tables))


def csv_to_warehouse_run(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Load the CSVs into an empty warehouse and return daily summaries with raw row, velocity flag and alert counts."""
    data = Dataset(spark, data_dir)
    warehouse = Sandbox(data)
    run_csv(data.csv_lines(), warehouse, run_time, options=get_transform_options(data))
    return _with_daily_counts(
        warehouse.summaries.read(),
        raw_rows=warehouse.raw.read().select("transaction_date"),
        velocity_flags=warehouse.transactions.read()
        .filter("is_suspicious_velocity = 1")
        .select("transaction_date"),
        alert_count=warehouse.alerts.read().select("alert_timestamp"),
    )


def recent_etl_run(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Merge the recent feed into the exported warehouse and return the inserted transactions."""
    data = Dataset(spark, data_dir)
    warehouse = _exported_warehouse(data)
    run_recent(data.feed(), warehouse, run_time, options=get_transform_options(data))
    return warehouse.written(TRANSACTIONS)


def scheduled_hourly_run(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Run the hourly pipeline on the exported warehouse and return freshness metrics and the run date's summary."""
    data = Dataset(spark, data_dir)
    warehouse = _exported_warehouse(data)
    run_hourly(data.feed(), warehouse, run_time, get_transform_options(data))
    return status_report(warehouse, run_time).drop("is_fresh")


def successive_runs(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Incrementally load a new warehouse with the rows received by each run time and return its transactions."""
    data = Dataset(spark, data_dir)
    feed, warehouse = data.feed(), Sandbox(data)
    for run_time in run_times:
        available_feed = feed.filter(F.col("arrived_at") <= instant(run_time))
        run_recent(
            available_feed, warehouse, run_time, options=get_transform_options(data)
        )
    return warehouse.transactions.read()


def resume_stopped_run(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Stop a load after it writes transactions, rerun it, and return daily summaries with new alert counts."""
    data = Dataset(spark, data_dir)
    feed = data.feed()
    warehouse = _exported_warehouse(data)
    store_recent(feed, warehouse, run_time, options=get_transform_options(data))
    run_recent(feed, warehouse, run_time, options=get_transform_options(data))
    new_alerts = warehouse.alerts.read().filter(_is_new_alert(data))
    return _with_daily_counts(
        warehouse.summaries.read(), new_alerts=new_alerts.select("alert_timestamp")
    )


def backfill_day(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = EXTRACT_TIME,
    day: date | None = None,
) -> DataFrame:
    """Backfill one day (yesterday by default) and return the inserted transactions."""
    data = Dataset(spark, data_dir)
    warehouse = Sandbox(data, layered=[TRANSACTIONS, SUMMARIES])
    run_backfill(data.feed(), warehouse, run_time, day, get_transform_options(data))
    return warehouse.written(TRANSACTIONS)


def backfill_all_days(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Backfill every day of the feed in one job and return the inserted transactions."""
    data = Dataset(spark, data_dir)
    warehouse = Sandbox(data, layered=[TRANSACTIONS, SUMMARIES])
    run_backfill_range(
        data.feed(), warehouse, run_time, options=get_transform_options(data)
    )
    return warehouse.written(TRANSACTIONS).to(schemas.TRANSFORMED)


def load_raw_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Append raw feed rows with new transaction IDs to the exported audit table and return the full table."""
    data = Dataset(spark, data_dir)
    warehouse = Sandbox(data, layered=[RAW])
    loads.load_raw(warehouse, data.feed(), run_time)
    return warehouse.raw.read()


def load_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create missing alerts for stored transactions and return all alerts with an ``is_new`` flag."""
    data = Dataset(spark, data_dir)
    warehouse = Sandbox(data, copied=[ALERTS])
    loads.load_alerts(warehouse, data.stored())
    return warehouse.alerts.read().withColumn("is_new", _is_new_alert(data))


def rebuild_from_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Rebuild transactions from the audit table and return them with their ``earlier_key`` and daily total."""
    data = Dataset(spark, data_dir)
    warehouse = _exported_warehouse(data)
    run_rebuild(warehouse, run_time, get_transform_options(data))
    rebuilt = with_previous_keys(
        warehouse.transactions.read(), warehouse.raw.read(), data.stored()
    )
    return with_daily_total(
        rebuilt.select(*TRANSACTIONS.schema.names, "earlier_key"), warehouse
    )


def _exported_warehouse(data: Dataset) -> Sandbox:
    return Sandbox(data, layered=[RAW, TRANSACTIONS, ALERTS, SUMMARIES])


def _is_new_alert(data: Dataset) -> Column:
    """Return a predicate for alerts added since the export. Generated IDs always exceed existing ones."""
    return F.coalesce(
        F.col("alert_id") > data.alerts().select(F.max("alert_id")).scalar(),
        F.lit(True),
    )


def _table_stats(table: Table) -> DataFrame:
    columns = table.stored_columns()
    return table.read().selectExpr(
        f"'{table.spec.name}' AS table_name",
        f"{len(columns)} AS column_count",
        "count(*) AS row_count",
        f"{' + '.join(f'count_if({name} IS NULL)' for name in columns)} AS null_cells",
    )


def _with_daily_counts(summaries: DataFrame, **timestamp_dfs: DataFrame) -> DataFrame:
    """Join the daily row count of each single-column timestamp DataFrame to ``summaries``, named by its keyword."""
    for name, df in timestamp_dfs.items():
        counts = df.groupBy(F.to_date(df.columns[0]).alias("summary_date")).agg(
            F.count("*").alias(name)
        )
        summaries = summaries.join(counts, "summary_date", "left")
    return summaries.fillna(0, list(timestamp_dfs))
