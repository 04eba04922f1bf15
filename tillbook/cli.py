"""Command-line interface with one subcommand per job, for use from a scheduler or a shell.

The exit status is 0 on success and 1 if a job rejects its input or a check fails.
"""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook import rules
from tillbook.errors import TillbookError
from tillbook.operators.transformation import TransformOptions
from tillbook.plans import (
    backfill,
    dashboard,
    hourly,
    maintenance,
    publishing,
    rebuild,
    recent,
)
from tillbook.queries import catalog
from tillbook.runtime.session import build_session
from tillbook.sources.dataset import Dataset
from tillbook.sources.folders import overwrite_folder
from tillbook.sources.jdbc import Database, read_jdbc
from tillbook.streaming.ingest import AuditStream, WarehouseStream
from tillbook.streaming.job import StreamJob
from tillbook.streaming.live_flags import AlertStream, VelocityStream
from tillbook.streaming.live_totals import (
    DailySummaryStream,
    FeedQualityStream,
    HourlyVolumeStream,
)
from tillbook.warehouse import Warehouse, loads
from tillbook.warehouse.layout import TABLE_NAMES
from tillbook.warehouse.sql import run_sql

log = logging.getLogger(__name__)

_DATABASE_HELP = (
    'JSON file with the JDBC "url" and, if needed, "properties" and "connections"'
)
_STREAM_JOBS: dict[str, Callable[[Warehouse, str], StreamJob]] = {
    "warehouse": WarehouseStream,
    "audit": AuditStream,
    "alerts": AlertStream,
    "velocity": lambda warehouse, job_dir: VelocityStream(warehouse.spark, job_dir),
    "daily-summary": lambda warehouse, job_dir: DailySummaryStream(
        warehouse.spark, job_dir
    ),
    "hourly-volume": lambda warehouse, job_dir: HourlyVolumeStream(
        warehouse.spark, job_dir
    ),
    "feed-quality": lambda warehouse, job_dir: FeedQualityStream(
        warehouse.spark, job_dir
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(args.log_level)
    try:
        args.run(build_session(f"tillbook {args.command}", args.master), args)
    except TillbookError as error:
        log.error("%s", error)
        return 1
    return 0


def _init_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse tables and optionally seed them from an export."""
    exported_tables = (
        {name: Dataset(spark, args.export).read(name) for name in TABLE_NAMES}
        if args.export
        else {}
    )
    Warehouse(spark, args.warehouse).set_up(exported_tables)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the most recent days of input into all four tables."""
    warehouse = Warehouse(spark, args.warehouse)
    recent.run_recent(
        _read_input(warehouse, args),
        warehouse,
        args.run_time,
        args.days,
        _build_transform_options(spark, args),
    )


def _run_hourly_load(spark: SparkSession, args: Namespace) -> None:
    """Load recent input, fail if the warehouse is stale, and print today's report."""
    warehouse = Warehouse(spark, args.warehouse)
    _print_json(
        hourly.run_hourly(
            _read_input(warehouse, args),
            warehouse,
            args.run_time,
            _build_transform_options(spark, args),
        ).asDict()
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill one day (default: yesterday) and refresh its summary."""
    warehouse = Warehouse(spark, args.warehouse)
    backfill.run_backfill(
        _read_input(warehouse, args),
        warehouse,
        args.run_time,
        args.day,
        _build_transform_options(spark, args),
    )


def _backfill_range(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range (default: all dates) in a single job."""
    warehouse = Warehouse(spark, args.warehouse)
    feed_df = _read_input(warehouse, args)
    options = _build_transform_options(spark, args)
    backfill.run_backfill_range(
        feed_df, warehouse, args.run_time, args.first_day, args.last_day, options
    )


def _check_freshness(spark: SparkSession, args: Namespace) -> None:
    """Fail if nothing was loaded in the last two hours."""
    _print_json(
        hourly.check_freshness(Warehouse(spark, args.warehouse), args.run_time).asDict()
    )


def _refresh_summary(spark: SparkSession, args: Namespace) -> None:
    """Recompute the summary for one day (default: today), or for all days affected by loads since a given time."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.since:
        maintenance.refresh_summaries(warehouse, args.since)
    else:
        loads.upsert_daily_summary(warehouse, [args.day or args.run_time.date()])


def _create_missing_alerts(spark: SparkSession, args: Namespace) -> None:
    """Create missing fraud alerts for stored transactions."""
    _print_json({"new_alerts": loads.load_alerts(Warehouse(spark, args.warehouse))})


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the transactions recorded in the audit trail, preserving their keys and alerts."""
    rebuild.run_rebuild(
        Warehouse(spark, args.warehouse),
        args.run_time,
        _build_transform_options(spark, args),
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the four tables in a SQL database and print control totals for the published data."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.exclusive():
        for column_totals in publishing.publish_tables(
            warehouse, args.database
        ).collect():
            _print_json(column_totals.asDict())


def _merge_reviews(spark: SparkSession, args: Namespace) -> None:
    """Merge analyst reviews into the alerts table."""
    maintenance.merge_reviews(
        Warehouse(spark, args.warehouse),
        spark.read.parquet(args.reviews),
        args.run_time,
    )


def _repair_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate transactions that were loaded more than once."""
    maintenance.remove_duplicate_loads(Warehouse(spark, args.warehouse))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the given daily partitions."""
    maintenance.compact_daily_partitions(Warehouse(spark, args.warehouse), args.days)


def _publish_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard tables and print the headline KPIs."""
    tables = dashboard.publish_dashboard(
        Warehouse(spark, args.warehouse), args.run_time.date(), args.output
    )
    _print_json(tables["headline_kpis"].first().asDict())


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SELECT, INSERT, UPDATE or DELETE against the warehouse tables."""
    result = run_sql(Warehouse(spark, args.warehouse), args.statement, args.parameters)
    if isinstance(result, int):
        _print_json({"rows_affected": result})
    else:
        _write_or_show(result, args.output)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a directory of Parquet files, storing its state and tables in the warehouse directory."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.create_tables()
    job = _STREAM_JOBS[args.job](
        warehouse, (warehouse.folder / "streams" / args.job).uri
    )
    trigger_interval = timedelta(seconds=args.every) if args.every else None
    job.start(args.inbox, trigger_interval).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a directory of extracts."""
    _write_or_show(catalog()[args.name](spark, args.data), args.output)


def _read_input(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.feed:
        return warehouse.spark.read.parquet(args.feed)
    if args.database:
        if not args.query:
            raise TillbookError("--database needs a --query")
        return read_jdbc(warehouse.spark, args.database, args.query)
    return recent.csv_feed(args.csv, warehouse, args.run_time, strict=args.strict)


def _build_transform_options(spark: SparkSession, args: Namespace) -> TransformOptions:
    regions_df = spark.read.parquet(args.regions) if args.regions else None
    return TransformOptions(
        regions_df,
        getattr(args, "order_by", None),
        args.keep_nulls,
        args.approximate_medians,
    )


def _load_database_config(file: str) -> Database:
    # Read from a file to keep passwords out of the process list.
    return Database(**json.loads(Path(file).read_text()))


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        _print_json({"rows_written": overwrite_folder(df, output_dir)})
    else:
        df.show(truncate=False)


def _print_json(metrics: dict[str, Any]) -> None:
    print(json.dumps(metrics, default=str))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if not started through spark-submit"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    warehouse_parser = _build_warehouse_parser()
    cleaning_parser = _build_cleaning_parser()
    input_parser = _build_input_parser(cleaning_parser)
    add_command("init", _init_warehouse, warehouse_parser).add_argument(
        "--export", help="folder of extracts to take over"
    )
    add_command("load", _load, warehouse_parser, input_parser).add_argument(
        "--days", type=int, default=rules.RECENT_DAYS
    )
    add_command("hourly", _run_hourly_load, warehouse_parser, input_parser)
    add_command("backfill", _backfill, warehouse_parser, input_parser).add_argument(
        "--day", type=date.fromisoformat
    )
    range_parser = add_command(
        "backfill-range", _backfill_range, warehouse_parser, input_parser
    )
    range_parser.add_argument("--first-day", type=date.fromisoformat)
    range_parser.add_argument("--last-day", type=date.fromisoformat)
    add_command("freshness", _check_freshness, warehouse_parser)
    refresh_group = add_command(
        "refresh", _refresh_summary, warehouse_parser
    ).add_mutually_exclusive_group()
    refresh_group.add_argument("--day", type=date.fromisoformat)
    refresh_group.add_argument("--since", type=datetime.fromisoformat)
    add_command("alerts", _create_missing_alerts, warehouse_parser)
    add_command("rebuild", _rebuild, warehouse_parser, cleaning_parser)
    publish_parser = add_command("publish", _publish, warehouse_parser)
    publish_parser.add_argument(
        "--database", type=_load_database_config, required=True, help=_DATABASE_HELP
    )
    add_command("merge-reviews", _merge_reviews, warehouse_parser).add_argument(
        "reviews", help="Parquet file or folder"
    )
    add_command("repair", _repair_duplicates, warehouse_parser)
    add_command("compact", _compact, warehouse_parser).add_argument(
        "days", nargs="+", type=date.fromisoformat
    )
    add_command("dashboard", _publish_dashboard, warehouse_parser).add_argument(
        "--output", required=True, help="report folder"
    )

    sql_parser = add_command("sql", _sql, warehouse_parser)
    sql_parser.add_argument("statement", help="with :name for each parameter")
    sql_parser.add_argument(
        "--parameters",
        type=lambda text: json.loads(text, parse_float=Decimal),
        help="JSON object",
    )
    sql_parser.add_argument(
        "--output",
        help="write a query's rows to this folder instead of showing the first ones",
    )

    stream_parser = add_command("stream", _run_stream, warehouse_parser)
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument("--inbox", required=True)
    stream_parser.add_argument(
        "--every",
        type=float,
        help="seconds between batches; by default, catch up and end",
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=catalog(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("--data", required=True, help="folder of extracts")
    query_parser.add_argument(
        "--output",
        help="write the rows to this folder instead of showing the first ones",
    )
    return parser


def _build_warehouse_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--warehouse", required=True, help="the warehouse's folder")
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="keep it the same for a retry",
    )
    return parser


def _build_input_parser(cleaning_parser: ArgumentParser) -> ArgumentParser:
    parser = ArgumentParser(add_help=False, parents=[cleaning_parser])
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--csv", help="headered CSV file, folder or glob")
    source_group.add_argument("--feed", help="Parquet file or folder")
    source_group.add_argument(
        "--database", type=_load_database_config, help=_DATABASE_HELP
    )
    parser.add_argument("--query", help="what to extract from the database")
    parser.add_argument(
        "--order-by",
        nargs="+",
        metavar="COLUMN",
        help="columns that give the input order",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a refused CSV file or a bad line"
    )
    return parser


def _build_cleaning_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--regions", help="Parquet table of (location, region_name)")
    parser.add_argument(
        "--keep-nulls",
        nargs="*",
        default=[],
        metavar="COLUMN",
        help="columns not to fill",
    )
    parser.add_argument("--approximate-medians", action="store_true")
    return parser
