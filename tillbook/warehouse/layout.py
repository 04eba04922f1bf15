"""Warehouse table definitions and storage layout."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillbook import rules, schemas
from tillbook.errors import InvalidTableNameError
from tillbook.runtime.files import SharedPath
from tillbook.runtime.staging import stage, staging_scope
from tillbook.runtime.threads import run_concurrently
from tillbook.warehouse.lock import run_lock
from tillbook.warehouse.table import Table, TableSpec

# Streaming jobs wait for a backfill or repair to release the lock instead of failing.
STREAM_LOCK_TIMEOUT = timedelta(hours=2)

_LOCKS_FOLDER = "_locks"
_LOAD_TIME_DEFAULT = {"load_timestamp": "localtimestamp()"}

RAW = TableSpec(
    "raw_transactions",
    schemas.RAW,
    key="transaction_id",
    partition_column="load_date",
    partition_date="to_date(load_timestamp)",
    defaults=_LOAD_TIME_DEFAULT,
    lanes=16,
)
TRANSACTIONS = TableSpec(
    "transformed_transactions",
    schemas.WAREHOUSE_TRANSACTION,
    key="transaction_key",
    partition_column="date_part_date",
    partition_date="to_date(transaction_date)",
    generated_key=True,
    defaults=_LOAD_TIME_DEFAULT,
    lanes=4,
)
ALERTS = TableSpec(
    "fraud_alerts",
    schemas.ALERT,
    key="alert_id",
    partition_column="alert_month",
    partition_date="trunc(to_date(alert_timestamp), 'month')",
    generated_key=True,
    defaults={"status": f"'{rules.OPEN}'"},
)
SUMMARIES = TableSpec(
    "daily_transaction_summary",
    schemas.DAILY_SUMMARY,
    key="summary_date",
    partition_column="summary_date",
    partition_date="summary_date",
)

TABLE_NAMES = (RAW.name, TRANSACTIONS.name, ALERTS.name, SUMMARIES.name)


class WarehouseReader(Protocol):
    """Read access to tables by name for reports and SQL, backed by a warehouse or an export of one."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...

    def stored_ids(self, name: str, batch_df: DataFrame) -> DataFrame:
        """Return a table's ``transaction_id`` values. IDs that are not in ``batch_df`` may be omitted."""


class Warehouse:
    """The raw (audit), transaction, alert and daily summary tables under one root folder.

    Instances are stateless: every run reads the current state from storage.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.raw = self._open(RAW)
        self.transactions = self._open(TRANSACTIONS)
        self.alerts = self._open(ALERTS)
        self.summaries = self._open(SUMMARIES)

    def _open(self, spec: TableSpec) -> Table:
        return Table(self.folder, spec)

    @property
    def tables(self) -> tuple[Table, ...]:
        return self.raw, self.transactions, self.alerts, self.summaries

    def table(self, name: str) -> Table:
        for table in self.tables:
            if table.spec.name == name:
                return table
        raise InvalidTableNameError(f"the warehouse has no table {name!r}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def stored_ids(self, name: str, batch_df: DataFrame) -> DataFrame:
        # The lookup may update the ID index, so readers need the lock too.
        with run_lock(self.folder / _LOCKS_FOLDER, STREAM_LOCK_TIMEOUT):
            return stage(
                self.table(name).stored_ids(batch_df).select("transaction_id"),
                "stored-ids",
            )

    def create_tables(self) -> None:
        """Create any tables that do not exist yet."""
        for table in self.tables:
            table.create()

    def set_up(self, existing_tables: Mapping[str, DataFrame]) -> None:
        """Create the tables and import ``existing_tables``, keyed by table name, unchanged. Idempotent."""
        with self.exclusive():
            self.create_tables()
            run_concurrently(
                self.spark,
                *(
                    partial(self.table(name).adopt, df)
                    for name, df in existing_tables.items()
                ),
            )

    @contextmanager
    def exclusive(self, timeout: timedelta = timedelta(0)) -> Iterator[None]:
        """Hold the write lock for the block, waiting up to ``timeout`` for it, and clean up staged data on exit."""
        with run_lock(self.folder / _LOCKS_FOLDER, timeout), staging_scope():
            yield

    def set_aside_folder(self, reason: str, run_time: datetime) -> str:
        """Return the quarantine folder for input that a run rejects for ``reason``. Retries get the same folder."""
        return (
            self.folder / "set_aside" / reason / f"run={run_time:%Y%m%dT%H%M%S%f}"
        ).uri
