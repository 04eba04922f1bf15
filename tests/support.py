"""Helpers for building small test inputs and comparing results. All payments are synthetic."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import Warehouse, rules, schemas
from tillbook.warehouse.table import Table

NOW = datetime(2025, 1, 4, 12)

TABLES = {
    "txn_feed": schemas.FEED,
    "txn_csv_lines": schemas.CSV_LINE,
    "raw_transactions": schemas.RAW,
    "stored_transactions": schemas.STORED,
    "fraud_alerts": schemas.ALERT,
    "alert_reviews": schemas.ALERT_REVIEW,
    "fraud_labels": schemas.FRAUD_LABEL,
    "prior_daily_summary": schemas.DAILY_SUMMARY,
    "location_regions": schemas.LOCATION_REGION,
    "type_categories": schemas.TYPE_CATEGORY,
}
_LOOKUPS = {
    "location_regions": [
        {"location": town, "region_name": name}
        for town, name in rules.LOCATION_REGIONS.items()
    ],
    "type_categories": [
        {"transaction_type": kind, "category": name}
        for kind, name in rules.TYPE_CATEGORIES.items()
    ],
}


def make_payment(number: int, **changes) -> dict:
    """Build a default payment for the feed, raw and stored schemas. Amounts, fees and timestamps may be strings."""
    row = {
        "feed_seq": number,
        "transaction_key": number,
        "transaction_id": f"T{number}",
        "sender_phone": "A",
        "receiver_phone": "B",
        "transaction_type": "P2P_TRANSFER",
        "amount": "100.00",
        "fee": "1.99",
        "transaction_date": "2025-01-03 10:00",
        "location": "Nairobi",
        "currency": "KES",
        "status": "COMPLETED",
        "fraud_risk_score": 10,
        "merchant_id": "M1",
        "reference_number": "R",
        "channel": "APP",
        "category": "Person-to-Person",
        "arrived_at": NOW,
        "load_timestamp": NOW,
    } | changes
    for columns, convert in (
        (("amount", "fee"), Decimal),
        (("transaction_date", "arrived_at", "load_timestamp"), datetime.fromisoformat),
    ):
        row |= {
            name: convert(row[name])
            for name in columns
            if isinstance(row[name], str | int)
        }
    return row


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str = schemas.FEED
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_dataset(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Write each table as Parquet and return the directory. Omitted lookups use defaults; other omitted tables are empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table((_LOOKUPS | tables).get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples, or as scalar values if exactly one column is given."""
    rows = _sort_rows(tuple(row) for row in df.select(*columns or "*").collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def content(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == list(expected.columns)
    actual_rows = values(df)
    expected_rows = _sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def snapshot_warehouse(warehouse: Warehouse, with_keys: bool = False) -> list[Counter]:
    """Return the rows of all four warehouse tables, excluding surrogate keys by default."""
    excluded_columns = [] if with_keys else ["transaction_key", "alert_id"]
    return [content(table.read().drop(*excluded_columns)) for table in warehouse.tables]


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def fail_on_write(table_name: str) -> Iterator[None]:
    """Make every write to the given table raise InjectedFailure."""

    def inject_failure(write: Callable) -> Callable:
        def write_or_fail(table: Table, *args):
            if table.spec.name == table_name:
                raise InjectedFailure(table_name)
            return write(table, *args)

        return write_or_fail

    with patch.multiple(
        Table,
        append=inject_failure(Table.append),
        overwrite=inject_failure(Table.overwrite),
    ):
        yield
