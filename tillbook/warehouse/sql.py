"""Run user-supplied SQL against the warehouse tables, with named parameters (``:name``).

Spark SQL handles all parsing, expression evaluation and parameter binding. Parquet does not support row-level
changes, so an ``UPDATE`` or ``DELETE`` queries the matching rows and then rewrites their partitions.
"""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.errors import UnsupportedStatementError
from tillbook.functions.clock import instant
from tillbook.operators.columns import conform_columns
from tillbook.runtime.staging import stage, stage_and_count
from tillbook.warehouse.layout import TABLE_NAMES, Warehouse, WarehouseReader
from tillbook.warehouse.loads import ALERT_SEARCH
from tillbook.warehouse.parsing import Insert, Query, parse
from tillbook.warehouse.table import Table

Parameters = Mapping[str, Any] | None


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Parameters = None
) -> DataFrame | int:
    """Run a statement, returning a DataFrame for a query or the affected row count for DML."""
    run = (
        run_query
        if isinstance(parse(warehouse.spark, statement), Query)
        else run_change
    )
    return run(warehouse, statement, parameters)


def run_query(
    warehouse: WarehouseReader, statement: str, parameters: Parameters = None
) -> DataFrame:
    """Run a query that references warehouse tables by name, leaving no temp views in the session."""
    query = parse(warehouse.spark, statement)
    if not isinstance(query, Query):
        raise UnsupportedStatementError("expected a query, not a change")
    return _evaluate(warehouse, query, statement, parameters)


def run_change(
    warehouse: Warehouse, statement: str, parameters: Parameters = None
) -> int:
    """Run an ``INSERT``, ``UPDATE`` or ``DELETE`` on one table and return the number of rows affected.

    Inserts fill omitted columns with their defaults and fail on duplicate keys. Updates cannot set a key
    or ``date_part_date``, which is derived from the transaction timestamp. Subqueries may read any table.
    """
    dml = parse(warehouse.spark, statement)
    if isinstance(dml, Query):
        raise UnsupportedStatementError("expected an INSERT, UPDATE or DELETE")
    table = warehouse.table(dml.table)
    with warehouse.exclusive():
        if isinstance(dml, Insert):
            return _insert(
                table,
                dml.columns,
                _evaluate(warehouse, dml.source, statement, parameters),
            )
        if table is warehouse.alerts and (
            not dml.columns or "transaction_id" in dml.columns
        ):
            # Any transaction, however old, could lose its alert, so force a full rescan.
            warehouse.transactions.mark_unread(ALERT_SEARCH)
        return _rewrite(
            table, dml.columns, _evaluate(warehouse, dml.matched, statement, parameters)
        )


def _evaluate(
    warehouse: WarehouseReader, query: Query, statement: str, parameters: Parameters
) -> DataFrame:
    tables = {
        name: warehouse.read(name) for name in TABLE_NAMES if name in statement.lower()
    }
    literals = {
        name: instant(value) if isinstance(value, datetime) else F.lit(value)
        for name, value in (parameters or {}).items()
    }
    return query.evaluate(tables, literals)


def _insert(table: Table, columns: list[str], source_df: DataFrame) -> int:
    schema = table.spec.schema
    columns = columns or schema.names
    _validate_columns(columns, allowed=set(schema.names))
    if len(source_df.columns) != len(columns):
        raise UnsupportedStatementError(
            f"{len(source_df.columns)} values do not fit {len(columns)} columns"
        )

    df = stage(
        conform_columns(
            source_df.toDF(*columns), StructType([schema[name] for name in columns])
        ),
        "inserted",
    )
    if table.spec.key in columns or not table.spec.generated_key:
        table.check_new_keys(df)
    return table.append(df)


def _rewrite(table: Table, columns: list[str], changes_df: DataFrame) -> int:
    table_columns = table.spec.schema.names
    _validate_columns(
        columns,
        allowed=set(table_columns) - {table.spec.key, table.spec.partition_column},
    )
    matched_df, affected_count = stage_and_count(changes_df, "matched")
    new_values = dict(
        zip(columns, map(F.col, matched_df.columns[len(table_columns) :]), strict=True)
    )
    table.replace_rows(
        matched_df, matched_df.withColumns(new_values) if columns else None
    )
    return affected_count


def _validate_columns(columns: list[str], allowed: set[str]) -> None:
    if invalid_columns := sorted(
        name for name in set(columns) if name not in allowed or columns.count(name) > 1
    ):
        raise UnsupportedStatementError(f"cannot set {', '.join(invalid_columns)}")
