"""Helpers for quoting SQL identifiers and accepting a Column or a column name, as Spark's built-ins do."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def sql_name(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null_sql(*names: str) -> str:
    """Build a SQL predicate requiring all columns to be non-null. Unlike ``dropna``, it is pushed down to Parquet."""
    return " AND ".join(f"{sql_name(name)} IS NOT NULL" for name in names)


def quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(sql_name, names))
