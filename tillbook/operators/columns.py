"""Column validation and schema enforcement for DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tillbook import schemas
from tillbook.errors import MissingColumnsError


def require_columns(
    df: DataFrame, required: Sequence[str] = schemas.REQUIRED_COLUMNS
) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`MissingColumnsError` listing every missing required column."""
    existing_columns = set(df.columns)
    missing = [name for name in required if name not in existing_columns]
    if missing:
        raise MissingColumnsError(missing)
    return df


def coerce_types(batch: DataFrame) -> DataFrame:
    """Cast the transaction columns to their declared types and add missing optional columns with their defaults.

    Other columns pass through. NaN becomes null; an unparseable numeric or timestamp string fails the job.
    """
    source_types = _get_column_types(batch)
    casts = {
        field.name: F.expr(
            _build_cast_sql(
                field, source_types.get(field.name), schemas.MISSING_COLUMN_DEFAULTS
            )
        )
        for field in schemas.TRANSACTION
        if source_types.get(field.name) != field.dataType
    }
    return batch.withColumns(casts) if casts else batch


def coerce_timestamp(batch: DataFrame) -> DataFrame:
    """Cast only ``transaction_date``, as in :func:`coerce_types`, so that a batch can be filtered by time."""
    field = schemas.TRANSACTION["transaction_date"]
    return batch.withColumn(
        field.name,
        F.expr(_build_cast_sql(field, batch.schema[field.name].dataType, {})),
    )


def conform_columns(
    df: DataFrame,
    schema: StructType = schemas.TRANSFORMED,
    defaults: Mapping[str, str] = schemas.MISSING_COLUMN_DEFAULTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns followed by the columns of ``schema``, in schema order and cast to its types.

    A missing column is filled with its SQL expression from ``defaults``, or null if it has none.
    """
    source_types = _get_column_types(df)
    casts = (
        f"{_build_cast_sql(field, source_types.get(field.name), defaults)} AS {field.name}"
        for field in schema
    )
    return df.selectExpr(
        *(f"`{name}`" for name in keep if name not in schema.names), *casts
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_columns = {name.lower() for name in df.columns}
    while base_name in existing_columns:
        base_name += "_"
    return base_name


def _get_column_types(df: DataFrame) -> dict[str, DataType]:
    return {field.name: field.dataType for field in df.schema}


def _build_cast_sql(
    field: StructField, source_type: DataType | None, defaults: Mapping[str, str]
) -> str:
    """Build SQL that casts a column to its declared type. Invalid values raise an error regardless of ANSI mode."""
    target_type = field.dataType.simpleString()
    if source_type is None:
        return f"CAST({defaults.get(field.name, 'NULL')} AS {target_type})"
    if source_type == field.dataType:
        return field.name
    value = (
        f"nanvl({field.name}, NULL)"
        if isinstance(source_type, FloatType | DoubleType)
        else field.name
    )
    # Integers are often formatted as "15.0", which must be parsed as a decimal first.
    via_decimal = isinstance(source_type, StringType) and isinstance(
        field.dataType, IntegralType
    )
    cast_input = f"try_cast({value} AS DECIMAL(38,6))" if via_decimal else value
    error_sql = f"raise_error(concat('{field.name} is not a valid {target_type}: ', CAST({value} AS STRING)))"
    return f"if({value} IS NULL, NULL, coalesce(try_cast({cast_input} AS {target_type}), {error_sql}))"
