"""Read delivered CSV files, which may have different headers and contain malformed lines.

Spark's CSV reader applies one header to every file and parses malformed lines permissively. A delivery is
therefore read as raw lines, each mapped to its own file's header and strictly validated. Each data line
from ``csv_lines.read_lines`` is one transaction.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.errors import MalformedInputError
from tillbook.operators.joins import broadcast_if_small
from tillbook.runtime.files import SharedPath
from tillbook.runtime.staging import stage
from tillbook.runtime.threads import run_concurrently
from tillbook.sources.csv_lines import split_fields
from tillbook.sources.folders import overwrite_folder

log = logging.getLogger(__name__)

# Field values that are parsed as null.
MISSING_VALUES = ("", "NA", "N/A", "NaN", "NULL", "null")

# Validation patterns for the non-string columns. Numbers must fit their type without rounding.
_FORMATS = {
    "amount": r"-?[0-9]+(\.[0-9]{1,2}0*)?",
    "fee": r"-?[0-9]+(\.[0-9]{1,2}0*)?",
    "fraud_risk_score": r"-?[0-9]+(\.0+)?",
    "transaction_date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?",
}
_NUMBER_COLUMNS = ("amount", "fee", "fraud_risk_score")


@dataclass(frozen=True)
class Delivery:
    """A CSV delivery split into parsed transactions, malformed lines and rejected files."""

    transactions: DataFrame
    bad_lines: DataFrame
    refused_files: DataFrame

    def quarantine(self, folder: str) -> None:
        """Write ``refused_files`` and ``bad_lines`` as two tables under ``folder``."""
        target = SharedPath(self.bad_lines.sparkSession, folder)
        rejected_file_count, bad_line_count = run_concurrently(
            target.spark,
            lambda: overwrite_folder(
                self.refused_files, (target / "refused_files").uri
            ),
            lambda: overwrite_folder(self.bad_lines, (target / "bad_lines").uri),
        )
        if rejected_file_count or bad_line_count:
            log.warning(
                "set aside %d refused files and %d bad lines in %s",
                rejected_file_count,
                bad_line_count,
                folder,
            )

    def require_flawless(self) -> None:
        """Raise ``MalformedInputError`` if any file was rejected or any line is malformed."""
        if file := self.refused_files.orderBy("file_id").first():
            name = file.asDict().get("file_name", file.file_id)
            raise MalformedInputError(
                f"file {name} has no readable header with the columns {file.missing_required}"
            )
        if line := self.bad_lines.orderBy("file_id", "line_no").first():
            raise MalformedInputError(
                f"line {line.line_no} of file {line.file_id} has a bad {line.reason}"
            )


def check_headers(lines: DataFrame) -> DataFrame:
    """Report each file's ``accepted`` status, missing columns, and counts of extra columns and data lines."""
    return _header_report(file_headers(lines))


def read_delivery(lines: DataFrame, *, strict: bool = False) -> Delivery:
    """Parse CSV lines into typed transactions, matching columns by header name and preserving line numbers.

    A malformed line's ``reason`` is 'shape', 'number' or 'date'. With ``strict``, any rejected file or
    malformed line raises ``MalformedInputError``.
    """
    headers = stage(file_headers(lines), "csv-headers")
    report = _header_report(headers)
    positions_sql = ", ".join(
        f"int(array_position(names, '{name}'))" for name in schemas.TRANSACTION_COLUMNS
    )
    layouts = headers.filter(
        F.size(_missing_columns(schemas.REQUIRED_COLUMNS)) == 0
    ).selectExpr(
        "file_id",
        "header_line_no",
        "size(names) AS width",
        f"array({positions_sql}) AS places",
    )
    data_lines = lines.join(broadcast_if_small(layouts), "file_id").filter(
        "line_text <> '' AND line_no > header_line_no"
    )
    # Stage the result; otherwise a filter on the reason would re-split each line for every field it checks.
    parsed = stage(
        _parse_lines(data_lines, [*_file_columns(lines), "line_no"]),
        "csv-rows",
        compact=True,
    )
    delivery = Delivery(
        transactions=parsed.filter("reason IS NULL").selectExpr(
            "file_id", "line_no", *schemas.TRANSACTION_COLUMNS
        ),
        bad_lines=parsed.filter("reason IS NOT NULL").drop(
            *schemas.TRANSACTION_COLUMNS
        ),
        refused_files=report.filter("NOT accepted"),
    )
    if strict:
        delivery.require_flawless()
    return delivery


def _file_columns(df: DataFrame) -> list[str]:
    return [name for name in ("file_id", "file_name") if name in df.columns]


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's column ``names`` (its first non-empty line), ``header_line_no`` and ``data_lines`` count."""
    non_empty_line_no = "if(line_text = '', NULL, line_no)"
    first_lines = lines.groupBy(*_file_columns(lines)).agg(
        F.expr(f"min({non_empty_line_no}) AS header_line_no"),
        F.expr(f"min_by(line_text, {non_empty_line_no}) AS header"),
        F.expr(f"greatest(count({non_empty_line_no}) - 1, 0) AS data_lines"),
    )
    return first_lines.withColumn(
        "names", F.expr(f"coalesce({split_fields('header')}, array())")
    ).drop("header")


def _missing_columns(columns: tuple[str, ...]) -> Column:
    return F.array_except(F.lit(sorted(columns)), "names")


def _header_report(headers: DataFrame) -> DataFrame:
    required = _missing_columns(schemas.REQUIRED_COLUMNS)
    optional = _missing_columns(schemas.OPTIONAL_COLUMNS)
    matched_count = (
        len(schemas.TRANSACTION_COLUMNS) - F.size(required) - F.size(optional)
    )
    return headers.select(
        *_file_columns(headers),
        (F.size(required) == 0).alias("accepted"),
        F.array_join(required, ",").alias("missing_required"),
        F.array_join(optional, ",").alias("missing_optional"),
        (F.size("names") - matched_count).alias("extra_columns"),
        "data_lines",
    )


def _parse_lines(data_lines: DataFrame, id_cols: list[str]) -> DataFrame:
    """Parse each line into transaction columns, setting ``reason`` and ``line_text`` for malformed lines."""
    columns = schemas.TRANSACTION_COLUMNS
    defaults = ", ".join(
        f"string({schemas.MISSING_COLUMN_DEFAULTS.get(name, 'NULL')})"
        for name in columns
    )
    # Use one lambda for all columns: 15 separate expressions generate a method too large for the JVM to compile.
    values = f"""
        zip_with(places, array({defaults}), (place, absent) ->
            CASE WHEN place = 0 THEN absent
                 WHEN get(fields, place - 1) NOT IN {MISSING_VALUES} THEN get(fields, place - 1) END)
    """
    parsed = (
        data_lines.withColumn("fields", F.expr(split_fields("line_text")))
        .selectExpr(
            *id_cols,
            "line_text",
            "fields IS NULL OR size(fields) > width AS misshapen",
            f"{values} AS cells",
        )
        .selectExpr(
            "*",
            *(f"get(cells, {index}) AS {name}" for index, name in enumerate(columns)),
        )
        .selectExpr(
            "*", *(f"{_cast_column_sql(name)} AS typed_{name}" for name in _FORMATS)
        )
    )

    def cast_failed_sql(name: str) -> str:
        return f"{name} IS NOT NULL AND typed_{name} IS NULL"

    reason = f"""
        CASE WHEN misshapen THEN 'shape'
             WHEN {" OR ".join(map(cast_failed_sql, _NUMBER_COLUMNS))} THEN 'number'
             WHEN {cast_failed_sql("transaction_date")} THEN 'date'
        END
    """
    return parsed.withColumn("reason", F.expr(reason)).selectExpr(
        *id_cols,
        "reason",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        *(f"typed_{name} AS {name}" if name in _FORMATS else name for name in columns),
    )


def _cast_column_sql(name: str) -> str:
    """Return SQL that casts a string column to its schema type, or to null on an invalid format or overflow."""
    data_type = schemas.TRANSACTION[name].dataType
    text = f"substring_index({name}, '.', 1)" if data_type == schemas.INT else name
    return rf"if({name} RLIKE r'\A{_FORMATS[name]}\z', try_cast({text} AS {data_type.simpleString()}), NULL)"
