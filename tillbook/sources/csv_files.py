"""Export transactions as CSV files with headers, and read well-formed CSV files back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.errors import MalformedInputError
from tillbook.operators.columns import coerce_types, conform_columns, require_columns
from tillbook.operators.joins import broadcast_if_small
from tillbook.runtime.files import validate_overwrite_path
from tillbook.runtime.staging import stage
from tillbook.sources.csv_delivery import MISSING_VALUES, file_headers
from tillbook.sources.csv_lines import read_lines, split_fields

# RFC 4180 quoting. Spark's defaults would escape with a backslash and trim spaces.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(transactions: DataFrame, folder: str) -> None:
    """Write the 15 transaction columns, overwriting any earlier export. Nulls and empty strings become empty fields."""
    conformed = conform_columns(require_columns(transactions), schemas.TRANSACTION)
    writer = conformed.write.options(
        **_DIALECT, lineSep="\n", emptyValue="", timestampNTZFormat=_TIME_FORMAT
    )
    writer.mode("overwrite").csv(
        validate_overwrite_path(conformed.sparkSession, folder)
    )


def read_csv(
    spark: SparkSession, path: str, *, missing_values: Sequence[str] = MISSING_VALUES
) -> DataFrame:
    """Read CSV files with identical headers, matching columns by name; extra columns pass through as strings.

    ``file_id`` and ``line_no`` record the input order. Records may end in LF or CRLF, and fields may contain line
    breaks. The read fails on a missing required column, a mismatched or missing header, a malformed line or an
    unparseable value; ``csv_delivery.read_delivery`` separates invalid input for quarantine instead.
    """
    lines = read_lines(spark, path)
    headers = stage(file_headers(lines), "csv-headers")
    variants = headers.groupBy("names").agg(F.min("file_name").alias("example")).head(2)
    if len(variants) > 1:
        raise MalformedInputError(
            f"{variants[0].example} and {variants[1].example} do not have the same header"
        )
    names = variants[0].names if variants else []

    data_lines = lines.join(
        broadcast_if_small(headers.select("file_id", "header_line_no")), "file_id"
    )
    tokenized = data_lines.filter(
        "line_text <> '' AND line_no > header_line_no"
    ).withColumn("fields", F.expr(split_fields("line_text")))
    parse_error = F.raise_error(
        F.format_string("line %d of %s is broken", "line_no", "file_name")
    )
    values = F.transform(
        "fields", lambda field: F.when(~field.isin(*missing_values), field)
    )
    validated = tokenized.withColumn(
        "fields", F.when(F.size("fields") == len(names), values).otherwise(parse_error)
    )
    id_cols = ("file_id", "line_no")
    raw_cols = (
        F.get("fields", names.index(name)).alias(name)
        for name in dict.fromkeys(names)
        if name not in id_cols
    )
    return coerce_types(require_columns(validated.select(*id_cols, *raw_cols)))
