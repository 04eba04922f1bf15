"""Null imputation from batch statistics: medians for monetary columns, modes for text columns."""

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators.joins import join_aggregate
from tillbook.operators.quality import null_profile
from tillbook.operators.quantiles import exact_quantiles

MEDIAN_COLUMNS = ("amount", "fee")
MODE_COLUMNS = tuple(
    field.name
    for field in schemas.TRANSACTION
    if field.dataType == schemas.TEXT and field.name != "transaction_id"
)
# The relative rank error of an approximate median is at most 1 / accuracy.
_MEDIAN_ACCURACY = 10_000


def compute_fill_values(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    approximate: bool = False,
) -> DataFrame:
    """Compute the median (``fill_number``) or mode (``fill_text``) per ``by`` group and ``column_name``.

    Medians are rounded to cents. Ties between modes go to the smallest value.
    """
    fill_dfs = []
    if numeric_cols := [name for name in columns if name in MEDIAN_COLUMNS]:
        fill_dfs.append(
            _compute_medians(
                _unpivot_non_null(rows, numeric_cols, by),
                [*by, "column_name"],
                approximate,
            )
        )
    if text_cols := [name for name in columns if name not in MEDIAN_COLUMNS]:
        fill_dfs.append(
            _compute_modes(_unpivot_non_null(rows, text_cols, by), [*by, "column_name"])
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), fill_dfs)


def _unpivot_non_null(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return rows.unpivot(list(by), list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )


def _compute_medians(
    values: DataFrame, keys: Sequence[str], approximate: bool
) -> DataFrame:
    if approximate:
        medians = values.groupBy(*keys).agg(
            F.percentile_approx("value", 0.5, _MEDIAN_ACCURACY).alias("median")
        )
    else:
        medians = exact_quantiles(values, keys, "value", {"median": 0.5})
    return medians.select(
        *keys, F.col("median").cast(schemas.MONEY).alias("fill_number")
    )


def _compute_modes(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Aggregate in two stages: the built-in ``mode`` would buffer a high-cardinality column in one task.
    counts = values.groupBy(*keys, "value").count()
    return counts.groupBy(*keys).agg(
        F.expr("min(struct(-count, value)).value AS fill_text")
    )


def _fill_column(name: str) -> str:
    return "fill_number" if name in MEDIAN_COLUMNS else "fill_text"


def impute(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    approximate: bool = False,
) -> DataFrame:
    """Fill nulls in ``columns`` using :func:`compute_fill_values`. An all-null column stays null.

    Fill values are computed eagerly in a separate pass, so stage ``rows`` first if it is expensive to compute.
    """
    if not columns:
        return rows
    fills = compute_fill_values(rows, columns, by, approximate)
    if not by:
        fill_by_column = {
            row.column_name: row[_fill_column(row.column_name)]
            for row in fills.collect()
        }
        fill_exprs = {name: F.lit(value) for name, value in fill_by_column.items()}
        source = rows
    else:
        pivot_exprs = (
            f"max(if(column_name = '{name}', {_fill_column(name)}, NULL)) AS _{name}"
            for name in columns
        )
        fill_exprs = {name: F.col(f"_{name}") for name in columns}
        source = join_aggregate(
            rows, fills.groupBy(*by).agg(*map(F.expr, pivot_exprs)), by
        )
    imputed = {
        name: F.coalesce(name, fill.cast(rows.schema[name].dataType))
        for name, fill in fill_exprs.items()
    }
    return source.withColumns(imputed).to(rows.schema.toNullable())


def impute_median(
    rows: DataFrame, by: Sequence[str] = (), approximate: bool = False
) -> DataFrame:
    """Fill null amounts and fees with their medians."""
    return impute(rows, MEDIAN_COLUMNS, by, approximate)


def impute_mode(
    rows: DataFrame, by: Sequence[str] = (), exclude: Collection[str] = ()
) -> DataFrame:
    """Fill nulls in each text column with its mode, skipping the id and the columns in ``exclude``."""
    return impute(rows, [name for name in MODE_COLUMNS if name not in exclude], by)


def impute_score(rows: DataFrame) -> DataFrame:
    """Fill null risk scores with 0."""
    return rows.withColumn("fraud_risk_score", F.coalesce("fraud_risk_score", F.lit(0)))


def imputation_report(deduplicated: DataFrame) -> DataFrame:
    """Report the null count, imputation method and fill value for each imputable column that has nulls."""
    imputable_cols = [*MEDIAN_COLUMNS, *MODE_COLUMNS]
    column = F.col("column_name")
    is_score = column == "fraud_risk_score"
    return (
        null_profile(deduplicated.select("fraud_risk_score", *imputable_cols))
        .join(compute_fill_values(deduplicated, imputable_cols), "column_name", "left")
        .select(
            "column_name",
            F.when(is_score, "zero")
            .when(column.isin(*MEDIAN_COLUMNS), "median")
            .otherwise("mode")
            .alias("method"),
            F.col("row_count").alias("null_rows"),
            F.when(is_score, 0)
            .otherwise(F.col("fill_number"))
            .cast(schemas.MONEY)
            .alias("fill_number"),
            "fill_text",
        )
    )
