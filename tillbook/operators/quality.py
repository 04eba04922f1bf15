"""Data quality checks for a raw batch. They report findings and never modify or reject the batch."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import rules, schemas
from tillbook.functions.classify import business_category
from tillbook.functions.money import fee
from tillbook.operators.columns import require_columns
from tillbook.operators.joins import join_aggregate, look_up


def validate(batch: DataFrame) -> DataFrame:
    """Build the data quality report for a batch, with one row per (``metric``, ``column_name``).

    Fails only if a required column is missing. Columns outside the transaction schema are ignored.
    """
    present_cols = set(require_columns(batch).columns)
    batch = batch.selectExpr(
        *(name for name in schemas.TRANSACTION_COLUMNS if name in present_cols)
    )
    checks = (_count_nulls_and_negatives, duplicate_id_count, type_profile)
    return reduce(DataFrame.unionByName, (check(batch) for check in checks))


def null_profile(batch: DataFrame) -> DataFrame:
    """Count nulls per column, omitting columns that have none."""
    counts = batch.selectExpr(
        *(f"count_if(`{name}` IS NULL) AS `{name}`" for name in batch.columns)
    )
    return _to_findings(
        counts.unpivot([], None, "column_name", "row_count").filter("row_count > 0"),
        "null_values",
    )


def duplicate_id_count(batch: DataFrame) -> DataFrame:
    """Count duplicate rows beyond the first for each id. All null ids are treated as the same id."""
    id_counts = batch.groupBy("transaction_id").count()
    duplicates = id_counts.selectExpr(
        "'transaction_id' AS column_name", "coalesce(sum(count - 1), 0) AS row_count"
    )
    return _to_findings(duplicates, "duplicate_ids")


def negative_amount_count(batch: DataFrame) -> DataFrame:
    """Count rows with a negative amount."""
    negatives = batch.selectExpr(
        "'amount' AS column_name", "count_if(amount < 0) AS row_count"
    )
    return _to_findings(negatives, "negative_amounts")


def type_profile(batch: DataFrame) -> DataFrame:
    """Report the data type of each column."""
    dtype_map = F.create_map(
        *(F.lit(item) for name_and_type in batch.dtypes for item in name_and_type)
    )
    exploded = batch.sparkSession.range(1, numPartitions=1).select(F.explode(dtype_map))
    return exploded.selectExpr(
        "'dtypes' AS metric",
        "key AS column_name",
        "CAST(NULL AS BIGINT) AS row_count",
        "value AS data_type",
    )


def _count_nulls_and_negatives(batch: DataFrame) -> DataFrame:
    """Compute :func:`null_profile` and :func:`negative_amount_count` in a single scan."""
    null_exprs = (
        f"'null_values', '{name}', count_if({name} IS NULL)" for name in batch.columns
    )
    stack_args = ", ".join(
        ["'negative_amounts', 'amount', count_if(amount < 0)", *null_exprs]
    )
    metrics = batch.selectExpr(
        f"stack({len(batch.columns) + 1}, {stack_args}) AS (metric, column_name, row_count)"
    )
    return metrics.filter("row_count > 0 OR metric = 'negative_amounts'").selectExpr(
        "*", "string(NULL) AS data_type"
    )


def _to_findings(counts: DataFrame, metric: str) -> DataFrame:
    return counts.selectExpr(
        f"'{metric}' AS metric", "column_name", "row_count", "string(NULL) AS data_type"
    )


def find_duplicate_ids(feed: DataFrame) -> DataFrame:
    """Return each id that appears more than once in the feed, with the columns that differ between its rows.

    Deduplication keeps the first row per id, so ``versions`` above 1 may indicate a dropped correction.
    """
    compare_cols = sorted(
        name for name in schemas.TRANSACTION_COLUMNS if name != "transaction_id"
    )
    duplicate_ids = (
        feed.select("transaction_id")
        .dropna()
        .groupBy("transaction_id")
        .count()
        .filter("count > 1")
    )
    versions = (
        join_aggregate(feed, duplicate_ids.drop("count"), "transaction_id", "left_semi")
        .groupBy("transaction_id", *compare_cols)
        .agg(
            F.count("*").alias("rows"),
            F.min("feed_seq").alias("first"),
            F.max("feed_seq").alias("last"),
        )
    )
    return versions.groupBy("transaction_id").agg(
        F.sum("rows").alias("deliveries"),
        F.count("*").alias("versions"),
        F.min("first").alias("first_seq"),
        F.max("last").alias("last_seq"),
        F.concat_ws(",", *map(_name_if_it_varies, compare_cols)).alias(
            "changed_columns"
        ),
    )


def _name_if_it_varies(name: str) -> Column:
    partly_null = f"count({name}) NOT IN (0, count(*))"
    return F.expr(f"if(min({name}) <> max({name}) OR {partly_null}, '{name}', NULL)")


def find_overlong_values(
    batch: DataFrame,
    key_cols: Sequence[str],
    max_lengths: Mapping[str, int] = schemas.TEXT_WIDTHS,
) -> DataFrame:
    """Return one row per value that exceeds its column's maximum length in characters."""
    length_structs = ", ".join(
        f"struct('{name}' AS column_name, length({name}) AS value_length, {max_length} AS max_length)"
        for name, max_length in max_lengths.items()
    )
    return (
        batch.filter(
            " OR ".join(
                f"octet_length({name}) > {max_length}"
                for name, max_length in max_lengths.items()
            )
        )
        .selectExpr(*key_cols, f"inline(array({length_structs}))")
        .filter("value_length > max_length")
    )


def add_business_category(
    df: DataFrame, output_col: str, categories: DataFrame | None = None
) -> DataFrame:
    """Add the category for each row's type, from a (transaction_type, category) table or the built-in mapping."""
    if categories is None:
        return df.withColumn(output_col, business_category())
    return look_up(
        df, categories, "transaction_type", "category", output_col, rules.OTHER_CATEGORY
    )


def find_category_mismatches(
    batch: DataFrame, categories: DataFrame | None = None
) -> DataFrame:
    """Return rows whose category is null or differs from the ``expected_category`` for their type."""
    return add_business_category(batch, "expected_category", categories).filter(
        "category IS DISTINCT FROM expected_category"
    )


def find_fee_mismatches(transactions: DataFrame) -> DataFrame:
    """Return rows with an amount whose fee is null or differs from the tariff's ``expected_fee``, with ``fee_gap``."""
    return (
        transactions.filter("amount IS NOT NULL")
        .withColumn("expected_fee", fee())
        .filter("fee IS DISTINCT FROM expected_fee")
        .withColumn("fee_gap", F.expr("fee - expected_fee").cast(schemas.MONEY))
    )
