"""Single-pass estimates from mergeable sketches, for datasets too large for exact aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.arguments import all_not_null_sql
from tillbook.schemas import MONEY

# 2^14 registers give a standard error under 1% at 16 KB per sketch.
_HLL_LOG_REGISTERS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch of this size has a count error under 0.1% of the rows.
_TRACKED_VALUES = 3000

AMOUNT_QUANTILES = {"q1": 0.25, "median_amount": 0.5, "q3": 0.75, "p99": 0.99}
ACCOUNT_COLUMNS = ("sender_phone", "receiver_phone", "merchant_id")


def estimate_active_senders(
    transactions: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct senders over each trailing n-day window as ``senders_<n>d``, for each day with data."""
    daily = (
        transactions.filter(
            all_not_null_sql("sender_phone", "transaction_date")
        ).groupBy(F.to_date("transaction_date").alias("day"))
        # Hash the sender first, because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("sender_phone"), _HLL_LOG_REGISTERS).alias(
                "sketch"
            ),
        )
    )
    estimates = (
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(if(age < {days}, sketch, NULL))) AS senders_{days}d"
        )
        for days in window_days
    )
    return (
        daily.selectExpr("*", f"explode(sequence(0, {max(window_days) - 1})) AS age")
        .groupBy(F.date_add("day", "age").alias("date_part_date"))
        .agg(F.expr("sum(if(age = 0, rows, 0)) AS transaction_count"), *estimates)
        .filter("transaction_count > 0")
    )


def estimate_amount_quantiles(
    transactions: DataFrame, quantiles: Mapping[str, float] = AMOUNT_QUANTILES
) -> DataFrame:
    """Compute approximate amount quantiles per category, with the exact count, minimum and maximum."""
    # The sketch uses doubles, which represent integer cents exactly.
    cents = F.expr("CAST(amount * 100 AS BIGINT)")
    estimated = (
        transactions.filter(all_not_null_sql("category", "amount"))
        .groupBy("category")
        .agg(
            F.count("*").alias("transaction_count"),
            F.min("amount").alias("min_amount"),
            F.percentile_approx(
                cents, list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("cents"),
            F.max("amount").alias("max_amount"),
        )
    )
    amounts = (
        F.expr(f"cents[{index}] * 0.01").cast(MONEY).alias(name)
        for index, name in enumerate(quantiles)
    )
    return estimated.select(
        "category", "transaction_count", "min_amount", *amounts, "max_amount"
    )


def find_heavy_hitters(
    transactions: DataFrame,
    columns: Sequence[str] = ACCOUNT_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Return every account with at least ``min_share`` of a column's non-null values, and none below half that."""
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 1
    max_tracked = max(_TRACKED_VALUES, 20 * top_k)
    return (
        transactions.unpivot([], list(columns), "column_name", "account")
        .filter("account IS NOT NULL")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("column_rows"),
            F.expr(f"approx_top_k(account, {top_k}, {max_tracked}) AS top"),
        )
        .select(
            "column_name",
            F.inline("top").alias("account", "estimated_count"),
            "column_rows",
        )
        .filter(F.col("estimated_count") >= threshold * F.col("column_rows"))
    )
