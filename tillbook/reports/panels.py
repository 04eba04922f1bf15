"""Dashboard datasets. Each panel is built from the aggregated :mod:`~tillbook.reports.cells` of a report window.

All stored rows are included, regardless of status. Rows with a null key are excluded, and empty groups are omitted.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.functions import money
from tillbook.functions.arguments import all_not_null_sql
from tillbook.functions.labels import count_label, hour_label, format_money
from tillbook.operators.filters import filter_report_window
from tillbook.operators.joins import join_aggregate, broadcast_if_small
from tillbook.operators.quantiles import QUARTILES, exact_quantiles
from tillbook.schemas import MONEY_TOTAL

_IS_OUTLIER = "amount < low_fence OR amount > high_fence"


def analytics_view(
    transactions: DataFrame,
    summaries: DataFrame,
    run_date: date,
    days: int = rules.REPORT_DAYS,
) -> DataFrame:
    """Left join the report window's transactions to their daily summary metrics, null if no summary exists."""
    window_df = filter_report_window(transactions, run_date, days)
    daily = summaries.selectExpr(
        "summary_date",
        "total_transactions AS daily_total",
        "total_amount AS daily_amount",
        "fraud_attempts AS daily_fraud_attempts",
    )
    return window_df.join(
        broadcast_if_small(daily), F.expr("date_part_date = summary_date"), "left"
    ).drop("summary_date")


def _count_where(condition: str = "true") -> Column:
    """Return an aggregate expression that counts the transactions in cells matching ``condition``."""
    return F.expr(f"nvl(sum(if({condition}, transaction_count, 0)), 0)")


def _counts(cells: DataFrame, *keys: str) -> DataFrame:
    return (
        cells.filter(all_not_null_sql(*keys))
        .groupBy(*keys)
        .agg(_count_where().alias("transaction_count"))
    )


def _shares(cells: DataFrame, key: str) -> DataFrame:
    counts = _counts(cells, key)
    share = (
        F.col("transaction_count").cast("decimal(20,0)")
        * 100
        / counts.agg(_count_where()).scalar()
    )
    return counts.withColumn("share_pct", share.cast("decimal(4,1)"))


def _most_frequent(cells: DataFrame, key: str) -> Column:
    counts = _counts(cells, key).toDF("value", "rows")
    return counts.selectExpr("min(struct(-rows, value)).value").scalar()


def daily_volume(cells: DataFrame) -> DataFrame:
    """Return the total amount per day."""
    return cells.groupBy("date_part_date").agg(
        money.total("amount_sum").alias("total_amount")
    )


def type_distribution(cells: DataFrame) -> DataFrame:
    """Return the count and percentage of transactions per type."""
    return _shares(cells, "transaction_type")


def hourly_pattern(cells: DataFrame) -> DataFrame:
    """Count transactions per hour of the day."""
    return _counts(cells, "hour_of_day")


def risk_distribution(cells: DataFrame) -> DataFrame:
    """Count transactions per risk band."""
    return _counts(cells, "fraud_category")


def high_risk_by_day(cells: DataFrame) -> DataFrame:
    """Count high-risk transactions per day."""
    return _counts(cells.filter("is_high_risk"), "date_part_date")


def amount_vs_risk(cells: DataFrame) -> DataFrame:
    """Count transactions per amount bin and risk score for a scatter plot; ``amount_from`` is the bin's lower bound."""
    bin_counts = _counts(cells, "amount_from", "fraud_risk_score")
    return bin_counts.withColumn("amount_from", F.col("amount_from").cast(MONEY_TOTAL))


def volume_distribution(cells: DataFrame) -> DataFrame:
    """Count transactions per amount band."""
    return _counts(cells, "transaction_volume_category")


def channel_distribution(cells: DataFrame) -> DataFrame:
    """Return the count and percentage of transactions per channel."""
    return _shares(cells, "channel")


def top_locations(cells: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` locations by transaction count with their ``location_rank``, breaking ties by name."""
    sort_order = [F.desc("transaction_count"), F.asc("location")]
    top_counts = _counts(cells, "location").orderBy(*sort_order).limit(top)
    return top_counts.withColumn(
        "location_rank", F.row_number().over(Window.orderBy(*sort_order))
    )


def _with_fences(cells: DataFrame) -> DataFrame:
    """Add per-category quartiles and box-plot fences, dropping cells with a null category or amount."""
    valid = cells.filter(all_not_null_sql("category", "amount"))
    fences = exact_quantiles(
        valid, ["category"], "amount", QUARTILES, repeats="transaction_count"
    ).selectExpr(
        "category",
        # With amounts in cents, quartiles need four decimals and fences five, so these types are exact and fit a long.
        *(f"CAST({name} AS DECIMAL(17,4)) AS {name}" for name in QUARTILES),
        "CAST(q1 - 1.5 * (q3 - q1) AS DECIMAL(19,5)) AS low_fence",
        "CAST(q3 + 1.5 * (q3 - q1) AS DECIMAL(19,5)) AS high_fence",
    )
    return join_aggregate(valid, fences, "category", "inner")


def amount_box_stats(cells: DataFrame) -> DataFrame:
    """Compute box-plot statistics of the amount per category. Whiskers are clamped so they never end inside the box."""
    stat_exprs = (
        "double(max(q1)) AS q1",
        "double(max(median)) AS median_amount",
        "double(max(q3)) AS q3",
        "double(least(min(if(amount >= low_fence, amount, NULL)), max(q1))) AS whisker_low",
        "double(greatest(max(if(amount <= high_fence, amount, NULL)), max(q3))) AS whisker_high",
    )
    count = _count_where().alias("transaction_count")
    outlier_count = _count_where(_IS_OUTLIER).alias("outlier_count")
    return (
        _with_fences(cells)
        .groupBy("category")
        .agg(count, *map(F.expr, stat_exprs), outlier_count)
    )


def amount_outliers(cells: DataFrame) -> DataFrame:
    """Return the individual transactions outside their category's fences, with the ``side`` and ``fence`` crossed."""
    outliers = _with_fences(cells).filter(_IS_OUTLIER)
    return outliers.selectExpr(
        "transaction_key",
        "transaction_id",
        "category",
        "amount",
        "if(amount < low_fence, 'low', 'high') AS side",
        "double(if(amount < low_fence, low_fence, high_fence)) AS fence",
    )


def headline_kpis(
    by_type: DataFrame, by_hour: DataFrame, by_location: DataFrame
) -> DataFrame:
    """Return one row of headline KPIs and display labels. Ties for busiest hour or location use the smallest value.

    All arguments must be cells of the same report window; ``by_type`` must also be grouped by ``is_high_risk``.
    """
    totals = by_type.agg(
        _count_where().alias("total_transactions"),
        money.total("amount_sum").alias("total_amount"),
        money.mean_amount(money.total("amount_sum"), F.sum("amount_count")).alias(
            "avg_amount"
        ),
        F.max("amount_max").alias("max_amount"),
        F.count_distinct("transaction_type").alias("transaction_types"),
        _count_where("is_high_risk").alias("high_risk_count"),
    )
    kpis = totals.select(
        "total_transactions",
        "total_amount",
        "avg_amount",
        "max_amount",
        _most_frequent(by_hour, "hour_of_day").alias("busiest_hour"),
        _most_frequent(by_location, "location").alias("busiest_location"),
        "transaction_types",
        "high_risk_count",
    )
    return add_report_labels(kpis)


def add_report_labels(kpis: DataFrame) -> DataFrame:
    """Add formatted display labels for the headline KPIs."""
    return kpis.withColumns(
        {
            "count_label": count_label("total_transactions"),
            "total_label": format_money("total_amount"),
            "avg_label": format_money("avg_amount", separators=False),
            "max_label": format_money("max_amount"),
            "hour_label": hour_label("busiest_hour"),
        }
    )
