"""Operational health metrics for the service and its feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.functions.arguments import all_not_null_sql
from tillbook.functions.classify import is_failed
from tillbook.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_micros,
    hour_start,
    micros_between,
)
from tillbook.operators.quantiles import QUARTILES, exact_quantiles


def channel_failure_rates(
    transactions: DataFrame, baseline_hours: int = 24
) -> DataFrame:
    """Compute the hourly failure rate per channel, with a rolling baseline over the preceding ``baseline_hours``."""
    hourly = (
        transactions.filter(all_not_null_sql("channel", "transaction_date"))
        .groupBy("channel", hour_start("transaction_date").alias("hour_start"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(is_failed()).alias("failed_count"),
        )
    )
    # With one row per hour, window partition size is bounded by the time range regardless of channel volume.
    baseline_window = (
        Window.partitionBy("channel")
        .orderBy(epoch_micros("hour_start"))
        .rangeBetween(-baseline_hours * MICROS_PER_HOUR, -1)
    )
    return hourly.withColumns(
        {
            "failure_rate": F.col("failed_count") / F.col("transaction_count"),
            "baseline_rate": F.sum("failed_count").over(baseline_window)
            / F.sum("transaction_count").over(baseline_window),
        }
    )


def load_lag_by_day(
    transactions: DataFrame, lag_threshold: timedelta = rules.FRESHNESS_LIMIT
) -> DataFrame:
    """Compute ingestion lag statistics in minutes per load date, and count the rows exceeding ``lag_threshold``."""
    lags = transactions.filter(
        all_not_null_sql("transaction_date", "load_timestamp")
    ).select(
        F.to_date("load_timestamp").alias("load_date"),
        micros_between("transaction_date", "load_timestamp").alias("lag"),
    )
    totals = lags.groupBy("load_date").agg(
        F.count("*").alias("rows_loaded"),
        F.max("lag").alias("max"),
        F.count_if(F.col("lag") > lag_threshold // timedelta(microseconds=1)).alias(
            "late_rows"
        ),
    )
    quantiles = exact_quantiles(
        lags, ["load_date"], "lag", {"median": 0.5, "p95": 0.95}
    )
    minute_exprs = (
        f"double({name}) / {MICROS_PER_MINUTE} AS {name}_minutes"
        for name in ("median", "p95", "max")
    )
    return totals.join(quantiles, "load_date").selectExpr(
        "load_date", "rows_loaded", *minute_exprs, "late_rows"
    )


def describe_scores(batch: DataFrame) -> DataFrame:
    """Summarise the risk scores in one row: count, mean, sample standard deviation, min, max and exact quartiles."""
    quartiles = (
        exact_quantiles(batch, [], "fraud_risk_score", QUARTILES)
        .select(F.struct("*"))
        .scalar()
    )
    stats = batch.agg(
        F.count("fraud_risk_score").alias("score_count"),
        F.avg("fraud_risk_score").alias("mean_score"),
        F.stddev_samp("fraud_risk_score").alias("std_score"),
        F.min("fraud_risk_score").alias("min_score"),
        F.max("fraud_risk_score").alias("max_score"),
    )
    return stats.withColumn("quartiles", quartiles).selectExpr(
        "score_count",
        "mean_score",
        "std_score",
        "min_score",
        "double(quartiles.q1) AS q1",
        "double(quartiles.median) AS median_score",
        "double(quartiles.q3) AS q3",
        "max_score",
    )
