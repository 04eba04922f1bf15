"""Segmentation reports by sender, region and merchant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.functions import money
from tillbook.functions.arguments import all_not_null_sql
from tillbook.functions.classify import is_completed, is_failed, is_high_risk
from tillbook.operators.enrichment import (
    add_regions,
    add_velocity,
    add_previous_transaction_time,
)


def sender_profiles(transactions: DataFrame) -> DataFrame:
    """Return one row per sender with totals, date range, distinct counts, most frequent values and risk counts."""
    with_sender = transactions.filter("sender_phone IS NOT NULL")
    totals = (
        add_velocity(add_previous_transaction_time(with_sender))
        .groupBy("sender_phone")
        .agg(
            F.count("*").alias("transaction_count"),
            money.total().alias("total_amount"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.count_if(is_high_risk()).alias("high_risk_count"),
            F.count_if(is_failed()).alias("failed_count"),
            F.sum("is_suspicious_velocity").alias("velocity_flags"),
        )
    )
    behaviour_stats = _sender_behaviour_stats(with_sender)
    return totals.join(behaviour_stats, "sender_phone", "left").selectExpr(
        "sender_phone",
        "transaction_count",
        "total_amount",
        "first_date",
        "last_date",
        "nvl(active_days, 0) AS active_days",
        "nvl(receivers, 0) AS receivers",
        "main_type",
        "main_channel",
        "main_location",
        "high_risk_count",
        "failed_count",
        "velocity_flags",
    )


def _sender_behaviour_stats(transactions: DataFrame) -> DataFrame:
    """Compute distinct counts and modes per sender from a single count by (sender, trait, value)."""
    trait_columns = ["day", "receiver_phone", "transaction_type", "channel", "location"]
    counts = (
        transactions.withColumn(
            "day", F.expr("string(unix_date(to_date(transaction_date)))")
        )
        .unpivot("sender_phone", trait_columns, "trait", "value")
        .filter("value IS NOT NULL")
        .groupBy("sender_phone", "trait", "value")
        .count()
    )

    def most_frequent(trait: str) -> Column:
        return F.expr(f"min(if(trait = '{trait}', struct(-count, value), NULL)).value")

    return counts.groupBy("sender_phone").agg(
        F.expr("count_if(trait = 'day') AS active_days"),
        F.expr("count_if(trait = 'receiver_phone') AS receivers"),
        most_frequent("transaction_type").alias("main_type"),
        most_frequent("channel").alias("main_channel"),
        most_frequent("location").alias("main_location"),
    )


def region_category_rollup(
    transactions: DataFrame, regions: DataFrame | None = None
) -> DataFrame:
    """Aggregate volume, fees and distinct senders at each ``grain``: 'day', 'category', 'region' and 'total'."""
    enriched = add_regions(
        transactions.filter("transaction_date IS NOT NULL"), regions
    ).withColumns(
        {
            "category": F.coalesce("category", F.lit(rules.OTHER_CATEGORY)),
            "rows": F.lit(1),
        }
    )
    levels = ["sender_region", "category"]
    measures = {
        "transaction_count": F.sum("rows"),
        "total_amount": money.total("amount"),
        "total_fees": money.total("fee"),
        "unique_users": F.count_distinct("sender_phone"),
    }
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    daily = enriched.groupBy(
        *levels, F.to_date("transaction_date").alias("date_part_date")
    ).agg(F.lit("day").alias("grain"), *agg_exprs)
    # A rollup duplicates each input row once per grain, so pre-aggregate by sender across all days.
    per_sender = enriched.groupBy(*levels, "sender_phone").agg(
        *(F.sum(name).alias(name) for name in ("rows", "amount", "fee"))
    )
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'category' WHEN 1 THEN 'region' ELSE 'total' END AS grain"
    )
    subtotals = per_sender.rollup(*levels).agg(grain, *agg_exprs)
    return daily.unionByName(subtotals, allowMissingColumns=True).select(
        "grain", *levels, "date_part_date", *measures
    )


def top_merchants_by_region(
    transactions: DataFrame, regions: DataFrame | None = None, top: int = 10
) -> DataFrame:
    """Return each region's ``top`` merchants by total completed payment amount, breaking ties by merchant ID."""
    payments = transactions.filter(
        is_completed() & F.col("transaction_type").isin(*rules.MERCHANT_TYPES)
    )
    merchants = (
        add_regions(payments.filter(all_not_null_sql("merchant_id", "amount")), regions)
        .groupBy("sender_region", "merchant_id")
        .agg(
            money.total().alias("total_amount"),
            F.count("*").alias("transaction_count"),
            F.count_distinct("sender_phone").alias("payers"),
        )
    )
    # Spark pushes the rank limit down to each task before shuffling by region.
    rank_window = Window.partitionBy("sender_region").orderBy(
        F.desc("total_amount"), "merchant_id"
    )
    rank = F.row_number().over(rank_window).alias("merchant_rank")
    ranked = merchants.select(
        "sender_region",
        "merchant_id",
        rank,
        "total_amount",
        "transaction_count",
        "payers",
    )
    return ranked.filter(F.col("merchant_rank") <= top)
