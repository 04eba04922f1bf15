"""Alert reports for fraud analysts: the prioritised review queue and the daily backlog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.functions.classify import is_high_risk
from tillbook.functions.clock import MICROS_PER_HOUR, micros_between
from tillbook.operators.dedup import dedup_first
from tillbook.operators.joins import join_aggregate
from tillbook.operators.timelines import activity_before
from tillbook.operators.windows import SlicedWindow
from tillbook.runtime.staging import stage


def open_alert_queue(alerts_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Rank open alerts by highest risk, then oldest first, and add transaction details and sender history.

    ``earlier_high_risk`` counts the sender's high-risk rows strictly before the alert's transaction.
    """
    open_alerts_df = alerts_df.filter(F.col("status") == rules.OPEN).select(
        "alert_id", "transaction_id", "risk_score", "alert_timestamp"
    )
    sort_keys = {
        "unscored": F.isnull("risk_score"),
        "safety": -F.col("risk_score").cast("bigint"),
        "undated": F.isnull("alert_timestamp"),
    }
    priority_window = SlicedWindow.over(
        open_alerts_df.withColumns(sort_keys),
        [],
        [*sort_keys, "alert_timestamp", "alert_id"],
    )
    queue_df = (
        priority_window.with_row_number("queue_position")
        .rows()
        .drop(*sort_keys, "alert_timestamp")
    )

    details_df = transactions_df.selectExpr(
        "transaction_id",
        "transaction_key",
        "sender_phone",
        "receiver_phone",
        "amount",
        "transaction_date AS moment",
    )
    alerted_df = join_aggregate(
        details_df,
        open_alerts_df.select("transaction_id").distinct(),
        "transaction_id",
        "left_semi",
    )
    cases_df = stage(
        join_aggregate(queue_df, dedup_first(alerted_df), "transaction_id"), "cases"
    )
    return activity_before(
        cases_df, transactions_df.filter(is_high_risk()), "alert_id"
    ).selectExpr(
        "alert_id",
        "queue_position",
        "transaction_id",
        "risk_score",
        "sender_phone",
        "receiver_phone",
        "amount",
        "rows_before AS earlier_high_risk",
    )


def backlog_by_day(alerts_df: DataFrame) -> DataFrame:
    """Return opened, resolved and backlog counts and the mean resolution time for each day with activity.

    A resolution timestamp earlier than its alert is clamped to the alert timestamp.
    """
    timestamped_df = alerts_df.filter("alert_timestamp IS NOT NULL")
    resolved_at = F.greatest("alert_timestamp", "resolved_timestamp")
    opened_df = timestamped_df.selectExpr(
        "to_date(alert_timestamp) AS alert_date", "true AS opens"
    )
    resolved_df = timestamped_df.filter("resolved_timestamp IS NOT NULL").select(
        F.to_date(resolved_at).alias("alert_date"),
        (micros_between("alert_timestamp", resolved_at) / MICROS_PER_HOUR).alias(
            "hours"
        ),
    )
    daily_df = (
        opened_df.unionByName(resolved_df, allowMissingColumns=True)
        .groupBy("alert_date")
        .agg(
            F.count("opens").alias("opened"),
            F.count("hours").alias("resolved"),
            F.avg("hours").alias("mean_hours_to_resolve"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    backlog = F.sum(F.col("opened") - F.col("resolved")).over(
        Window.orderBy("alert_date")
    )
    return daily_df.select(
        "alert_date",
        "opened",
        "resolved",
        backlog.alias("backlog"),
        "mean_hours_to_resolve",
    )
