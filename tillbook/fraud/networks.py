"""Graph analytics on completed payments: fraud ring detection, fund tracing and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.functions import money
from tillbook.functions.arguments import all_not_null_sql
from tillbook.functions.classify import is_completed, is_high_risk, is_transfer
from tillbook.operators.graphs import (
    connected_components,
    find_earliest_arrivals,
    page_rank,
)
from tillbook.operators.joins import join_aggregate, broadcast_if_small
from tillbook.runtime.staging import stage
from tillbook.schemas import MONEY_TOTAL


def _build_transfer_edges(transactions: DataFrame) -> DataFrame:
    """Build an edge list from completed person-to-person transfers, excluding self-transfers."""
    is_not_self_transfer = F.expr("sender_phone <> receiver_phone")
    return transactions.filter(
        is_transfer() & is_completed() & is_not_self_transfer
    ).selectExpr(
        "sender_phone AS source",
        "receiver_phone AS target",
        "transaction_date AS moment",
        "amount",
    )


def high_risk_rings(transactions: DataFrame) -> DataFrame:
    """Return each account with a high-risk transfer, along with its ring's ID and statistics.

    A ring is a connected component of the high-risk transfer graph. Its ID is its smallest phone number.
    """
    edges = _build_transfer_edges(transactions.filter(is_high_risk()))
    sender_totals = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("transfers"), F.sum("amount").alias("amount")
    )
    members = stage(
        connected_components(edges).join(sender_totals, "node", "left"), "ring-members"
    )
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("transfers").alias("ring_transfers"),
        money.total().alias("ring_amount"),
    )
    return join_aggregate(
        members.selectExpr("component", "node AS phone"), rings, "component", "inner"
    ).drop("component")


def trace_fraud_funds(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return accounts that may have received confirmed fraud funds, with first receipt time and receipt count.

    Tracing starts at payments with a confirmed alert and follows every strictly later transfer from each
    receiver, with no depth limit. ``is_direct`` marks the receivers of the alerted payments themselves.
    """
    confirmed = alerts.filter(F.col("status") == rules.CONFIRMED).selectExpr(
        "transaction_id", "true AS is_seed"
    )
    completed = transactions.filter(is_completed()).filter(
        all_not_null_sql("receiver_phone", "transaction_date")
    )
    candidates = join_aggregate(
        completed, confirmed.distinct(), "transaction_id"
    ).filter(F.col("is_seed") | is_transfer())
    receipts = stage(
        candidates.select(
            F.when(is_transfer(), F.col("sender_phone")).alias("source"),
            F.col("receiver_phone").alias("target"),
            F.col("transaction_date").alias("moment"),
            F.isnotnull("is_seed").alias("is_seed"),
        ),
        "receipts",
    )
    seeds = receipts.filter("is_seed").selectExpr(
        "target AS node", "moment AS reached_at"
    )
    earliest_arrivals = broadcast_if_small(find_earliest_arrivals(receipts, seeds))
    return (
        receipts.join(earliest_arrivals, F.expr("source = node"), "left")
        .filter("is_seed OR moment > reached_at")
        .groupBy(F.col("target").alias("phone"))
        .agg(
            F.min("moment").alias("first_reached"),
            F.count("*").alias("traced_receipts"),
            F.bool_or("is_seed").alias("is_direct"),
        )
    )


def rank_accounts_by_flow(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank accounts by PageRank over person-to-person transfers, weighted by amount."""
    weighted_edges = (
        _build_transfer_edges(transactions)
        .filter("amount > 0")
        .withColumnRenamed("amount", "weight")
    )
    return page_rank(weighted_edges, iterations, damping).select(
        F.col("node").alias("phone"),
        F.col("rank").alias("flow_rank"),
        F.col("weight_in").cast(MONEY_TOTAL).alias("amount_in"),
        F.col("weight_out").cast(MONEY_TOTAL).alias("amount_out"),
    )
