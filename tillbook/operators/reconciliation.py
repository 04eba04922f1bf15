"""Reconciliation checks between warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions import money
from tillbook.functions.classify import is_high_risk
from tillbook.operators.joins import join_aggregate


def reconcile_audit_trail(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each id where the audit trail and the warehouse disagree, with the first matching ``finding``."""
    audited = raw.selectExpr(
        "transaction_id", "amount AS raw_amount", "true AS is_audited"
    )
    stored_totals = (
        stored.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.sum("amount").cast(schemas.MONEY_TOTAL).alias("stored_amount"),
        )
    )
    finding = """
        CASE WHEN is_audited IS NULL THEN 'not_audited'
             WHEN stored_rows IS NULL AND raw_amount < 0 THEN 'dropped_negative'
             WHEN stored_rows IS NULL THEN 'not_stored'
             WHEN stored_rows > 1 THEN 'stored_repeatedly'
             WHEN raw_amount IS NOT NULL AND stored_amount IS DISTINCT FROM raw_amount THEN 'amount_differs'
        END AS finding
    """
    return (
        audited.join(stored_totals, "transaction_id", "full")
        .selectExpr(
            "transaction_id",
            finding,
            "raw_amount",
            "nvl(stored_rows, 0) AS stored_rows",
            "stored_amount",
        )
        .filter("finding IS NOT NULL")
    )


def reconcile_summaries(stored: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return daily metrics recomputed from ``stored``, their differences from ``summaries`` and a ``finding``."""
    actual = (
        stored.filter("transaction_date IS NOT NULL")
        .groupBy(F.to_date("transaction_date").alias("summary_date"))
        .agg(
            F.count("*").alias("actual_transactions"),
            money.total().alias("actual_amount"),
            F.count_if(is_high_risk()).alias("actual_fraud_attempts"),
        )
    )
    metric_cols = actual.columns[1:]
    diffs = {
        "transactions_gap": F.expr("actual_transactions - total_transactions"),
        "amount_gap": F.expr("actual_amount - total_amount"),
        "fraud_attempts_gap": F.expr("actual_fraud_attempts - fraud_attempts"),
    }
    finding = """
        CASE WHEN is_summarised IS NULL THEN 'no_summary'
             WHEN actual_transactions = 0 THEN 'no_rows'
             WHEN transactions_gap = 0 AND amount_gap = 0 AND fraud_attempts_gap = 0 THEN 'current'
             ELSE 'stale'
        END AS finding
    """
    return (
        actual.join(
            summaries.withColumn("is_summarised", F.lit(True)), "summary_date", "full"
        )
        .fillna(0, metric_cols)
        .withColumns(diffs)
        .selectExpr("summary_date", finding, *metric_cols, *diffs)
    )


def find_duplicate_rows(stored: DataFrame) -> DataFrame:
    """Return duplicates after the first row per id, with that row's key (``kept_key``) and a ``same_values`` flag."""
    values = F.struct(*schemas.TRANSACTION_COLUMNS)
    min_keys = (
        stored.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.min("transaction_key").alias("transaction_key"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select("transaction_key")
    )
    originals = join_aggregate(stored, min_keys, "transaction_key", "left_semi").select(
        "transaction_id",
        F.col("transaction_key").alias("kept_key"),
        values.alias("_kept_values"),
    )
    return (
        join_aggregate(stored, originals, "transaction_id", "inner")
        .filter("transaction_key <> kept_key")
        .select(
            *stored.columns,
            "kept_key",
            values.eqNullSafe(F.col("_kept_values")).alias("same_values")
        )
    )
