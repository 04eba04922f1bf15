"""Monitoring, reconciliation, repair and ad hoc queries for a populated warehouse."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.operators import quality, reconciliation, summaries
from tillbook.operators.alerts import latest_changes
from tillbook.operators.timelines import find_late_predecessors
from tillbook.plans import maintenance
from tillbook.queries.sandbox import EXTRACT_TIME, Sandbox, step_results
from tillbook.sources.dataset import Dataset
from tillbook.warehouse.layout import ALERTS, SUMMARIES, TRANSACTIONS
from tillbook.warehouse.sql import run_change, run_query

_HIGH_RISK_COVERAGE = """
    WITH risky AS (
        SELECT date_part_date, transaction_id, count(*) AS copies
        FROM transformed_transactions
        WHERE fraud_risk_score > :min_score AND date_part_date IS NOT NULL AND location IS DISTINCT FROM :place
        GROUP BY date_part_date, transaction_id
    ), daily AS (
        SELECT date_part_date,
               sum(copies) AS transaction_count,
               sum(if(alerted.transaction_id IS NULL, 0, copies)) AS alerted_count,
               sum(if(audited.transaction_id IS NULL, 0, copies)) AS audited_count
        FROM risky
        LEFT JOIN (SELECT DISTINCT transaction_id FROM fraud_alerts) alerted USING (transaction_id)
        LEFT JOIN raw_transactions audited USING (transaction_id)
        GROUP BY date_part_date
    )
    SELECT daily.*, fraud_attempts AS summary_fraud_attempts
    FROM daily LEFT JOIN daily_transaction_summary ON date_part_date = summary_date
"""

# An analyst's maintenance statements for the alerts table: one INSERT, one UPDATE and one DELETE.
_ALERT_HOUSEKEEPING = {
    "open_alerts_for_large_payments": """
        INSERT INTO fraud_alerts (transaction_id, alert_timestamp, risk_score, alert_type)
        SELECT *, :manual FROM (
            SELECT transaction_id, min(transaction_date), max(fraud_risk_score) FROM transformed_transactions
            WHERE amount > :large_amount AND transaction_id IS NOT NULL GROUP BY transaction_id
        ) payment
        WHERE NOT EXISTS (SELECT 1 FROM fraud_alerts alert WHERE alert.transaction_id = payment.transaction_id)
    """,
    "assign_waiting_alerts": """
        UPDATE fraud_alerts SET status = :in_review, analyst_assigned = :analyst
        WHERE status = :open AND (risk_score >= :urgent_score OR alert_type = :manual)
    """,
    "drop_alerts_without_payment": """
        DELETE FROM fraud_alerts alert WHERE NOT EXISTS (
            SELECT 1 FROM (SELECT DISTINCT transaction_id FROM transformed_transactions) payment
            WHERE payment.transaction_id = alert.transaction_id
        )
    """,
}
_HOUSEKEEPING_PARAMETERS = {
    "manual": "Manual",
    "large_amount": 20_000,
    "open": rules.OPEN,
    "in_review": "IN_REVIEW",
    "analyst": "duty_analyst",
    "urgent_score": 90,
}


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored transactions into daily volume, fees, senders, fraud attempts, successes and failures."""
    return summaries.daily_summary(Dataset(spark, data_dir).stored())


def freshness_check(
    spark: SparkSession, data_dir: str, check_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Report whether any rows were loaded in the last two hours. ``tillbook.check_freshness`` fails if none were."""
    return summaries.freshness(Dataset(spark, data_dir).stored(), check_time)


def reconcile_raw_to_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the audit trail with the warehouse to find missing, unaudited, duplicated or altered transactions."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile_audit_trail(dataset.raw(), dataset.stored())


def reconcile_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's summary is missing, current or stale compared with the stored rows."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile_summaries(dataset.stored(), dataset.summaries())


def fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored transactions whose fee does not match the tariff."""
    transactions = (
        Dataset(spark, data_dir)
        .stored()
        .select("transaction_key", "transaction_id", "amount", "fee")
    )
    return quality.find_fee_mismatches(transactions)


def late_row_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions loaded before their predecessor, with the corrected time gap and velocity flag."""
    return find_late_predecessors(Dataset(spark, data_dir).stored())


def upsert_daily_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Upsert summaries affected by loads since the start of yesterday and return every summary with its ``outcome``."""
    dataset = Dataset(spark, data_dir)
    warehouse = Sandbox(dataset, copied=[SUMMARIES])
    since = datetime.combine(run_time.date() - timedelta(days=1), time.min)
    is_refreshed = F.col("summary_date").isin(
        maintenance.refresh_summaries(warehouse, since, dataset.stored())
    )
    existing_dates = dataset.summaries().selectExpr("summary_date", "true AS existed")
    outcome = (
        F.when(~is_refreshed, "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("inserted")
    )
    joined = warehouse.summaries.read().join(existing_dates, "summary_date", "left")
    return joined.withColumn("outcome", outcome).drop("existed")


def merge_alert_reviews(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Merge analyst reviews into the alerts and return every alert with its ``reviews_applied`` count."""
    dataset = Dataset(spark, data_dir)
    warehouse = Sandbox(dataset, copied=[ALERTS])
    maintenance.merge_reviews(warehouse, dataset.reviews(), run_time)
    review_counts = latest_changes(dataset.reviews()).select(
        "alert_id", "reviews_applied"
    )
    return (
        warehouse.alerts.read()
        .join(review_counts, "alert_id", "left")
        .fillna(0, ["reviews_applied"])
    )


def repair_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by repeated loads and return them with the key of the retained row."""
    warehouse = Sandbox(Dataset(spark, data_dir), layered=[TRANSACTIONS, SUMMARIES])
    maintenance.remove_duplicate_loads(warehouse)
    removed = maintenance.removed_copies(warehouse).read()
    return removed.select(
        "transaction_key",
        "transaction_id",
        "transaction_date",
        "amount",
        "kept_key",
        "same_values",
    )


def warehouse_sql_query(
    spark: SparkSession,
    data_dir: str,
    min_score: int = rules.HIGH_RISK_THRESHOLD,
    place: str = "Zelango's Ferry",
) -> DataFrame:
    """Run a parameterised query for daily alert and audit coverage of high-risk transactions outside ``place``."""
    return run_query(
        Dataset(spark, data_dir),
        _HIGH_RISK_COVERAGE,
        {"min_score": min_score, "place": place},
    )


def warehouse_sql_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterised INSERT, UPDATE and DELETE on alerts; return affected and remaining row counts for each."""
    warehouse = Sandbox(
        Dataset(spark, data_dir), copied=[ALERTS], layered=[TRANSACTIONS]
    )
    steps = [
        (
            action,
            run_change(warehouse, statement, _HOUSEKEEPING_PARAMETERS),
            warehouse.alerts.read().count(),
        )
        for action, statement in _ALERT_HOUSEKEEPING.items()
    ]
    return step_results(
        spark, steps, "action string, rows_affected bigint, alerts_after bigint"
    )
