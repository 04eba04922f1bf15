"""DuckDB SQL equivalents of the queries in ``previews``."""

from tillbook.queries import shared_sql as shared

FILTER_RECENT = shared.RECENT_FEED

FILTER_DATE = "SELECT * FROM txn_feed WHERE transaction_date::DATE = '2025-01-03'"

DEDUP_FIRST = shared.first_rows("FROM txn_feed")

NEW_ROWS_ONLY = shared.filter_new_ids_sql(DEDUP_FIRST, "stored_transactions")

TOUCHED_DATES = (
    f"SELECT DISTINCT transaction_date::DATE AS summary_date FROM ({FILTER_RECENT})"
)

ALERT_CANDIDATES = f"""
    SELECT transaction_key, transaction_id, transaction_date AS alert_timestamp,
           fraud_risk_score AS risk_score, {shared.RISK_BAND} AS alert_type
    FROM stored_transactions WHERE fraud_risk_score > 70 AND status = 'COMPLETED'
"""

DAILY_REPORT = f"""
    SELECT summary_date, total_transactions, total_amount, fraud_attempts, successful_transactions,
           failed_transactions, format('{{:,}}', total_transactions) AS count_label,
           {shared.money_label_sql("total_amount")} AS amount_label
    FROM ({shared.daily_summary_sql("FROM stored_transactions")}) WHERE summary_date = '2025-01-04'
"""
