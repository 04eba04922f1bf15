"""DuckDB SQL equivalents of the queries in ``upkeep``."""

from tillbook.queries import shared_sql as shared

DAILY_SUMMARY = shared.daily_summary_sql("FROM stored_transactions")

FRESHNESS_CHECK = f"""
    SELECT count(*) AS total_records, min(transaction_date) AS earliest_date,
           max(transaction_date) AS latest_date, count(*) > 0 AS is_fresh
    FROM stored_transactions WHERE load_timestamp >= {shared.NOW} - INTERVAL 2 HOUR
"""

RECONCILE_RAW_TO_STORED = """
    WITH compared AS (
        SELECT transaction_id, count(r.transaction_id) > 0 AS is_audited, max(r.amount) AS raw_amount,
               count(s.transaction_key) AS stored_rows, sum(s.amount)::DECIMAL(20,2) AS stored_amount
        FROM raw_transactions r FULL JOIN stored_transactions s USING (transaction_id)
        WHERE transaction_id IS NOT NULL GROUP BY 1
    )
    SELECT transaction_id,
           CASE WHEN NOT is_audited THEN 'not_audited'
                WHEN stored_rows = 0 THEN if(raw_amount < 0, 'dropped_negative', 'not_stored')
                WHEN stored_rows > 1 THEN 'stored_repeatedly'
                WHEN raw_amount <> stored_amount OR raw_amount IS NOT NULL AND stored_amount IS NULL
                    THEN 'amount_differs' END AS finding,
           raw_amount, stored_rows, stored_amount
    FROM compared WHERE finding IS NOT NULL
"""

RECONCILE_DAILY_SUMMARY = f"""
    WITH compared AS (
        SELECT summary_date, kept.summary_date IS NOT NULL AS is_summarised,
               coalesce(actual.total_transactions, 0) AS actual_transactions,
               coalesce(actual.total_amount, 0) AS actual_amount,
               coalesce(actual.fraud_attempts, 0) AS actual_fraud_attempts,
               actual_transactions - kept.total_transactions AS transactions_gap,
               (actual_amount - kept.total_amount)::DECIMAL(21,2) AS amount_gap,
               actual_fraud_attempts - kept.fraud_attempts AS fraud_attempts_gap
        FROM ({DAILY_SUMMARY}) actual FULL JOIN prior_daily_summary kept USING (summary_date)
    )
    SELECT summary_date,
           CASE WHEN NOT is_summarised THEN 'no_summary' WHEN actual_transactions = 0 THEN 'no_rows'
                WHEN abs(transactions_gap) + abs(amount_gap) + abs(fraud_attempts_gap) = 0 THEN 'current'
                ELSE 'stale' END AS finding,
           * EXCLUDE (summary_date, is_summarised)
    FROM compared
"""

FEE_AUDIT = """
    SELECT transaction_key, transaction_id, amount, fee,
           round(amount::DECIMAL(24,2) * 0.0199, 2)::DECIMAL(15,2) AS expected_fee,
           (fee - expected_fee)::DECIMAL(15,2) AS fee_gap
    FROM stored_transactions WHERE amount IS NOT NULL AND fee IS DISTINCT FROM expected_fee
"""

LATE_ROW_GAP_REPAIR = """
    SELECT transaction_key, sender_phone, lag(transaction_key) OVER timeline AS late_key,
           (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER timeline)) / 6e7
               AS time_since_prev_transaction,
           (time_since_prev_transaction < 5)::INT AS is_suspicious_velocity
    FROM stored_transactions WHERE sender_phone IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW timeline AS (PARTITION BY sender_phone ORDER BY transaction_date, transaction_key)
    QUALIFY lag(load_timestamp) OVER timeline > load_timestamp
"""

UPSERT_DAILY_SUMMARY = f"""
    WITH touched AS (
        FROM ({DAILY_SUMMARY}) WHERE summary_date IN (
            SELECT transaction_date::DATE FROM stored_transactions WHERE load_timestamp >= '2025-01-03'
        )
    )
    SELECT *, if(summary_date IN (SELECT summary_date FROM prior_daily_summary), 'replaced', 'inserted') AS outcome
    FROM touched
    UNION ALL
    SELECT *, 'kept' FROM prior_daily_summary ANTI JOIN touched USING (summary_date)
"""


def _latest_value_sql(column: str, required_column: str) -> str:
    return f"last({column} ORDER BY reviewed_at, review_id) FILTER ({required_column} IS NOT NULL)"


MERGE_ALERT_REVIEWS = f"""
    WITH changes AS (
        SELECT alert_id, count(*) AS reviews, {_latest_value_sql("status", "status")} AS new_status,
               {_latest_value_sql("reviewed_at", "status")} AS decided_at,
               {_latest_value_sql("analyst_assigned", "analyst_assigned")} AS new_analyst,
               {_latest_value_sql("resolution_notes", "resolution_notes")} AS new_notes
        FROM (SELECT DISTINCT * FROM alert_reviews WHERE reviewed_at IS NOT NULL) GROUP BY 1
    )
    SELECT alert_id, transaction_id, alert_timestamp, risk_score, alert_type,
           coalesce(new_status, status) AS status, coalesce(new_analyst, analyst_assigned) AS analyst_assigned,
           coalesce(new_notes, resolution_notes) AS resolution_notes,
           CASE WHEN new_status IN ('CONFIRMED', 'DISMISSED') THEN decided_at
                WHEN new_status IS NULL THEN resolved_timestamp END AS resolved_timestamp,
           coalesce(reviews, 0) AS reviews_applied
    FROM fraud_alerts LEFT JOIN changes USING (alert_id)
"""

REPAIR_DOUBLE_LOADS = f"""
    SELECT transaction_key, transaction_id, transaction_date, amount,
           first(transaction_key) OVER copies AS kept_key,
           first(row({shared.TRANSACTION_COLUMNS})) OVER copies
               IS NOT DISTINCT FROM row({shared.TRANSACTION_COLUMNS}) AS same_values
    FROM stored_transactions WHERE transaction_id IS NOT NULL
    WINDOW copies AS (PARTITION BY transaction_id ORDER BY transaction_key)
    QUALIFY transaction_key <> kept_key
"""

WAREHOUSE_SQL_QUERY = """
    SELECT transaction_date::DATE AS date_part_date, count(*) AS transaction_count,
           count(*) FILTER (transaction_id IN (SELECT transaction_id FROM fraud_alerts)) AS alerted_count,
           count(*) FILTER (transaction_id IN (SELECT transaction_id FROM raw_transactions)) AS audited_count,
           max(fraud_attempts) AS summary_fraud_attempts
    FROM stored_transactions LEFT JOIN prior_daily_summary ON transaction_date::DATE = summary_date
    WHERE fraud_risk_score > 70 AND transaction_date IS NOT NULL AND location IS DISTINCT FROM 'Zelango''s Ferry'
    GROUP BY 1
"""

WAREHOUSE_SQL_CHANGE = f"""
    WITH inserted AS (
        SELECT DISTINCT transaction_id, 'Manual' AS alert_type, 'OPEN' AS status
        FROM ({shared.filter_new_ids_sql("FROM stored_transactions WHERE amount > 20000", "fraud_alerts")})
    ), alerts AS (FROM fraud_alerts UNION ALL BY NAME FROM inserted),
    deleted AS (FROM alerts ANTI JOIN stored_transactions USING (transaction_id))
    SELECT 1 AS step_no, 'open_alerts_for_large_payments' AS action,
           (SELECT count(*) FROM inserted) AS rows_affected, count(*) AS alerts_after
    FROM alerts
    UNION ALL
    SELECT 2, 'assign_waiting_alerts',
           count(*) FILTER (status = 'OPEN' AND (risk_score >= 90 OR alert_type = 'Manual')), count(*)
    FROM alerts
    UNION ALL
    SELECT 3, 'drop_alerts_without_payment', count(*), (SELECT count(*) FROM alerts) - count(*) FROM deleted
"""
