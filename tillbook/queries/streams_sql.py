"""DuckDB SQL for the final results of ``streams``, which must not depend on micro-batch boundaries or restarts."""

from tillbook.queries import shared_sql as shared

_ACCEPTED = "FROM txn_feed WHERE transaction_id IS NOT NULL AND transaction_date >= arrived_at - INTERVAL 7 DAY"

# Keep the first accepted row per transaction ID, then drop rows with a negative amount.
COUNTED_ROWS = f"SELECT * FROM ({shared.first_rows(_ACCEPTED)}) WHERE amount IS NULL OR amount >= 0"

# Select only the columns that do not depend on per-batch imputation.
STREAM_INGEST_WAREHOUSE = f"""
    SELECT *, {shared.RISK_BAND} AS fraud_category FROM (
        SELECT transaction_id, transaction_date, transaction_date::DATE AS date_part_date,
               hour(transaction_date)::INT AS hour_of_day,
               least(greatest(coalesce(fraud_risk_score, 0), 0), 100) AS fraud_risk_score
        FROM ({COUNTED_ROWS})
    )
"""

STREAM_RAW_AUDIT = f"""
    SELECT {shared.TRANSACTION_COLUMNS}, arrived_at AS load_timestamp
    FROM ({shared.filter_new_ids_sql(shared.first_rows("FROM txn_feed"), "raw_transactions")})
"""

STREAM_DAILY_SUMMARY = shared.daily_summary_sql(COUNTED_ROWS)

STREAM_HOURLY_VOLUME = f"""
    SELECT date_trunc('hour', transaction_date) AS hour_start, coalesce(c.category, 'Other') AS category,
           count(*) AS transaction_count, {shared.total("amount")} AS total_amount,
           count(*) FILTER (fraud_risk_score > 70) AS high_risk_count
    FROM ({COUNTED_ROWS}) LEFT JOIN type_categories c USING (transaction_type) GROUP BY 1, 2
"""

STREAM_FEED_QUALITY = """
    SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS rows_in,
           count(*) FILTER (transaction_id IS NULL OR sender_phone IS NULL OR receiver_phone IS NULL
                            OR transaction_type IS NULL OR amount IS NULL OR transaction_date IS NULL)
               AS missing_required,
           count(*) FILTER (amount < 0) AS negative_amounts,
           count(*) FILTER (fraud_risk_score NOT BETWEEN 0 AND 100) AS scores_out_of_range,
           count(*) FILTER (transaction_id IS NOT NULL AND feed_seq > first_seq) AS duplicate_ids,
           count(*) FILTER (transaction_date < arrived_at - INTERVAL 7 DAY) AS too_late,
           count(*) FILTER (transaction_date > arrived_at) AS future_dated
    FROM (SELECT *, min(feed_seq) OVER (PARTITION BY transaction_id) AS first_seq FROM txn_feed) GROUP BY 1
"""

STREAM_FRAUD_ALERTS = f"""
    SELECT transaction_id, transaction_date AS alert_timestamp, least(fraud_risk_score, 100) AS risk_score,
           'High Risk' AS alert_type, 'OPEN' AS status, arrived_at AS raised_at
    FROM ({shared.filter_new_ids_sql(COUNTED_ROWS, "fraud_alerts")}) t
    WHERE fraud_risk_score > 70 AND t.status = 'COMPLETED'
"""

STREAM_VELOCITY_FLAGS = f"""
    WITH counted AS ({COUNTED_ROWS})
    SELECT t.transaction_id, t.sender_phone, t.transaction_date, max(e.transaction_date) AS prev_transaction_time,
           (epoch_us(t.transaction_date) - epoch_us(prev_transaction_time)) / 6e7 AS time_since_prev_transaction
    FROM counted t JOIN counted e ON e.sender_phone = t.sender_phone AND e.feed_seq < t.feed_seq
    WHERE e.transaction_date <= t.transaction_date AND e.transaction_date > t.transaction_date - INTERVAL 5 MINUTE
    GROUP BY 1, 2, 3
"""
