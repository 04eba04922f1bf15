"""DuckDB reference SQL for the exact queries in ``analysis``. Approximate and clustering queries are not covered."""

from tillbook.queries import shared_sql as shared


def _sender_mode_sql(column: str) -> str:
    return shared.mode(
        "stored_transactions", column, "candidate.sender_phone = sent.sender_phone"
    )


SENDER_PROFILES = f"""
    SELECT sender_phone, count(*) AS transaction_count, {shared.total("amount")} AS total_amount,
           min(transaction_date) AS first_date, max(transaction_date) AS last_date,
           count(DISTINCT date_part_date) AS active_days, count(DISTINCT receiver_phone) AS receivers,
           {_sender_mode_sql("transaction_type")} AS main_type, {_sender_mode_sql("channel")} AS main_channel,
           {_sender_mode_sql("location")} AS main_location,
           count(*) FILTER (fraud_risk_score > 70) AS high_risk_count,
           count(*) FILTER (status = 'FAILED') AS failed_count,
           count(*) FILTER (is_suspicious_velocity = 1) AS velocity_flags
    FROM ({shared.ENRICHED_STORED}) sent WHERE sender_phone IS NOT NULL GROUP BY sender_phone
"""

_CATEGORISED = """
    SELECT * REPLACE (coalesce(category, 'Other') AS category), transaction_date::DATE AS date_part_date
    FROM stored_transactions WHERE transaction_date IS NOT NULL
"""

REGION_CATEGORY_ROLLUP = f"""
    SELECT CASE WHEN grouping(sender_region) = 1 THEN 'total' WHEN grouping(category) = 1 THEN 'region'
                WHEN grouping(date_part_date) = 1 THEN 'category' ELSE 'day' END AS grain,
           sender_region, category, date_part_date, count(*) AS transaction_count,
           {shared.total("amount")} AS total_amount, {shared.total("fee")} AS total_fees,
           count(DISTINCT sender_phone) AS unique_users
    FROM ({shared.with_region(_CATEGORISED)})
    GROUP BY ROLLUP (sender_region, category, date_part_date) HAVING count(*) > 0
"""

TOP_MERCHANTS_BY_REGION = f"""
    SELECT sender_region, merchant_id,
           (row_number() OVER (PARTITION BY sender_region ORDER BY sum(amount) DESC, merchant_id))::INT
               AS merchant_rank,
           {shared.total("amount")} AS total_amount, count(*) AS transaction_count,
           count(DISTINCT sender_phone) AS payers
    FROM ({shared.with_region("FROM stored_transactions")})
    WHERE status = 'COMPLETED' AND transaction_type IN ('MERCHANT_PAYMENT', 'BILL_PAYMENT')
      AND merchant_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2 QUALIFY merchant_rank <= 10
"""

CHANNEL_FAILURE_RATES = """
    WITH hourly AS (
        SELECT channel, date_trunc('hour', transaction_date) AS hour_start, count(*) AS transaction_count,
               count(*) FILTER (status = 'FAILED') AS failed_count
        FROM stored_transactions WHERE channel IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2
    )
    SELECT *, failed_count / transaction_count AS failure_rate,
           (SELECT sum(failed_count) / sum(transaction_count) FROM hourly earlier
            WHERE earlier.channel = hourly.channel AND earlier.hour_start < hourly.hour_start
              AND earlier.hour_start >= hourly.hour_start - INTERVAL 24 HOUR) AS baseline_rate
    FROM hourly
"""

LOAD_LAG_BY_DAY = """
    SELECT load_timestamp::DATE AS load_date, count(*) AS rows_loaded,
           quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.95) AS p95_minutes,
           max(minutes) AS max_minutes, count(*) FILTER (minutes > 120) AS late_rows
    FROM (SELECT *, (epoch_us(load_timestamp) - epoch_us(transaction_date)) / 6e7 AS minutes FROM stored_transactions)
    WHERE minutes IS NOT NULL GROUP BY 1
"""

DESCRIBE_SCORES = """
    SELECT count(score) AS score_count, avg(score) AS mean_score, stddev_samp(score) AS std_score,
           min(score) AS min_score, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median_score,
           quantile_cont(score, 0.75) AS q3, max(score) AS max_score
    FROM (SELECT fraud_risk_score AS score FROM txn_feed)
"""
