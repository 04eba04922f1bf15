"""DuckDB SQL equivalents of the ``fraud`` queries with exact results. Model scores have no SQL equivalent."""

from tillbook.queries import shared_sql as shared

RULE_RISK_SCORE = """
    SELECT transaction_key, flagged.transaction_id IS NOT NULL AS is_flagged,
           least(100, CASE WHEN amount > 50000 THEN 30 WHEN amount > 10000 THEN 20 WHEN amount > 5000 THEN 10
                           ELSE 0 END
                      + if(transaction_type = 'P2P_TRANSFER', 5, 0) + if(is_flagged, 40, 0)) AS rule_score,
           fraud_risk_score::BIGINT - rule_score AS score_gap
    FROM stored_transactions
    LEFT JOIN (SELECT DISTINCT transaction_id FROM fraud_labels WHERE is_fraud = 1) flagged USING (transaction_id)
"""

RISK_THRESHOLD_CURVE = f"""
    WITH judged AS (
        SELECT fraud_risk_score AS score, verdict, count(*) AS rows FROM (
            SELECT *, (SELECT max(is_fraud) FROM fraud_labels l
                       WHERE l.transaction_id = t.transaction_id AND is_fraud IN (0, 1)) AS verdict
            FROM ({shared.first_rows("FROM stored_transactions", "transaction_key")}) t
        ) WHERE transaction_id IS NOT NULL AND status = 'COMPLETED' GROUP BY 1, 2
    )
    SELECT threshold::INT AS threshold,
           coalesce(sum(rows) FILTER (score > threshold), 0)::BIGINT AS alert_count,
           coalesce(sum(rows) FILTER (score > threshold AND verdict = 1), 0)::BIGINT AS true_positives,
           coalesce(sum(rows) FILTER (score > threshold AND verdict = 0), 0)::BIGINT AS false_positives,
           coalesce(sum(rows) FILTER (verdict = 1), 0)::BIGINT - true_positives AS missed,
           true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
           true_positives / nullif(true_positives + missed, 0) AS recall_rate
    FROM range(101) scale(threshold) LEFT JOIN judged ON score > threshold OR verdict = 1 GROUP BY threshold
"""

VELOCITY_BURSTS = f"""
    SELECT sender_phone, min(transaction_date) AS burst_start, max(transaction_date) AS burst_end,
           count(*) AS transaction_count, {shared.total("amount")} AS total_amount,
           count(DISTINCT receiver_phone) AS receivers, max(fraud_risk_score) AS max_score
    FROM (
        SELECT *, sum(1 - is_suspicious_velocity)
                  OVER (PARTITION BY sender_phone ORDER BY transaction_date, transaction_key) AS burst
        FROM ({shared.ENRICHED_STORED}) WHERE sender_phone IS NOT NULL AND transaction_date IS NOT NULL
    ) GROUP BY sender_phone, burst HAVING count(*) > 1
"""


def _trailing_activity_sql(hours: int) -> str:
    window = f"""OVER (
        PARTITION BY sender_phone ORDER BY transaction_date
        RANGE BETWEEN INTERVAL {hours} HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )"""
    has_sender_and_date = "sender_phone IS NOT NULL AND transaction_date IS NOT NULL"
    return f"""
        CASE WHEN {has_sender_and_date} THEN count(*) {window} END AS count_{hours}h,
        CASE WHEN {has_sender_and_date} THEN coalesce(sum(amount) {window}, 0)::DECIMAL(20,2) END AS amount_{hours}h
    """


SENDER_TRAILING_ACTIVITY = f"SELECT transaction_key, {_trailing_activity_sql(1)}, {_trailing_activity_sql(24)} FROM stored_transactions"

OPEN_ALERT_QUEUE = f"""
    SELECT alert_id,
           row_number() OVER (ORDER BY risk_score DESC NULLS LAST, alert_timestamp NULLS LAST, alert_id)
               AS queue_position,
           a.transaction_id, risk_score, sender_phone, receiver_phone, amount,
           CASE WHEN sender_phone IS NOT NULL AND transaction_date IS NOT NULL THEN (
               SELECT count(*) FROM stored_transactions e
               WHERE e.sender_phone = t.sender_phone AND e.fraud_risk_score > 70
                 AND e.transaction_date < t.transaction_date
           ) END AS earlier_high_risk
    FROM fraud_alerts a
    LEFT JOIN ({shared.first_rows("FROM stored_transactions", "transaction_key")}) t USING (transaction_id)
    WHERE a.status = 'OPEN'
"""

ALERT_BACKLOG_BY_DAY = """
    WITH spans AS (
        SELECT alert_timestamp AS opened_at,
               if(resolved_timestamp < alert_timestamp, alert_timestamp, resolved_timestamp) AS resolved_at
        FROM fraud_alerts WHERE alert_timestamp IS NOT NULL
    ), days AS (SELECT opened_at::DATE AS alert_date FROM spans UNION SELECT resolved_at::DATE FROM spans)
    SELECT alert_date, count(*) FILTER (opened_at::DATE = alert_date) AS opened,
           count(*) FILTER (resolved_at::DATE = alert_date) AS resolved,
           count(*) FILTER (resolved_at IS NULL OR resolved_at::DATE > alert_date) AS backlog,
           avg((epoch_us(resolved_at) - epoch_us(opened_at)) / 36e8) FILTER (resolved_at::DATE = alert_date)
               AS mean_hours_to_resolve
    FROM days JOIN spans ON opened_at::DATE <= alert_date GROUP BY 1
"""

_TRANSFERS = """
    FROM stored_transactions
    WHERE transaction_type = 'P2P_TRANSFER' AND status = 'COMPLETED' AND sender_phone <> receiver_phone
"""

HIGH_RISK_RINGS = f"""
    WITH RECURSIVE links AS ({_TRANSFERS} AND fraud_risk_score > 70),
    neighbours(phone, other) AS (
        SELECT sender_phone, receiver_phone FROM links UNION SELECT receiver_phone, sender_phone FROM links
    ), reachable(phone, origin) AS (
        SELECT phone, phone FROM neighbours
        UNION
        SELECT other, origin FROM reachable JOIN neighbours USING (phone) WHERE origin < other
    ), members AS (SELECT phone, min(origin) AS ring_id FROM reachable GROUP BY 1),
    rings AS (
        SELECT ring_id, count(*) AS ring_transfers, {shared.total("amount")} AS ring_amount
        FROM links JOIN members ON sender_phone = phone GROUP BY 1
    )
    SELECT phone, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, ring_transfers, ring_amount
    FROM members JOIN rings USING (ring_id)
"""

TRACE_ALERTED_FUNDS = """
    WITH RECURSIVE receipts AS (
        SELECT *, EXISTS (FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id AND a.status = 'CONFIRMED')
                  AS is_seed
        FROM stored_transactions t
        WHERE status = 'COMPLETED' AND receiver_phone IS NOT NULL AND transaction_date IS NOT NULL
    ), traced AS (
        FROM receipts WHERE is_seed
        UNION
        SELECT onward.* FROM traced JOIN receipts onward ON onward.sender_phone = traced.receiver_phone
        WHERE onward.transaction_type = 'P2P_TRANSFER' AND onward.transaction_date > traced.transaction_date
    )
    SELECT receiver_phone AS phone, min(transaction_date) AS first_reached, count(*) AS traced_receipts,
           bool_or(is_seed) AS is_direct
    FROM traced GROUP BY 1
"""


def _page_rank_iteration_sql(iteration: int) -> str:
    previous_ranks = f"ranks_{iteration - 1}"
    return f"""
        ranks_{iteration} AS MATERIALIZED (
            SELECT phone, amount_in, amount_out, accounts,
                   0.15 / accounts + 0.85 * (
                       coalesce(passed, 0)
                       + (SELECT coalesce(sum(flow_rank), 0) FROM {previous_ranks} WHERE amount_out = 0) / accounts
                   ) AS flow_rank
            FROM ranks_0 LEFT JOIN (
                SELECT receiver_phone AS phone, sum(flow_rank * amount / amount_out) AS passed
                FROM flows JOIN {previous_ranks} ON sender_phone = phone GROUP BY 1
            ) USING (phone)
        )
    """


ACCOUNT_FLOW_RANK = f"""
    WITH flows AS ({_TRANSFERS} AND amount > 0),
    ranks_0 AS MATERIALIZED (
        SELECT phone, {shared.total("received")} AS amount_in, {shared.total("sent")} AS amount_out,
               count(*) OVER () AS accounts, 1 / accounts AS flow_rank
        FROM (SELECT receiver_phone AS phone, amount AS received FROM flows
              UNION ALL BY NAME SELECT sender_phone AS phone, amount AS sent FROM flows)
        GROUP BY phone
    ), {", ".join(map(_page_rank_iteration_sql, range(1, 21)))}
    SELECT phone, flow_rank, amount_in, amount_out FROM ranks_20
"""
