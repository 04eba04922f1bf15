"""DuckDB SQL equivalents of the ``loading`` jobs. Generated keys are omitted, as only their order is deterministic."""

from tillbook.queries import shared_sql as shared
from tillbook.queries.exchange_sql import EXTRACT_CSV_FILES

_RECENT_BATCH = shared.transform_sql(shared.RECENT_FEED)


def _new_rows_sql(batch_sql: str, target_table: str, load_time: str) -> str:
    new_rows = shared.filter_new_ids_sql(batch_sql, target_table)
    return f"SELECT {shared.TRANSFORMED_COLUMNS}, {load_time} AS load_timestamp FROM ({new_rows})"


def _batch_at_sql(run_time: str) -> str:
    feed_sql = f"FROM txn_feed WHERE arrived_at <= {run_time} AND transaction_date >= {run_time} - INTERVAL 7 DAY"
    return shared.transform_sql(feed_sql)


def _new_alerts_sql(transactions_table: str) -> str:
    candidates = f"FROM {transactions_table} WHERE fraud_risk_score > 70 AND status = 'COMPLETED'"
    return shared.filter_new_ids_sql(
        shared.first_rows(candidates, "transaction_key"), "fraud_alerts"
    )


def _table_stats_sql(table_name: str, query: str, column_count: int) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, {column_count} AS column_count, count(*) AS row_count,
               coalesce(sum(nulls), 0)::BIGINT AS null_cells
        FROM (SELECT list_sum(list_value(*COLUMNS(*))) AS nulls FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ({query})))
    """


BOOTSTRAP_WAREHOUSE = " UNION ALL ".join(
    [
        _table_stats_sql("raw_transactions", "FROM raw_transactions", 16),
        _table_stats_sql(
            "transformed_transactions",
            f"SELECT * EXCLUDE (is_weekend) FROM ({shared.ENRICHED_STORED})",
            28,
        ),
        _table_stats_sql("fraud_alerts", "FROM fraud_alerts", 9),
        _table_stats_sql("daily_transaction_summary", "FROM prior_daily_summary", 10),
    ]
)

CSV_TO_WAREHOUSE_RUN = f"""
    WITH recent AS (FROM ({EXTRACT_CSV_FILES}) WHERE transaction_date >= {shared.NOW} - INTERVAL 7 DAY),
    audited AS (FROM ({shared.first_rows("FROM recent", "file_id, line_no")}) WHERE transaction_id IS NOT NULL),
    stored AS (FROM ({shared.transform_sql("FROM recent", "file_id, line_no")}) WHERE transaction_id IS NOT NULL)
    SELECT *,
           (SELECT count(*) FROM audited WHERE transaction_date::DATE = summary_date) AS raw_rows,
           (SELECT count(*) FROM stored WHERE date_part_date = summary_date AND is_suspicious_velocity = 1)
               AS velocity_flags,
           (SELECT count(*) FROM stored
            WHERE date_part_date = summary_date AND fraud_risk_score > 70 AND status = 'COMPLETED') AS alert_count
    FROM ({shared.daily_summary_sql("FROM stored")})
"""

RECENT_ETL_RUN = _new_rows_sql(_RECENT_BATCH, "stored_transactions", shared.NOW)

_WAREHOUSE_AFTER_RUN = f"""
    WITH batch AS ({_RECENT_BATCH}),
    stored AS (
        FROM stored_transactions UNION ALL BY NAME {_new_rows_sql("FROM batch", "stored_transactions", shared.NOW)}
    ), refreshed AS (
        FROM ({shared.daily_summary_sql("FROM stored")}) WHERE summary_date IN (SELECT date_part_date FROM batch)
    ), summaries AS (FROM refreshed UNION ALL FROM prior_daily_summary ANTI JOIN refreshed USING (summary_date))
"""

SCHEDULED_HOURLY_RUN = f"""
    {_WAREHOUSE_AFTER_RUN}
    SELECT loaded.*, summary_date, total_transactions, total_amount, fraud_attempts,
           successful_transactions, failed_transactions
    FROM (
        SELECT count(*) AS total_records, min(transaction_date) AS earliest_date,
               max(transaction_date) AS latest_date
        FROM stored WHERE load_timestamp >= {shared.NOW} - INTERVAL 2 HOUR
    ) loaded LEFT JOIN summaries ON summary_date = DATE '2025-01-04'
"""

RESUME_STOPPED_RUN = f"""
    {_WAREHOUSE_AFTER_RUN}, alerted AS ({_new_alerts_sql("stored")})
    SELECT *, (SELECT count(*) FROM alerted WHERE transaction_date::DATE = summary_date) AS new_alerts
    FROM summaries
"""

_BEFORE_OUTAGE = "TIMESTAMP '2024-12-31 12:00:00'"
_AFTER_OUTAGE = "TIMESTAMP '2025-01-04 11:00:00'"

SUCCESSIVE_RUNS = f"""
    WITH empty AS (FROM txn_feed WHERE false),
    first AS ({_new_rows_sql(_batch_at_sql(_BEFORE_OUTAGE), "empty", _BEFORE_OUTAGE)}),
    second AS (FROM first UNION ALL {_new_rows_sql(_batch_at_sql(_AFTER_OUTAGE), "first", _AFTER_OUTAGE)})
    FROM second UNION ALL {_new_rows_sql(_batch_at_sql(shared.NOW), "second", shared.NOW)}
"""

BACKFILL_DAY = _new_rows_sql(
    shared.transform_sql("FROM txn_feed WHERE transaction_date::DATE = '2025-01-03'"),
    "stored_transactions",
    shared.NOW,
)

_DAILY_BATCHES = shared.transform_sql(
    "FROM txn_feed WHERE transaction_date IS NOT NULL", batch="transaction_date::DATE"
)

BACKFILL_ALL_DAYS = f"""
    SELECT {shared.TRANSFORMED_COLUMNS}
    FROM ({shared.filter_new_ids_sql(shared.first_rows(_DAILY_BATCHES, "date_part_date"), "stored_transactions")})
"""

LOAD_RAW_AUDIT = f"""
    SELECT * FROM raw_transactions
    UNION ALL
    SELECT {shared.TRANSACTION_COLUMNS}, {shared.NOW}
    FROM ({shared.filter_new_ids_sql(shared.first_rows("FROM txn_feed"), "raw_transactions")})
"""

LOAD_FRAUD_ALERTS = f"""
    SELECT * EXCLUDE (alert_id), false AS is_new FROM fraud_alerts
    UNION ALL
    SELECT transaction_id, transaction_date, fraud_risk_score, {shared.RISK_BAND}, 'OPEN', NULL, NULL, NULL, true
    FROM ({_new_alerts_sql("stored_transactions")})
"""

_AUDIT_TRAIL_AS_BATCH = shared.transform_sql(
    "SELECT *, transaction_id AS position FROM raw_transactions", "position"
)

REBUILD_FROM_AUDIT = f"""
    WITH rebuilt AS (
        SELECT {shared.TRANSFORMED_COLUMNS}, {shared.NOW} AS load_timestamp FROM ({_AUDIT_TRAIL_AS_BATCH})
    ),
    afterwards AS (
        SELECT transaction_date FROM rebuilt
        UNION ALL SELECT transaction_date FROM stored_transactions ANTI JOIN raw_transactions USING (transaction_id)
    )
    SELECT *,
           (SELECT min(transaction_key) FROM stored_transactions earlier
            WHERE earlier.transaction_id = rebuilt.transaction_id) AS earlier_key,
           (SELECT nullif(count(*), 0) FROM afterwards WHERE afterwards.transaction_date::DATE = date_part_date)
               AS daily_total
    FROM rebuilt
"""
