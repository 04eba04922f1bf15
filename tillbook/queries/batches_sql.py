"""DuckDB SQL equivalents of the ``batches`` queries."""

from tillbook.queries import shared_sql as shared

_COLUMNS = shared.names(shared.TRANSACTION_COLUMNS)
_RESENT_COLUMNS = sorted(set(_COLUMNS) - {"transaction_id"})
_NULL_COUNTS = ", ".join(f"count(*) - count({name}) AS {name}" for name in _COLUMNS)
_TEXT_MODES = " ".join(
    f"WHEN '{name}' THEN {shared.mode('kept', name)}" for name in shared.TEXT_COLUMNS
)
_VARYING_NAMES = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _RESENT_COLUMNS
)

VALIDATE_BATCH = f"""
    WITH nulls AS (UNPIVOT (SELECT {_NULL_COUNTS} FROM txn_feed) ON COLUMNS(*) INTO NAME name VALUE rows)
    SELECT 'null_values' AS metric, name AS column_name, rows AS row_count, NULL::VARCHAR AS data_type
    FROM nulls WHERE rows > 0
    UNION ALL
    SELECT 'duplicate_ids', 'transaction_id', count(*) - count(DISTINCT [transaction_id]), NULL FROM txn_feed
    UNION ALL
    SELECT 'negative_amounts', 'amount', count(*), NULL FROM txn_feed WHERE amount < 0
    UNION ALL
    SELECT 'dtypes', name, NULL,
           CASE name WHEN 'amount' THEN 'decimal(15,2)' WHEN 'fee' THEN 'decimal(10,2)'
                     WHEN 'transaction_date' THEN 'timestamp_ntz' WHEN 'fraud_risk_score' THEN 'int'
                     ELSE 'string' END
    FROM nulls
"""

RESENT_ID_CONFLICTS = f"""
    SELECT transaction_id, count(*) AS deliveries,
           count(DISTINCT row({", ".join(_RESENT_COLUMNS)})) AS versions,
           min(feed_seq) AS first_seq, max(feed_seq) AS last_seq,
           concat_ws(',', {_VARYING_NAMES}) AS changed_columns
    FROM txn_feed WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

COLUMN_WIDTH_CHECK = f"""
    SELECT feed_seq, column_name, length(text)::INT AS value_length,
           CASE WHEN column_name IN ('transaction_id', 'transaction_type', 'merchant_id', 'category') THEN 50
                WHEN column_name IN ('location', 'reference_number') THEN 100
                WHEN column_name = 'currency' THEN 3 ELSE 20 END AS max_length
    FROM (UNPIVOT txn_feed ON transaction_id, {", ".join(shared.TEXT_COLUMNS)} INTO NAME column_name VALUE text)
    WHERE value_length > max_length
"""

CATEGORY_AUDIT = """
    SELECT feed_seq, f.transaction_type, f.category, coalesce(c.category, 'Other') AS expected_category
    FROM txn_feed f LEFT JOIN type_categories c ON f.transaction_type = c.transaction_type
    WHERE f.category IS DISTINCT FROM expected_category
"""

CLEAN_BATCH = f"SELECT feed_seq, {shared.TRANSACTION_COLUMNS} FROM ({shared.cleaned('FROM txn_feed')})"

BATCH_FILL_VALUES = f"""
    WITH kept AS ({shared.first_rows("FROM txn_feed")}),
    nulls AS (UNPIVOT (SELECT {_NULL_COUNTS} FROM kept) ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
    SELECT column_name,
           CASE WHEN column_name IN ('amount', 'fee') THEN 'median'
                WHEN column_name = 'fraud_risk_score' THEN 'zero' ELSE 'mode' END AS method,
           null_rows,
           CASE column_name WHEN 'amount' THEN (SELECT {shared.median("amount")} FROM kept)
                            WHEN 'fee' THEN (SELECT {shared.median("fee")} FROM kept)
                            WHEN 'fraud_risk_score' THEN 0 END::DECIMAL(15,2) AS fill_number,
           CASE column_name {_TEXT_MODES} END AS fill_text
    FROM nulls WHERE null_rows > 0 AND column_name NOT IN ('transaction_id', 'transaction_date')
"""

CLEANING_AUDIT = f"""
    WITH marked AS (
        SELECT *, feed_seq IN (SELECT feed_seq FROM ({shared.first_rows("FROM txn_feed")})) AS is_first,
               feed_seq IN (SELECT feed_seq FROM ({CLEAN_BATCH})) AS survives
        FROM txn_feed
    )
    SELECT arrived_at::DATE AS arrival_date, count(*) AS rows_in,
           count(*) FILTER (NOT is_first) AS duplicates_dropped,
           count(*) FILTER (is_first AND NOT survives) AS amounts_dropped,
           count(*) FILTER (survives) AS rows_out,
           count(*) FILTER (survives AND amount IS NULL) AS amounts_filled,
           count(*) FILTER (survives AND fraud_risk_score NOT BETWEEN 0 AND 100) AS scores_clamped
    FROM marked GROUP BY 1
"""

ENRICH_TRANSACTIONS = f"""
    SELECT transaction_key, date_part_date, year, month, day_of_week, hour_of_day, is_weekend,
           transaction_volume_category, fraud_category, sender_region, receiver_region,
           time_since_prev_transaction, is_suspicious_velocity
    FROM ({shared.ENRICHED_STORED})
"""

TRANSFORM_BATCH = shared.transform_sql("FROM txn_feed")

FEED_DAILY_SUMMARY = shared.daily_summary_sql(CLEAN_BATCH)

RUN_SUMMARY = f"""
    SELECT (SELECT count(*) FROM ({shared.RECENT_FEED})) AS extracted_rows, count(*) AS total_transactions,
           min(transaction_date) AS first_date, max(transaction_date) AS last_date,
           count(DISTINCT transaction_type) AS transaction_types, {shared.total("amount")} AS total_amount,
           {shared.money_label_sql("total_amount")} AS amount_label
    FROM ({shared.cleaned(shared.RECENT_FEED)})
"""
