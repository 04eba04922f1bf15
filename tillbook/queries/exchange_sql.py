"""DuckDB SQL equivalents of the ``exchange`` queries."""

from tillbook.queries import shared_sql as shared

_COLUMNS = shared.names(shared.TRANSACTION_COLUMNS)
_REQUIRED = [
    "amount",
    "receiver_phone",
    "sender_phone",
    "transaction_date",
    "transaction_id",
    "transaction_type",
]
_OPTIONAL = sorted(set(_COLUMNS) - set(_REQUIRED))
_FIELD = '"(?:[^"]|"")*"|[^",]*'


def _field_value_sql(name: str) -> str:
    default = "0" if name in ("fee", "fraud_risk_score") else ""
    raw_value = f"fields[list_position(names, '{name}')]"
    return f"""
        CASE WHEN NOT list_contains(names, '{name}') THEN '{default}'
             WHEN {raw_value} NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN {raw_value} END AS {name}
    """


_DELIVERY = rf"""
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, '(?:{_FIELD})(?:,(?:{_FIELD}))*') THEN [
                      CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                      FOR field IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)
                  ] END AS fields,
               row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header,
               count(*) OVER (PARTITION BY file_id) - 1 AS later_lines
        FROM txn_csv_lines WHERE line_text <> ''
    ), headers AS (
        SELECT file_id, coalesce(fields, []) AS names, coalesce(later_lines, 0) AS data_lines,
               list_has_all(names, {_REQUIRED}) AS accepted
        FROM (SELECT DISTINCT file_id FROM txn_csv_lines) LEFT JOIN (FROM split WHERE is_header) USING (file_id)
    ), cells AS (
        SELECT file_id, line_no, line_text, coalesce(len(fields) > len(names), true) AS is_misshapen,
               {", ".join(map(_field_value_sql, _COLUMNS))}
        FROM split JOIN headers USING (file_id) WHERE accepted AND NOT is_header
    ), judged AS (
        SELECT *, CASE
            WHEN is_misshapen THEN 'shape'
            WHEN NOT regexp_full_match(amount, '-?0*\d{{1,13}}(\.\d\d?0*)?')
              OR NOT regexp_full_match(fee, '-?0*\d{{1,8}}(\.\d\d?0*)?')
              OR NOT regexp_full_match(fraud_risk_score, '-?\d+(\.0+)?')
              OR try_cast(fraud_risk_score AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647 THEN 'number'
            WHEN NOT regexp_full_match(
                     transaction_date, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?')
              OR transaction_date LIKE '0000%'
              OR transaction_date IS NOT NULL AND try_cast(transaction_date AS TIMESTAMP) IS NULL THEN 'date'
            END AS reason
        FROM cells
    )
"""

CSV_HEADER_CHECK = f"""
    {_DELIVERY}
    SELECT file_id, accepted,
           concat_ws(',', [name FOR name IN {_REQUIRED} IF NOT list_contains(names, name)]) AS missing_required,
           concat_ws(',', [name FOR name IN {_OPTIONAL} IF NOT list_contains(names, name)]) AS missing_optional,
           (len(names) - len(list_intersect({_COLUMNS}, names)))::INT AS extra_columns, data_lines
    FROM headers
"""

EXTRACT_CSV_FILES = f"""
    {_DELIVERY}
    SELECT * REPLACE (
        try_cast(amount AS DECIMAL(15,2)) AS amount, try_cast(fee AS DECIMAL(10,2)) AS fee,
        try_cast(transaction_date AS TIMESTAMP) AS transaction_date,
        try_cast(fraud_risk_score AS INT) AS fraud_risk_score
    )
    FROM (SELECT file_id, line_no, {shared.TRANSACTION_COLUMNS} FROM judged WHERE reason IS NULL)
"""

CSV_BAD_LINES = f"{_DELIVERY} SELECT file_id, line_no, reason, line_text FROM judged WHERE reason IS NOT NULL"

EXPORT_TRANSACTIONS_CSV = f"""
    SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in ("transaction_id", *shared.TEXT_COLUMNS))})
    FROM (SELECT {shared.TRANSACTION_COLUMNS} FROM txn_feed)
"""

SENDER_TIMELINE_EXPORT = """
    SELECT transaction_key, row_number() OVER timeline AS row_position, sender_phone, transaction_date,
           CASE WHEN lag(sender_phone) OVER timeline = sender_phone AND transaction_date IS NOT NULL
                THEN lag(transaction_date) OVER timeline END AS prev_transaction_time,
           transaction_id, amount
    FROM stored_transactions
    WINDOW timeline AS (ORDER BY sender_phone NULLS LAST, transaction_date NULLS LAST, transaction_key)
"""

EXTRACT_DATABASE_QUERY = "SELECT * FROM raw_transactions WHERE amount >= 0"

PUBLISH_TO_DATABASE = "SELECT * FROM stored_transactions"


def _control_totals_sql(name: str, query: str) -> str:
    numeric_value = """
        CASE WHEN cell.type = 'VARCHAR' THEN length(cell.text)
             WHEN cell.type = 'DATE' THEN cell.text::DATE - DATE '1970-01-01'
             WHEN cell.type = 'TIMESTAMP' THEN epoch_us(cell.text::TIMESTAMP)
             WHEN cell.type = 'DOUBLE' THEN floor(cell.text::DOUBLE)::BIGINT
             ELSE cell.text::DECIMAL(38,2) END
    """
    cells_sql = (
        f"SELECT {{type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR}} FROM ({query})"
    )
    return f"""
        SELECT '{name}' AS table_name, column_name, count(cell) AS row_count,
               count(cell) - count(cell.text) AS null_count,
               coalesce(sum({numeric_value}), 0)::DECIMAL(38,2) AS control_total
        FROM (DESCRIBE {query}) LEFT JOIN (UNPIVOT ({cells_sql}) ON COLUMNS(*) INTO NAME column_name VALUE cell)
            USING (column_name)
        GROUP BY column_name
    """


PUBLISH_WAREHOUSE = " UNION ALL ".join(
    [
        _control_totals_sql("raw_transactions", "FROM raw_transactions"),
        _control_totals_sql(
            "transformed_transactions",
            f"SELECT * EXCLUDE (is_weekend) FROM ({shared.ENRICHED_STORED})",
        ),
        _control_totals_sql("fraud_alerts", "FROM fraud_alerts"),
        _control_totals_sql("daily_transaction_summary", "FROM prior_daily_summary"),
    ]
)

_QUERIED_FEED = f"SELECT * REPLACE (0::DECIMAL(10,2) AS fee, '' AS merchant_id) FROM ({shared.RECENT_FEED})"

DATABASE_TO_WAREHOUSE_RUN = f"""
    WITH added AS (
        SELECT {shared.TRANSFORMED_COLUMNS}, {shared.NOW} AS load_timestamp
        FROM ({shared.filter_new_ids_sql(shared.transform_sql(_QUERIED_FEED), "stored_transactions")})
    ), afterwards AS (SELECT transaction_date FROM stored_transactions UNION ALL SELECT transaction_date FROM added)
    SELECT *,
           coalesce(
               fraud_risk_score > 70 AND status = 'COMPLETED'
                   OR transaction_id IN (SELECT transaction_id FROM fraud_alerts),
               false
           ) AS has_alert,
           (SELECT count(*) FROM afterwards WHERE afterwards.transaction_date::DATE = date_part_date) AS daily_total
    FROM added
"""

WRITE_TABLE_MODES = f"""
    WITH whole AS (SELECT count(*) AS rows, {shared.total("amount")} AS amount FROM stored_transactions),
    completed AS (
        SELECT count(*) AS rows, {shared.total("amount")} AS amount
        FROM stored_transactions WHERE status = 'COMPLETED'
    ), steps(step_no, outcome, rows, amount) AS (
        SELECT 1, 'written', rows, amount FROM whole
        UNION ALL SELECT 2, 'written', 2 * rows, 2 * amount FROM whole
        UNION ALL SELECT 3, 'exists', 2 * rows, 2 * amount FROM whole
        UNION ALL SELECT 4, 'skipped', 2 * rows, 2 * amount FROM whole
        UNION ALL SELECT 5, 'bad_name', 2 * rows, 2 * amount FROM whole
        UNION ALL SELECT 6, 'written', rows, amount FROM completed WHERE rows > 0
        UNION ALL SELECT 6, 'skipped', 2 * rows, 2 * amount FROM whole WHERE (SELECT rows FROM completed) = 0
    )
    SELECT step_no, if(rows = 0, 'skipped', outcome) AS outcome, rows AS row_count,
           amount::DECIMAL(20,2) AS total_amount
    FROM steps
"""
