"""Shared DuckDB SQL fragments for the ``*_sql`` modules.

These intentionally reimplement the business rules, favouring simplicity over performance.
"""

NOW = "TIMESTAMP '2025-01-04 12:00:00'"

TEXT_COLUMNS = (
    "sender_phone",
    "receiver_phone",
    "transaction_type",
    "location",
    "currency",
    "status",
    "merchant_id",
    "reference_number",
    "channel",
    "category",
)
TRANSACTION_COLUMNS = """
    transaction_id, sender_phone, receiver_phone, transaction_type, amount, fee, transaction_date, location,
    currency, status, fraud_risk_score, merchant_id, reference_number, channel, category
"""
TRANSFORMED_COLUMNS = """
    transaction_id, sender_phone, receiver_phone, transaction_type, amount, fee, transaction_date,
    date_part_date, year, month, day_of_week, hour_of_day, location, currency, status, fraud_risk_score,
    fraud_category, merchant_id, reference_number, channel, category, sender_region, receiver_region,
    transaction_volume_category, is_suspicious_velocity, time_since_prev_transaction
"""

AMOUNT_BAND = """
    CASE WHEN amount > 10000 THEN 'Very Large' WHEN amount > 2000 THEN 'Large' WHEN amount > 500 THEN 'Medium'
         WHEN amount > 100 THEN 'Small' WHEN amount > 0 THEN 'Very Small' END
"""
RISK_BAND = """
    CASE WHEN fraud_risk_score BETWEEN 1 AND 30 THEN 'Low Risk'
         WHEN fraud_risk_score BETWEEN 31 AND 70 THEN 'Medium Risk'
         WHEN fraud_risk_score BETWEEN 71 AND 100 THEN 'High Risk' END
"""
RECENT_FEED = f"SELECT * FROM txn_feed WHERE transaction_date >= {NOW} - INTERVAL 7 DAY"


def names(columns: str) -> list[str]:
    """Split a comma-separated column list into column names."""
    return [name.strip() for name in columns.split(",")]


def total(column: str) -> str:
    """Build SQL for the sum of a monetary column, defaulting to 0 when there are no values."""
    return f"coalesce(sum({column}), 0)::DECIMAL(20,2)"


def mean(column: str) -> str:
    """Build SQL for the mean of a monetary column, computed in integer cents and rounded half away from zero."""
    total_cents = f"sum(({column} * 100)::HUGEINT)"
    mean_cents = f"sign({total_cents}) * ((2 * abs({total_cents}) + count({column})) // (2 * count({column})))"
    return f"(({mean_cents})::BIGINT * 0.01)::DECIMAL(15,2)"


def median(column: str) -> str:
    """Build SQL for the median of a monetary column, rounded to the nearest cent (half away from zero)."""
    return f"(round(median(({column} * 100)::DOUBLE))::BIGINT * 0.01)::DECIMAL(15,2)"


def money_label_sql(column: str, integer_format: str = "{:,}") -> str:
    """Build SQL to format an amount for display. Cents are appended separately because ``format`` casts to double."""
    integer_part = f"format('{integer_format}', floor(abs({column}))::BIGINT)"
    return f"'KES ' || if({column} < 0, '-', '') || {integer_part} || right({column}::VARCHAR, 3)"


def mode(table: str, column: str, predicate: str = "true") -> str:
    """Build SQL for the most frequent non-null value in rows matching ``predicate``, taking the smallest on ties."""
    return f"""(
        SELECT {column} FROM {table} candidate WHERE {column} IS NOT NULL AND {predicate}
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )"""


def first_rows(source: str, order_by: str = "feed_seq", batch: str = "0") -> str:
    """Build SQL to deduplicate ``source``, keeping the first row per transaction ID and ``batch`` expression value."""
    row_number = (
        f"row_number() OVER (PARTITION BY transaction_id, {batch} ORDER BY {order_by})"
    )
    return f"SELECT * FROM ({source}) QUALIFY {row_number} = 1"


def cleaned(source: str, order_by: str = "feed_seq", batch: str = "0") -> str:
    """Build SQL to clean ``source``, treating each value of the ``batch`` expression as a separate batch."""
    modes = ", ".join(
        f"{mode('kept', name, 'candidate.batch = medians.batch')} AS {name}"
        for name in TEXT_COLUMNS
    )
    imputed_columns = ", ".join(
        f"coalesce(kept.{name}, fills.{name}) AS {name}"
        for name in (*TEXT_COLUMNS, "amount")
    )
    return f"""
        WITH kept AS (SELECT *, {batch} AS batch FROM ({first_rows(source, order_by, batch)})),
        medians AS (SELECT batch, {median("amount")} AS amount, {median("fee")} AS fee FROM kept GROUP BY batch),
        fills AS (SELECT *, {modes} FROM medians)
        SELECT kept.* EXCLUDE (batch) REPLACE (
            {imputed_columns},
            coalesce(kept.fee, fills.fee)::DECIMAL(10,2) AS fee,
            least(greatest(coalesce(fraud_risk_score, 0), 0), 100) AS fraud_risk_score
        )
        FROM kept JOIN fills ON kept.batch = fills.batch
        WHERE coalesce(kept.amount, fills.amount) >= 0
    """


def with_region(source: str) -> str:
    """Build SQL to add ``sender_region`` to ``source``."""
    return f"""
        SELECT t.*, coalesce(region_name, 'Other Region') AS sender_region
        FROM ({source}) t LEFT JOIN location_regions r ON t.location = r.location
    """


def enrich_sql(source: str, order_by: str, batch: str = "0") -> str:
    """Build SQL to add all derived columns to ``source``."""
    return f"""
        SELECT *,
               transaction_date::DATE AS date_part_date,
               year(transaction_date)::INT AS year,
               month(transaction_date)::INT AS month,
               (isodow(transaction_date) - 1)::INT AS day_of_week,
               hour(transaction_date)::INT AS hour_of_day,
               coalesce(isodow(transaction_date) >= 6, false)::INT AS is_weekend,
               {AMOUNT_BAND} AS transaction_volume_category,
               {RISK_BAND} AS fraud_category,
               sender_region AS receiver_region,
               CASE WHEN sender_phone IS NOT NULL
                    THEN (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER timeline)) / 6e7
               END AS time_since_prev_transaction,
               coalesce(time_since_prev_transaction < 5, false)::INT AS is_suspicious_velocity
        FROM ({with_region(source)})
        WINDOW timeline AS (PARTITION BY sender_phone, {batch} ORDER BY transaction_date NULLS LAST, {order_by})
    """


def transform_sql(source: str, order_by: str = "feed_seq", batch: str = "0") -> str:
    """Build SQL to clean and enrich ``source``, selecting the ``order_by`` columns and the 26 warehouse columns."""
    return f"SELECT {order_by}, {TRANSFORMED_COLUMNS} FROM ({enrich_sql(cleaned(source, order_by, batch), order_by, batch)})"


def filter_new_ids_sql(source: str, existing_table: str) -> str:
    """Build SQL to select the rows of ``source`` whose transaction ID is non-null and not in ``existing_table``."""
    return f"""
        SELECT * FROM ({source}) incoming ANTI JOIN {existing_table} known USING (transaction_id)
        WHERE transaction_id IS NOT NULL
    """


def daily_summary_sql(source: str) -> str:
    """Build SQL to aggregate ``source`` into daily summaries."""
    return f"""
        SELECT transaction_date::DATE AS summary_date,
               count(*) AS total_transactions,
               sum(amount)::DECIMAL(20,2) AS total_amount,
               sum(fee)::DECIMAL(15,2) AS total_fees,
               {mean("amount")} AS avg_transaction_amount,
               max(amount) AS max_transaction_amount,
               count(DISTINCT sender_phone) AS unique_users,
               count(*) FILTER (fraud_risk_score > 70) AS fraud_attempts,
               count(*) FILTER (status = 'COMPLETED') AS successful_transactions,
               count(*) FILTER (status = 'FAILED') AS failed_transactions
        FROM ({source}) WHERE transaction_date IS NOT NULL GROUP BY 1
    """


ENRICHED_STORED = enrich_sql("FROM stored_transactions", "transaction_key")
