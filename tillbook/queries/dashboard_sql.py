"""DuckDB SQL equivalents of the ``dashboard`` queries."""

from tillbook.queries import shared_sql as shared

_WINDOW = """(
    SELECT *, transaction_date::DATE AS date_part_date FROM stored_transactions
    WHERE transaction_date >= '2024-12-05'
)"""


def _counts(key: str, alias: str, condition: str = "true") -> str:
    return f"""
        SELECT {key} AS {alias}, count(*) AS transaction_count FROM {_WINDOW}
        WHERE {key} IS NOT NULL AND {condition} GROUP BY 1
    """


def _shares(key: str) -> str:
    total_count = "sum(transaction_count) OVER ()"
    pct_tenths = f"(2000 * transaction_count + {total_count}) // (2 * {total_count})"
    return f"SELECT *, (({pct_tenths})::INT * 0.1)::DECIMAL(4,1) AS share_pct FROM ({_counts(key, key)})"


ANALYTICS_VIEW = f"""
    SELECT t.*, total_transactions AS daily_total, total_amount AS daily_amount,
           fraud_attempts AS daily_fraud_attempts
    FROM {_WINDOW} t LEFT JOIN prior_daily_summary ON date_part_date = summary_date
"""

DAILY_VOLUME = f"SELECT date_part_date, {shared.total('amount')} AS total_amount FROM {_WINDOW} GROUP BY 1"
TYPE_DISTRIBUTION = _shares("transaction_type")
HOURLY_PATTERN = _counts("hour(transaction_date)::INT", "hour_of_day")
RISK_DISTRIBUTION = _counts(shared.RISK_BAND, "fraud_category")
HIGH_RISK_BY_DAY = _counts("date_part_date", "date_part_date", "fraud_risk_score > 70")
VOLUME_DISTRIBUTION = _counts(shared.AMOUNT_BAND, "transaction_volume_category")
CHANNEL_DISTRIBUTION = _shares("channel")

AMOUNT_VS_RISK = f"""
    SELECT (floor(amount * 0.01) * 100)::DECIMAL(20,2) AS amount_from, fraud_risk_score,
           count(*) AS transaction_count
    FROM {_WINDOW} WHERE amount IS NOT NULL AND fraud_risk_score IS NOT NULL GROUP BY 1, 2
"""

TOP_LOCATIONS = f"""
    SELECT *, (row_number() OVER (ORDER BY transaction_count DESC, location))::INT AS location_rank
    FROM ({_counts("location", "location")}) QUALIFY location_rank <= 10
"""

# Compute in cents so that doubles represent the quartiles and IQR fences exactly.
_WITH_FENCES = f"""
    SELECT *, (amount * 100)::DOUBLE AS cents,
           quantile_cont(cents, [0.25, 0.5, 0.75]) OVER (PARTITION BY category) AS q,
           q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
    FROM {_WINDOW} WHERE category IS NOT NULL AND amount IS NOT NULL
"""

AMOUNT_BOX_STATS = f"""
    SELECT category, count(*) AS transaction_count,
           q[1] / 100 AS q1, q[2] / 100 AS median_amount, q[3] / 100 AS q3,
           least(min(cents) FILTER (cents >= low), q[1]) / 100 AS whisker_low,
           greatest(max(cents) FILTER (cents <= high), q[3]) / 100 AS whisker_high,
           count(*) FILTER (cents NOT BETWEEN low AND high) AS outlier_count
    FROM ({_WITH_FENCES}) GROUP BY category, q
"""

AMOUNT_OUTLIERS = f"""
    SELECT transaction_key, transaction_id, category, amount, if(cents < low, 'low', 'high') AS side,
           if(cents < low, low, high) / 100 AS fence
    FROM ({_WITH_FENCES}) WHERE cents NOT BETWEEN low AND high
"""

HEADLINE_KPIS = f"""
    SELECT *, format('{{:,}}', total_transactions) AS count_label,
           {shared.money_label_sql("total_amount")} AS total_label,
           {shared.money_label_sql("avg_amount", "{}")} AS avg_label,
           {shared.money_label_sql("max_amount")} AS max_label,
           busiest_hour || ':00-' || (busiest_hour + 1) || ':00' AS hour_label
    FROM (
        SELECT count(*) AS total_transactions, {shared.total("amount")} AS total_amount,
               {shared.mean("amount")} AS avg_amount, max(amount) AS max_amount,
               {shared.mode(_WINDOW, "hour(transaction_date)::INT")} AS busiest_hour,
               {shared.mode(_WINDOW, "location")} AS busiest_location,
               count(DISTINCT transaction_type) AS transaction_types,
               count(*) FILTER (fraud_risk_score > 70) AS high_risk_count
        FROM {_WINDOW}
    )
"""


def _panel_metrics_sql(
    panel: str, query: str, label: str, metric: str = "transaction_count"
) -> str:
    return f"SELECT '{panel}' AS panel, {label}::VARCHAR AS label, {metric}::DECIMAL(20,2) AS figure FROM ({query})"


_KPI_COLUMNS = (
    "total_transactions",
    "total_amount",
    "avg_amount",
    "max_amount",
    "transaction_types",
    "high_risk_count",
)

DASHBOARD_TABLES = " UNION ALL ".join(
    [
        _panel_metrics_sql(
            "daily_volume", DAILY_VOLUME, "date_part_date", "total_amount"
        ),
        _panel_metrics_sql("type_distribution", TYPE_DISTRIBUTION, "transaction_type"),
        _panel_metrics_sql("hourly_pattern", HOURLY_PATTERN, "hour_of_day"),
        _panel_metrics_sql("risk_distribution", RISK_DISTRIBUTION, "fraud_category"),
        _panel_metrics_sql("high_risk_by_day", HIGH_RISK_BY_DAY, "date_part_date"),
        _panel_metrics_sql(
            "volume_distribution", VOLUME_DISTRIBUTION, "transaction_volume_category"
        ),
        _panel_metrics_sql("channel_distribution", CHANNEL_DISTRIBUTION, "channel"),
        _panel_metrics_sql("top_locations", TOP_LOCATIONS, "location"),
        _panel_metrics_sql(
            "amount_box_stats", AMOUNT_BOX_STATS, "category", "outlier_count"
        ),
        _panel_metrics_sql("amount_vs_risk", AMOUNT_VS_RISK, "'cells'", "count(*)"),
        *(
            _panel_metrics_sql("headline_kpis", HEADLINE_KPIS, f"'{name}'", name)
            for name in _KPI_COLUMNS
        ),
    ]
)
