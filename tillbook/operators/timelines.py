"""Time-ordered window operations over each sender's stored transactions."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.arguments import all_not_null_sql
from tillbook.operators.enrichment import (
    add_velocity,
    minutes_since_previous,
    velocity_flag,
)
from tillbook.operators.windows import SlicedWindow
from tillbook.schemas import MONEY_TOTAL

_HAS_SENDER_AND_TIME = all_not_null_sql("sender_phone", "transaction_date")
_TIME_ORDER = ["transaction_date", "transaction_key"]

TRAILING_SPANS = {"1h": timedelta(hours=1), "24h": timedelta(hours=24)}


def sort_by_sender(transactions: DataFrame) -> DataFrame:
    """Sort by sender, time and key, nulls last, adding ``row_position`` and ``prev_transaction_time``."""
    flagged = transactions.selectExpr(
        "*",
        "sender_phone IS NULL AS _anonymous",
        "transaction_date IS NULL AS _undated",
    )
    previous_time = F.expr(
        "if(_previous_sender = sender_phone AND NOT _undated, _previous_time, NULL)"
    )
    return (
        SlicedWindow.over_sorted(
            flagged, ["_anonymous", "sender_phone", "_undated", *_TIME_ORDER]
        )
        .with_row_number("row_position")
        .with_previous(
            _previous_sender="sender_phone", _previous_time="transaction_date"
        )
        .rows()
        .select(
            *transactions.columns,
            "row_position",
            previous_time.alias("prev_transaction_time"),
        )
        .sortWithinPartitions("row_position")
    )


def find_late_predecessors(transactions: DataFrame) -> DataFrame:
    """Return rows whose predecessor, ``late_key``, was loaded after them, with corrected velocity values.

    Loads never update existing rows, so a late-arriving predecessor leaves the stored time gap too long.
    """
    valid_df = transactions.select(
        "sender_phone", *_TIME_ORDER, "load_timestamp"
    ).filter(_HAS_SENDER_AND_TIME)
    window = SlicedWindow.over(
        valid_df, ["sender_phone"], [*_TIME_ORDER, "load_timestamp"]
    ).with_previous(
        prev_transaction_time="transaction_date",
        late_key="transaction_key",
        previous_load="load_timestamp",
    )
    return add_velocity(window.rows().filter("previous_load > load_timestamp")).select(
        "transaction_key",
        "sender_phone",
        "late_key",
        "time_since_prev_transaction",
        "is_suspicious_velocity",
    )


def find_bursts(transactions: DataFrame) -> DataFrame:
    """Sessionize each sender's transactions into bursts of two or more, with gaps under the velocity limit."""
    valid_df = transactions.select(
        "sender_phone", *_TIME_ORDER, "receiver_phone", "amount", "fraud_risk_score"
    ).filter(_HAS_SENDER_AND_TIME)
    is_burst_start = velocity_flag(minutes_since_previous()) == 0
    return (
        SlicedWindow.over(valid_df, ["sender_phone"], _TIME_ORDER)
        .with_previous(prev_transaction_time="transaction_date")
        .with_running_max(burst_start=F.when(is_burst_start, F.col("transaction_date")))
        .rows()
        .groupBy("sender_phone", "burst_start")
        .agg(
            F.max("transaction_date").alias("burst_end"),
            F.count("*").alias("transaction_count"),
            money.total().alias("total_amount"),
            F.count_distinct("receiver_phone").alias("receivers"),
            F.max("fraud_risk_score").alias("max_score"),
        )
        .filter("transaction_count > 1")
    )


def activity_before(
    probes: DataFrame, transactions: DataFrame, probe_key: str
) -> DataFrame:
    """Add point-in-time totals ``rows_before`` and ``amount_before`` to each probe (``sender_phone``, ``moment``).

    Uses running totals over the union of probes and transactions, because a join on the sender would
    pair every probe with every transaction. A probe with a null sender or timestamp gets null totals.
    ``probe_key`` breaks ties between probes with the same timestamp.
    """
    events = transactions.filter(_HAS_SENDER_AND_TIME).selectExpr(
        "sender_phone",
        "transaction_date AS moment",
        "1 AS _rows",
        "transaction_key AS _tie",
        "amount AS _amount",
    )
    tagged_probes = probes.selectExpr("*", "0 AS _rows", f"{probe_key} AS _tie")
    return _running_totals_at_probes(
        tagged_probes.unionByName(events, allowMissingColumns=True), probes.columns
    )


def _running_totals_at_probes(
    timeline: DataFrame, probe_columns: Sequence[str]
) -> DataFrame:
    # On timestamp ties, probes (_rows = 0) sort first, so only strictly earlier transactions are counted.
    totals = (
        SlicedWindow.over(timeline, ["sender_phone"], ["moment", "_rows", "_tie"])
        .with_running_sum(rows_before=F.col("_rows"), amount_before=F.col("_amount"))
        .rows()
    )
    is_valid_probe = F.expr("sender_phone IS NOT NULL AND moment IS NOT NULL")
    total_columns = (
        F.when(is_valid_probe, F.col(name)).alias(name)
        for name in ("rows_before", "amount_before")
    )
    return totals.filter("_rows = 0").select(*probe_columns, *total_columns)


def trailing_activity(
    transactions: DataFrame, spans: Mapping[str, timedelta] = TRAILING_SPANS
) -> DataFrame:
    """Compute the sender's trailing ``count_<span>`` and ``amount_<span>`` for each ``transaction_key``.

    Each window includes its start and excludes the transaction's own timestamp. Each metric is the difference
    of two running totals, so its cost does not depend on the number of rows in the window.
    """
    event_time = F.col("transaction_date")
    # Generate each row's probes in a single scan; the last element is the transaction event itself.
    timestamps = F.array(
        event_time, *(event_time - span for span in spans.values()), event_time
    )
    probes = F.posexplode(timestamps).alias("probe", "moment")
    exploded = transactions.select("transaction_key", "sender_phone", "amount", probes)
    is_event = f"probe > {len(spans)}"
    timeline = exploded.selectExpr(
        "*",
        f"int({is_event}) AS _rows",
        "transaction_key AS _tie",
        f"if({is_event}, amount, NULL) AS _amount",
    )

    def window_total_sql(total_column: str, probe_index: int) -> str:
        return f"sum(CASE probe WHEN 0 THEN {total_column} WHEN {probe_index} THEN -{total_column} END)"

    metrics = []
    for probe_index, name in enumerate(spans, start=1):
        metrics.append(
            F.expr(window_total_sql("rows_before", probe_index)).alias(f"count_{name}")
        )
        metrics.append(
            F.expr(window_total_sql("amount_before", probe_index))
            .cast(MONEY_TOTAL)
            .alias(f"amount_{name}")
        )
    return (
        _running_totals_at_probes(timeline, ["transaction_key", "probe"])
        .groupBy("transaction_key")
        .agg(*metrics)
    )
