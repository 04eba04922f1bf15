"""Point-in-time lookup of each transaction's predecessor, using only rows that arrived before it.

The predecessor is the sender's nearest earlier row in event time with a lower ``feed_seq``. No window function
expresses this directly, and a self-join would be quadratic for high-volume senders. Instead, each slice of the
timeline is partitioned hierarchically, and a row takes the latest timestamp that had already arrived in any
partition preceding its own. The few rows left unresolved are looked up in a single earlier slice.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.windows import SlicedWindow
from tillbook.runtime.staging import stage, stage_and_count

_SLICE_KEYS = ["sender_phone", "slice"]
_TIME_ORDER = ["transaction_date", "feed_seq"]


def add_previous_time_as_of_arrival(df: DataFrame) -> DataFrame:
    """Add ``prev_transaction_time``: the sender's latest timestamp at or before this row's with a lower ``feed_seq``.

    Every row must have a non-null sender and timestamp.
    """
    df, row_count = stage_and_count(df, "timeline")
    sliced = (
        SlicedWindow.over(df, ["sender_phone"], _TIME_ORDER)
        .with_slice_number("slice")
        .rows()
    )
    with_previous = stage(_find_previous_within_slices(sliced, row_count), "arrivals")

    is_unresolved = F.expr("prev_transaction_time IS NULL AND nvl(slice, 0) > 0")
    resolved = _find_previous_in_earlier_slices(
        with_previous.filter(is_unresolved), with_previous.filter("slice IS NOT NULL")
    )
    return with_previous.filter(~is_unresolved).unionByName(resolved).drop("slice")


def _find_previous_within_slices(sliced: DataFrame, max_rows: int) -> DataFrame:
    """Find each row's predecessor within its slice, using one shuffle plus a local sort per hexadecimal digit.

    One position precedes another if it is lower at the first digit where they differ. So for each digit, rows that
    share the higher digits are scanned in arrival order, with a running maximum for each value of the digit.
    """
    position = (
        F.row_number().over(Window.partitionBy(*_SLICE_KEYS).orderBy(*_TIME_ORDER)) - 1
    )
    df = sliced.withColumns(
        {"position": position, "prev_transaction_time": F.lit(None)}
    )
    arrival_window = f"PARTITION BY {', '.join(_SLICE_KEYS)}, position ORDER BY feed_seq ROWS UNBOUNDED PRECEDING"
    lower_digit_maxima = ", ".join(
        f"if(digit > {value}, max(if(digit = {value}, transaction_date, NULL)) OVER ({arrival_window}), NULL)"
        for value in range(15)
    )
    for _ in f"{max_rows:x}":
        df = df.withColumns(
            {"digit": F.expr("position % 16"), "position": F.expr("position DIV 16")}
        )
        df = df.withColumn(
            "prev_transaction_time",
            F.expr(f"greatest(prev_transaction_time, {lower_digit_maxima})"),
        )
    return df.drop("position", "digit")


def _find_previous_in_earlier_slices(
    unresolved: DataFrame, sliced: DataFrame
) -> DataFrame:
    """Look up each unresolved row's predecessor in the nearest preceding slice that contains an earlier arrival."""
    # The list has one entry per slice of a sliced sender, so SlicedWindow bounds its size.
    first_arrivals = (
        sliced.groupBy(*_SLICE_KEYS)
        .agg(F.min("feed_seq").alias("first_seq"))
        .groupBy("sender_phone")
        .agg(F.collect_list(F.struct("slice", "first_seq")).alias("slices"))
    )
    target_slice = F.expr(
        "array_max(filter(slices, other -> other.slice < slice AND other.first_seq < feed_seq)).slice"
    )
    probe_rows = (
        unresolved.join(F.broadcast(first_arrivals), "sender_phone")
        .withColumn("slice", target_slice)
        .drop("slices")
    )
    lookup_rows = sliced.selectExpr(
        *_SLICE_KEYS, "feed_seq", "transaction_date AS resident_time"
    )
    arrival_window = Window.partitionBy(*_SLICE_KEYS).orderBy("feed_seq")
    matched = (
        probe_rows.filter("slice IS NOT NULL")
        .unionByName(lookup_rows, allowMissingColumns=True)
        .withColumn(
            "prev_transaction_time", F.max("resident_time").over(arrival_window)
        )
        .filter("resident_time IS NULL")
        .drop("resident_time")
    )
    return matched.unionByName(probe_rows.filter("slice IS NULL"))
