"""Calendar, amount, risk, region and velocity features."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.functions.arguments import ColumnOrName, as_column, sql_name
from tillbook.functions.classify import amount_band, region, risk_band
from tillbook.functions.clock import calendar_features, minutes_between
from tillbook.operators.columns import coerce_types
from tillbook.operators.dedup import resolve_order_columns
from tillbook.operators.joins import look_up
from tillbook.operators.windows import SlicedWindow
from tillbook.runtime.staging import stage


def add_regions(df: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Add sender and receiver regions from a (location, region_name) lookup table or the built-in mapping.

    A transaction has one location, so ``receiver_region`` always equals ``sender_region``.
    """
    if regions is None:
        with_region = df.withColumn("sender_region", region())
    else:
        with_region = look_up(
            df, regions, "location", "region_name", "sender_region", rules.OTHER_REGION
        )
    return with_region.withColumn("receiver_region", F.col("sender_region"))


def add_previous_transaction_time(
    df: DataFrame,
    order: Sequence[str] | None = None,
    by: Sequence[str] = (),
    history: DataFrame | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Add ``prev_transaction_time``: the sender's previous timestamp, with ties broken by ``order``.

    It is null for a sender's first row and for rows with a null sender or timestamp. Rows in ``history``
    can be predecessors but are not returned. The same applies to rows that fail the ``only`` predicate;
    only their key and ordering values are shuffled.
    """
    keys = ["sender_phone", *by]
    tiebreakers = [
        name
        for name in resolve_order_columns(df, order)
        if name not in (*keys, "transaction_date")
    ]
    timeline = df.withColumn("_wanted", F.lit(True) if only is None else only)
    if only is not None:
        window_columns = {
            name.lower() for name in (*keys, "transaction_date", *tiebreakers)
        }
        payload_columns = (
            name for name in df.columns if name.lower() not in window_columns
        )
        timeline = timeline.withColumns(
            {
                name: F.expr(f"if(_wanted, {sql_name(name)}, NULL)")
                for name in payload_columns
            }
        )
    if history is not None:
        history_timestamps = (
            history.select(*keys, "transaction_date").dropna().distinct()
        )
        timeline = timeline.unionByName(
            stage(history_timestamps, "history"), allowMissingColumns=True
        )
    # Null timestamps sort first, so those rows neither receive nor supply a previous timestamp.
    window = SlicedWindow.over(timeline, keys, ["transaction_date", *tiebreakers])
    with_previous = window.with_previous(
        prev_transaction_time="transaction_date"
    ).rows()
    previous_time = F.expr("if(sender_phone IS NULL, NULL, prev_transaction_time)")
    return (
        with_previous.filter("_wanted")
        .withColumn("prev_transaction_time", previous_time)
        .drop("_wanted")
    )


def minutes_since_previous() -> Column:
    """Return the fractional minutes since the sender's previous transaction."""
    return minutes_between("prev_transaction_time", "transaction_date")


def velocity_flag(gap_minutes: ColumnOrName = "time_since_prev_transaction") -> Column:
    """Return 1 if the gap is strictly below the velocity limit, otherwise 0 (including for a null gap)."""
    return F.when(
        as_column(gap_minutes) < rules.VELOCITY_LIMIT / timedelta(minutes=1), 1
    ).otherwise(0)


def add_velocity(df: DataFrame) -> DataFrame:
    """Add the minutes since ``prev_transaction_time`` and the suspicious-velocity flag."""
    with_gap = df.withColumn("time_since_prev_transaction", minutes_since_previous())
    return with_gap.withColumn("is_suspicious_velocity", velocity_flag())


def enrich(
    df: DataFrame,
    order: Sequence[str] | None = None,
    regions: DataFrame | None = None,
    *,
    by: Sequence[str] = (),
    history: DataFrame | None = None,
    only: Column | None = None,
    include_lowest: bool = False,
) -> DataFrame:
    """Add all derived columns. Values are not cleaned, and no row is dropped unless it fails the ``only`` predicate.

    See :func:`add_previous_transaction_time` for ``by``, ``history`` and ``only``. An amount or score of 0 has no
    band unless ``include_lowest`` is set.
    """
    order = resolve_order_columns(df, order)
    # Shuffle before adding the feature columns, while the rows are still narrow.
    with_velocity = add_velocity(
        add_previous_transaction_time(coerce_types(df), order, by, history, only)
    )
    features = calendar_features() | {
        "transaction_volume_category": amount_band(include_lowest=include_lowest),
        "fraud_category": risk_band(include_lowest=include_lowest),
    }
    return add_regions(with_velocity.withColumns(features), regions)
