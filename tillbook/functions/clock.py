"""Wall-clock arithmetic on ``timestamp_ntz``.

``date_trunc``, ``timestamp_diff`` and Python ``datetime`` literals all convert through the session time
zone and give incorrect results around daylight-saving transitions. These helpers are time zone independent.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.arguments import ColumnOrName, as_column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def instant(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, dropping any time zone without conversion."""
    return F.expr(
        f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"
    )


def start_of_day(day: date) -> Column:
    """Return 00:00 on ``day`` as a ``timestamp_ntz`` literal."""
    return instant(datetime.combine(day, time.min))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the microseconds since 1970-01-01 00:00 in wall-clock time."""
    return micros_between(start_of_day(date(1970, 1, 1)), timestamp)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def weekend_flag(timestamp: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for weekdays and null timestamps."""
    return F.when(F.weekday(timestamp) >= 5, 1).otherwise(0)


def calendar_features(
    timestamp: ColumnOrName = "transaction_date",
) -> dict[str, Column]:
    """Return calendar feature columns for ``withColumns``. Monday is day 0 of the week."""
    return {
        "date_part_date": F.to_date(timestamp),
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day_of_week": F.weekday(timestamp),
        "hour_of_day": F.hour(timestamp),
        "is_weekend": weekend_flag(timestamp),
    }
