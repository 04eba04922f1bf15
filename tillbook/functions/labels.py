"""Format numeric columns as display strings. Null inputs return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.functions.arguments import ColumnOrName, as_column


def format_money(amount: ColumnOrName, separators: bool = True) -> Column:
    """Format an amount as ``KES 1,234.50``, or ``KES 1234.50`` without thousands separators."""
    formatted = F.format_number(amount, 2)
    return F.concat(
        F.lit(f"{rules.CURRENCY} "),
        formatted if separators else F.translate(formatted, ",", ""),
    )


def count_label(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return F.format_number(count, 0)


def hour_label(hour: ColumnOrName) -> Column:
    """Format an hour as a range, e.g. ``9:00-10:00``. The last hour of the day ends at ``24:00``."""
    hour = as_column(hour)
    return F.when(hour.isNotNull(), F.format_string("%d:00-%d:00", hour, hour + 1))
