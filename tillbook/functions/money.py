"""Exact decimal arithmetic on amounts. Results are rounded to cents, with ties away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.functions.arguments import ColumnOrName, as_column
from tillbook.schemas import MONEY, MONEY_TOTAL


def total(amount: ColumnOrName = "amount") -> Column:
    """Aggregate function: return the sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def mean_amount(amount_sum: Column, amount_count: Column) -> Column:
    """Compute the mean amount from a sum and a count, returning null if the count is 0.

    ``avg`` keeps only six decimal places, so double rounding can leave its result off by a cent.
    """
    return F.try_divide(amount_sum, amount_count).cast(MONEY)


def mean(amount: ColumnOrName = "amount") -> Column:
    """Aggregate function: return the mean of the non-null amounts."""
    return mean_amount(F.sum(amount), F.count(amount))


def fee(amount: ColumnOrName = "amount", rate: Decimal = rules.FEE_RATE) -> Column:
    """Compute the transaction fee on an amount at the given rate."""
    return (as_column(amount) * F.lit(rate)).cast(MONEY)
