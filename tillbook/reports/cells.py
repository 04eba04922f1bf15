"""Pre-aggregation of a report window into *cells*: rows that represent one or more transactions with the same keys.

Cell measures can be re-aggregated, so a panel gives the same result from individual transactions as from any
grouping set that includes its keys. A single scan of the transactions can therefore serve all panels.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.classify import amount_band, is_high_risk, risk_band
from tillbook.runtime.staging import stage

Grouping = tuple[str, ...]

_MEASURE_AGGREGATES = {
    "transaction_count": F.sum,
    "amount_count": F.sum,
    "amount_sum": F.sum,
    "amount_max": F.max,
}


def as_cells(transactions: DataFrame, bin_width: int = 100) -> DataFrame:
    """Convert each transaction to a cell. ``amount_from`` is the lower bound of its amount bin."""
    # Binning integers is several times faster than binning decimals.
    amount_floor = F.floor("amount").cast("bigint")
    return transactions.withColumns(
        {
            "hour_of_day": F.hour("transaction_date"),
            "is_high_risk": is_high_risk(),
            "fraud_category": risk_band(),
            "transaction_volume_category": amount_band(),
            "amount_from": amount_floor - F.pmod(amount_floor, F.lit(bin_width)),
            "transaction_count": F.lit(1),
            "amount_count": F.isnotnull("amount").cast("int"),
            "amount_sum": F.col("amount"),
            "amount_max": F.col("amount"),
        }
    )


def aggregate_cells(
    cells: DataFrame, groupings: Sequence[Grouping]
) -> dict[Grouping, DataFrame]:
    """Aggregate the cells by all grouping sets in one pass, staging each grouping set in its own partition."""
    keys = sorted({key for grouping in groupings for key in grouping})
    agg_exprs = (
        agg_func(name).alias(name) for name, agg_func in _MEASURE_AGGREGATES.items()
    )
    aggregated = cells.groupingSets(groupings, *keys).agg(
        *agg_exprs, F.grouping_id().alias("left_out")
    )
    staged = stage(aggregated, "report-cells", partition_by=["left_out"])

    def select_grouping(grouping: Grouping) -> DataFrame:
        grouping_id = sum(
            2**bit for bit, key in enumerate(reversed(keys)) if key not in grouping
        )
        return staged.filter(F.col("left_out") == grouping_id).select(
            *grouping, *_MEASURE_AGGREGATES
        )

    return {grouping: select_grouping(grouping) for grouping in groupings}
