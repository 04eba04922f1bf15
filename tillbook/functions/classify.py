"""Column expressions for binning, category lookups and rule-based risk scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.functions.arguments import ColumnOrName, as_column


def band(
    value: ColumnOrName, bands: Sequence[rules.Band], include_lowest: bool = False
) -> Column:
    """Return the label of the band containing ``value``, or null if it is out of range.

    The bands must be contiguous and ascending. ``include_lowest`` makes the first band's lower bound inclusive.
    """
    value = as_column(value)
    lower_bound = bands[0].lower
    label = F.when(
        value < lower_bound if include_lowest else value <= lower_bound, None
    )
    for interval in bands:
        label = label.when(
            value.isNotNull() if interval.upper is None else value <= interval.upper,
            interval.label,
        )
    return label


def amount_band(
    amount: ColumnOrName = "amount", include_lowest: bool = False
) -> Column:
    return band(amount, rules.AMOUNT_BANDS, include_lowest)


def risk_band(
    score: ColumnOrName = "fraud_risk_score", include_lowest: bool = False
) -> Column:
    return band(score, rules.RISK_BANDS, include_lowest)


def is_high_risk(score: ColumnOrName = "fraud_risk_score") -> Column:
    return as_column(score) > rules.HIGH_RISK_THRESHOLD


def is_completed(status: ColumnOrName = "status") -> Column:
    return as_column(status) == rules.COMPLETED


def is_failed(status: ColumnOrName = "status") -> Column:
    return as_column(status) == rules.FAILED


def is_transfer(transaction_type: ColumnOrName = "transaction_type") -> Column:
    return as_column(transaction_type) == rules.TRANSFER_TYPE


def is_score_out_of_range(score: ColumnOrName = "fraud_risk_score") -> Column:
    return ~as_column(score).between(rules.MIN_SCORE, rules.MAX_SCORE)


def clamp_score(score: ColumnOrName = "fraud_risk_score") -> Column:
    """Clamp the score to the valid range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    score = as_column(score)
    return (
        F.when(score < rules.MIN_SCORE, rules.MIN_SCORE)
        .when(score > rules.MAX_SCORE, rules.MAX_SCORE)
        .otherwise(score)
    )


def _look_up(key: ColumnOrName, mapping: Mapping[str, str], default: str) -> Column:
    lookup_map = F.create_map(
        *(F.lit(text) for entry in mapping.items() for text in entry)
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))


def business_category(transaction_type: ColumnOrName = "transaction_type") -> Column:
    """Map a transaction type to its built-in category."""
    return _look_up(transaction_type, rules.TYPE_CATEGORIES, rules.OTHER_CATEGORY)


def region(location: ColumnOrName = "location") -> Column:
    """Map a location to its built-in region."""
    return _look_up(location, rules.LOCATION_REGIONS, rules.OTHER_REGION)


def risk_score(
    amount: ColumnOrName = "amount",
    transaction_type: ColumnOrName = "transaction_type",
    flagged: ColumnOrName | None = None,
    extra_points: ColumnOrName | None = None,
) -> Column:
    """Sum the risk points for amount, type, an optional flag and any extra points, capped at ``MAX_SCORE``."""
    amount = as_column(amount)
    tiers = (
        F.when(amount > threshold, points)
        for threshold, points in rules.AMOUNT_RISK_POINTS
    )
    score = F.coalesce(*tiers, F.lit(0))
    score += F.when(
        is_transfer(transaction_type), rules.TRANSFER_RISK_POINTS
    ).otherwise(0)
    if flagged is not None:
        score += F.when(as_column(flagged), rules.FLAGGED_RISK_POINTS).otherwise(0)
    if extra_points is not None:
        score += F.coalesce(extra_points, F.lit(0))
    return F.least(score, F.lit(rules.MAX_SCORE)).cast("int")
