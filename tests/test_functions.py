"""Boundary and edge-case tests for column expressions."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillbook.functions import classify, clock, labels, money


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_risk_score_applies_only_highest_amount_tier(evaluate):
    amounts = [None, 5000, 5000.01, 10000, 10000.01, 50000, 50000.01]
    scores = (
        classify.risk_score(F.lit(amount), F.lit("DEPOSIT")) for amount in amounts
    )
    assert evaluate(*scores) == [0, 0, 10, 10, 20, 20, 30]


def test_risk_score_sums_factors_up_to_cap(evaluate):
    factors = (F.lit(60000), F.lit("P2P_TRANSFER"), F.lit(True))
    assert evaluate(
        classify.risk_score(*factors), classify.risk_score(*factors, F.lit(40))
    ) == [75, 100]


def test_lookups_match_exactly_or_fall_back_to_default(evaluate):
    categories = (
        classify.business_category(F.lit(name).cast("string"))
        for name in ("WITHDRAWAL", "withdrawal", None)
    )
    regions = (classify.region(F.lit(name)) for name in ("Thika", "Thika "))
    assert evaluate(*categories, *regions) == [
        "Cash Out",
        "Other",
        "Other",
        "Central Kenya",
        "Other Region",
    ]


def test_clamp_score_preserves_nulls(evaluate):
    assert evaluate(
        *(classify.clamp_score(F.lit(score)) for score in (-1, None, 55, 101))
    ) == [0, None, 55, 100]


def test_fees_round_half_away_from_zero(evaluate):
    fees = (money.fee(F.lit(Decimal(amount))) for amount in ("50.00", "-50.00", "0.25"))
    assert evaluate(*fees) == [Decimal("1.00"), Decimal("-1.00"), 0]


def test_mean_amount_avoids_double_rounding(evaluate):
    total = F.lit(Decimal("4999.99")).cast("decimal(25,2)")
    means = (
        money.mean_amount(total, F.lit(count).cast("bigint"))
        for count in (1_000_000, 0)
    )
    assert evaluate(*means) == [0, None]


def test_timestamp_arithmetic_ignores_daylight_saving(evaluate):
    before_dst = clock.instant(datetime(2025, 3, 9, 1, 59))
    in_dst_gap = clock.instant(datetime(2025, 3, 9, 2, 30, 0, 6))
    assert evaluate(
        clock.hour_start(in_dst_gap), clock.micros_between(before_dst, in_dst_gap)
    ) == [
        datetime(2025, 3, 9, 2),
        31 * clock.MICROS_PER_MINUTE + 6,
    ]


def test_label_formatting(evaluate):
    amount = F.lit(Decimal("-1234.50"))
    assert evaluate(
        labels.format_money(amount),
        labels.format_money(amount, separators=False),
        labels.count_label(F.lit(12345)),
        labels.hour_label(F.lit(23)),
        labels.hour_label(F.lit(None).cast("int")),
    ) == ["KES -1,234.50", "KES -1234.50", "12,345", "23:00-24:00", None]
