"""Tests for validation, cleaning and enrichment against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import content, create_df, make_payment, settings, values
from tillbook import clean, daily_summary, validate
from tillbook.operators.cleaning import clean_staged, stage_batch
from tillbook.operators.columns import coerce_types
from tillbook.operators.imputation import impute_median, impute_mode

EDGE_COLUMNS = (
    "transaction_id",
    "sender_phone",
    "amount",
    "transaction_date",
    "location",
    "status",
)
# Nine edge cases covering the order of the cleaning steps, bucket boundaries, ties and thresholds.
EDGE_ROWS = [
    (("X1", "A", "0.00", "2024-01-05 23:58:00", "Nairobi", "COMPLETED"), 0, None),
    (("X2", "A", "100.00", "2024-01-06 00:02:59", "Kisumu", "COMPLETED"), 30, "M2"),
    (("X3", "A", "100.01", "2024-01-06 00:07:59", "Lamu", "FAILED"), 71, "M1"),
    (("X3", "A", "9999.00", "2024-01-06 00:00:00", "Nairobi", "COMPLETED"), 99, "M2"),
    (("X4", "B", "-50.00", "2024-01-06 09:59:00", "Thika", "COMPLETED"), 10, None),
    (("X5", "B", None, "2024-01-06 10:00:00", None, "COMPLETED"), None, None),
    (("X6", "B", "10000.00", "2024-01-06 10:00:00", "Nairobi", "COMPLETED"), 150, None),
    (("X7", "C", "10000.01", "2024-01-07 12:00:00", "Kisumu", "PENDING"), 70, None),
    (("X8", "C", "500.00", "2024-01-08 12:00:00", "Garissa", "COMPLETED"), -5, None),
]


@pytest.fixture(scope="module")
def edge_batch(spark):
    rows = [
        make_payment(
            i,
            **dict(zip(EDGE_COLUMNS, row, strict=True)),
            fraud_risk_score=score,
            merchant_id=merchant
        )
        for i, (row, score, merchant) in enumerate(EDGE_ROWS)
    ]
    return create_df(spark, reversed(rows))


def test_validation_counts_issues_before_cleaning(edge_batch):
    report_df = validate(edge_batch)
    assert values(
        report_df.filter("row_count IS NOT NULL"), "metric", "column_name", "row_count"
    ) == [
        ("duplicate_ids", "transaction_id", 1),
        ("negative_amounts", "amount", 1),
        ("null_values", "amount", 1),
        ("null_values", "fraud_risk_score", 1),
        ("null_values", "location", 1),
        ("null_values", "merchant_id", 6),
    ]


def test_stage_batch_reports_same_validation_metrics(edge_batch):
    metrics = stage_batch(edge_batch).validation
    assert (metrics.rows, metrics.duplicate_ids, metrics.negative_amounts) == (9, 1, 1)
    assert metrics.null_values == {
        "amount": 1,
        "fraud_risk_score": 1,
        "location": 1,
        "merchant_id": 6,
    }


def test_dedup_keeps_earliest_row_without_sequence_column(spark):
    rows = [
        {"transaction_id": "T1", "amount": 7.0, "transaction_date": "2024-01-02"},
        {"transaction_id": "T1", "amount": 9.0, "transaction_date": "2024-01-01"},
        {
            "transaction_id": "T2",
            "amount": float("nan"),
            "transaction_date": "2024-01-01",
        },
    ]
    cleaned_df = clean(
        create_df(
            spark, rows, "transaction_id string, amount double, transaction_date string"
        )
    )
    assert values(cleaned_df, "transaction_id", "amount", "transaction_date") == [
        ("T1", 9, datetime(2024, 1, 1)),
        ("T2", 9, datetime(2024, 1, 1)),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_timestamp_raises(spark, ansi):
    row = make_payment(1) | {"transaction_date": "yesterday-ish"}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="yesterday-ish"
    ):
        coerce_types(
            create_df(spark, [row], "transaction_id string, transaction_date string")
        ).collect()


@pytest.mark.parametrize(
    ("amounts", "median"), [(["0.01", "0.02"], "0.02"), (["-0.01", "-0.02"], "-0.02")]
)
def test_half_cent_median_rounds_away_from_zero(spark, amounts, median):
    rows = [
        make_payment(i, amount=amount, fee=None)
        for i, amount in enumerate([None, *amounts])
    ]
    imputed_df = impute_median(create_df(spark, rows)).filter("feed_seq = 0")
    assert values(imputed_df, "amount", "fee") == [(Decimal(median), None)]


def test_mode_breaks_ties_by_lowest_code_point(spark):
    locations = [None, "\U0001f4de", "￮"]
    rows = [
        make_payment(i, location=location, channel=None)
        for i, location in enumerate(locations)
    ]
    assert values(
        impute_mode(create_df(spark, rows)).filter("feed_seq = 0"),
        "location",
        "channel",
    ) == [("￮", None)]


@pytest.mark.parametrize(
    ("amounts", "by", "kept"),
    [
        ([5, None, -1, None, 7], [], 4),
        ([5, None, -9, -8], [], 1),
        ([None], [], 0),
        ([5, -9, None, None], ["channel"], 2),
    ],
)
def test_cleaning_returns_row_counts_at_any_log_level(spark, amounts, by, kept):
    rows = [
        make_payment(i, amount=amount, channel=str(i % 2))
        for i, amount in enumerate(amounts)
    ]
    cleaned = clean_staged(stage_batch(create_df(spark, [*rows, rows[0]]), by=by))
    assert (cleaned.rows_before, cleaned.rows_after, cleaned.rows.count()) == (
        len(rows) + 1,
        kept,
        kept,
    )
