"""Tests that approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from tests.support import connect_duckdb
from tillbook.queries import analysis, batches, previews_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def is_near_rank(value, population: list, probability: float, tolerance: float) -> bool:
    size = len(population)
    lower_rank = sum(other < value for other in population)
    upper_rank = sum(other <= value for other in population)
    return (
        lower_rank <= (probability + tolerance) * size + 1
        and upper_rank >= (probability - tolerance) * size - 1
    )


def test_approx_active_senders_are_within_five_percent(spark, data_dir):
    rows = run_sql(
        data_dir, "SELECT transaction_date::DATE, sender_phone FROM stored_transactions"
    )
    valid_rows = [row for row in rows if None not in row]
    result = analysis.approx_active_senders(spark, data_dir).collect()
    assert {row.date_part_date: row.transaction_count for row in result} == Counter(
        day for day, _ in valid_rows
    )
    for row in result:
        for window_days in (1, 7, 30):
            exact = len(
                {
                    sender
                    for day, sender in valid_rows
                    if 0 <= (row.date_part_date - day).days < window_days
                }
            )
            assert abs(row[f"senders_{window_days}d"] - exact) <= 0.05 * exact


def test_approx_amount_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    amounts_by_category = defaultdict(list)
    for category, amount in run_sql(
        data_dir, "SELECT category, amount FROM stored_transactions"
    ):
        if category is not None and amount is not None:
            amounts_by_category[category].append(amount)
    result = analysis.approx_amount_quantiles(spark, data_dir).collect()
    assert {row.category for row in result} == amounts_by_category.keys()
    for row in result:
        population = amounts_by_category[row.category]
        assert row.transaction_count == len(population)
        assert (row.min_amount, row.max_amount) == (min(population), max(population))
        assert row.q1 <= row.median_amount <= row.q3 <= row.p99
        for column, probability in {
            "q1": 0.25,
            "median_amount": 0.5,
            "q3": 0.75,
            "p99": 0.99,
        }.items():
            assert row[column] in population
            assert is_near_rank(row[column], population, probability, 0.002)


def test_approx_median_fill_imputes_single_value_near_median(spark, data_dir):
    result = batches.approx_median_fill(spark, data_dir).collect()
    for column in ("amount", "fee"):
        source_values = dict(
            run_sql(
                data_dir, f"SELECT feed_seq, {column} FROM ({previews_sql.DEDUP_FIRST})"
            )
        )
        assert {
            row.feed_seq: None if row[f"{column}_was_null"] else row[column]
            for row in result
        } == source_values
        (fill_value,) = {row[column] for row in result if row[f"{column}_was_null"]}
        assert is_near_rank(
            fill_value,
            [value for value in source_values.values() if value is not None],
            0.5,
            0.001,
        )


def test_approx_heavy_accounts_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    result = analysis.approx_heavy_accounts(spark, data_dir).collect()
    for column in ("sender_phone", "receiver_phone", "merchant_id"):
        exact = Counter(
            value
            for (value,) in run_sql(data_dir, f"SELECT {column} FROM txn_feed")
            if value is not None
        )
        heavy_hitters = {
            row.account: row for row in result if row.column_name == column
        }
        assert {
            account for account, count in exact.items() if count >= 0.01 * exact.total()
        } <= heavy_hitters.keys()
        for account, row in heavy_hitters.items():
            assert row.column_rows == exact.total()
            assert exact[account] >= 0.005 * exact.total()
            assert abs(row.estimated_count - exact[account]) <= 0.005 * exact.total()
