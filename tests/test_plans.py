"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from tests.support import NOW, create_df, make_payment, settings
from tillbook import schemas
from tillbook.operators.filters import filter_report_window
from tillbook.operators.windows import SlicedWindow
from tillbook.queries import catalog

# Disable automatic broadcast joins to mimic production-sized tables, and avoid truncating scan metadata.
PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


@pytest.fixture
def plan_of(spark, awkward_dir):
    def explain(query) -> str:
        with settings(spark, PLAN_SETTINGS):
            df = (
                catalog()[query](spark, awkward_dir)
                if isinstance(query, str)
                else query
            )
            return df._jdf.queryExecution().executedPlan().toString()

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "transform_batch",
        "sender_profiles",
        "sender_trailing_activity",
        "velocity_bursts",
        "late_row_gap_repair",
        "open_alert_queue",
        "amount_box_stats",
        "load_lag_by_day",
        "headline_kpis",
        "type_distribution",
        "risk_threshold_curve",
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_skew_prone_operators(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop", plan)
    assert not re.search(r"\b(percentile|median|mode)\(", plan)
    for window in re.findall(
        r"windowspecdefinition\((?:sender_phone|transaction_id)#.*?specifiedwindowframe",
        plan,
    ):
        assert "_slice" in window


def test_dashboard_query_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("daily_volume")
    assert (
        "ReadSchema: struct<amount:decimal(15,2),transaction_date:timestamp_ntz>"
        in plan
    )
    assert "GreaterThanOrEqual(transaction_date,2024-12-05T00:00)" in plan


def test_analytics_view_does_not_shuffle(plan_of):
    assert "Exchange hashpartitioning" not in plan_of("analytics_view")


def test_deduplication_partially_aggregates_before_shuffle(plan_of):
    plan = plan_of("dedup_first")
    assert plan.index("partial_min_by") > plan.index("Exchange hashpartitioning")


def test_existing_id_lookup_reuses_deduplication_shuffle(plan_of):
    assert plan_of("new_rows_only").count("Exchange hashpartitioning") == 2


def test_top_merchants_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of("top_merchants_by_region")
    )


def test_report_window_prunes_warehouse_partitions(spark, warehouse, plan_of):
    warehouse.transactions.append(create_df(spark, [make_payment(1)], schemas.STORED))
    plan = plan_of(filter_report_window(warehouse.transactions.read(), NOW.date()))
    assert re.search(r"PartitionFilters: \[[^]]*date_part_date#\d+ >= 2024-12-05", plan)


def test_slice_number_filter_does_not_inline_binary_search(spark, plan_of):
    df = spark.range(100).selectExpr("id", "id DIV 10 AS key")
    sliced_df = SlicedWindow.over(df, ["key"], ["id"]).with_slice_number("slice").rows()
    assert len(plan_of(sliced_df.filter("slice > 0"))) < 1.2 * len(plan_of(sliced_df))


@pytest.mark.parametrize(
    "name", ["velocity_bursts", "sender_trailing_activity", "sender_profiles"]
)
def test_sliced_windows_can_be_planned_with_many_shuffle_partitions(
    spark, plan_of, name
):
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert "hashpartitioning(sender_phone" in plan_of(name)
