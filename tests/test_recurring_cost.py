"""Tests that recurring job cost scales with batch size, not history, and that one-off jobs avoid redundant scans."""

import os
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.event_log import measured
from tests.support import NOW, create_df, make_payment, values
from tillbook import Dataset
from tillbook.functions.clock import instant
from tillbook.operators import joins
from tillbook.plans.dashboard import publish_dashboard
from tillbook.queries import catalog
from tillbook.streaming import state
from tillbook.streaming.live_flags import VelocityStream
from tillbook.streaming.live_totals import DailySummaryStream
from tillbook.warehouse import loads, table
from tillbook.warehouse.id_index import SEGMENTS_PER_LEVEL

BATCH_ROWS = 500


def create_payments_df(
    spark,
    start_seq: int,
    num_rows: int,
    days_ahead: int,
    id_expr: str = "md5(string(id))",
):
    """Create a DataFrame of payments for a single day, with hashed (unordered) IDs by default."""
    timestamp = instant(NOW + timedelta(days=days_ahead))
    base_df = create_df(spark, [make_payment(0)]).withColumn(
        "id", F.expr(f"explode(sequence({start_seq}L, {start_seq + num_rows - 1}))")
    )
    timestamp_columns = {"transaction_date": timestamp, "arrived_at": timestamp}
    overrides = {
        "feed_seq": F.col("id"),
        "transaction_id": F.expr(id_expr),
        **timestamp_columns,
    }
    return base_df.withColumns(overrides).drop("id")


def test_micro_batch_cost_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    # Mimic a production-sized history, which is filtered by the batch's ID range.
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    job = DailySummaryStream(spark, str(tmp_path))
    batch_metrics = []
    for batch_id in range(20):
        num_duplicates = 10 if batch_id else 0
        batch_df = create_payments_df(
            spark,
            batch_id * BATCH_ROWS - num_duplicates,
            BATCH_ROWS + num_duplicates,
            batch_id,
            "format_string('T%09d', id)",
        )
        with measured(spark) as metrics:
            job.process(batch_df, batch_id)
        batch_metrics.append(metrics)

    assert values(job.table.read(), "total_transactions") == [BATCH_ROWS] * 20
    assert batch_metrics[19].rows_shuffled <= 1.05 * batch_metrics[1].rows_shuffled
    assert batch_metrics[19].rows_read <= 1.2 * batch_metrics[1].rows_read
    assert len(list(tmp_path.glob("seen_ids/*/segment-*"))) == sum(
        divmod(20, SEGMENTS_PER_LEVEL)
    )

    job.process(
        create_payments_df(
            spark, 0, 20 * BATCH_ROWS + 1, 0, "format_string('T%09d', id)"
        ),
        20,
    )
    assert sum(values(job.table.read(), "total_transactions")) == 20 * BATCH_ROWS + 1


def test_daily_state_is_compacted_and_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "MAX_BATCHES_PER_DAY_FOLDER", 3)
    job = DailySummaryStream(spark, str(tmp_path))
    for batch_id in (0, 1, 2, 2):
        job.process(create_payments_df(spark, 10 * batch_id, 10, 0), batch_id)
        assert len(list(tmp_path.glob("counted_rows/day=*/part-*"))) < 3
    assert values(job.table.read(), "total_transactions") == [30]


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("sender_trailing_activity", 3),
        ("velocity_bursts", 3),
        ("sender_profiles", 3),
        ("validate_batch", 2),
    ],
)
def test_query_stays_within_table_scan_limit(spark, sample_dir, name, passes):
    dataset = Dataset(spark, sample_dir)
    num_rows = (
        dataset.feed() if name == "validate_batch" else dataset.stored()
    ).count()
    with measured(spark) as metrics:
        result_df = catalog()[name](spark, sample_dir)
        if not name.endswith("export"):
            result_df.write.format("noop").mode("overwrite").save()
    assert round(metrics.rows_read / num_rows, 2) <= passes
    if name.endswith("export"):
        assert metrics.rows_shuffled < 1.2 * num_rows


def test_dashboard_scans_transactions_once(spark, warehouse, tmp_path):
    num_rows = 20 * BATCH_ROWS
    warehouse.transactions.append(create_payments_df(spark, 0, num_rows, 0))
    with measured(spark) as metrics:
        tables = publish_dashboard(warehouse, NOW.date(), str(tmp_path / "report"))
    assert values(tables["headline_kpis"], "total_transactions") == [num_rows]
    assert metrics.rows_read < 1.1 * num_rows
    assert metrics.rows_shuffled < 0.1 * num_rows


def test_velocity_stream_uses_no_python_operators(spark, tmp_path):
    with measured(spark) as metrics:
        VelocityStream(spark, str(tmp_path)).process(
            create_df(spark, [make_payment(1), make_payment(2)]), 0
        )
    assert "Window" in metrics.operators
    assert not re.search("Python|Arrow|Pandas", " ".join(metrics.operators))
