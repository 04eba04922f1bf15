"""Tests for streaming jobs with varying micro-batch boundaries, batch replays and failures."""

import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOW,
    create_arrow_table,
    assert_matches_sql,
    content,
    connect_duckdb,
    fail_on_write,
    create_df,
    make_payment,
    snapshot_warehouse,
    values,
)
from tillbook import Dataset, daily_summary, schemas
from tillbook.queries import streams, streams_sql
from tillbook.streaming.ingest import AuditStream, WarehouseStream
from tillbook.streaming.live_flags import AlertStream, VelocityStream
from tillbook.streaming.live_totals import (
    DailySummaryStream,
    FeedQualityStream,
    HourlyVolumeStream,
)


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (DailySummaryStream, streams_sql.STREAM_DAILY_SUMMARY),
        (HourlyVolumeStream, streams_sql.STREAM_HOURLY_VOLUME),
        (FeedQualityStream, streams_sql.STREAM_FEED_QUALITY),
        (VelocityStream, streams_sql.STREAM_VELOCITY_FLAGS),
        (AlertStream, streams_sql.STREAM_FRAUD_ALERTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_uneven_empty_and_replayed_batches_match_reference_sql(
    spark, awkward_dir, tmp_path, job_type, sql
):
    dataset = Dataset(spark, awkward_dir)
    job = job_type(dataset if job_type is AlertStream else spark, str(tmp_path))
    batch_filters = {0: "feed_seq < 200", 1: "false", 2: "feed_seq >= 200"}
    for batch_id in (0, 1, 2, 2):
        job.process(dataset.feed().filter(batch_filters[batch_id]), batch_id)
    assert_matches_sql(job.table.read(), sql, awkward_dir)


@pytest.mark.parametrize("deliveries", [1, 3])
def test_replay_result_is_independent_of_batch_count(
    spark, awkward_dir, tmp_path, deliveries
):
    job = DailySummaryStream(spark, str(tmp_path))
    job.replay(Dataset(spark, awkward_dir).feed(), deliveries)
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == deliveries
    assert_matches_sql(job.table.read(), streams_sql.STREAM_DAILY_SUMMARY, awkward_dir)


def test_audit_stream_ignores_replayed_batch(spark, warehouse, tmp_path):
    job = AuditStream(warehouse, str(tmp_path / "job"))
    for _ in range(2):
        job.process(
            create_df(
                spark,
                [
                    make_payment(1, transaction_date=None),
                    make_payment(2, transaction_id=None),
                ],
            ),
            0,
        )
    assert values(warehouse.raw.read(), "transaction_id", "load_timestamp") == [
        ("T1", NOW)
    ]
    assert values(job.set_aside.read(), "feed_seq") == [2]


def test_warehouse_stream_recovers_from_failure_between_writes(
    spark, warehouse, tmp_path
):
    job = WarehouseStream(warehouse, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    first_batch = [
        make_payment(1, transaction_date="2025-01-02 23:58"),
        make_payment(2, amount=-1),
        make_payment(3, transaction_id=None),
    ]
    second_batch = [
        make_payment(
            4, transaction_date="2025-01-03 00:01", fraud_risk_score=90, amount=None
        ),
        make_payment(5, transaction_id="T2"),
        make_payment(6, transaction_date=NOW - timedelta(days=7, microseconds=1)),
        make_payment(7, transaction_date=None),
    ]
    create_df(spark, first_batch).write.mode("append").parquet(input_dir)
    job.start(input_dir).awaitTermination()
    create_df(spark, second_batch).write.mode("append").parquet(input_dir)
    with fail_on_write("fraud_alerts"), pytest.raises(StreamingQueryException):
        job.start(input_dir).awaitTermination()
    job.start(input_dir).awaitTermination()

    stored_df = warehouse.transactions.read()
    assert values(stored_df, "transaction_id", "time_since_prev_transaction") == [
        ("T1", None),
        ("T4", 3.0),
    ]
    assert values(warehouse.raw.read(), "transaction_id") == ["T1", "T2", "T4"]
    assert values(warehouse.alerts.read(), "transaction_id") == ["T4"]
    assert content(warehouse.summaries.read()) == content(daily_summary(stored_df))
    assert values(job.set_aside.read(), "feed_seq", "reason") == [
        (3, "without_id"),
        (6, "too_late"),
        (7, "undated"),
    ]

    before = snapshot_warehouse(warehouse, with_keys=True)
    job.process(create_df(spark, second_batch), 1)
    assert snapshot_warehouse(warehouse, with_keys=True) == before


def test_warehouse_stream_batch_dependent_columns_satisfy_invariants(
    spark, awkward_dir
):
    source = connect_duckdb(awkward_dir).sql(streams_sql.COUNTED_ROWS)
    inputs_by_id = {
        row[1]: dict(zip(source.columns, row, strict=True)) for row in source.fetchall()
    }
    stored_rows = streams.stream_ingest_warehouse(spark, awkward_dir).collect()
    assert len(stored_rows) == len(inputs_by_id)

    for row in stored_rows:
        input_row = inputs_by_id[row.transaction_id]
        assert all(
            input_row[name] in (None, row[name])
            for name in ("sender_phone", "amount", "status")
        )
        assert row.has_alert == (
            row.fraud_risk_score > 70 and row.status == "COMPLETED"
        )
        seqs_in_window = [
            inputs_by_id[other.transaction_id]["feed_seq"]
            for other in stored_rows
            if other is not row
            and other.sender_phone == row.sender_phone
            and timedelta(0)
            <= row.transaction_date - other.transaction_date
            < timedelta(minutes=5)
        ]
        if not seqs_in_window:
            assert row.is_suspicious_velocity == 0
        elif min(seqs_in_window) < input_row["feed_seq"]:
            assert row.is_suspicious_velocity == 1


def test_stream_ignores_file_order_within_batch_and_reports_late_arrivals(
    spark, tmp_path, caplog
):
    job = DailySummaryStream(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_input_file(seq: int, mtime_days: int, **overrides) -> None:
        pq.write_table(
            create_arrow_table([make_payment(seq, **overrides)], schemas.FEED),
            input_dir / f"{seq}.parquet",
        )
        os.utime(input_dir / f"{seq}.parquet", (0, 86_400 * mtime_days))

    write_input_file(9, 1, transaction_id="T5", amount=999)
    write_input_file(5, 100, amount=10)
    job.start(str(input_dir)).awaitTermination()
    assert values(job.table.read(), "total_amount") == [10]
    assert job.out_of_order.read().isEmpty()

    write_input_file(7, 2, amount=1)
    job.start(str(input_dir)).awaitTermination()
    assert values(job.table.read(), "total_amount") == [11]
    assert values(job.out_of_order.read(), "feed_seq") == [7]
    assert "out of order" in caplog.text


def test_warehouse_stream_loads_rows_already_ingested_by_audit_stream(
    spark, warehouse, tmp_path
):
    batch_df = create_df(spark, [make_payment(1, fraud_risk_score=90), make_payment(2)])
    AuditStream(warehouse, str(tmp_path / "audit")).process(batch_df, 0)
    WarehouseStream(warehouse, str(tmp_path / "store")).process(batch_df, 0)
    assert [table.read().count() for table in warehouse.tables] == [2, 2, 1, 1]

    alert_job = AlertStream(warehouse, str(tmp_path / "alerts"))
    alert_job.process(
        batch_df.union(create_df(spark, [make_payment(3, fraud_risk_score=90)])), 0
    )
    assert values(alert_job.table.read(), "transaction_id") == ["T3"]


@pytest.mark.parametrize(
    "job_type",
    [WarehouseStream, DailySummaryStream, HourlyVolumeStream, VelocityStream],
)
def test_stream_handles_max_timestamp(spark, warehouse, tmp_path, job_type):
    job = job_type(
        warehouse if job_type is WarehouseStream else spark, str(tmp_path / "job")
    )
    for batch_id in range(2):
        job.process(
            create_df(spark, [make_payment(batch_id, transaction_date=datetime.max)]),
            batch_id,
        )
    (row,) = (
        (warehouse.summaries if job_type is WarehouseStream else job.table)
        .read()
        .collect()
    )
    assert any(isinstance(value, date) and value.year == 9999 for value in row)
