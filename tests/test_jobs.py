"""Tests for scheduled jobs: side outputs, idempotency and failure recovery."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import (
    NOW,
    InjectedFailure,
    fail_on_write,
    create_df,
    make_payment,
    snapshot_warehouse,
    values,
)
from tillbook import (
    Dataset,
    Warehouse,
    publish_dashboard,
    run_backfill,
    run_backfill_range,
    run_hourly,
    run_rebuild,
    schemas,
)
from tillbook.cli import main
from tillbook.errors import MissingColumnsError, StaleWarehouseError
from tillbook.plans import maintenance
from tillbook.queries.sandbox import Sandbox
from tillbook.sources.csv_files import write_csv
from tillbook.warehouse.layout import SUMMARIES, TRANSACTIONS

FEED = [
    make_payment(1, fraud_risk_score=95),
    make_payment(2, transaction_id="T1", amount=1),
    make_payment(3, transaction_date="2025-01-04 09:00", fraud_risk_score=71),
    make_payment(4, amount=-5),
    make_payment(5, transaction_id=None),
    make_payment(6, transaction_date="2024-12-28 11:59:59.999999"),
]


@pytest.fixture(scope="module")
def feed(spark):
    return create_df(spark, FEED)


@pytest.mark.parametrize("job", [run_backfill, run_backfill_range])
def test_backfill_rejects_feed_missing_required_column(feed, warehouse, job):
    with pytest.raises(MissingColumnsError):
        job(feed.drop("transaction_date"), warehouse, NOW)


def test_hourly_pipeline_fails_when_warehouse_is_stale(feed, warehouse):
    with pytest.raises(StaleWarehouseError):
        run_hourly(feed, warehouse, NOW + timedelta(days=30))


def test_hourly_pipeline_reports_nulls_for_missing_daily_summary(feed, warehouse):
    report = run_hourly(feed, warehouse, NOW + timedelta(days=1))
    assert (report.total_records, report.summary_date, report.total_amount) == (
        2,
        None,
        None,
    )


def test_backfill_of_empty_day_writes_nothing(spark, feed, tmp_path):
    assert (
        run_backfill(feed, Warehouse(spark, str(tmp_path)), NOW, date(2020, 1, 1)) == 0
    )
    assert not list(tmp_path.iterdir())


def test_resumed_range_backfill_matches_daily_backfills(spark, warehouse, tmp_path):
    days = [date(2025, 1, 1), date(2025, 1, 2)]
    rows = [
        make_payment(1, transaction_date="2025-01-02 00:01", amount=10),
        make_payment(
            2, transaction_date="2025-01-01 23:59", transaction_id="T1", amount=700
        ),
        make_payment(3, transaction_date="2025-01-02 00:02", amount=None),
        make_payment(
            4, transaction_date="2025-01-01 08:00", amount=-1, transaction_id="T3"
        ),
        make_payment(5, transaction_date="2025-01-03 00:00"),
    ]
    expected_warehouse = Warehouse(spark, str(tmp_path / "one_by_one"))
    assert [
        run_backfill(create_df(spark, rows), expected_warehouse, NOW, day)
        for day in days
    ] == [1, 1]

    with fail_on_write("daily_transaction_summary"), pytest.raises(InjectedFailure):
        run_backfill_range(create_df(spark, rows), warehouse, NOW, *days)
    run_backfill_range(create_df(spark, rows), warehouse, NOW, *days)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(expected_warehouse)
    assert values(warehouse.summaries.read(), "summary_date", "total_amount") == [
        (days[0], 700),
        (days[1], 10),
    ]
    assert warehouse.raw.is_empty()
    assert warehouse.alerts.is_empty()


def test_deduplication_resumes_after_failure_and_corrects_summaries(spark, warehouse):
    rows = [
        make_payment(1),
        make_payment(2, transaction_id="T1"),
        make_payment(3, transaction_id="T1", transaction_date="2025-01-01 09:00"),
        make_payment(4, transaction_id=None),
        make_payment(5, transaction_id=None),
    ]
    warehouse.transactions.append(create_df(spark, rows, schemas.STORED))
    maintenance.refresh_summaries(warehouse, NOW)

    with fail_on_write("transformed_transactions"), pytest.raises(InjectedFailure):
        maintenance.remove_duplicate_loads(warehouse)
    assert [maintenance.remove_duplicate_loads(warehouse) for _ in range(2)] == [2, 0]
    assert values(warehouse.transactions.read(), "transaction_key") == [1, 4, 5]
    assert values(warehouse.summaries.read(), "summary_date", "total_transactions") == [
        (date(2025, 1, 3), 3)
    ]
    removed_df = maintenance.removed_copies(warehouse).read()
    assert values(removed_df, "transaction_key", "kept_key", "same_values") == [
        (2, 1, True),
        (3, 1, False),
    ]


def test_layered_sandbox_matches_full_copy(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    tables = [TRANSACTIONS, SUMMARIES]
    layered = Sandbox(dataset, layered=tables)
    copied = Sandbox(dataset, copied=tables)
    incremental_df = create_df(
        spark, [make_payment(1), make_payment(10**6)], schemas.RAW
    )
    for sandbox in (layered, copied):
        sandbox.transactions.append(incremental_df)
        assert maintenance.remove_duplicate_loads(sandbox) > 0
    assert snapshot_warehouse(layered) == snapshot_warehouse(copied)


def test_compaction_merges_partition_files_and_preserves_rows(spark, warehouse):
    for seq in (1, 3):
        rows = [make_payment(seq), make_payment(seq + 1, transaction_date=NOW)]
        warehouse.transactions.append(create_df(spark, rows, schemas.STORED))
    before = snapshot_warehouse(warehouse, with_keys=True)
    days = [date(2025, 1, 3), NOW.date()]

    maintenance.compact_daily_partitions(warehouse, days[:1])
    assert [len(warehouse.transactions.read([day]).inputFiles()) for day in days] == [
        1,
        2,
    ]
    assert snapshot_warehouse(warehouse, with_keys=True) == before


def test_merge_reviews_is_idempotent_and_quarantines_invalid_reviews(spark, warehouse):
    warehouse.alerts.append(
        create_df(
            spark, [{"alert_id": 1, "status": "OPEN"}, {"alert_id": 2}], schemas.ALERT
        )
    )
    decision = {"alert_id": 1, "reviewed_at": NOW, "status": "CONFIRMED"}
    rows = [
        decision | {"review_id": 1},
        decision | {"review_id": 2, "alert_id": 9},
        {"review_id": 3, "alert_id": 2},
    ]
    for _ in range(2):
        assert (
            maintenance.merge_reviews(
                warehouse, create_df(spark, rows, schemas.ALERT_REVIEW), NOW
            )
            == 1
        )
        alerts = values(
            warehouse.alerts.read(), "alert_id", "status", "resolved_timestamp"
        )
        assert alerts == [(1, "CONFIRMED", NOW), (2, None, None)]
    quarantined_df = spark.read.parquet(warehouse.set_aside_folder("reviews", NOW))
    assert values(quarantined_df, "review_id", "reason") == [
        (2, "unknown_alert"),
        (3, "undated"),
    ]


def test_cli_loads_csv_and_exits_nonzero_when_stale(spark, tmp_path: Path, capsys):
    (tmp_path / "in.csv").write_text(
        f"{','.join(schemas.REQUIRED_COLUMNS)}\nT1,A,B,DEPOSIT,12.5,2025-01-04\n"
    )
    common_args = ["--warehouse", str(tmp_path / "warehouse"), "--run-time"]

    assert (
        main(
            ["hourly", "--csv", str(tmp_path / "in.csv"), *common_args, NOW.isoformat()]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["total_amount"] == "12.50"
    assert main(["freshness", *common_args, "2025-01-04T14:00:00"]) == 0
    assert main(["freshness", *common_args, "2025-01-04T14:00:01"]) == 1


@pytest.mark.parametrize("step", [1, -1])
def test_merge_reviews_is_independent_of_batch_order(spark, warehouse, step):
    warehouse.alerts.append(
        create_df(spark, [{"alert_id": 1, "status": "OPEN"}], schemas.ALERT)
    )
    older = {
        "review_id": 1,
        "reviewed_at": NOW - timedelta(days=1),
        "status": "IN_REVIEW",
        "analyst_assigned": "a1",
    }
    newer = {"review_id": 2, "reviewed_at": NOW, "status": "CONFIRMED"}
    for review in [older, newer][::step]:
        maintenance.merge_reviews(
            warehouse,
            create_df(spark, [review | {"alert_id": 1}], schemas.ALERT_REVIEW),
            NOW,
        )
    alerts = values(
        warehouse.alerts.read(), "status", "analyst_assigned", "resolved_timestamp"
    )
    assert alerts == [("CONFIRMED", "a1", NOW)]


def test_cli_loads_exported_csv_and_runs_individual_stages(
    spark, warehouse, tmp_path, capsys
):
    write_csv(
        create_df(
            spark, [make_payment(1, location='two\r\n"lines"', fraud_risk_score=95)]
        ),
        str(tmp_path / "export"),
    )
    common_args = ["--warehouse", warehouse.folder.uri, "--run-time", NOW.isoformat()]
    assert (
        main(["backfill", "--strict", "--csv", str(tmp_path / "export"), *common_args])
        == 0
    )
    assert values(warehouse.transactions.read(), "location") == ['two\r\n"lines"']

    warehouse.transactions.append(
        create_df(spark, [make_payment(2, transaction_date=NOW)])
    )
    assert main(["alerts", *common_args]) == main(["refresh", *common_args]) == 0
    assert json.loads(capsys.readouterr().out) == {"new_alerts": 1}
    assert values(warehouse.summaries.read(), "summary_date") == [
        date(2025, 1, 3),
        NOW.date(),
    ]
