"""Tests for warehouse tables, locking, staging and SQL execution."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import NOW, create_arrow_table, create_df, make_payment, values
from tillbook import run_sql, schemas
from tillbook.errors import (
    UnsupportedStatementError,
    InvalidTableNameError,
    KeyConflictError,
    LostLockError,
    TableExistsError,
    WarehouseBusyError,
)
from tillbook.runtime.files import SharedPath
from tillbook.runtime.staging import stage
from tillbook.warehouse import loads
from tillbook.warehouse.lock import run_lock

STORED_PAYMENTS = [
    make_payment(10, location="O'Neill, where x"),
    make_payment(11, transaction_date="2025-01-02 08:00"),
    make_payment(12, transaction_date=None),
]


@pytest.fixture
def filled(spark, warehouse):
    warehouse.set_up(
        {"transformed_transactions": create_df(spark, STORED_PAYMENTS, schemas.STORED)}
    )
    return warehouse


def test_new_tables_are_empty_with_expected_schema(warehouse):
    assert [len(table.read().columns) for table in warehouse.tables] == [16, 28, 9, 10]
    for table in warehouse.tables:
        assert table.read().schema == table.spec.schema
        assert table.read().isEmpty()


def test_repeated_set_up_leaves_data_unchanged(spark, filled):
    run_sql(filled, "DELETE FROM transformed_transactions WHERE transaction_key = 11")
    filled.set_up(
        {"transformed_transactions": create_df(spark, STORED_PAYMENTS, schemas.STORED)}
    )
    assert values(filled.transactions.read(), "transaction_key") == [10, 12]


def test_set_up_completes_interrupted_import(spark, warehouse):
    warehouse.transactions.append(create_df(spark, STORED_PAYMENTS[:1], schemas.STORED))
    warehouse.set_up(
        {"transformed_transactions": create_df(spark, STORED_PAYMENTS, schemas.STORED)}
    )
    assert values(warehouse.transactions.read(), "transaction_key") == [10, 11, 12]


def test_create_tables_rejects_schema_mismatch(warehouse):
    (warehouse.raw.folder / "_schema.json").write_text(schemas.FEED.json())
    with pytest.raises(TableExistsError):
        warehouse.create_tables()


def test_defaults_apply_to_omitted_columns_but_not_to_nulls(spark, warehouse):
    warehouse.alerts.append(
        create_df(spark, [{"transaction_id": "T1"}], "transaction_id string")
    )
    warehouse.alerts.append(
        create_df(
            spark, [{"transaction_id": "T2"}], "transaction_id string, status string"
        )
    )
    warehouse.raw.append(create_df(spark, [make_payment(1)], schemas.TRANSACTION))
    assert [
        row[1:]
        for row in values(
            warehouse.alerts.read(), "alert_id", "transaction_id", "status"
        )
    ] == [
        ("T1", "OPEN"),
        ("T2", None),
    ]
    (load_time,) = values(warehouse.raw.read(), "load_timestamp")
    assert abs(load_time - datetime.now()) < timedelta(days=1)


def test_surrogate_keys_are_unique_and_not_reused_after_delete(spark, filled):
    run_sql(filled, "DELETE FROM transformed_transactions")
    rows = [
        make_payment(i, transaction_date=NOW - timedelta(days=i % 5)) for i in range(40)
    ]
    assert filled.transactions.append(create_df(spark, rows)) == 40
    keys = values(filled.transactions.read(), "transaction_key")
    assert len(set(keys)) == 40
    assert 12 < min(keys) < max(keys) < 2**30


def test_task_output_from_killed_append_is_never_committed(spark, warehouse):
    orphaned_dir = (
        Path(warehouse.raw.folder.uri)
        / "_temporary/0/task_20250104_0001_m_000000/load_date=2025-01-04"
    )
    orphaned_dir.mkdir(parents=True)
    pq.write_table(
        create_arrow_table([make_payment(1)], schemas.RAW),
        orphaned_dir / "part-00000.parquet",
    )
    warehouse.raw.append(create_df(spark, [make_payment(1)], schemas.RAW))
    assert values(warehouse.raw.read(), "transaction_id") == ["T1"]


def test_strict_raw_load_rejects_duplicate_ids(spark, warehouse):
    batch_df = create_df(
        spark,
        [
            make_payment(1),
            make_payment(2, transaction_id="T1", amount=5),
            make_payment(3, transaction_id=None),
        ],
    )
    with pytest.raises(KeyConflictError, match="T1"):
        loads.load_raw(warehouse, batch_df, NOW, strict=True)
    assert warehouse.raw.read().isEmpty()

    assert [loads.load_raw(warehouse, batch_df, NOW) for _ in range(2)] == [1, 0]
    assert values(
        spark.read.parquet(warehouse.set_aside_folder("without_id", NOW)), "feed_seq"
    ) == [3]


def test_lock_rejects_or_blocks_concurrent_runs_while_renewed(warehouse):
    lock_dir = warehouse.folder / "_locks"
    lease = timedelta(seconds=2)

    def acquire_and_release(timeout: timedelta = timedelta(0)) -> None:
        with run_lock(lock_dir, timeout, lease):
            pass

    with ThreadPoolExecutor() as executor:
        with run_lock(lock_dir, lease=lease):
            acquire_and_release()
            blocked_run = executor.submit(acquire_and_release, timedelta(minutes=1))
            time.sleep(1.5 * lease.total_seconds())
            with pytest.raises(WarehouseBusyError):
                executor.submit(acquire_and_release).result()
            assert not blocked_run.done()
        blocked_run.result()


def test_lock_from_killed_run_expires(warehouse):
    lock_file = warehouse.folder / "_locks" / "killed"
    lock_file.write_text()
    with pytest.raises(WarehouseBusyError), warehouse.exclusive():
        pass
    an_hour_ago = time.time() - 3600
    os.utime(lock_file.uri, (an_hour_ago, an_hour_ago))
    with warehouse.exclusive():
        pass


def test_run_cleans_up_staged_files(spark, warehouse):
    with warehouse.exclusive():
        staged_file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert staged_file.exists()
    assert not staged_file.parent.exists()


def test_bound_parameters_prevent_sql_injection(spark, filled):
    statement = """
        WITH dated AS (SELECT * FROM Transformed_Transactions WHERE transaction_date >= :since)
        SELECT transaction_key, '{x}' FROM dated WHERE location = :place; -- that's all
    """
    result_df = run_sql(
        filled,
        statement,
        {"since": datetime(2025, 1, 3, 10), "place": "O'Neill, where x"},
    )
    assert values(result_df) == [(10, "{x}")]
    assert run_sql(
        filled, statement, {"since": datetime(2000, 1, 1), "place": "x' OR '1' = '1"}
    ).isEmpty()
    assert not spark.catalog.listTables()


def test_update_uses_old_values_and_moves_rows_between_partitions(filled):
    statement = """
        UPDATE transformed_transactions AS t
        SET sender_phone = receiver_phone, t.receiver_phone = concat(sender_phone, ', where'),
            transaction_date = (SELECT max(transaction_date) FROM transformed_transactions WHERE amount > 0)
        WHERE t.location <> 'O\\'Neill, where x' AND amount = :amount
    """
    assert run_sql(filled, statement, {"amount": 100}) == 2
    stored_df = filled.transactions.read()
    assert values(
        stored_df, "transaction_key", "sender_phone", "receiver_phone", "date_part_date"
    ) == [
        (10, "A", "B", date(2025, 1, 3)),
        (11, "B", "A, where", date(2025, 1, 3)),
        (12, "B", "A, where", date(2025, 1, 3)),
    ]


def test_delete_keeps_rows_where_predicate_is_null(filled):
    statement = "delete from transformed_transactions where(transaction_date < :limit)"
    assert [run_sql(filled, statement, {"limit": NOW}) for _ in range(2)] == [2, 0]
    assert values(filled.transactions.read(), "transaction_key") == [12]


def test_insert_applies_defaults_and_rejects_duplicate_key(warehouse):
    insert_alerts_sql = "INSERT INTO fraud_alerts (transaction_id, risk_score) VALUES (:id, 80), ('T2', NULL)"
    assert run_sql(warehouse, insert_alerts_sql, {"id": "T1"}) == 2
    assert values(warehouse.alerts.read(), "transaction_id", "status") == [
        ("T1", "OPEN"),
        ("T2", "OPEN"),
    ]

    insert_summary_sql = "INSERT INTO daily_transaction_summary (summary_date, total_amount) SELECT '2025-01-03', 5"
    assert run_sql(warehouse, insert_summary_sql) == 1
    with pytest.raises(KeyConflictError):
        run_sql(warehouse, insert_summary_sql)


@pytest.mark.parametrize(
    ("statement", "error"),
    [
        ("UPDATE fraud_alerts SET alert_id = 1", UnsupportedStatementError),
        ("UPDATE fraud_alerts SET colour = 1", UnsupportedStatementError),
        ("UPDATE fraud_alerts SET , WHERE true", UnsupportedStatementError),
        (
            "UPDATE transformed_transactions SET date_part_date = NULL",
            UnsupportedStatementError,
        ),
        ("INSERT INTO fraud_alerts (status) VALUES (1, 2)", UnsupportedStatementError),
        ("DELETE fraud_alerts", UnsupportedStatementError),
        ("DELETE FROM fraud_alerts WHERE", UnsupportedStatementError),
        (
            "INSERT OVERWRITE fraud_alerts SELECT * FROM fraud_alerts",
            UnsupportedStatementError,
        ),
        ("DROP TABLE fraud_alerts", UnsupportedStatementError),
        ("SELECT 1; DELETE FROM fraud_alerts", UnsupportedStatementError),
        ("DELETE FROM elsewhere", InvalidTableNameError),
    ],
)
def test_unsupported_statements_are_rejected(warehouse, statement, error):
    with pytest.raises(error):
        run_sql(warehouse, statement)


def test_malformed_predicate_leaves_table_unchanged(filled):
    with pytest.raises(UnsupportedStatementError):
        run_sql(
            filled,
            "DELETE FROM transformed_transactions WHERE transaction_id = 'zz') OR (true",
        )
    assert filled.transactions.read().count() == 3


def test_supports_quoted_identifiers_comments_and_ctes(warehouse):
    statements = [
        "INSERT INTO TABLE `fraud_alerts` (`Transaction_Id`) VALUES ('T1'); -- first",
        "WITH late AS (SELECT :id) INSERT INTO fraud_alerts (transaction_id) SELECT * FROM late",
        "UPDATE `fraud_alerts` a SET a.`status` = 'SEEN' /* where */ WHERE `transaction_id` = :id",
        "WITH seen AS (FROM fraud_alerts SELECT min(status)) DELETE FROM `fraud_alerts` WHERE status IN (TABLE seen)",
    ]
    assert [
        run_sql(warehouse, statement, {"id": "T2"}) for statement in statements
    ] == [1] * 4
    assert values(warehouse.alerts.read(), "transaction_id", "status") == [
        ("T2", "SEEN")
    ]


@pytest.mark.parametrize("failed_renewals", [1, 99])
def test_writer_tolerates_transient_storage_error_but_not_lease_expiry(
    spark, warehouse, monkeypatch, failed_renewals
):
    original_write = SharedPath.write_text
    attempts = iter(range(999))
    lease = timedelta(seconds=3)

    def flaky_write(path: SharedPath, *text: str) -> None:
        if next(attempts) < failed_renewals:
            raise OSError("storage is away")
        original_write(path, *text)

    with run_lock(warehouse.folder / "_locks", lease=lease), suppress(LostLockError):
        monkeypatch.setattr(SharedPath, "write_text", flaky_write)
        time.sleep(lease.total_seconds())
        warehouse.raw.append(create_df(spark, [make_payment(1)]))
    assert warehouse.raw.is_empty() == (failed_renewals > 1)


def test_stored_columns_reflect_physical_schema(spark, filled):
    assert [len(table.stored_columns()) for table in filled.tables] == [16, 28, 9, 10]
    spark.range(1).write.parquet(filled.raw.partition_folder(NOW.date()).uri)
    assert filled.raw.stored_columns() == ["id"]
