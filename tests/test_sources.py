"""Tests for reading and writing CSV files, databases and named tables."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import content, create_df, make_payment, settings, values
from tillbook import clean, schemas
from tillbook.errors import MalformedInputError, MissingColumnsError, TableExistsError
from tillbook.runtime.files import SharedPath
from tillbook.sources.csv_delivery import read_delivery
from tillbook.sources.csv_files import read_csv, write_csv
from tillbook.sources.csv_lines import read_lines
from tillbook.sources.folders import write_table

HEADER = "transaction_id,sender_phone,receiver_phone,transaction_type,amount,transaction_date"


@pytest.fixture
def delivery_dir(tmp_path) -> str:
    # Synthetic data with intentionally malformed lines.
    files = {
        "a.csv": f"﻿{HEADER}\r\nT1,007,NA,DEPOSIT,1.5,2025-01-03\r\n\r\nT2,1,2,DEPOSIT,1.234,2025-01-03\r\n",
        "b.csv": f'fraud_risk_score,note,{HEADER}\n15.0,"x, ""y""","T ""3""",1\n,,"T4,1\n,,T5,1,2,X,1,2025-02-30',
        "c.csv": "transaction_id,amount\nT6,1\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    return str(tmp_path / "in")


def test_read_delivery_separates_valid_rows_malformed_lines_and_rejected_files(
    spark, delivery_dir, tmp_path
):
    delivery = read_delivery(read_lines(spark, delivery_dir))
    columns = (
        "file_id",
        "line_no",
        "transaction_id",
        "sender_phone",
        "receiver_phone",
        "amount",
        "fraud_risk_score",
    )
    assert values(delivery.transactions, *columns, "transaction_date", "channel") == [
        (1, 2, "T1", "007", None, Decimal("1.50"), 0, datetime(2025, 1, 3), ""),
        (2, 2, 'T "3"', "1", None, None, 15, None, ""),
    ]

    delivery.quarantine(str(tmp_path / "aside"))
    bad_lines_df, rejected_df = (
        spark.read.parquet(str(tmp_path / "aside" / name))
        for name in ("bad_lines", "refused_files")
    )
    assert values(bad_lines_df, "file_id", "line_no", "reason") == [
        (1, 4, "number"),
        (2, 3, "shape"),
        (2, 4, "date"),
    ]
    assert [Path(name).name for name in values(rejected_df, "file_name")] == ["c.csv"]


@pytest.mark.parametrize(
    ("file", "message"),
    [("a.csv", "line 4 .* bad number"), ("c.csv", "receiver_phone")],
)
def test_strict_read_fails_on_first_error(spark, delivery_dir, file, message):
    with pytest.raises(MalformedInputError, match=message):
        read_delivery(read_lines(spark, f"{delivery_dir}/{file}"), strict=True)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"line {line_no}\n" for line_no in range(1, 2001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert values(lines_df, "line_no", "line_text") == [
        (line_no, f"line {line_no}") for line_no in range(1, 2001)
    ]


def test_export_writes_standard_csv_and_overwrites_on_rerun(spark, tmp_path):
    export_dir = tmp_path / "export"
    write_csv(create_df(spark, [make_payment(1), make_payment(2)]), str(export_dir))
    edge_case_row = make_payment(
        3,
        location='a "b", c',
        status=" x ",
        merchant_id=None,
        reference_number="r\rs",
        channel="",
    )
    write_csv(create_df(spark, [edge_case_row]).coalesce(1), str(export_dir))
    (file,) = export_dir.glob("*.csv")
    assert file.read_bytes().decode().split("\n") == [
        ",".join(schemas.TRANSACTION_COLUMNS),
        'T3,A,B,P2P_TRANSFER,100.00,1.99,2025-01-03 10:00:00.000000,"a ""b"", c",KES, x ,10,,"r\rs",,Person-to-Person',
        "",
    ]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(TableExistsError):
        write_csv(create_df(spark, [make_payment(1)]), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_clean_keeps_first_duplicate_in_file_order(spark, tmp_path, line_end):
    lines = [
        HEADER,
        'T1,A,"two\nlines",DEPOSIT,2,2025-01-03',
        "T1,A,B,DEPOSIT,1,2025-01-01",
        "",
    ]
    (tmp_path / "in.csv").write_bytes(line_end.join(lines).encode())
    assert values(clean(read_csv(spark, str(tmp_path))), "receiver_phone") == [
        "two\nlines"
    ]


def test_read_csv_fails_on_missing_required_columns(spark, delivery_dir):
    with pytest.raises(MissingColumnsError):
        read_csv(spark, f"{delivery_dir}/c.csv")


def test_write_table_preserves_data_on_failure_and_supports_self_overwrite(
    spark, tmp_path
):
    df = create_df(spark, [make_payment(1), make_payment(2)])
    assert write_table(df, str(tmp_path), "copy") == 2
    with pytest.raises(PySparkException):
        write_table(
            df.withColumn("fee", F.expr("amount / (feed_seq - 2)")),
            str(tmp_path),
            "copy",
            "replace",
        )
    written_df = spark.read.parquet(str(tmp_path / "copy"))
    assert (
        write_table(written_df.filter("feed_seq = 2"), str(tmp_path), "copy", "replace")
        == 1
    )


def test_read_csv_handles_line_endings_and_null_markers_by_default(spark, tmp_path):
    for name, line_end in {"a.csv": "\r\n", "b.csv": "\n"}.items():
        lines = [
            f"note,{HEADER},fraud_risk_score",
            '"x\r\ny\r",T1,A,B,DEPOSIT,NA,2025-01-03,95',
            "",
        ]
        (tmp_path / name).write_bytes(line_end.join(lines).encode())
    assert (
        values(read_csv(spark, str(tmp_path)), "note", "amount", "fraud_risk_score")
        == [("x\r\ny\r", None, 95)] * 2
    )


def test_read_csv_fails_on_header_mismatch_or_malformed_line(spark, delivery_dir):
    with pytest.raises(MalformedInputError, match="same header"):
        read_csv(spark, delivery_dir)
    with pytest.raises(PySparkException, match="is broken"):
        read_csv(spark, f"{delivery_dir}/b.csv").collect()


def test_multiline_records_are_reassembled_across_file_splits(spark, tmp_path):
    records = [
        f'{i},"' + 'part ""x""\r\n\n' * (i % 3 * 70) + '",end' for i in range(30)
    ]
    (tmp_path / "spanning file.csv").write_bytes(
        "".join(f"{record}\r\n" for record in records).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert [text for _, text in values(lines_df, "line_no", "line_text")] == records


def test_valid_lines_between_unclosed_quotes_are_preserved(spark, tmp_path):
    # Synthetic data with two intentionally malformed lines.
    lines = [HEADER, 'T1,"A', "T2,A,B,DEPOSIT,1,2025-01-03", 'T3,"A']
    (tmp_path / "in.csv").write_text("\n".join(lines))
    delivery = read_delivery(read_lines(spark, str(tmp_path)))
    assert (
        values(delivery.transactions, "line_no"),
        values(delivery.bad_lines, "line_no"),
    ) == ([3], [2, 4])


def test_reports_empty_skipped_and_unreadable_files_but_ignores_marker_files(
    spark, tmp_path
):
    valid_csv = f"{HEADER},note\nT1,A,B,DEPOSIT,1,2025-01-03,\n"
    files = {
        "a.csv": valid_csv,
        "empty.csv": "",
        "_c.csv": valid_csv,
        "old/d.csv": valid_csv,
        "e.csv": valid_csv.replace("\n", "\r"),
    }
    (tmp_path / "old").mkdir()
    for name, text in (files | {"_SUCCESS": ""}).items():
        (tmp_path / name).write_bytes(text.encode())
    delivery = read_delivery(read_lines(spark, str(tmp_path)))
    assert delivery.transactions.count() == 1
    rejected_files = sorted(
        Path(name).name for name in values(delivery.refused_files, "file_name")
    )
    assert rejected_files == ["_c.csv", "d.csv", "e.csv", "empty.csv"]
    with pytest.raises(MalformedInputError, match="_c.csv"):
        delivery.require_flawless()


@pytest.mark.parametrize("failing_move", [0, 1, 2])
def test_table_stays_consistent_when_overwrite_fails_at_any_step(
    spark, tmp_path, monkeypatch, failing_move
):
    old_df = create_df(spark, [make_payment(1)])
    new_df = create_df(spark, [make_payment(2)])
    original_move = SharedPath.move_to
    move_counter = iter(range(9))

    def move_or_fail(source: SharedPath, target: SharedPath) -> None:
        if next(move_counter) == failing_move:
            raise OSError("storage is away")
        original_move(source, target)

    write_table(old_df, str(tmp_path), "copy")
    monkeypatch.setattr(SharedPath, "move_to", move_or_fail)
    with pytest.raises(OSError):
        write_table(new_df, str(tmp_path), "copy", "replace")
    assert values(spark.read.parquet(str(tmp_path / "copy")), "feed_seq") == [
        2 if failing_move == 2 else 1
    ]
    write_table(new_df, str(tmp_path), "copy", "replace")
    assert values(spark.read.parquet(str(tmp_path / "copy")), "feed_seq") == [2]
