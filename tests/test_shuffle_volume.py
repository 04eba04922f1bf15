"""Tests that jobs shuffle full rows only when necessary. All payments and files are synthetic."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from tests.event_log import measured
from tests.support import NOW, create_df, make_payment, settings, values, write_dataset
from tillbook import run_rebuild
from tillbook.operators import cleaning
from tillbook.queries.loading import rebuild_from_audit
from tillbook.queries.sandbox import with_existence_flags
from tillbook.sources.csv_lines import read_lines

ROWS = 2000
REFERENCE_BYTES = ROWS * 32 * 128


def create_wide_payments(spark, output_dir):
    """Create payments one minute apart, with row size dominated by an incompressible reference number."""
    overrides = {
        "feed_seq": "id",
        "transaction_id": "concat('T', id)",
        "transaction_date": "transaction_date + make_dt_interval(0, 0, int(id))",
        "reference_number": "array_join(transform(sequence(1, 32), part -> sha2(concat(id, '-', part), 512)), '')",
    }
    base_df = create_df(spark, [make_payment(0)]).withColumn(
        "id", F.expr(f"explode(sequence(1L, {ROWS}))")
    )
    base_df.withColumns({name: F.expr(sql) for name, sql in overrides.items()}).drop(
        "id"
    ).write.parquet(str(output_dir))
    return spark.read.parquet(str(output_dir))


def test_multiline_records_are_reassembled_with_minimal_shuffle(spark, tmp_path):
    records = [f'"first\nsecond",{i}' for i in range(10_000)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes(
            "".join(f"{record}\r\n" for record in records).encode()
        )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "50001",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "999",
    }
    with settings(spark, split_conf), measured(spark) as metrics:
        actual = values(
            read_lines(spark, str(tmp_path)), "file_id", "line_no", "line_text"
        )
    assert actual == [
        (file_id, 2 * i + 1, record)
        for file_id in (1, 2)
        for i, record in enumerate(records)
    ]
    assert metrics.rows_shuffled < 0.05 * len(actual)
    assert not any("Arrow" in name or "Python" in name for name in metrics.operators)


def test_unclosed_quote_does_not_affect_next_file_in_partition(spark, tmp_path):
    (tmp_path / "a.csv").write_text('the larger file is read first,"open\nrest\n')
    (tmp_path / "b.csv").write_text('1,"x\ny"\n2,z\n')
    with settings(spark, {"spark.sql.files.openCostInBytes": "0"}):
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        try:
            actual = values(
                read_lines(spark, str(tmp_path)), "file_id", "line_no", "line_text"
            )
        finally:
            spark.conf.unset("spark.sql.files.minPartitionNum")
    assert actual[1:] == [(1, 2, "rest"), (2, 1, '1,"x\ny"'), (2, 3, "2,z")]


def test_existence_flags_are_computed_with_minimal_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cleaning, "SMALL_BATCH_BYTES", 0)
    df = create_wide_payments(spark, tmp_path / "feed").withColumn(
        "transaction_id", F.expr("nullif(transaction_id, 'T1')")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        flagged_df = with_existence_flags(
            df,
            in_most=df.filter("feed_seq % 50 > 0"),
            in_few=df.filter("feed_seq % 70 = 0"),
        )
        actual = [
            (row.feed_seq, row.in_most, row.in_few) for row in flagged_df.collect()
        ]
    assert sorted(actual) == [
        (seq, seq > 1 and seq % 50 > 0, seq % 70 == 0) for seq in range(1, ROWS + 1)
    ]
    assert metrics.bytes_shuffled < 0.25 * REFERENCE_BYTES


def test_rebuilt_rows_with_unchanged_keys_are_read_without_shuffle(spark, tmp_path):
    rng = random.Random(0)
    missing_seqs = range(0, ROWS, 100)
    audit_rows = [
        make_payment(
            seq, reference_number=rng.randbytes(REFERENCE_BYTES // ROWS // 2).hex()
        )
        for seq in range(ROWS)
    ]
    stored_rows = [
        make_payment(seq) for seq in range(ROWS + 1) if seq not in missing_seqs
    ]
    stored_rows += [
        make_payment(-1, transaction_id="T1"),
        make_payment(-2, transaction_id=None),
    ]
    data_dir = write_dataset(
        tmp_path, raw_transactions=audit_rows, stored_transactions=stored_rows
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rebuilt_df = rebuild_from_audit(spark, data_dir)
        with measured(spark) as metrics:
            actual = [
                (row.transaction_id, row.earlier_key) for row in rebuilt_df.collect()
            ]
    expected = {
        f"T{seq}": None if seq in missing_seqs else seq for seq in range(ROWS)
    } | {"T1": -1}
    assert sorted(actual) == sorted(expected.items())
    assert metrics.bytes_shuffled < 0.25 * REFERENCE_BYTES


def test_append_across_many_days_writes_one_file_per_partition(spark, warehouse):
    num_days = 40
    rows = [
        make_payment(seq, transaction_date=NOW - timedelta(days=seq % num_days))
        for seq in range(10 * num_days)
    ]
    assert warehouse.transactions.append_in_place(
        create_df(spark, rows).repartition(8)
    ) == len(rows)
    assert len(warehouse.transactions.read().inputFiles()) == num_days
