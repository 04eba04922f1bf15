"""Tests that operators which split hot keys match brute-force results and mitigate data skew."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, make_payment, settings, values
from tillbook.operators import joins
from tillbook.operators.arrivals import add_previous_time_as_of_arrival
from tillbook.operators.quantiles import exact_quantiles
from tillbook.operators.windows import SlicedWindow


@pytest.fixture(scope="module")
def skewed_rows() -> list[dict]:
    """Generate rows where a third share the same `key` and `instant`. Every column except `number` has nulls."""
    rng = random.Random(1)
    rows = []
    for number in range(3000):
        key = rng.choice(["hot", None, "", f"k{rng.randrange(300)}"])
        instant = rng.choice([None, *range(40)])
        key, instant = ("hot", 20) if number % 3 == 0 else (key, instant)
        rows.append(
            {
                "number": number,
                "key": key,
                "instant": instant,
                "value": rng.choice([None, *range(-9, 99)]),
            }
        )
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    return create_df(
        spark, skewed_rows, "number long, key string, instant int, value int"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_sequential_scan_per_key(skewed, skewed_rows, keys):
    rows_by_key, expected = defaultdict(list), []
    for row in sorted(
        skewed_rows,
        key=lambda row: (row["instant"] is not None, row["instant"], row["number"]),
    ):
        frame_rows = rows_by_key[tuple(row[name] for name in keys)]
        previous = frame_rows[-1] if frame_rows else {}
        frame_rows.append(row)
        non_null_values = [
            frame_row["value"]
            for frame_row in frame_rows
            if frame_row["value"] is not None
        ]
        aggregates = (
            len(frame_rows),
            sum(non_null_values),
            max(non_null_values, default=None),
        )
        expected.append(
            (
                row["number"],
                previous.get("number"),
                previous.get("instant"),
                *aggregates,
            )
        )

    window = (
        SlicedWindow.over(skewed, keys, ["instant", "number"])
        .with_previous(before="number", then="instant")
        .with_running_sum(position=F.lit(1), total=F.col("value"))
        .with_running_max(peak=F.col("value"))
    )
    assert values(
        window.rows(), "number", "before", "then", "position", "total", "peak"
    ) == sorted(expected)


def test_slice_size_is_below_average_rows_per_task(skewed):
    sliced_df = (
        SlicedWindow.over(skewed, ["key"], ["instant", "number"])
        .with_slice_number("slice")
        .rows()
    )
    assert (
        max(values(sliced_df.groupBy("key", "slice").count(), "count"))
        < skewed.count() / 8
    )


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = random.Random(2)
    groups = {
        "single": [7],
        "pair": [-3, 4],
        "constant": [5] * 50,
        "within_one_bucket": [10**12 + rng.randrange(1000) for _ in range(501)],
        "wide": [
            rng.choice([-1, 0, 1]) * rng.randrange(10 ** rng.randrange(1, 18))
            for _ in range(800)
        ],
    }
    rows = [
        {"name": name, "value": value}
        for name, group_values in groups.items()
        for value in [*group_values, None]
    ]
    probabilities = {"low": 0, "q1": 0.25, "median": 0.5, "p95": 0.95, "high": 1}

    def reference_quantile(group_values: list[int], probability: float) -> Fraction:
        ordered = sorted(group_values)
        rank, weight = divmod((len(ordered) - 1) * Fraction(str(probability)), 1)
        return (
            ordered[rank] + (ordered[rank + 1] - ordered[rank]) * weight
            if weight
            else Fraction(ordered[rank])
        )

    result = exact_quantiles(
        create_df(spark, rows, "name string, value long"),
        ["name"],
        "value",
        probabilities,
    )
    assert {
        name: list(map(Fraction, quantiles)) for name, *quantiles in result.collect()
    } == {
        name: [
            reference_quantile(group_values, probability)
            for probability in probabilities.values()
        ]
        for name, group_values in groups.items()
    }


@pytest.mark.parametrize("arrival", ["shuffled", "newest_first"])
def test_previous_time_as_of_arrival_matches_brute_force(spark, arrival):
    rng = random.Random(3)
    start = datetime(2025, 3, 9, 1, 55)
    times = sorted(
        (start + timedelta(seconds=rng.randrange(900)) for _ in range(900)),
        reverse=True,
    )
    if arrival == "shuffled":
        rng.shuffle(times)
    rows = [
        {
            "feed_seq": seq,
            "sender_phone": rng.choice(["hot", f"s{rng.randrange(200)}"]),
            "transaction_date": time,
        }
        for seq, time in enumerate(times)
    ]

    def find_previous_time(row: dict) -> datetime | None:
        earlier_rows = (
            other
            for other in rows[: row["feed_seq"]]
            if other["sender_phone"] == row["sender_phone"]
        )
        timestamps = (other["transaction_date"] for other in earlier_rows)
        return max(
            (
                timestamp
                for timestamp in timestamps
                if timestamp <= row["transaction_date"]
            ),
            default=None,
        )

    result = add_previous_time_as_of_arrival(
        create_df(spark, rows).select("feed_seq", "sender_phone", "transaction_date")
    )
    assert values(result, "feed_seq", "prev_transaction_time") == [
        (row["feed_seq"], find_previous_time(row)) for row in rows
    ]


def has_broadcast_hint(df) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_aggregate_is_broadcast_only_within_size_limit(skewed, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    joined_df = joins.join_aggregate(skewed, skewed.groupBy("key").count(), "key")
    assert set(values(joined_df.filter("key = 'hot'"), "count")) == {
        skewed.filter("key = 'hot'").count()
    }
    assert has_broadcast_hint(joined_df) == (limit > 0)


def test_skew_join_splits_hot_key_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id < 50000, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        totals_df = (
            joins.join_aggregate(df, df.groupBy("key").count(), "key")
            .groupBy("key")
            .sum("id", "count")
        )
        assert len(totals_df.collect()) == 10_001
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("limit", "is_broadcast"),
    [(0, False), (100, True), (joins.BROADCAST_LIMIT_BYTES, False)],
)
def test_new_ids_are_consistent_across_join_strategies(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    batch_df = create_df(
        spark,
        [
            make_payment(n, transaction_id=txn_id)
            for n, txn_id in enumerate(["T1", "t1", "T1 ", "", None])
        ],
    )
    stored_df = create_df(
        spark,
        [
            make_payment(n, transaction_id=txn_id)
            for n, txn_id in enumerate(["T1", "", "z", None] * 9)
        ],
    )

    new_df = joins.new_rows_only(batch_df, stored_df)
    flagged_df = joins.mark_new_ids(batch_df, {"is_new": stored_df}, batch_df)
    assert (
        values(new_df, "transaction_id")
        == values(flagged_df.filter("is_new"), "transaction_id")
        == ["T1 ", "t1"]
    )
    assert flagged_df.count() == 5
    assert has_broadcast_hint(new_df) == is_broadcast
