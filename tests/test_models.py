"""Tests for the ML models: holdout performance, clustering quality and detection of injected anomalies."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.support import connect_duckdb, create_df, make_payment, values
from tillbook import Dataset, rules, schemas
from tillbook.fraud.anomalies import compute_anomaly_scores
from tillbook.fraud.model import train_and_score
from tillbook.queries.fraud import (
    TRAINING_CUT_OFF,
    fraud_model_scores,
    unusual_transaction_scores,
)
from tillbook.reports import clustering
from tillbook.reports.clustering import segment_senders


def area_under_roc(scores: np.ndarray, is_fraud: np.ndarray) -> float:
    margins = scores[is_fraud][:, None] - scores[~is_fraud][None, :]
    return float(np.mean(margins > 0) + np.mean(margins == 0) / 2)


def test_fraud_model_outperforms_source_score_on_holdout(spark, sample_dir, tmp_path):
    dataset = Dataset(spark, sample_dir)
    scores_df, metrics = train_and_score(
        dataset.stored(), dataset.labels(), TRAINING_CUT_OFF, str(tmp_path / "model")
    )
    probabilities = dict(values(scores_df, "transaction_key", "fraud_probability"))
    holdout_sql = f"""
        SELECT transaction_key, coalesce(fraud_risk_score, 0), max(is_fraud) = 1
        FROM stored_transactions JOIN fraud_labels USING (transaction_id)
        WHERE transaction_date >= '{TRAINING_CUT_OFF}' AND is_fraud IS NOT NULL GROUP BY 1, 2
    """
    keys, source_scores, is_fraud = map(
        np.array,
        zip(*connect_duckdb(sample_dir).sql(holdout_sql).fetchall(), strict=True),
    )
    predicted = np.array([probabilities[key] for key in keys])

    assert (
        area_under_roc(predicted, is_fraud)
        >= area_under_roc(source_scores, is_fraud) + 0.03
    )
    assert 0.5 < predicted.mean() / is_fraud.mean() < 2
    assert metrics.labelled_rows == len(keys)
    assert metrics.model_auc == pytest.approx(
        area_under_roc(predicted, is_fraud), abs=1e-12
    )
    assert metrics.source_score_auc == pytest.approx(
        area_under_roc(source_scores, is_fraud), abs=1e-12
    )


def test_holdout_labels_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    before_cutoff = f"transaction_date < '{TRAINING_CUT_OFF}'"
    train_labels_df = dataset.labels().join(
        dataset.stored().filter(before_cutoff), "transaction_id", "left_semi"
    )
    baseline_df, _ = train_and_score(
        dataset.stored(), train_labels_df, TRAINING_CUT_OFF, str(tmp_path / "model")
    )

    probabilities = dict(
        values(
            fraud_model_scores(spark, awkward_dir),
            "transaction_key",
            "fraud_probability",
        )
    )
    assert sorted(probabilities) == values(
        dataset.stored().filter(f"NOT {before_cutoff}"), "transaction_key"
    )
    assert all(0 <= value <= 1 for value in probabilities.values())
    assert dict(
        values(baseline_df, "transaction_key", "fraud_probability")
    ) == pytest.approx(probabilities, abs=1e-6)


def test_scores_are_constant_without_positive_labels(spark, tmp_path):
    rows = [
        make_payment(1, transaction_date="2024-12-01 10:00"),
        make_payment(2, amount=5),
        make_payment(3, amount=None),
    ]
    labels_df = create_df(
        spark, [{"transaction_id": "T1", "is_fraud": 0}], schemas.FRAUD_LABEL
    )
    scores_df, metrics = train_and_score(
        create_df(spark, rows, schemas.STORED),
        labels_df,
        TRAINING_CUT_OFF,
        str(tmp_path / "m"),
    )
    assert values(scores_df, "transaction_key", "fraud_probability") == [
        (2, 0.5),
        (3, 0.5),
    ]
    assert metrics.model_auc is None


def test_retraining_to_same_path_scores_with_new_model(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    initial_df, retrained_df = (
        train_and_score(dataset.stored(), labels_df, TRAINING_CUT_OFF, str(tmp_path))[0]
        for labels_df in (dataset.labels().filter("false"), dataset.labels())
    )
    assert (
        len(set(values(initial_df, "fraud_probability")))
        == 1
        < len(set(values(retrained_df, "fraud_probability")))
    )


def best_split_cost(
    points: np.ndarray, num_clusters: int, num_restarts: int = 40
) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = points[rng.choice(len(points), num_clusters, replace=False)]
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == index].mean(axis=0)
                    for index in np.unique(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_segments_are_compact_and_senders_are_near_assigned_centroid(
    spark, request, tmp_path, dataset
):
    data_dir = request.getfixturevalue(dataset)
    type_shares_sql = ", ".join(
        f"count(*) FILTER (transaction_type = '{name}') / count(*)"
        for name in rules.TYPE_CATEGORIES
    )
    features_sql = f"""
        SELECT ln(count(*)), ln(1 + avg(amount)), {type_shares_sql} FROM stored_transactions
        WHERE amount >= 0 AND sender_phone IS NOT NULL GROUP BY sender_phone ORDER BY sender_phone
    """
    points = np.array(connect_duckdb(data_dir).sql(features_sql).fetchall())
    points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0) > 0, points.std(axis=0), 1
    )

    result = segment_senders(Dataset(spark, data_dir).stored(), str(tmp_path))
    members = values(result.members, "sender_phone", "segment", "centre_distance")
    assignments, distances = (
        np.array([member[index] for member in members]) for index in (1, 2)
    )
    centroids = np.array(
        [points[assignments == index].mean(axis=0) for index in range(5)]
    )
    distance_matrix = np.linalg.norm(points[:, None] - centroids[None], axis=2)

    assert distances == pytest.approx(
        distance_matrix[np.arange(len(points)), assignments], abs=1e-6
    )
    assert np.mean(distance_matrix.min(axis=1) < distances - 1e-9) <= 0.03
    assert (distances**2).sum() <= 1.6 * best_split_cost(points, 5)
    assert values(spark.read.parquet(str(tmp_path)), "segment", "senders") == list(
        enumerate(np.bincount(assignments))
    )


@pytest.mark.parametrize(("kinds", "segments"), [(0, 0), (1, 1), (3, 3), (5, 5)])
def test_rare_sender_types_get_separate_segments(spark, tmp_path, kinds, segments):
    amounts = [
        10**kind for kind in range(kinds) for _ in range(300 if kind == 0 else 1)
    ]
    rows = [
        make_payment(seq, sender_phone=f"S{seq}", amount=amount)
        for seq, amount in enumerate(amounts)
    ]
    members_df = segment_senders(
        create_df(spark, rows, schemas.STORED), str(tmp_path)
    ).members
    assert len(set(values(members_df, "segment"))) == segments
    assert all(distance < 1e-6 for distance in values(members_df, "centre_distance"))


def test_constant_amount_feature_scales_to_exactly_zero(spark, tmp_path):
    rows = [
        make_payment(1, sender_phone=f"S{sender}", amount="0.10")
        for sender in range(60)
        for _ in range(sender % 9 + 1)
    ]
    result = segment_senders(create_df(spark, rows, schemas.STORED), str(tmp_path))
    assert values(result.centres, "log_mean_amount") == [0] * 5


def test_clustering_is_refined_after_premature_convergence(
    spark, sample_dir, tmp_path, monkeypatch
):
    misassignment_rates = []
    compute_rate = clustering._stray_share
    monkeypatch.setattr(clustering, "_SETTLED_MOVEMENT", 5)
    monkeypatch.setattr(clustering, "_MAX_STRAY_SHARE", 0)
    monkeypatch.setattr(
        clustering,
        "_stray_share",
        lambda df: misassignment_rates.append(compute_rate(df))
        or misassignment_rates[-1],
    )
    segment_senders(Dataset(spark, sample_dir).stored(), str(tmp_path))
    assert misassignment_rates[0] > misassignment_rates[-1] == 0


def test_injected_anomalies_score_highest(spark):
    start_time = datetime(2024, 12, 1, 9)
    baseline_rows = [
        make_payment(
            day, amount=90 + day % 20, transaction_date=start_time + timedelta(days=day)
        )
        for day in range(60)
    ]
    anomalies = {
        "amount": make_payment(100, amount=900_000),
        "hour": make_payment(101, transaction_date="2025-01-03 03:00"),
        "place": make_payment(102, location="Garissa"),
        "receiver": make_payment(103, receiver_phone="stranger"),
    }
    payroll_rows = [
        make_payment(200 + i, sender_phone="payroll", receiver_phone=f"R{i}")
        for i in range(60)
    ]
    no_history_rows = [
        make_payment(300, sender_phone="newcomer", amount=900_000),
        make_payment(301, sender_phone=None),
    ]
    df = create_df(
        spark,
        [*baseline_rows, *anomalies.values(), *payroll_rows, *no_history_rows],
        schemas.STORED,
    )

    ranked = (
        compute_anomaly_scores(df).orderBy("unusual_score", ascending=False).collect()
    )
    assert {row.main_reason: row.transaction_key for row in ranked[:4]} == {
        reason: row["transaction_key"] for reason, row in anomalies.items()
    }
    assert ranked[3].unusual_score > 10 * ranked[4].unusual_score
    assert all(row.unusual_score < 1e-9 for row in ranked if row.transaction_key >= 200)


def test_every_edge_case_row_gets_finite_anomaly_score(spark, awkward_dir):
    scores = dict(
        values(
            unusual_transaction_scores(spark, awkward_dir),
            "transaction_key",
            "unusual_score",
        )
    )
    assert sorted(scores) == values(
        Dataset(spark, awkward_dir).stored(), "transaction_key"
    )
    assert all(0 <= score < float("inf") for score in scores.values())
