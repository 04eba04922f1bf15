"""Queries for fraud signals, the analyst alert queue, account networks and model scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.fraud import anomalies, casework, model, networks, verdicts
from tillbook.operators import timelines
from tillbook.runtime.staging import staging_folder
from tillbook.sources.dataset import Dataset

# The model is trained on transactions before this cutoff, ten days before the extract date.
TRAINING_CUT_OFF = datetime(2024, 12, 25)


def rule_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored transaction's rule-based risk score and its difference from the source score."""
    data = Dataset(spark, data_dir)
    return verdicts.compute_rule_scores(data.stored(), data.labels())


def risk_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert count, precision and recall at each score threshold, using fraud labels as ground truth."""
    data = Dataset(spark, data_dir)
    return verdicts.precision_recall_curve(data.stored(), data.labels())


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sender's high-velocity transactions into bursts."""
    return timelines.find_bursts(Dataset(spark, data_dir).stored())


def sender_trailing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sender's count and total amount over the 1-hour and 24-hour windows before each transaction."""
    return timelines.trailing_activity(Dataset(spark, data_dir).stored())


def open_alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank open alerts by risk, adding transaction details and the sender's prior high-risk transaction count."""
    data = Dataset(spark, data_dir)
    return casework.open_alert_queue(data.alerts(), data.stored())


def alert_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of opened, resolved and outstanding alerts, with the mean time to resolution."""
    return casework.backlog_by_day(Dataset(spark, data_dir).alerts())


def high_risk_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings: connected components of the graph of completed high-risk transfers."""
    return networks.high_risk_rings(Dataset(spark, data_dir).stored())


def trace_alerted_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts reachable from confirmed fraud through later transfers, and when each was first reached."""
    data = Dataset(spark, data_dir)
    return networks.trace_fraud_funds(data.stored(), data.alerts())


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by amount-weighted PageRank over P2P transfers to find collection points."""
    return networks.rank_accounts_by_flow(Dataset(spark, data_dir).stored())


def fraud_model_scores(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = TRAINING_CUT_OFF,
    model_folder: str | None = None,
) -> DataFrame:
    """Train a model on labelled transactions before ``cut_off``, save it, and score all later transactions."""
    data = Dataset(spark, data_dir)
    model_folder = model_folder or staging_folder(spark, "fraud-model")
    scores, _ = model.train_and_score(
        data.stored(), data.labels(), cut_off, model_folder
    )
    return scores


def unusual_transaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's anomaly score against its sender's usual amounts, hours, locations and receivers."""
    return anomalies.compute_anomaly_scores(Dataset(spark, data_dir).stored())
