"""Fraud risk model trained on historical labels.

The model is a regularised logistic regression on features available at payment time. This keeps its
probabilities calibrated under class imbalance and its coefficients interpretable for analysts.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.fraud.verdicts import aggregate_fraud_labels
from tillbook.functions.clock import instant
from tillbook.operators.enrichment import add_velocity, add_previous_transaction_time
from tillbook.operators.joins import join_aggregate
from tillbook.operators.windows import SlicedWindow
from tillbook.runtime.files import SharedPath
from tillbook.runtime.staging import stage
from tillbook.runtime.threads import run_concurrently

log = logging.getLogger(__name__)

# SQL expression for each feature; nulls are treated as 0. Saved models depend on this order.
FEATURES = {
    "log_amount": "log1p(greatest(amount, 0))",
    "amount_missing": "amount IS NULL",
    "source_score": f"least(greatest(fraud_risk_score, {rules.MIN_SCORE}), {rules.MAX_SCORE})",
    "rapid_repeat": "is_suspicious_velocity",
    "at_night": "hour(transaction_date) < 5",
    **{
        f"type_{name.lower()}": f"transaction_type = '{name}'"
        for name in rules.TYPE_CATEGORIES
    },
    **{
        f"channel_{name.lower()}": f"upper(trim(channel)) = '{name}'"
        for name in rules.CHANNELS
    },
}
_REGULARISATION = 0.002
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ModelQuality:
    """Evaluation metrics on labelled holdout rows. AUC is None unless both classes are present."""

    labelled_rows: int
    fraud_share: float | None
    mean_probability: float | None
    model_auc: float | None
    source_score_auc: float | None


def with_features(transactions_df: DataFrame) -> DataFrame:
    """Return each transaction's key, ID, timestamp and source score with its ``features`` array."""
    features_sql = ", ".join(f"nvl(double({sql}), 0D)" for sql in FEATURES.values())
    return add_velocity(add_previous_transaction_time(transactions_df)).selectExpr(
        "transaction_key",
        "transaction_id",
        "transaction_date",
        "fraud_risk_score",
        f"array({features_sql}) AS features",
    )


def train(labelled_df: DataFrame, model_dir: str) -> None:
    """Fit the model on ``features`` and ``is_fraud``, and save it as the next version in ``model_dir``."""
    training_df = labelled_df.select(
        array_to_vector(F.col("features")).alias("features"), "is_fraud"
    )
    if training_df.select("is_fraud").distinct().count() < 2:
        log.warning(
            "the training rows lack a class, so the model gives every payment the same probability"
        )
        zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(FEATURES)))
        training_df = labelled_df.sparkSession.range(2).select(
            zero_vector.alias("features"), F.col("id").alias("is_fraud")
        )
    model = LogisticRegression(
        labelCol="is_fraud", regParam=_REGULARISATION, tol=_TOLERANCE
    ).fit(training_df)
    log.info(
        "model weights: %s",
        dict(
            zip(FEATURES, model.coefficients.toArray().round(3).tolist(), strict=True)
        ),
    )
    version = (
        max(_list_model_versions(labelled_df.sparkSession, model_dir), default=0) + 1
    )
    # Save to a temporary path and rename, so a partially written version is never visible.
    base_path = SharedPath(labelled_df.sparkSession, model_dir)
    temp_path = base_path / f"unfinished-{uuid.uuid4().hex}"
    model.save(temp_path.uri)
    temp_path.move_to(base_path / str(version))


def _list_model_versions(spark: SparkSession, model_dir: str) -> list[int]:
    return [
        int(name) for name in SharedPath(spark, model_dir).names() if name.isdecimal()
    ]


def score(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Score rows with the latest saved model, replacing ``features`` with ``fraud_probability``."""
    model = LogisticRegressionModel.load(
        f"{model_dir}/{max(_list_model_versions(features_df.sparkSession, model_dir), default=1)}"
    )
    scored_df = model.transform(
        features_df.withColumn("features", array_to_vector(F.col("features")))
    )
    probability = vector_to_array(F.col("probability"))[1].alias("fraud_probability")
    return scored_df.select(
        *(name for name in features_df.columns if name != "features"), probability
    )


def evaluate_model(scored_df: DataFrame) -> ModelQuality:
    """Compare ``fraud_probability`` with the source risk score on rows that have an ``is_fraud`` label."""
    labelled_df = scored_df.filter("is_fraud IS NOT NULL")
    summary_stats, *auc_scores = run_concurrently(
        scored_df.sparkSession,
        labelled_df.agg(
            F.count("*"), F.avg("is_fraud"), F.avg("fraud_probability")
        ).first,
        lambda: _area_under_roc(labelled_df, "fraud_probability"),
        lambda: _area_under_roc(labelled_df, "nvl(fraud_risk_score, 0)"),
    )
    return ModelQuality(*summary_stats, *auc_scores)


def _area_under_roc(labelled_df: DataFrame, score_expr: str) -> float | None:
    """Compute the exact ROC AUC: the probability that a fraud row outranks a non-fraud row, with ties counting half."""
    class_counts_df = labelled_df.groupBy(F.expr(f"{score_expr} AS level")).agg(
        F.expr("double(sum(is_fraud)) AS frauds"),
        F.expr("double(sum(1 - is_fraud)) AS genuine"),
    )
    cumulative_df = (
        SlicedWindow.over(class_counts_df, [], ["level"])
        .with_running_sum(genuine_so_far=F.col("genuine"))
        .rows()
    )
    u_statistic = "sum(frauds * (genuine_so_far - genuine / 2))"
    return cumulative_df.selectExpr(
        f"try_divide({u_statistic}, sum(frauds) * sum(genuine))"
    ).first()[0]


def train_and_score(
    transactions_df: DataFrame, labels_df: DataFrame, cutoff: datetime, model_dir: str
) -> tuple[DataFrame, ModelQuality]:
    """Train on labelled rows before ``cutoff``, then score all rows at or after it with the saved model.

    Labels on the scored rows are used only for evaluation.
    """
    features_df = with_features(transactions_df.filter("transaction_date IS NOT NULL"))
    examples_df = stage(
        join_aggregate(
            features_df, aggregate_fraud_labels(labels_df), "transaction_id"
        ),
        "features",
    )
    is_before_cutoff = F.col("transaction_date") < instant(cutoff)
    train(examples_df.filter(is_before_cutoff & F.isnotnull("is_fraud")), model_dir)
    scored_df = stage(score(examples_df.filter(~is_before_cutoff), model_dir), "scores")
    metrics = evaluate_model(scored_df)
    log.info("%s", metrics)
    return (
        scored_df.select("transaction_key", "transaction_id", "fraud_probability"),
        metrics,
    )
