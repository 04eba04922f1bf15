"""Evaluate the static risk rules against ground-truth fraud labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.functions.classify import is_completed, risk_score
from tillbook.operators.dedup import dedup_first
from tillbook.operators.joins import join_aggregate


def aggregate_fraud_labels(labels: DataFrame) -> DataFrame:
    """Return one ``is_fraud`` per labelled transaction ID: 1 if any label is fraud, otherwise 0."""
    valid_labels = labels.filter("transaction_id IS NOT NULL AND is_fraud IN (0, 1)")
    return valid_labels.groupBy("transaction_id").agg(
        F.max("is_fraud").alias("is_fraud")
    )


def compute_rule_scores(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ``rule_score`` and ``score_gap`` (source minus rule score), treating labelled fraud as flagged."""
    fraud_labels = aggregate_fraud_labels(labels.filter("is_fraud = 1"))
    return (
        join_aggregate(transactions, fraud_labels, "transaction_id")
        .withColumn("is_flagged", F.isnotnull("is_fraud"))
        .withColumn("rule_score", risk_score(flagged="is_flagged"))
        .selectExpr(
            "transaction_key",
            "is_flagged",
            "rule_score",
            "bigint(fraud_risk_score) - rule_score AS score_gap",
        )
    )


def precision_recall_curve(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the alert count, precision and recall at each threshold in the score range."""
    with_id = transactions.filter("transaction_id IS NOT NULL")
    deduplicated = dedup_first(
        with_id.select(
            "transaction_id", "transaction_key", "status", "fraud_risk_score"
        )
    )
    # Clamp out-of-range scores. A null score becomes the minimum, which never triggers an alert.
    clamped_score = F.least(
        F.greatest("fraud_risk_score", F.lit(rules.MIN_SCORE)),
        F.lit(rules.MAX_SCORE + 1),
    )
    labelled = (
        deduplicated.filter(is_completed())
        .join(aggregate_fraud_labels(labels), "transaction_id", "left")
        .select(clamped_score.alias("threshold"), "transaction_key", "is_fraud")
    )
    thresholds = transactions.sparkSession.range(
        rules.MIN_SCORE, rules.MAX_SCORE + 1, numPartitions=1
    )
    counts_by_score = (
        labelled.unionByName(
            thresholds.selectExpr("int(id) AS threshold"), allowMissingColumns=True
        )
        .groupBy("threshold")
        .agg(
            F.count("transaction_key").alias("rows"),
            F.expr("count_if(is_fraud = 1) AS frauds"),
            F.expr("count_if(is_fraud = 0) AS genuine"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per score value.
    above_threshold = Window.orderBy("threshold").rowsBetween(
        1, Window.unboundedFollowing
    )
    up_to_threshold = Window.orderBy("threshold").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = counts_by_score.select(
        "threshold",
        F.sum("rows").over(above_threshold).alias("alert_count"),
        F.sum("frauds").over(above_threshold).alias("true_positives"),
        F.sum("genuine").over(above_threshold).alias("false_positives"),
        F.sum("frauds").over(up_to_threshold).alias("missed"),
    )
    return (
        curve.fillna(0)
        .filter(F.col("threshold") <= rules.MAX_SCORE)
        .withColumn(
            "precision_rate",
            F.expr("try_divide(true_positives, true_positives + false_positives)"),
        )
        .withColumn(
            "recall_rate", F.expr("try_divide(true_positives, true_positives + missed)")
        )
    )
