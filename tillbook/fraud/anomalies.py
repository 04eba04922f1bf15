"""Unsupervised anomaly scoring of transactions against a per-sender baseline.

Each feature gets a surprisal: roughly the negative log probability of a value at least as rare for this
sender. A bulk payer whose receivers are always new therefore scores low, as does a sender with too few
transactions to establish a baseline.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import join_aggregate
from tillbook.runtime.staging import stage

# SQL expressions for the categorical features. Time of day is grouped into four-hour buckets.
_CATEGORICAL_FEATURES = {
    "hour": "string(hour(transaction_date) DIV 4)",
    "place": "location",
    "receiver": "receiver_phone",
}
_FEATURES = ("amount", *_CATEGORICAL_FEATURES)
# Number of unit-variance pseudo-observations in the prior for each sender's log-amount variance.
_PRIOR_TRANSACTIONS = 3


def compute_anomaly_scores(transactions_df: DataFrame) -> DataFrame:
    """Return each row's ``<feature>_surprise`` for amount, hour, place and receiver, their sum and the top feature.

    Null features and rows without a sender score 0. ``main_reason`` is null when the total is 0.
    """
    with_sender_df = transactions_df.filter("sender_phone IS NOT NULL")
    surprisal_df = (
        _compute_categorical_surprisal(with_sender_df)
        .unionByName(_compute_amount_surprisal(with_sender_df))
        .groupBy("transaction_key")
        .agg(
            *(
                F.expr(
                    f"sum(if(trait = '{feature}', surprise, 0)) AS {feature}_surprise"
                )
                for feature in _FEATURES
            )
        )
    )
    surprisal_cols = surprisal_df.columns[1:]
    feature_structs = ", ".join(
        f"struct({feature}_surprise AS surprise, '{feature}' AS trait)"
        for feature in _FEATURES
    )
    return (
        transactions_df.select("transaction_key", "transaction_id", "sender_phone")
        .join(surprisal_df, "transaction_key", "left")
        .fillna(0.0, surprisal_cols)
        .withColumn("unusual_score", F.expr(" + ".join(surprisal_cols)))
        .withColumn(
            "main_reason",
            F.expr(f"if(unusual_score > 0, greatest({feature_structs}).trait, NULL)"),
        )
    )


def _compute_categorical_surprisal(transactions_df: DataFrame) -> DataFrame:
    """Compute surprisal from the fraction of the sender's rows whose value is at most as frequent as this row's."""
    group_cols = ["sender_phone", "trait"]
    unpivoted_df = (
        transactions_df.selectExpr(
            "transaction_key",
            "sender_phone",
            *(f"{sql} AS {name}" for name, sql in _CATEGORICAL_FEATURES.items()),
        )
        .unpivot(
            ["transaction_key", "sender_phone"],
            list(_CATEGORICAL_FEATURES),
            "trait",
            "choice",
        )
        .filter("choice IS NOT NULL")
    )
    value_counts_df = stage(
        unpivoted_df.groupBy(*group_cols, "choice").agg(F.count("*").alias("times")),
        "choices",
    )
    # n rows have fewer than sqrt(2n) distinct frequencies, so the window partition is small for any sender.
    cumulative_window = Window.partitionBy(*group_cols).orderBy("times")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency_scores_df = (
        value_counts_df.groupBy(*group_cols, "times")
        .agg(F.sum("times").alias("rows"))
        .select(
            *group_cols,
            "times",
            F.log(
                F.sum("rows").over(unbounded_window)
                / F.sum("rows").over(cumulative_window)
            ).alias("surprise"),
        )
        .filter("surprise > 0")
    )
    value_scores_df = join_aggregate(
        value_counts_df, frequency_scores_df, [*group_cols, "times"], "inner"
    ).drop("times")
    return join_aggregate(
        unpivoted_df, value_scores_df, [*group_cols, "choice"], "inner"
    ).select("transaction_key", "trait", "surprise")


def _compute_amount_surprisal(transactions_df: DataFrame) -> DataFrame:
    """Compute surprisal from the log amount's deviation from the sender's other rows, on a heavy-tailed scale."""
    log_amounts_df = transactions_df.filter("amount >= 0").selectExpr(
        "transaction_key", "sender_phone", "log1p(amount) AS size"
    )
    sender_stats_df = log_amounts_df.groupBy("sender_phone").agg(
        F.count("*").alias("n"),
        F.avg("size").alias("mean"),
        F.expr("var_pop(size) * count(*) AS squares"),
    )
    # Use the leave-one-out mean and sum of squares so that an outlier cannot skew its own baseline.
    deviation = "(size - mean) * n / (n - 1)"
    sum_of_squares = f"greatest(squares - (size - mean) * {deviation}, 0)"
    variance = f"({sum_of_squares} + {_PRIOR_TRANSACTIONS}) / (n - 2 + {_PRIOR_TRANSACTIONS}) * n / (n - 1)"
    student_t_tail = f"3 * log1p(pow({deviation}, 2) / ({variance}) / 5)"
    return join_aggregate(
        log_amounts_df, sender_stats_df.filter("n > 1"), "sender_phone", "inner"
    ).selectExpr(
        "transaction_key", "'amount' AS trait", f"{student_t_tail} AS surprise"
    )
