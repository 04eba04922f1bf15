"""Behavioural segmentation of senders using k-means clustering."""

from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import rules
from tillbook.runtime.staging import stage_and_measure
from tillbook.runtime.threads import run_concurrently
from tillbook.sources.folders import overwrite_folder

# SQL aggregates for the per-sender features: activity, mean amount and share of each transaction type.
FEATURES = {
    "log_count": "ln(count(*))",
    "log_mean_amount": "log1p(double(sum(amount) / count(*)))",
    **{
        f"{name.lower()}_share": f"count_if(transaction_type = '{name}') / count(*)"
        for name in rules.TYPE_CATEGORIES
    },
}
# k-means converges to a local optimum, so keep the best of several initialisations.
_STARTS = 3
# Convergence tolerance in standard deviations. Once no centroid moves more than this, few senders change segment.
_SETTLED_MOVEMENT = 0.005
# Every k-means iteration lowers the cost, so it converges without an iteration limit.
_UNLIMITED_STEPS = 2**31 - 1
# Refit with a tighter tolerance while more than this fraction of senders are closer to another segment's centroid.
_MAX_STRAY_SHARE = 0.02


@dataclass(frozen=True)
class Segmentation:
    """Segment assignments for each sender, and each segment's size and centroid in standardised feature space."""

    members: DataFrame
    centres: DataFrame


def segment_senders(
    transactions: DataFrame, centroids_path: str, num_segments: int = 5, seed: int = 1
) -> Segmentation:
    """Cluster the senders of non-negative amounts into ``num_segments`` segments and write the centroids."""
    senders, has_variance = _standardised_features(transactions)
    if has_variance:
        vectors = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(senders)
        for tolerance in (_SETTLED_MOVEMENT / 10**attempt for attempt in count()):
            assigned = _fit_best_model(
                vectors, num_segments, seed, tolerance
            ).transform(vectors)
            if _stray_share(assigned) <= _MAX_STRAY_SHARE:
                break
    else:
        assigned = senders.withColumn("segment", F.lit(0))

    # The model's centroids lag its assignments by one iteration, so recompute them from the assigned senders.
    avg_exprs = (F.avg(name).alias(name) for name in FEATURES)
    means = assigned.groupBy("segment").agg(F.count("*").alias("senders"), *avg_exprs)
    overwrite_folder(means, centroids_path)
    centroids = transactions.sparkSession.read.schema(means.schema).parquet(
        centroids_path
    )

    squared_distance = " + ".join(
        f"pow(sender.{name} - centre.{name}, 2)" for name in FEATURES
    )
    broadcast_centroids = F.broadcast(centroids.alias("centre"))
    members = (
        assigned.alias("sender")
        .join(broadcast_centroids, "segment")
        .selectExpr(
            "sender_phone",
            "transaction_count",
            "segment",
            f"sqrt({squared_distance}) AS centre_distance",
        )
    )
    return Segmentation(members, centroids)


def _standardised_features(transactions: DataFrame) -> tuple[DataFrame, bool]:
    """Return each sender's features as z-scores (0 for constant features) and whether any feature varies."""
    features = (
        transactions.filter("sender_phone IS NOT NULL AND amount >= 0")
        .groupBy("sender_phone")
        .agg(
            F.count("*").alias("transaction_count"),
            *(F.expr(sql).alias(name) for name, sql in FEATURES.items()),
        )
    )
    # Floating-point error can give identical values a non-zero stddev, so detect constant features with min and max.
    moments = {
        name: F.array(
            F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        )
        for name in FEATURES
    }
    staged, stats = stage_and_measure(features, "sender-features", **moments)
    z_scores = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in stats.items()
    }
    return staged.withColumns(z_scores), any(stddev for _, stddev in stats.values())


def _stray_share(assigned: DataFrame) -> float:
    """Return the fraction of senders that are closer to another segment's centroid than to their own."""
    squared_distances = {
        segment: " + ".join(
            f"pow({name} - ({mean}D), 2)"
            for name, mean in zip(FEATURES, centroid, strict=True)
        )
        for segment, *centroid in assigned.groupBy("segment").avg(*FEATURES).collect()
    }
    when_clauses = " ".join(
        f"WHEN {segment} THEN {sql}" for segment, sql in squared_distances.items()
    )
    misassigned = f"array_min(array({', '.join(squared_distances.values())})) < CASE segment {when_clauses} END - 1e-18"
    return assigned.selectExpr(f"avg(int({misassigned}))").first()[0]


def _fit_best_model(
    vectors: DataFrame, num_segments: int, seed: int, tolerance: float
) -> KMeansModel:
    # Use one initialisation step per segment so that even rare feature vectors can become centroids.
    make_estimator = partial(
        KMeans,
        k=num_segments,
        initSteps=num_segments,
        maxIter=_UNLIMITED_STEPS,
        tol=tolerance,
        predictionCol="segment",
    )
    fit_tasks = (
        partial(make_estimator(seed=seed + offset).fit, vectors)
        for offset in range(_STARTS)
    )
    models = run_concurrently(vectors.sparkSession, *fit_tasks)

    def sort_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    return min(models, key=sort_key)
