"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers every distinct value of a group in one task. This module instead counts each
value and sums the counts into narrow log-scale buckets. Each group has few buckets, so cumulative
counts cheaply identify the ones containing the target ranks, and only those are sorted.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.arguments import all_not_null_sql, quote_identifiers

# A bucket spans about 0.1% of its value, and all 64-bit numbers fit into 90,000 buckets. The expression is
# non-nullable, so Spark infers no null filter for the join below and both sides can share one scan.
_BUCKET = "coalesce(int(sign(_value) * floor(log1p(abs(double(_value))) * 1024)), 0) AS _bucket"

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    repeats: str | None = None,
) -> DataFrame:
    """Compute exact quantiles of an integer or decimal column per group, as one decimal column per quantile.

    Quantile p lies at position (n - 1) * p of the n sorted non-null values and is interpolated linearly.
    Groups with a null key or only null values are omitted; without ``keys`` the result always has one row.
    For pre-aggregated input, ``repeats`` names the column holding each row's frequency.
    """
    fractions = {
        name: Fraction(str(probability)) for name, probability in quantiles.items()
    }
    counts = (
        df.filter(all_not_null_sql(*keys, value_col))
        .groupBy(*keys, F.col(value_col).alias("_value"))
        .agg((F.sum(repeats) if repeats else F.count("*")).alias("_rows"))
        .selectExpr("*", _BUCKET)
    )
    group_window = f"PARTITION BY {quote_identifiers(keys)}" if keys else ""
    target_buckets = (
        counts.groupBy(*keys, "_bucket")
        .agg(F.sum("_rows").alias("_rows"))
        .selectExpr(
            "*",
            f"sum(_rows) OVER ({group_window} ORDER BY _bucket) - _rows AS _first_rank",
            f"sum(_rows) OVER ({group_window}) AS _group_rows",
        )
        .filter(
            " OR ".join(
                f"{_interpolation_weight_sql(fraction)} > 0"
                for fraction in fractions.values()
            )
        )
        .drop("_rows")
    )
    bucket_window = f"PARTITION BY {quote_identifiers([*keys, '_bucket'])}"
    quantile_exprs = (
        f"sum(_value * CAST({_interpolation_weight_sql(fraction)} AS DECIMAL(7,0))) / {fraction.denominator} AS {name}"
        for name, fraction in fractions.items()
    )
    return (
        counts.join(target_buckets, [*keys, "_bucket"])
        .withColumn(
            "_first_rank",
            F.expr(
                f"_first_rank + sum(_rows) OVER ({bucket_window} ORDER BY _value) - _rows"
            ),
        )
        .groupBy(*keys)
        .agg(*map(F.expr, quantile_exprs))
    )


def _interpolation_weight_sql(probability: Fraction) -> str:
    """Build SQL for the quantile interpolation weight of the ``_rows`` ranks starting at ``_first_rank``.

    Interpolating at position x weights each rank by its overlap with the interval [x, x + 1]. All
    terms are scaled by the probability's denominator to keep the arithmetic in integers.
    """
    scale = probability.denominator
    position = f"(_group_rows - 1) * {probability.numerator}"
    overlap_end = f"least({position} + {scale}, (_first_rank + _rows) * {scale})"
    return f"greatest({overlap_end} - greatest({position}, _first_rank * {scale}), 0)"
