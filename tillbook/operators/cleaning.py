"""Batch cleaning.

The order of the steps affects the result: rows are deduplicated by id first, imputation values are then computed
from all remaining rows, including those with negative amounts, and only then are negative amounts dropped.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.classify import clamp_score, is_score_out_of_range
from tillbook.operators.columns import coerce_types
from tillbook.operators.dedup import dedup_first, resolve_order_columns
from tillbook.operators.imputation import (
    MEDIAN_COLUMNS,
    MODE_COLUMNS,
    impute,
    impute_score,
)
from tillbook.operators.joins import mark_new_ids, estimate_size_bytes
from tillbook.operators.marks import IdFlags
from tillbook.runtime.staging import stage, stage_and_measure

log = logging.getLogger(__name__)

# Up to this on-disk size, shuffling the whole batch is cheaper than prefiltering to avoid the shuffle.
SMALL_BATCH_BYTES = 8 * 2**20


@dataclass(frozen=True)
class ValidationMetrics:
    """Data quality metrics that a job reports for a raw batch."""

    rows: int
    duplicate_ids: int
    negative_amounts: int
    null_values: dict[str, int]
    dtypes: dict[str, str]


@dataclass(frozen=True)
class StagedBatch:
    """The first row per id, not yet cleaned, staged on shared storage for later passes.

    The counts describe the deduplicated rows, whereas ``validation`` describes the full input batch.
    """

    first_rows: DataFrame
    order: Sequence[str]
    by: Sequence[str]
    validation: ValidationMetrics
    valid_amounts: int
    negative_amounts: int
    missing_amounts: int
    new_ids: Mapping[str, int]

    def is_bulk_of(self, flag_column: str) -> bool:
        """Return whether the batch is large and at least 25% of its rows have ``flag_column`` (from ``new_to``) set."""
        deduplicated_count = self.validation.rows - self.validation.duplicate_ids
        return (
            4 * self.new_ids[flag_column] >= deduplicated_count
            and estimate_size_bytes(self.first_rows) > SMALL_BATCH_BYTES
        )

    def columns_to_fill(self, exclude: Collection[str] = ()) -> list[str]:
        """Return the monetary and string columns that contain nulls and so need median or mode imputation."""
        columns_with_nulls = self.validation.null_values.keys() - set(exclude)
        return [
            name
            for name in (*MEDIAN_COLUMNS, *MODE_COLUMNS)
            if name in columns_with_nulls
        ]


@dataclass(frozen=True)
class CleanedBatch:
    """The cleaned rows, with the batch's row counts before and after cleaning."""

    rows: DataFrame
    rows_before: int
    rows_after: int


def stage_batch(
    batch: DataFrame,
    order: Sequence[str] | None = None,
    by: Sequence[str] = (),
    new_to: Mapping[str, DataFrame] | None = None,
    per_id: DataFrame | None = None,
) -> StagedBatch:
    """Deduplicate, validate and stage a batch.

    If ``by`` is given, each group is treated as a separate batch in this and all later steps. Each entry of
    ``new_to`` adds a flag column that is true if the row's id is absent from that table. ``per_id``, a table
    with one row per id, is left-joined, reusing the deduplication shuffle.
    """
    order, new_to = resolve_order_columns(batch, order), new_to or {}
    typed = coerce_types(batch)
    observation = Observation()
    observed = typed.observe(observation, *_quality_counts())
    # Only file sources are guaranteed to return the same rows on a second scan.
    if new_to and estimate_size_bytes(typed) > SMALL_BATCH_BYTES and typed.inputFiles():
        flagged = _deduplicate_with_prefilter(typed, observed, order, by, new_to)
    else:
        flagged = mark_new_ids(dedup_first(observed, order, by), new_to, typed)
    if per_id is not None:
        flagged = flagged.join(per_id, "transaction_id", "left")
    deduplicated, staged_counts = stage_and_measure(
        flagged,
        "first-rows",
        compact=True,
        valid_amounts=F.expr("count_if(amount >= 0)"),
        negative_amounts=F.expr("count_if(amount < 0)"),
        missing_amounts=F.expr("count_if(amount IS NULL)"),
        **{flag_column: F.count_if(flag_column) for flag_column in new_to},
    )
    new_id_counts = {
        flag_column: staged_counts.pop(flag_column) for flag_column in new_to
    }
    deduplicated_count = sum(staged_counts.values())
    # Spark prunes an empty input from the plan, together with its observation.
    input_counts = observation.get if deduplicated_count else {}
    validation = ValidationMetrics(
        rows=input_counts.get("rows", 0),
        duplicate_ids=input_counts.get("rows", 0) - deduplicated_count,
        negative_amounts=input_counts.get("negative_amounts", 0),
        null_values={
            name: input_counts[name]
            for name in schemas.TRANSACTION_COLUMNS
            if input_counts.get(name)
        },
        dtypes=dict(batch.dtypes),
    )
    log.info("%s", validation)
    return StagedBatch(
        deduplicated, order, by, validation, **staged_counts, new_ids=new_id_counts
    )


def _deduplicate_with_prefilter(
    batch: DataFrame,
    observed: DataFrame,
    order: Sequence[str],
    by: Sequence[str],
    new_to: Mapping[str, DataFrame],
) -> DataFrame:
    """Keep the first row per id and add the ``new_to`` flags, avoiding a shuffle for most rows.

    Most ids in a load occur once and are new to the same tables. An id-only scan finds the exceptions, and only
    rows that may match them are deduplicated and looked up. ``observed`` is ``batch`` with an observation
    attached, and is scanned only once.
    """
    duplicate_flags = batch.groupBy("transaction_id").agg(
        F.expr("count(*) > 1 AS _resent")
    )
    id_flags = IdFlags.of(
        mark_new_ids(duplicate_flags, new_to, batch), new_to, set_apart="_resent"
    )
    return id_flags.settled(observed).unionByName(
        id_flags.look_up(dedup_first(id_flags.doubtful(batch), order, by))
    )


def _quality_counts() -> list[Column]:
    null_counts = (
        f"count_if({name} IS NULL) AS {name}" for name in schemas.TRANSACTION_COLUMNS
    )
    return [
        F.expr(sql)
        for sql in (
            "count(*) AS rows",
            "count_if(amount < 0) AS negative_amounts",
            *null_counts,
        )
    ]


def drop_negative(rows: DataFrame) -> DataFrame:
    """Drop rows with a negative or null amount."""
    return rows.filter("amount >= 0")


def clip_score(rows: DataFrame) -> DataFrame:
    """Clamp the risk score to its valid range."""
    return rows.withColumn("fraud_risk_score", clamp_score())


def clean_staged(
    staged: StagedBatch, *, exclude: Collection[str] = (), approximate: bool = False
) -> CleanedBatch:
    """Run the steps of :func:`clean` that follow deduplication."""
    flagged = staged.first_rows.withColumn("_lacked_amount", F.isnull("amount"))
    imputed = impute(flagged, staged.columns_to_fill(exclude), staged.by, approximate)
    cleaned = (
        imputed.transform(impute_score).transform(drop_negative).transform(clip_score)
    )
    rows_after = staged.valid_amounts
    if staged.missing_amounts and "amount" not in exclude:
        if staged.by or approximate or staged.valid_amounts == staged.negative_amounts:
            rows_after += cleaned.filter("_lacked_amount").count()
        elif staged.valid_amounts > staged.negative_amounts:
            # Most amounts are non-negative, so the exact median is too: all imputed rows are kept and no count is needed.
            rows_after += staged.missing_amounts
    log.info("cleaning kept %d of %d rows", rows_after, staged.validation.rows)
    return CleanedBatch(
        cleaned.drop("_lacked_amount"), staged.validation.rows, rows_after
    )


def clean(
    batch: DataFrame,
    order: Sequence[str] | None = None,
    *,
    exclude: Collection[str] = (),
    approximate: bool = False,
) -> DataFrame:
    """Keep the first row per id, impute missing values, drop negative amounts and clamp scores.

    Columns in ``exclude`` are not imputed; include ``merchant_id`` to avoid assigning the most frequent
    merchant to every transfer. ``approximate`` uses a single-pass estimate instead of exact medians.
    """
    return clean_staged(
        stage_batch(batch, order), exclude=exclude, approximate=approximate
    ).rows


def audit_cleaning(feed: DataFrame) -> DataFrame:
    """Compute cleaning metrics per arrival date, treating the whole feed as one batch.

    ``rows_in`` always equals ``duplicates_dropped`` + ``amounts_dropped`` + ``rows_out``.
    """
    input_rows = feed.select(
        "transaction_id",
        "feed_seq",
        "amount",
        F.to_date("arrived_at").alias("arrival_date"),
        F.isnull("amount").alias("filled"),
        is_score_out_of_range().alias("clamped"),
    )
    deduplicated = stage(
        dedup_first(input_rows).drop("transaction_id", "feed_seq"), "first-rows"
    )
    outcomes = impute(deduplicated, ["amount"]).selectExpr(
        "*", "amount >= 0 AS kept", "true AS is_first"
    )
    arrivals = input_rows.selectExpr("arrival_date", "true AS is_input")
    counts = (
        outcomes.unionByName(arrivals, allowMissingColumns=True)
        .groupBy("arrival_date")
        .agg(
            F.count_if("is_input").alias("rows_in"),
            F.count_if("is_first").alias("first_rows"),
            F.count_if("kept").alias("rows_out"),
            F.expr("count_if(kept AND filled) AS amounts_filled"),
            F.expr("count_if(kept AND clamped) AS scores_clamped"),
        )
    )
    return counts.selectExpr(
        "arrival_date",
        "rows_in",
        "rows_in - first_rows AS duplicates_dropped",
        "first_rows - rows_out AS amounts_dropped",
        "rows_out",
        "amounts_filled",
        "scores_clamped",
    )
