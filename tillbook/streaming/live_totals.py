"""Streaming jobs that maintain aggregate tables, recomputing only the days affected by each batch."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions import money
from tillbook.functions.classify import is_high_risk, is_score_out_of_range
from tillbook.functions.clock import hour_start
from tillbook.operators.quality import add_business_category
from tillbook.operators.summaries import daily_summary
from tillbook.streaming.admission import (
    ADMISSION_COLUMNS,
    is_too_late,
    drop_negative_amounts,
)
from tillbook.streaming.job import DeduplicatingJob, feed_schema
from tillbook.streaming.state import BatchLog
from tillbook.warehouse.layout import SUMMARIES
from tillbook.warehouse.table import Table, TableSpec


class DailySummaryStream(DeduplicatingJob):
    """Maintains daily summaries of the first accepted row per ID. Negative amounts are dropped; nulls are not imputed.

    Distinct sender counts are not additive across batches, so each affected day is recomputed from its stored rows.
    """

    _summarised = ("sender_phone", "amount", "fee", "fraud_risk_score", "status")
    columns = (*ADMISSION_COLUMNS, *_summarised)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        state_schema = feed_schema(["transaction_date", *self._summarised])
        self._counted = BatchLog(
            self.folder, "counted_rows", state_schema, "transaction_date"
        )
        self.table = Table(self.folder, SUMMARIES)
        self.table.create()

    def apply(self, deduped_df: DataFrame, batch: DataFrame, batch_id: int) -> None:
        if affected_days := self._counted.write(
            batch_id, drop_negative_amounts(deduped_df)
        ):
            self.table.overwrite(daily_summary(self._counted.read(affected_days)))


class _HourlyTotalsStream(DeduplicatingJob):
    """Base class for additive hourly metrics. Each batch stores partial aggregates, which are summed into totals."""

    spec: TableSpec
    # The hour column must come first.
    group_columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._shares = BatchLog(
            self.folder, "shares", self.spec.schema, self.group_columns[0]
        )
        self.table = Table(self.folder, self.spec)
        self.table.create()

    @abstractmethod
    def share_of(self, deduped_df: DataFrame, batch: DataFrame) -> DataFrame:
        """Compute the partial aggregates for one batch."""

    def apply(self, deduped_df: DataFrame, batch: DataFrame, batch_id: int) -> None:
        if affected_days := self._shares.write(
            batch_id, self.share_of(deduped_df, batch)
        ):
            partial_aggs_df = self._shares.read(affected_days)
            sum_exprs = (
                F.sum(name).alias(name)
                for name in partial_aggs_df.columns
                if name not in self.group_columns
            )
            self.table.overwrite(
                partial_aggs_df.groupBy(*self.group_columns).agg(*sum_exprs)
            )


class HourlyVolumeStream(_HourlyTotalsStream):
    """Aggregates count, amount and high-risk count by hour and business category, using the first accepted row per ID."""

    columns = (*ADMISSION_COLUMNS, "transaction_type", "amount", "fraud_risk_score")
    spec = TableSpec(
        "hourly_volume", schemas.HOURLY_VOLUME, "day", "to_date(hour_start)"
    )
    group_columns = ("hour_start", "category")

    def __init__(
        self, spark: SparkSession, folder: str, categories: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self._categories = categories

    def share_of(self, deduped_df: DataFrame, batch: DataFrame) -> DataFrame:
        valid_df = drop_negative_amounts(deduped_df)
        return (
            add_business_category(valid_df, "category", self._categories)
            .groupBy(hour_start("transaction_date").alias("hour_start"), "category")
            .agg(
                F.count("*").alias("transaction_count"),
                money.total().alias("total_amount"),
                F.count_if(is_high_risk()).alias("high_risk_count"),
            )
        )


class FeedQualityStream(_HourlyTotalsStream):
    """Counts input rows and data quality violations by arrival hour. Violations never fail the stream."""

    columns = ("feed_seq", "arrived_at", *schemas.REQUIRED_COLUMNS, "fraud_risk_score")
    spec = TableSpec(
        "feed_quality", schemas.FEED_QUALITY, "day", "to_date(arrival_hour)"
    )
    group_columns = ("arrival_hour",)

    def eligible(self, batch: DataFrame) -> DataFrame:
        return batch.select("transaction_id", "feed_seq", "arrived_at")

    def share_of(self, deduped_df: DataFrame, batch: DataFrame) -> DataFrame:
        arrival_hour = hour_start("arrived_at").alias("arrival_hour")
        is_missing_required = F.expr(
            " OR ".join(f"{name} IS NULL" for name in schemas.REQUIRED_COLUMNS)
        )
        metrics_df = batch.groupBy(arrival_hour).agg(
            F.count("*").alias("rows_in"),
            F.count("transaction_id").alias("identified"),
            F.count_if(is_missing_required).alias("missing_required"),
            F.expr("count_if(amount < 0) AS negative_amounts"),
            F.count_if(is_score_out_of_range()).alias("scores_out_of_range"),
            F.count_if(is_too_late()).alias("too_late"),
            F.expr("count_if(transaction_date > arrived_at) AS future_dated"),
        )
        new_id_counts_df = deduped_df.groupBy(arrival_hour).agg(
            F.count("*").alias("new_ids")
        )
        joined_df = metrics_df.join(new_id_counts_df, "arrival_hour", "left")
        return joined_df.withColumn(
            "duplicate_ids", F.expr("identified - nvl(new_ids, 0)")
        )
