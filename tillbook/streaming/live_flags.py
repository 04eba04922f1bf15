"""Streaming jobs that evaluate each transaction once, in the batch containing its first accepted row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import rules, schemas
from tillbook.operators.alerts import alert_candidates
from tillbook.operators.arrivals import add_previous_time_as_of_arrival
from tillbook.operators.cleaning import clip_score
from tillbook.operators.enrichment import add_velocity
from tillbook.operators.filters import expand_with_lookback_days
from tillbook.operators.joins import join_aggregate, new_rows_only
from tillbook.runtime.threads import run_concurrently
from tillbook.streaming.admission import ADMISSION_COLUMNS, drop_negative_amounts
from tillbook.streaming.job import DeduplicatingJob, feed_schema
from tillbook.streaming.state import BatchLog
from tillbook.warehouse import WarehouseReader
from tillbook.warehouse.layout import ALERTS
from tillbook.warehouse.loads import get_transaction_dates

_TIMELINE_COLUMNS = ("sender_phone", "transaction_date", "feed_seq")


class AlertStream(DeduplicatingJob):
    """Raises an alert for each completed high-risk transaction with no existing alert in the warehouse."""

    columns = (*ADMISSION_COLUMNS, "amount", "fraud_risk_score", "status")

    def __init__(self, warehouse: WarehouseReader, folder: str):
        super().__init__(warehouse.spark, folder)
        self._warehouse = warehouse
        self.table = BatchLog(
            self.folder, "raised_alerts", schemas.RAISED_ALERT, "raised_at"
        )

    def apply(self, deduped_df: DataFrame, batch: DataFrame, batch_id: int) -> None:
        candidates_df = alert_candidates(
            clip_score(drop_negative_amounts(deduped_df)), "arrived_at"
        )
        new_alerts_df = new_rows_only(
            candidates_df, self._warehouse.stored_ids(ALERTS.name, candidates_df)
        )
        self.table.write(
            batch_id,
            new_alerts_df.withColumns(
                {"status": F.lit(rules.OPEN), "raised_at": F.col("arrived_at")}
            ),
        )


class VelocityStream(DeduplicatingJob):
    """Flags transactions that occur within the velocity limit of the sender's previous transaction.

    Each row is compared only with rows that arrived before it, so late-arriving data never changes an earlier result.
    """

    columns = (*ADMISSION_COLUMNS, "sender_phone", "amount")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._timelines = BatchLog(
            self.folder, "timelines", feed_schema(_TIMELINE_COLUMNS), "transaction_date"
        )
        self.table = BatchLog(
            self.folder, "velocity_flags", schemas.VELOCITY_FLAG, "transaction_date"
        )

    def apply(self, deduped_df: DataFrame, batch: DataFrame, batch_id: int) -> None:
        valid_df = drop_negative_amounts(deduped_df).filter("sender_phone IS NOT NULL")
        timeline_df = new_df = valid_df.select("transaction_id", *_TIMELINE_COLUMNS)
        if batch_id > 0:
            timeline_df = new_df.unionByName(
                self._history(new_df, batch_id), allowMissingColumns=True
            )
        velocity_df = add_velocity(
            add_previous_time_as_of_arrival(timeline_df).filter(
                "transaction_id IS NOT NULL"
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.table.write(
                batch_id, velocity_df.filter("is_suspicious_velocity = 1")
            ),
            lambda: self._timelines.write(batch_id, new_df),
        )

    def _history(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from earlier batches, without IDs, within the lookback window of each sender in ``new_df``."""
        lookback_start = (F.min("transaction_date") - rules.VELOCITY_LIMIT).alias(
            "since"
        )
        sender_ranges_df = new_df.groupBy("sender_phone").agg(
            lookback_start, F.max("transaction_date").alias("until")
        )
        history_days = expand_with_lookback_days(
            get_transaction_dates(new_df), rules.VELOCITY_LIMIT.days + 1
        )
        history_df = join_aggregate(
            self._timelines.read(history_days, before=batch_id),
            sender_ranges_df,
            "sender_phone",
            "inner",
        )
        return history_df.filter("transaction_date BETWEEN since AND until").select(
            *_TIMELINE_COLUMNS
        )
