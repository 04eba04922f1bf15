"""Streaming jobs that write to the warehouse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillbook import rules, schemas
from tillbook.operators.cleaning import clip_score, stage_batch
from tillbook.operators.dedup import dedup_first
from tillbook.operators.enrichment import enrich
from tillbook.operators.filters import expand_with_lookback_days
from tillbook.operators.imputation import impute, impute_score
from tillbook.operators.joins import join_aggregate
from tillbook.runtime.threads import run_concurrently
from tillbook.streaming.admission import (
    accepted,
    get_rejected_rows,
    drop_negative_amounts,
)
from tillbook.streaming.job import StreamJob
from tillbook.streaming.state import BatchLog, SeenIdStore
from tillbook.warehouse import Warehouse, loads
from tillbook.warehouse.layout import STREAM_LOCK_TIMEOUT

_REJECTED_SCHEMA = StructType([*schemas.FEED, StructField("reason", schemas.TEXT)])


class AuditStream(StreamJob):
    """Appends the first row per ID to the audit trail regardless of lateness, using arrival time as load time."""

    def __init__(self, warehouse: Warehouse, folder: str):
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.set_aside = BatchLog(self.folder, "set_aside", schemas.FEED, "arrived_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self.warehouse.exclusive(STREAM_LOCK_TIMEOUT):
            self.warehouse.create_tables()
            run_concurrently(
                self.spark,
                lambda: loads.append_new_ids(
                    self.warehouse.raw, dedup_first(batch), F.col("arrived_at"), batch
                ),
                lambda: self.set_aside.write(
                    batch_id, batch.filter("transaction_id IS NULL")
                ),
            )


class WarehouseStream(StreamJob):
    """Updates all four warehouse tables, storing the first accepted row per ID unless its amount is negative.

    Imputation values are computed per micro-batch. Time gaps also use the sender's recent stored rows, but a
    late-arriving row does not update the next row's gap; ``timelines.find_late_predecessors`` finds those cases.
    """

    def __init__(
        self, warehouse: Warehouse, folder: str, regions: DataFrame | None = None
    ):
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.regions = regions
        self.set_aside = BatchLog(
            self.folder, "set_aside", _REJECTED_SCHEMA, "arrived_at"
        )
        # Other jobs also write to the audit trail, so an ID found there may not have been processed by this stream.
        self._decided = SeenIdStore(self.folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self.warehouse.exclusive(STREAM_LOCK_TIMEOUT):
            self.warehouse.create_tables()
            run_concurrently(
                self.spark,
                lambda: self._load(accepted(batch), batch_id),
                lambda: self.set_aside.write(batch_id, get_rejected_rows(batch)),
            )

    def _load(self, df: DataFrame, batch_id: int) -> None:
        existing_ids = loads.get_existing_ids(self.warehouse, df) | {
            "to_decide": self._decided.earlier(batch_id, df)
        }
        staged_batch = stage_batch(df, new_to=existing_ids)
        new_df = staged_batch.first_rows.filter("to_decide").withColumnRenamed(
            "arrived_at", "load_timestamp"
        )
        run_concurrently(
            self.spark,
            lambda: self._store(new_df, staged_batch.columns_to_fill()),
            lambda: self.warehouse.raw.append(new_df.filter("to_audit")),
            lambda: self._decided.record(batch_id, new_df),
        )

    def _store(self, new_df: DataFrame, columns_to_fill: list[str]) -> None:
        warehouse = self.warehouse
        valid_df = drop_negative_amounts(new_df)
        imputed_df, days = run_concurrently(
            self.spark,
            lambda: impute(valid_df, columns_to_fill),
            lambda: loads.get_transaction_dates(valid_df),
        )
        if days:
            cleaned_df = clip_score(impute_score(imputed_df)).filter("to_store")
            warehouse.transactions.append(
                enrich(
                    cleaned_df,
                    regions=self.regions,
                    history=self._history(cleaned_df, days),
                )
            )
            run_concurrently(
                self.spark,
                lambda: loads.upsert_daily_summary(warehouse, days),
                lambda: loads.load_alerts(warehouse),
            )

    def _history(self, df: DataFrame, days: list[date]) -> DataFrame | None:
        """Return stored transactions for the senders in ``df``, covering ``days`` and their lookback windows."""
        if self.warehouse.transactions.is_empty():
            return None
        history_days = expand_with_lookback_days(days, rules.RECENT_DAYS)
        senders_df = df.select("sender_phone").distinct()
        return join_aggregate(
            self.warehouse.transactions.read(history_days),
            senders_df,
            "sender_phone",
            "left_semi",
        )
