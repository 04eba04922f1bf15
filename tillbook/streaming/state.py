"""State and output tables for streaming jobs, idempotent under batch replay."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillbook import schemas
from tillbook.operators.dedup import dedup_first
from tillbook.operators.joins import new_rows_only
from tillbook.runtime.files import SharedPath
from tillbook.runtime.staging import stage
from tillbook.warehouse.id_index import IdIndex
from tillbook.warehouse.increments import get_commit_globs
from tillbook.warehouse.table import Partition, Table, TableSpec

MAX_BATCHES_PER_DAY_FOLDER = 16


class BatchLog:
    """A table of rows appended by micro-batches, partitioned by the date of ``time_column``.

    A batch reads only the partitions it affects, and a partition is compacted once many batches have appended to it.
    """

    def __init__(
        self, base_path: SharedPath, name: str, schema: StructType, time_column: str
    ):
        schema_with_batch_id = StructType(
            [*schema, StructField("batch_id", schemas.BIGINT)]
        )
        self._table = Table(
            base_path,
            TableSpec(
                name, schema_with_batch_id, "day", f"to_date({time_column})", lanes=4
            ),
        )
        self._table.create()
        self._last_begun = self._table.folder / "_last_batch"

    def write(self, batch_id: int, rows: DataFrame) -> set[Partition]:
        """Write a batch's rows, replacing any from a previous attempt, and return their date partitions."""
        if self._last_begun.read_text() != str(batch_id):
            self._last_begun.write_text(str(batch_id))
        elif stale_partitions := self._table.partitions_of(
            self._table.read().filter(F.col("batch_id") == batch_id)
        ):
            self._table.overwrite(
                self._table.read(stale_partitions).filter(
                    F.col("batch_id") != batch_id
                ),
                stale_partitions,
            )

        observation = Observation()
        observed_df = rows.observe(
            observation,
            F.collect_set(F.array(F.expr(self._table.spec.partition_date))).alias(
                "days"
            ),
        )
        row_count = self._table.append(
            observed_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        affected_days = (
            {day for (day,) in observation.get["days"]} if row_count else set()
        )
        if partitions_to_compact := [
            day for day in affected_days if self._is_crowded(day)
        ]:
            self._table.overwrite(self._table.read(partitions_to_compact))
        return affected_days

    def read(
        self, days: Collection[Partition] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the log, optionally filtered to the given ``days`` and to batch IDs less than ``before``."""
        df = self._table.read(days)
        return (df if before is None else df.filter(F.col("batch_id") < before)).drop(
            "batch_id"
        )

    def _is_crowded(self, day: Partition) -> bool:
        has_enough_files = (
            self._table.partition_folder(day).entry_count()
            >= MAX_BATCHES_PER_DAY_FOLDER
        )
        return (
            has_enough_files
            and len(get_commit_globs(self._table.read([day])))
            >= MAX_BATCHES_PER_DAY_FOLDER
        )


class SeenIdStore:
    """Tracks the transaction IDs that a stream has processed, by batch."""

    def __init__(self, job_folder: SharedPath):
        self._index = IdIndex(job_folder / "seen_ids")

    def earlier(self, batch_id: int, batch: DataFrame) -> DataFrame:
        """Return the IDs in ``batch`` that were seen in an earlier batch."""
        return self._index.look_up(batch).filter(F.col("origin") < batch_id)

    def first_rows(self, batch_id: int, batch: DataFrame) -> DataFrame:
        """Stage and return the first row for each non-null ID not seen in an earlier batch."""
        deduped_df = dedup_first(batch.filter("transaction_id IS NOT NULL"))
        if batch_id > 0:
            deduped_df = new_rows_only(deduped_df, self.earlier(batch_id, batch), batch)
        return stage(deduped_df, "first-rows")

    def record(self, batch_id: int, deduped_df: DataFrame) -> None:
        self._index.add(
            deduped_df.select("transaction_id", F.lit(batch_id).alias("origin"))
        )
