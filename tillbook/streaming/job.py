"""Base classes for streaming jobs: the file source, checkpointing and replay of a recorded feed.

Jobs process micro-batches with batch DataFrame code and store their state in tables. Spark's built-in
stateful operators do not fit the feed's rules: ``dropDuplicates`` keeps an arbitrary row of a batch
rather than the first, and with a watermark, one future-dated row would make all other rows late.
"""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.runtime.files import SharedPath
from tillbook.runtime.staging import staging_folder, staging_scope
from tillbook.runtime.threads import run_concurrently
from tillbook.streaming.admission import accepted
from tillbook.streaming.state import BatchLog, SeenIdStore

log = logging.getLogger(__name__)

# By default Spark ignores files over a week older than the newest one, which could skip files restored from an archive.
_UNLIMITED_FILE_AGE = "36500d"


def feed_schema(columns: Sequence[str]) -> StructType:
    return StructType([schemas.FEED[name] for name in columns])


class StreamJob(ABC):
    """Base class for feed streaming jobs. ``folder`` holds the checkpoint and state, which must be kept together."""

    # The feed columns to read. Selecting columns in ``process`` does not prune the micro-batch scan.
    columns: Sequence[str] = tuple(schemas.FEED.names)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        out_of_order_schema = feed_schema(["feed_seq", "transaction_id", "arrived_at"])
        self.out_of_order = BatchLog(
            self.folder, "out_of_order", out_of_order_schema, "arrived_at"
        )

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark replays the batch after a failure."""

    def start(
        self, input_path: str, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Stream the Parquet files that land in ``input_path``, resuming from the last checkpoint.

        Each batch reads all new files, so the write order of files within a delivery does not matter. Deliveries
        should land atomically and in ``feed_seq`` order. Rows sequenced before those of an earlier batch are still
        processed, but cannot change its results, so they are logged and recorded in ``out_of_order``.

        Without a ``trigger_interval``, the query stops once all available data has been processed.
        """
        reader = self.spark.readStream.schema(feed_schema(self.columns))
        reader = reader.options(
            recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
        )
        trigger = (
            {"processingTime": f"{trigger_interval.total_seconds()} seconds"}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            reader.parquet(input_path)
            .writeStream.foreachBatch(self._process_and_release)
            .option("checkpointLocation", (self.folder / "checkpoint").uri)
            .trigger(**trigger)
            .start()
        )

    def replay(self, feed_df: DataFrame, num_deliveries: int = 2) -> None:
        """Replay a recorded feed through a new job, restarting from the checkpoint between deliveries."""
        splits = _split_by_feed_seq(feed_df.selectExpr(*self.columns), num_deliveries)
        with staging_scope():
            staging_path = SharedPath(self.spark, staging_folder(self.spark, "replay"))
            delivery_paths = [
                staging_path / f"delivery-{i}" for i in range(len(splits))
            ]
            input_path = staging_path / "inbox"
            write_tasks = (
                partial(split_df.write.parquet, path.uri)
                for split_df, path in zip(splits, delivery_paths, strict=True)
            )
            run_concurrently(self.spark, *write_tasks)
            input_path.make_folder()
            for i, delivery_path in enumerate(delivery_paths):
                delivery_path.move_to(input_path / str(i))
                self.start(input_path.uri).awaitTermination()

    def _process_and_release(self, batch: DataFrame, batch_id: int) -> None:
        with staging_scope():
            run_concurrently(
                self.spark,
                lambda: self.process(batch, batch_id),
                lambda: self._check_order(batch, batch_id),
            )

    def _check_order(self, batch: DataFrame, batch_id: int) -> None:
        # Alternate the high-water mark between two files, so a replayed batch can still read the previous batch's value.
        previous_file, current_file = (
            self.folder / f"_highest_feed_seq_{i % 2}" for i in (batch_id - 1, batch_id)
        )
        previous_max_seq = json.loads(previous_file.read_text() or "null")
        is_out_of_order = F.col("feed_seq") <= F.lit(previous_max_seq)
        ((out_of_order_count, max_seq),) = batch.agg(
            F.count_if(is_out_of_order),
            F.greatest(F.max("feed_seq"), F.lit(previous_max_seq)),
        ).collect()
        if out_of_order_count:
            log.warning(
                "batch %d has %d rows out of order: feed_seq had reached %d",
                batch_id,
                out_of_order_count,
                previous_max_seq,
            )
            self.out_of_order.write(batch_id, batch.filter(is_out_of_order))
        current_file.write_text(json.dumps(max_seq))


class DeduplicatingJob(StreamJob):
    """A streaming job that deduplicates by ID across all batches, keeping the first row."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = SeenIdStore(self.folder)

    def eligible(self, batch: DataFrame) -> DataFrame:
        """Return the candidate rows for deduplication."""
        return accepted(batch.select(*self.columns))

    @abstractmethod
    def apply(self, deduped_df: DataFrame, batch: DataFrame, batch_id: int) -> None:
        """Process ``deduped_df``, the first row of each previously unseen ID in ``batch``."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deduped_df = self._seen.first_rows(batch_id, self.eligible(batch))
        run_concurrently(
            self.spark,
            lambda: self.apply(deduped_df, batch, batch_id),
            lambda: self._seen.record(batch_id, deduped_df),
        )


def _split_by_feed_seq(feed_df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split the feed into consecutive ``feed_seq`` ranges with roughly equal row counts."""
    if num_splits == 1:
        return [feed_df]
    probabilities = [i / num_splits for i in range(1, num_splits)]
    splits, remaining_df = [], feed_df
    for upper_bound in feed_df.approxQuantile("feed_seq", probabilities, 0.01):
        splits.append(remaining_df.filter(f"feed_seq <= {int(upper_bound)}"))
        remaining_df = remaining_df.filter(f"feed_seq > {int(upper_bound)}")
    return [*splits, remaining_df]
