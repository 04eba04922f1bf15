"""An index of historical transaction IDs that supports batch lookups without shuffling the history."""

import uuid
from collections.abc import Collection
from functools import cached_property
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillbook import schemas
from tillbook.operators.joins import within_broadcast_limits
from tillbook.runtime.buckets import Buckets
from tillbook.runtime.files import SharedPath
from tillbook.runtime.session import shuffle_partitions

SEGMENTS_PER_LEVEL = 8

_ENTRY_SCHEMA = StructType(
    [StructField("transaction_id", schemas.TEXT), StructField("origin", schemas.BIGINT)]
)


class IdIndex:
    """An index of IDs and their numeric ``origin``, bucketed and sorted by ID. IDs never expire.

    Each append writes a segment. Once a level has :data:`SEGMENTS_PER_LEVEL` segments, they are compacted into
    one segment at the next level, so the file count grows logarithmically with the number of appends. An
    interrupted append or compaction can leave duplicate entries, which are harmless for lookups. If ``origins``
    is given, entries from any other origin are stale: lookups ignore them and compaction drops them.
    """

    def __init__(self, folder: SharedPath, origins: Collection[int] | None = None):
        self._folder = folder
        self._origins = origins

    def add(self, entries_df: DataFrame) -> None:
        """Append rows of ``transaction_id`` and ``origin``, then compact any full levels."""
        self._add_segment(
            0, entries_df.filter("transaction_id IS NOT NULL").to(_ENTRY_SCHEMA)
        )
        for level in count():
            if (
                sum(name.startswith("segment") for name in self._level(level).names())
                < SEGMENTS_PER_LEVEL
            ):
                return
            self._add_segment(level + 1, self._read(self._level(level)))
            self._buckets.write(
                self._folder.spark.createDataFrame([], _ENTRY_SCHEMA),
                self._level(level).uri,
                "overwrite",
            )

    def look_up(self, batch: DataFrame) -> DataFrame:
        """Return the index entries for the IDs in ``batch``. Only the batch's distinct IDs are shuffled."""
        batch_ids_df = self._buckets.align(batch.select("transaction_id").distinct())
        return self._read(self._folder).join(
            batch_ids_df.hint("shuffle_hash"), "transaction_id", "left_semi"
        )

    @cached_property
    def _buckets(self) -> Buckets:
        """The bucket spec. The bucket count is fixed at the session's shuffle partition count on first use."""
        bucket_count_file = self._folder / "_buckets"
        if not bucket_count_file.read_text():
            bucket_count_file.write_text(str(shuffle_partitions(self._folder.spark)))
        return Buckets("transaction_id", int(bucket_count_file.read_text()))

    def _level(self, level: int) -> SharedPath:
        return self._folder / f"level-{level}"

    def _add_segment(self, level: int, entries_df: DataFrame) -> None:
        self._buckets.write(
            entries_df, (self._level(level) / f"segment-{uuid.uuid4().hex}").uri
        )

    def _read(self, folder: SharedPath) -> DataFrame:
        entries_df = self._buckets.read(folder.spark, folder.uri, _ENTRY_SCHEMA)
        if self._origins is None:
            return entries_df
        origins_df = folder.spark.createDataFrame(
            pa.table({"origin": pa.array(self._origins, pa.int64())})
        )
        if within_broadcast_limits(len(self._origins), 8 * len(self._origins)):
            origins_df = F.broadcast(origins_df)
        return entries_df.join(origins_df, "origin", "left_semi").select(
            _ENTRY_SCHEMA.names
        )
