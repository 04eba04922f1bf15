"""A Parquet table with a declared schema, partitioned by date."""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillbook.errors import KeyConflictError, TableExistsError
from tillbook.operators.columns import conform_columns
from tillbook.operators.joins import estimate_size_bytes, exclude_keys
from tillbook.runtime.files import SharedPath
from tillbook.runtime.session import shuffle_partitions
from tillbook.sources.folders import append_to_folder, overwrite_folder
from tillbook.warehouse.id_index import IdIndex
from tillbook.warehouse.increments import Bookmark, get_commit_globs, with_commit_id
from tillbook.warehouse.lock import require_held_locks

# A partition column value; None is the partition for rows with a null date.
Partition = date | None

# Up to this size, scanning the table is cheaper than maintaining an index.
MAX_UNINDEXED_BYTES = 2**20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SCHEMA_FILE = "_schema.json"
_ADOPTED_FILE = "_adopted"
_MAX_KEY_FILE = "_highest_key"
_ID_INDEX = "id_index"
_SMALL_FILE_WRITERS = 8
# Far more keys than a task needs, but few enough that 30,000 loads of 4,000 tasks stay below 2^53.
_KEYS_PER_TASK = 2**26
# Above these averages, rows are shuffled before writing to limit the file count and avoid exhausting a task's keys.
_IN_PLACE_FILES_PER_TASK = 32
_IN_PLACE_ROWS_PER_TASK = _KEYS_PER_TASK // 8


def assign_surrogate_keys(df: DataFrame, key: str, above: int) -> DataFrame:
    """Assign each row a unique ``key`` greater than ``above``, without a shuffle. Write the result directly."""
    task_id = F.shiftright(key, 33)
    row_offset = F.col(key) % 2**33
    overflow = F.raise_error(
        "a task has too many rows for its range of keys; is adaptive execution off?"
    )
    key_expr = F.when(
        row_offset < _KEYS_PER_TASK, task_id * _KEYS_PER_TASK + row_offset + (above + 1)
    ).otherwise(overflow)
    return df.withColumn(key, F.monotonically_increasing_id()).withColumn(key, key_expr)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and partitioning.

    Attributes:
        partition_column: the column to partition by. It is hidden from readers unless ``schema`` includes it.
        partition_date: SQL expression for a row's partition date, evaluated on every write.
        key: the primary key column; tables without one support only append and overwrite.
        generated_key: whether to generate surrogate keys for rows written without the key column.
        defaults: default SQL expressions for columns omitted from a write; other missing columns become null.
        lanes: number of salt buckets per partition, to parallelize writes since loads are skewed to one partition.
    """

    name: str
    schema: StructType
    partition_column: str
    partition_date: str
    key: str | None = None
    generated_key: bool = False
    defaults: Mapping[str, str] = field(default_factory=dict)
    lanes: int = 1


class Table:
    """Reads and writes one table. Writers must hold the warehouse's lock."""

    def __init__(self, parent: SharedPath, spec: TableSpec):
        self.spec = spec
        self._parent = parent
        self.folder = parent / spec.name
        self.spark = parent.spark

    def create(self) -> None:
        """Create the table if it does not exist. Raise ``TableExistsError`` if it exists with a different schema."""
        schema_file = self.folder / _SCHEMA_FILE
        stored_schema_json = schema_file.read_text() if schema_file.exists() else ""
        if not stored_schema_json:
            schema_file.write_text(self.spec.schema.json())
        elif stored_schema_json != self.spec.schema.json():
            raise TableExistsError(f"{self.folder.uri} was created with other columns")

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table's current rows. If ``partitions`` is given, all others are pruned before file listing."""
        if partitions is None:
            paths = [self.folder.uri]
        else:
            partition_paths = {
                self.partition_folder(partition).uri for partition in partitions
            }
            paths = [
                path
                for name in self.folder.names()
                if (path := (self.folder / name).uri) in partition_paths
            ]
        return self._scan(paths).to(self.spec.schema)

    @contextmanager
    def unread(self, consumer: str) -> Iterator[DataFrame]:
        """Yield the rows written or rewritten since the consumer's bookmark, and advance it if the block succeeds."""
        with self._bookmark(consumer).advancing(self._lots()) as files:
            yield self._scan(files).to(self.spec.schema)

    def mark_unread(self, consumer: str) -> None:
        """Reset the consumer's bookmark so that its next incremental read returns all rows."""
        self._bookmark(consumer).reset()

    def stored_ids(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored ``transaction_id`` values. IDs that are not in ``batch_df`` may be omitted.

        Unless the table is small, they come from a sidecar index, which is first updated with any unindexed files.
        """
        if estimate_size_bytes(df := self.read()) <= MAX_UNINDEXED_BYTES:
            return df
        commit_globs = self._lots()
        index = IdIndex(
            self._parent / _ID_INDEX / self.spec.name, origins=list(commit_globs)
        )
        with self._bookmark(_ID_INDEX).advancing(commit_globs) as files:
            if files:
                index.add(
                    with_commit_id(self._scan(files), "origin").select(
                        "transaction_id", "origin"
                    )
                )
        return index.look_up(batch_df)

    def partition_folder(self, partition: Partition) -> SharedPath:
        return (
            self.folder / f"{self.spec.partition_column}={partition or _NULL_PARTITION}"
        )

    def is_empty(self) -> bool:
        return not any(
            name.startswith(f"{self.spec.partition_column}=")
            for name in self.folder.names()
        )

    def stored_columns(self) -> list[str]:
        """Return the column names from the Parquet files, or from the schema file if the table is empty."""
        if self.is_empty():
            return StructType.fromJson(
                json.loads((self.folder / _SCHEMA_FILE).read_text())
            ).names
        hidden_columns = {self.spec.partition_column} - set(self.spec.schema.names)
        return [
            name
            for name in self.spark.read.parquet(self.folder.uri).columns
            if name not in hidden_columns
        ]

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values of ``df``. With at most one per day, they are safe to collect."""
        return {
            row[0]
            for row in df.selectExpr(self.spec.partition_date).distinct().collect()
        }

    def highest_key(self) -> int:
        """Return the largest key the table has ever held, or 0 if it has had no positive keys.

        This high-water mark is persisted to a file. Filtering for keys above it lets the scan skip older
        data, and the keys of deleted rows are never reused.
        """
        if self.is_empty():
            return 0
        key = self.spec.key
        max_key_file = self.folder / _MAX_KEY_FILE
        high_water_mark = (
            int(max_key_file.read_text() or 0) if max_key_file.exists() else 0
        )
        max_key = (
            self.read()
            .filter(F.col(key) > high_water_mark)
            .agg(F.max(key))
            .collect()[0][0]
            or high_water_mark
        )
        if max_key > high_water_mark:
            max_key_file.write_text(str(max_key))
        return max_key

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written.

        Generated keys are unique and greater than all earlier keys, but not consecutive. They are assigned
        after the last shuffle from a separate range per write task, so task retries cannot create duplicates.
        """
        return self._append_placed(
            self._arrange(df), has_keys=self.spec.key in df.columns
        )

    def append_in_place(self, df: DataFrame, source_df: DataFrame | None = None) -> int:
        """Like :meth:`append`, for evenly distributed data where each task has enough rows to write its own files.

        Skips the shuffle unless tasks would write too many files or rows, and also skips the sort if the rows
        have keys and share one partition. If ``df`` is expensive to compute, pass a ``source_df`` with the same dates.
        """
        spec = self.spec
        num_tasks = shuffle_partitions(self.spark)
        counts = dict(
            self._place(df if source_df is None else source_df)
            .groupBy(spec.partition_column)
            .count()
            .collect()
        )
        max_files = sum(min(count, num_tasks) for count in counts.values())
        if (
            max_files > _IN_PLACE_FILES_PER_TASK * num_tasks
            or sum(counts.values()) > _IN_PLACE_ROWS_PER_TASK * num_tasks
        ):
            return self.append(df)
        output_df = self._place(df)
        has_keys = spec.key in df.columns
        if len(counts) != 1 or not has_keys:
            return self._append_placed(output_df, has_keys=has_keys)
        require_held_locks()
        return append_to_folder(
            output_df.drop(spec.partition_column), self.partition_folder(*counts).uri
        )

    def append_missing(self, df: DataFrame) -> int:
        """Append the rows whose key is not yet in the table. Keys in ``df`` must be unique."""
        if self.is_empty():
            return self.append(df)
        return self.append(
            df.join(self.read().select(self.spec.key), self.spec.key, "left_anti")
        )

    def check_new_keys(self, df: DataFrame) -> None:
        """Raise ``KeyConflictError`` if appending ``df`` would leave the table with null or duplicate keys."""
        key = self.spec.key
        keys_df = (
            conform_columns(df, self.spec.schema)
            .select(key)
            .union(self.read().select(key))
        )
        if (
            conflict := keys_df.groupBy(key)
            .count()
            .filter(f"count > 1 OR {key} IS NULL")
            .first()
        ):
            raise KeyConflictError(
                f"{self.spec.name}.{key} would be null or repeated: {conflict[key]!r}"
            )

    def adopt(self, df: DataFrame) -> None:
        """Import existing rows once, preserving their keys. An interrupted import resumes on the next call."""
        if not (self.folder / _ADOPTED_FILE).exists():
            self.append_missing(df)
            (self.folder / _ADOPTED_FILE).write_text()

    def overwrite(
        self, df: DataFrame, partitions: Collection[Partition] = ()
    ) -> set[Partition]:
        """Overwrite ``partitions`` and any others present in ``df``, and return all overwritten partitions."""
        partition_col = self.spec.partition_column
        observation = Observation()
        observed_df = self._arrange(df).observe(
            observation, F.collect_set(F.array(partition_col)).alias("partitions")
        )
        writer = observed_df.write.partitionBy(partition_col).option(
            "partitionOverwriteMode", "dynamic"
        )
        require_held_locks()
        writer.mode("overwrite").parquet(self.folder.uri)
        written_partitions = {
            partition for (partition,) in observation.get["partitions"]
        }
        # Dynamic partition overwrite skips partitions with no incoming rows, so clear those explicitly.
        for empty_partition in set(partitions) - written_partitions:
            overwrite_folder(
                self.read([]).drop(partition_col),
                self.partition_folder(empty_partition).uri,
            )
        return written_partitions | set(partitions)

    def replace_rows(self, old_df: DataFrame, new_df: DataFrame | None = None) -> None:
        """Delete ``old_df`` and insert ``new_df``, rewriting only the affected partitions. Stage both inputs first."""
        key = self.spec.key
        new_df = (
            self.read([])
            if new_df is None
            else conform_columns(new_df, self.spec.schema)
        )
        partitions = self.partitions_of(
            conform_columns(old_df, self.spec.schema).union(new_df)
        )
        if partitions:
            if self.spec.generated_key:
                # Persist the high-water mark in case the row with the largest key is deleted.
                self.highest_key()
            unchanged_df = exclude_keys(self.read(partitions), old_df, key)
            self.overwrite(unchanged_df.unionByName(new_df), partitions)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        data_fields = [
            column
            for column in self.spec.schema
            if column.name != self.spec.partition_column
        ]
        read_schema = StructType(
            [*data_fields, StructField(self.spec.partition_column, DateType())]
        )
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.folder.uri)
            .parquet(*paths)
        )

    def _bookmark(self, consumer: str) -> Bookmark:
        return Bookmark(self._parent / consumer / self.spec.name / "_lots_read")

    def _lots(self) -> dict[int, str]:
        return get_commit_globs(self._scan([self.folder.uri]))

    def _append_placed(self, output_df: DataFrame, *, has_keys: bool) -> int:
        if self.spec.generated_key and not has_keys:
            output_df = assign_surrogate_keys(
                output_df, self.spec.key, above=self.highest_key()
            )
        require_held_locks()
        return append_to_folder(
            output_df, self.folder.uri, [self.spec.partition_column]
        )

    def _place(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and add the partition column."""
        conformed_df = conform_columns(df, self.spec.schema, self.spec.defaults)
        return conformed_df.withColumn(
            self.spec.partition_column, F.expr(self.spec.partition_date)
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and shuffle it by partition to produce fewer, larger files."""
        spec, output_df = self.spec, self._place(df)
        if spec.key == spec.partition_column:
            # With one row per file, opening files dominates the cost, so parallelize regardless of data size.
            return output_df.repartition(_SMALL_FILE_WRITERS, spec.partition_column)
        # Unlike a repartition, a rebalance further splits a skewed date's salt buckets and coalesces small ones.
        salted_df = output_df.withColumn(
            "_lane", F.expr(f"pmod(xxhash64(*), {spec.lanes})")
        )
        return salted_df.hint("rebalance", spec.partition_column, "_lane").drop("_lane")
