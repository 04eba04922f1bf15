"""Execution environment for the queries: the extract timestamp and an isolated warehouse."""

import json
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators import cleaning
from tillbook.operators.joins import estimate_size_bytes
from tillbook.operators.marks import IdFlags
from tillbook.operators.transformation import TransformOptions
from tillbook.runtime.files import SharedPath
from tillbook.runtime.staging import staging_folder
from tillbook.sources.dataset import Dataset
from tillbook.warehouse import Warehouse
from tillbook.warehouse.table import Partition, Table, TableSpec

# When the extracts were taken. Time-dependent queries accept an argument to override it.
EXTRACT_TIME = datetime(2025, 1, 4, 12)


class Sandbox(Warehouse):
    """An isolated warehouse in the shared checkpoint folder, initialised from a dataset's export.

    The ``copied`` tables are copied in full. The ``layered`` tables store only what a job appends or overwrites and
    read the rest from the export, so a trial run does not need to copy the history. All other tables start empty.
    """

    def __init__(
        self,
        data: Dataset,
        copied: Sequence[TableSpec] = (),
        layered: Sequence[TableSpec] = (),
    ):
        self._data = data
        self._layered = {spec.name for spec in layered}
        super().__init__(data.spark, staging_folder(data.spark, "warehouse"))
        self.set_up({spec.name: data.read(spec.name) for spec in copied})

    def written(self, spec: TableSpec) -> DataFrame:
        """Read only a table's own files. For a layered table, this excludes the underlying export."""
        return Table(self.folder, spec).read()

    def _open(self, spec: TableSpec) -> Table:
        if spec.name in self._layered:
            return _LayeredTable(self.folder, spec, self._data)
        return super()._open(spec)


class _LayeredTable(Table):
    """A table that unions its own files with the exported rows of every partition it has not overwritten."""

    def __init__(self, parent: SharedPath, spec: TableSpec, data: Dataset):
        super().__init__(parent, spec)
        self._data = data
        self._exported = data.read(spec.name)
        self._replaced_list = self.folder / "_replaced"

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        exported = self._exported
        if overwritten := self._replaced():
            exported = self._data.read(self.spec.name, only=~self._lies_in(overwritten))
        if partitions is not None:
            exported = exported.filter(self._lies_in(partitions))
        return (
            exported
            if super().is_empty()
            else exported.unionByName(super().read(partitions))
        )

    def is_empty(self) -> bool:
        return False

    # A sandbox only lasts for a run or two, so indexing the export is not worth the cost.
    def unread(self, reader: str) -> AbstractContextManager[DataFrame]:
        return nullcontext(self.read())

    def stored_ids(self, batch: DataFrame) -> DataFrame:
        return self.read()

    def overwrite(
        self, rows: DataFrame, partitions: Collection[Partition] = ()
    ) -> set[Partition]:
        overwritten = super().overwrite(rows, partitions)
        self._replaced_list.write_text(
            json.dumps(list(overwritten | self._replaced()), default=str)
        )
        return overwritten

    def _replaced(self) -> set[Partition]:
        partition_values = (
            json.loads(self._replaced_list.read_text())
            if self._replaced_list.exists()
            else []
        )
        return {value and date.fromisoformat(value) for value in partition_values}

    def _lies_in(self, partitions: Collection[Partition]) -> Column:
        date_col = F.expr(self.spec.partition_date)
        dates = sorted(filter(None, partitions))
        # The IN list implies the range filter, but only the range is pushed down to the export scan.
        in_dates = (
            date_col.between(dates[0], dates[-1]) & date_col.isin(dates)
            if dates
            else F.lit(False)
        )
        return (
            date_col.isNull() | in_dates
            if None in partitions
            else date_col.isNotNull() & in_dates
        )


def get_transform_options(data: Dataset) -> TransformOptions:
    """Return the default transform options with the dataset's region lookup."""
    return TransformOptions(regions=data.regions())


def with_existence_flags(rows: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a boolean column per table indicating whether the row's transaction ID exists in that table."""
    if estimate_size_bytes(rows) <= cleaning.SMALL_BATCH_BYTES:
        return _join_existence_flags(rows, **tables)
    id_flags = IdFlags.of(
        _join_existence_flags(rows.select("transaction_id").distinct(), **tables),
        tables,
    )
    return id_flags.settled(rows).unionByName(id_flags.look_up(id_flags.doubtful(rows)))


def _join_existence_flags(rows: DataFrame, **tables: DataFrame) -> DataFrame:
    for name, table in tables.items():
        existing_ids = table.select(
            "transaction_id", F.lit(True).alias(name)
        ).distinct()
        rows = rows.join(existing_ids, "transaction_id", "left").select(
            *rows.columns, F.isnotnull(name).alias(name)
        )
    return rows


def with_daily_total(transactions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``daily_total``, the transaction count from the daily summary for each row's date."""
    totals = warehouse.summaries.read().selectExpr(
        "summary_date", "total_transactions AS daily_total"
    )
    daily_totals = F.broadcast(totals)
    return transactions.join(
        daily_totals, F.expr("date_part_date = summary_date"), "left"
    ).drop("summary_date")


def step_results(
    spark: SparkSession, steps: Sequence[tuple], columns_ddl: str
) -> DataFrame:
    """Build a DataFrame of a job's step results, with ``step_no`` starting at 1."""
    schema = StructType.fromDDL(f"step_no int, {columns_ddl}")
    rows = [
        dict(zip(schema.names, (step_no, *step), strict=True))
        for step_no, step in enumerate(steps, start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)
