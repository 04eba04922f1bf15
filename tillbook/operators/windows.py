"""Skew-resistant ordered windows that split hot keys across tasks.

``Window.partitionBy(sender)`` sends all of a bulk payer's rows to a single task. This module instead
samples a bounded number of rows uniformly and uses them as boundaries to range-partition each key into
slices. A key gets boundaries in proportion to its size, so most keys get none and a hot key is split into
many slices, even if all its rows share one timestamp. Windows run per slice and need little state from
preceding slices:

* the lag of a slice's first row is the boundary row, as each boundary is the last row of its own slice;
* a running aggregate is offset by the totals of the preceding slices.

Sampling affects only the partitioning. Every row is processed, and results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.arguments import ColumnOrName, quote_identifiers
from tillbook.runtime.session import shuffle_partitions

# Sampled boundaries give uneven slices; with this many per task, even the largest is below a task's share of rows.
_SLICES_PER_TASK = 16
# Caps the size of every broadcast in this module, regardless of input size.
_MAX_SLICES = 2**16


@dataclass(frozen=True)
class SlicedWindow:
    """A window over keys range-partitioned into slices. Build it with :meth:`over` and finish with :meth:`rows`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    # Partition count for the ordered repartition before the next window, or 0 if none is pending.
    _sorted_tasks: int = 0

    @classmethod
    def over(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SlicedWindow:
        """Create a window partitioned by ``keys`` (global if empty), ordered ascending with nulls first.

        Rows that tie on all of ``order_by`` share a slice, so end it with a unique column. ``df`` is
        evaluated more than once and must be deterministic. Null is treated as a regular key value.
        """
        depth = _slice_depth(df)
        sample = _sample_rows(df, [*keys, *order_by], 2**depth - 1)
        bounds = F.expr(f"sort_array(collect_list({_struct_sql(order_by)})) AS _cuts")
        if keys:
            bounds_per_key = F.broadcast(
                sample.groupBy(F.expr(f"{_struct_sql(keys)} AS _key")).agg(bounds)
            )
            with_bounds = df.join(
                bounds_per_key, F.expr(f"{_struct_sql(keys)} = _key"), "left"
            ).drop("_key")
        else:
            with_bounds = df.withColumn("_cuts", sample.agg(bounds).scalar())
        return cls(
            _find_slice(with_bounds, _struct_sql(order_by), depth), keys, order_by
        )

    @classmethod
    def over_sorted(cls, df: DataFrame, order_by: Sequence[str]) -> SlicedWindow:
        """Create a global window like :meth:`over`, assigning slices to partitions in sort order.

        The window's shuffle then doubles as that of a global sort, which ``sortWithinPartitions`` completes. Add
        running aggregates first, or computing their per-slice offsets would go through that shuffle too.
        """
        num_partitions = shuffle_partitions(df.sparkSession)
        partition_id = F.expr(
            f"int(_slice * {num_partitions}L DIV {2 ** _slice_depth(df)})"
        )
        return cls(
            cls.over(df, [], order_by)._sealed().withColumn("_task", partition_id),
            [],
            order_by,
            num_partitions,
        )

    def rows(self) -> DataFrame:
        """Return the input rows with the window columns added so far."""
        return self._rows.drop("_slice", "_cut", "_is_sliced", "_task")

    def with_slice_number(self, name: str) -> SlicedWindow:
        """Add each row's zero-based slice index within its key, or null if the key is not sliced."""
        return replace(
            self,
            _rows=self._sealed().withColumn(
                name, F.expr("if(_is_sliced, _slice, NULL)")
            ),
        )

    def with_previous(self, **columns: str) -> SlicedWindow:
        """Add the previous row's values of the given sort columns, null on a key's first row."""
        is_first_row = F.row_number().over(self._within_slice()) == 1
        lag_columns = {
            name: F.when(is_first_row, F.col("_cut")[column]).otherwise(
                F.lag(column).over(self._within_slice())
            )
            for name, column in columns.items()
        }
        return replace(
            self,
            _rows=self._dealt(self._rows).withColumns(lag_columns),
            _sorted_tasks=0,
        )

    def with_running_sum(self, **values: Column) -> SlicedWindow:
        """Add running sums of ``values`` per key, including the current row; nulls count as 0."""
        zero_filled = {
            name: F.coalesce(value, F.lit(0)) for name, value in values.items()
        }
        return self._with_running(
            zero_filled,
            F.sum,
            lambda subtotal, offset: subtotal + F.coalesce(offset, F.lit(0)),
        )

    def with_running_max(self, **values: Column) -> SlicedWindow:
        """Add running maximums of ``values`` per key, including the current row."""
        return self._with_running(values, F.max, F.greatest)

    def with_row_number(self, name: str) -> SlicedWindow:
        """Add a one-based row number within each key."""
        return self.with_running_sum(**{name: F.lit(1)})

    def _within_slice(self) -> WindowSpec:
        # ``_is_sliced`` depends only on the key. Including it lets a filter on it be pushed below the shuffle.
        task_columns = ["_task"] if "_task" in self._rows.columns else []
        return Window.partitionBy(
            *task_columns, *self._keys, "_slice", "_is_sliced"
        ).orderBy(*self._order)

    def _dealt(self, df: DataFrame) -> DataFrame:
        return (
            df.repartitionById(self._sorted_tasks, "_task")
            if self._sorted_tasks
            else df
        )

    def _sealed(self) -> DataFrame:
        """Return the rows with ``_slice`` behind an optimizer barrier, so it is safe to join or filter on.

        The optimizer would otherwise inline the column down to the scan, tripling its expression size with
        every binary search step. It does not inline through a generator.
        """
        return self._rows.withColumn("_slice", F.explode(F.array("_slice")))

    def _with_running(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[ColumnOrName], Column],
        combine: Callable[[Column, Column], Column],
    ) -> SlicedWindow:
        sliced_df = self._sealed()
        slice_columns = [*self._keys, "_slice"]
        offset_names = {name: f"_carried_{name}" for name in values}
        prior_slices = (
            Window.partitionBy(*self._keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Only sliced keys have preceding slices, so this table has at most two rows per boundary.
        offsets = (
            sliced_df.filter("_is_sliced")
            .groupBy(*slice_columns)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .select(
                F.expr(f"{_struct_sql(slice_columns)} AS _carried_to"),
                *(
                    aggregate(name).over(prior_slices).alias(offset_names[name])
                    for name in values
                ),
            )
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        result = (
            self._dealt(sliced_df)
            .withColumns(
                {
                    name: aggregate(value).over(running_window)
                    for name, value in values.items()
                }
            )
            .join(
                F.broadcast(offsets),
                F.expr(f"{_struct_sql(slice_columns)} = _carried_to"),
                "left",
            )
            .withColumns(
                {
                    name: combine(F.col(name), F.col(offset_names[name]))
                    for name in values
                }
            )
            .drop("_carried_to", *offset_names.values())
        )
        return replace(self, _rows=result, _sorted_tasks=0)


def _slice_depth(df: DataFrame) -> int:
    """Return the base-2 logarithm of the number of slices."""
    return (
        min(_SLICES_PER_TASK * shuffle_partitions(df.sparkSession), _MAX_SLICES) - 1
    ).bit_length()


def _struct_sql(columns: Sequence[str]) -> str:
    """Return SQL for a struct of ``columns``. Structs compare field by field; nulls are equal and sort first."""
    return f"struct({quote_identifiers(columns)})"


def _sample_rows(df: DataFrame, columns: Sequence[str], size: int) -> DataFrame:
    """Return ``columns`` for a deterministic, uniform sample of at most ``size`` rows."""
    # Hash rows into ``size`` buckets and keep the min-hash row of each, which avoids counting the input first.
    row_hash = f"xxhash64({quote_identifiers(columns)})"
    min_hash_row = F.expr(f"min_by({_struct_sql(columns)}, {row_hash}) AS row")
    sample = df.groupBy(F.expr(f"pmod({row_hash}, {size})")).agg(min_hash_row)
    return sample.select("row.*")


def _find_slice(df: DataFrame, sort_key: str, depth: int) -> DataFrame:
    """Binary search ``_cuts``, replacing it with the number of boundaries below ``sort_key`` and the last of them."""
    df = df.selectExpr("*", f"{sort_key} AS _position", "0 AS _slice")
    for level in reversed(range(depth)):
        step = 2**level
        next_slice_sql = (
            f"if(get(_cuts, _slice + {step - 1}) < _position, _slice + {step}, _slice)"
        )
        df = df.withColumn("_slice", F.expr(next_slice_sql))
    slice_metadata = {
        "_cut": F.expr("get(_cuts, _slice - 1)"),
        "_is_sliced": F.isnotnull("_cuts"),
    }
    return df.withColumns(slice_metadata).drop("_cuts", "_position")
