"""Writers for plain Parquet tables, one folder each, used for reports and side outputs."""

import logging
import secrets
from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.errors import InvalidTableNameError, TableExistsError
from tillbook.runtime.files import SharedPath, validate_overwrite_path

log = logging.getLogger(__name__)

WriteMode = Literal["append", "replace", "fail"]


def validate_write_args(table_name: str, mode: str) -> None:
    """Raise unless the mode is supported and the table name consists of letters, digits and underscores."""
    if mode not in get_args(WriteMode):
        raise ValueError(f"mode must be one of {get_args(WriteMode)}, not {mode!r}")
    if not table_name or not all(char == "_" or char.isalnum() for char in table_name):
        raise InvalidTableNameError(f"{table_name!r} is not a valid table name")


def overwrite_folder(df: DataFrame, folder: str) -> int:
    """Overwrite ``folder`` with ``df``, even if it is empty, and return the number of rows written."""
    observed_df, observation = _counted(df)
    observed_df.write.mode("overwrite").parquet(
        validate_overwrite_path(df.sparkSession, folder)
    )
    return observation.get["rows"]


def append_to_folder(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> int:
    """Append ``df`` to ``folder`` and return the number of rows written."""
    # By default all appends share one temporary directory, so this commit would also publish the completed
    # tasks of an earlier append that was killed, and a retry would duplicate those rows.
    unique_attempt_options = {
        "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
    }
    observed_df, observation = _counted(df)
    observed_df.write.options(**unique_attempt_options).partitionBy(*partition_by).mode(
        "append"
    ).parquet(folder)
    return observation.get["rows"]


def write_table(
    df: DataFrame, folder: str, table_name: str, mode: WriteMode = "append"
) -> int:
    """Write ``df`` to ``table_name`` under ``folder`` and return the number of rows written.

    Empty input is a no-op in every mode, so that an upstream outage cannot wipe a table. A replaced
    table is kept as ``<table_name>.previous`` until the next replacement.
    """
    if df.isEmpty():
        log.warning("nothing to write to %s", table_name)
        return 0
    validate_write_args(table_name, mode)
    target_path = SharedPath(df.sparkSession, folder) / table_name
    backup_path, swap_path = (
        SharedPath(target_path.spark, f"{target_path.uri}.{suffix}")
        for suffix in ("previous", "swapping")
    )
    _finalize_swap(target_path, backup_path, swap_path)
    if not target_path.exists() or mode == "append":
        return append_to_folder(df, target_path.uri)
    if mode == "fail":
        raise TableExistsError(f"table {table_name} exists")
    # An overwrite clears its target first, so stage the new data in the backup path and then swap it in.
    row_count = overwrite_folder(df, backup_path.uri)
    try:
        target_path.move_to(swap_path)
        backup_path.move_to(target_path)
    finally:
        _finalize_swap(target_path, backup_path, swap_path)
    return row_count


def _finalize_swap(
    target_path: SharedPath, backup_path: SharedPath, swap_path: SharedPath
) -> None:
    """Finalize a swap, including an interrupted one: back up the old table if it was replaced, else restore it."""
    if swap_path.exists():
        swap_path.move_to(backup_path if target_path.exists() else target_path)


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation
