"""Staging tables for intermediate results, stored in the cluster's shared checkpoint directory.

A result used by several passes is materialized once as Parquet. Unlike a cache, a staging table survives
executor loss, truncates lineage, supports column pruning on each pass, and provides size statistics
for choosing between a broadcast join and a shuffle join.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import TillbookError
from tillbook.runtime.files import SharedPath
from tillbook.runtime.session import is_local

_PROCESS_FOLDER = f"tillbook-{uuid.uuid4().hex}"
_scope: ContextVar[list[SharedPath] | None] = ContextVar("staging_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()


def _checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise TillbookError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return context.getCheckpointDir()


def application_folder(spark: SparkSession) -> SharedPath:
    """Get or create this application's folder on shared storage. It is deleted when the application exits."""
    folder = SharedPath(spark, _checkpoint_root(spark)) / _PROCESS_FOLDER
    if not folder.exists():
        folder.make_folder()
        folder.remove_on_exit()
    return folder


def staging_folder(spark: SparkSession, label: str) -> str:
    """Return a unique staging path on shared storage.

    It is deleted when the enclosing :func:`staging_scope` exits, or on application exit if there is no scope.
    """
    folder = application_folder(spark) / f"{label}-{uuid.uuid4().hex}"
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    return folder.uri


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so that recurring jobs do not leak storage."""
    scope_folders: list[SharedPath] = []
    token = _scope.set(scope_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.remove()


def stage(
    rows: DataFrame,
    label: str = "stage",
    partition_by: Sequence[str] | None = None,
    *,
    compact: bool = False,
) -> DataFrame:
    """Materialize ``rows`` as Parquet on shared storage and return the staged table.

    ``compact`` enables stronger (zstd) compression, which is worthwhile when staging a full batch.
    """
    spark = rows.sparkSession
    folder = staging_folder(spark, label)
    rows.write.parquet(
        folder, partitionBy=partition_by, compression="zstd" if compact else None
    )
    staged = spark.read.schema(rows.schema).parquet(folder)
    _folders[staged] = SharedPath(spark, folder)
    return staged


def release_staged(*tables: DataFrame) -> None:
    """Delete the files of tables returned by :func:`stage`, such as earlier loop iterations. Others are ignored."""
    for table in tables:
        if folder := _folders.pop(table, None):
            folder.remove()


def stage_and_measure(
    rows: DataFrame, label: str, /, *, compact: bool = False, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stage`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(measure.alias(name) for name, measure in measures.items())
    )
    return stage(observed, label, compact=compact), observation.get


def stage_and_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also count the rows in the same pass."""
    staged, metrics = stage_and_measure(rows, label, rows=F.count("*"))
    return staged, metrics["rows"]
