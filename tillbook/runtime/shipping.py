"""Distribute the package to the executors, so it only needs to be installed on the machine that submits the job."""

import io
import os
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillbook.runtime.session import is_local
from tillbook.runtime.staging import application_folder

_PACKAGE = Path(__file__).absolute().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on this application's Python workers. Call before defining any Python task."""
    context = spark.sparkContext
    with _shipping_lock:
        # If the package is not a directory, it was submitted as an archive and Spark has already distributed it.
        if context in _shipped_contexts or not _PACKAGE.is_dir():
            return
        if is_local(spark):
            python_paths = (str(_PACKAGE.parent), context.environment.get("PYTHONPATH"))
            context.environment["PYTHONPATH"] = os.pathsep.join(
                filter(None, python_paths)
            )
        else:
            archive_path = application_folder(spark) / f"{_PACKAGE.name}.zip"
            archive_path.write_bytes(_build_archive())
            context.addPyFile(archive_path.qualified())
        _shipped_contexts.add(context)


def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
