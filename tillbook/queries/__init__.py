"""Expose every job and report as a function of ``(spark, data_dir)`` over a folder of extracts.

``data_dir`` is a read-only :class:`tillbook.sources.dataset.Dataset`. Jobs that write use a
:class:`tillbook.queries.sandbox.Sandbox` in the shared checkpoint folder and return their output.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used as a reference in tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import (
    analysis,
    batches,
    dashboard,
    fraud,
    loading,
    previews,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            batches,
            previews,
            loading,
            upkeep,
            dashboard,
            analysis,
            fraud,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
