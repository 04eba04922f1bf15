"""Collect Spark execution metrics for a block of code from the test session's event log."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

TAG = "tillbook.test.block"


@dataclass
class WorkMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    operators: set[str] = field(default_factory=set)


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return Spark config for a single uncompressed log of stages and tasks, excluding plan events to keep it small."""
    plan_events = (
        "SQLExecutionStart",
        "SQLAdaptiveExecutionUpdate",
        "SQLAdaptiveSQLMetricUpdates",
    )
    excluded = [
        f"org.apache.spark.sql.execution.ui.SparkListener{name}" for name in plan_events
    ]
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            [*excluded, "SparkListenerTaskStart", "SparkListenerJobStart"]
        ),
    }


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Yield metrics for the stages run in the ``with`` block. They are populated when the block exits."""
    sc = spark.sparkContext
    metrics = WorkMetrics()
    block_id = uuid.uuid4().hex
    (log_path,) = Path(sc.getConf().get("spark.eventLog.dir")).glob(
        f"{sc.applicationId}*"
    )
    start_offset = log_path.stat().st_size
    sc.setLocalProperty(TAG, block_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty(TAG, None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()

    stage_ids = set()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for event in (
            json.loads(line)
            for line in log_file
            if line.startswith(b'{"Event"') and line.endswith(b"\n")
        ):
            if (
                event["Event"] == "SparkListenerStageSubmitted"
                and event["Properties"].get(TAG) == block_id
            ):
                stage_ids.add(event["Stage Info"]["Stage ID"])
                scopes = (
                    rdd["Scope"]
                    for rdd in event["Stage Info"]["RDD Info"]
                    if "Scope" in rdd
                )
                metrics.operators.update(json.loads(scope)["name"] for scope in scopes)
            elif (
                event["Event"] == "SparkListenerTaskEnd"
                and event["Stage ID"] in stage_ids
                and "Task Metrics" in event
            ):
                metrics.rows_read += event["Task Metrics"]["Input Metrics"][
                    "Records Read"
                ]
                metrics.rows_shuffled += event["Task Metrics"]["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.bytes_shuffled += event["Task Metrics"][
                    "Shuffle Write Metrics"
                ]["Shuffle Bytes Written"]
    assert stage_ids, "the block ran no stage"
