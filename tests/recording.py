"""Capture Spark execution metrics for a block of test code from the session's event log."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class SparkEventLog:
    def __init__(self) -> None:
        self.events: list[dict] = []

    @property
    def jobs(self) -> int:
        return len(self._of("JobStart"))

    @property
    def shuffled_rows(self) -> int:
        write_metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"]
            for task in self._of("TaskEnd")
        )
        return sum(metrics["Shuffle Records Written"] for metrics in write_metrics)

    @property
    def rows_read(self) -> int:
        return sum(
            task["Task Metrics"]["Input Metrics"]["Records Read"]
            for task in self._of("TaskEnd")
        )

    @property
    def peak_task_bytes(self) -> int:
        return max(
            task["Task Metrics"]["Peak Execution Memory"]
            for task in self._of("TaskEnd")
        )

    def scans_of(self, table_name: str) -> int:
        """Count the scans in completed stages whose source path contains ``table_name``."""
        nodes = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        accumulator_ids = set()
        for node in nodes:
            nodes += node["children"]
            if table_name in node["metadata"].get("Location", ""):
                accumulator_ids |= {
                    m["accumulatorId"]
                    for m in node["metrics"]
                    if "output rows" in m["name"]
                }
        stages = (
            stage["Stage Info"]["Accumulables"] for stage in self._of("StageCompleted")
        )
        return sum(
            accumulator["ID"] in accumulator_ids
            for stage in stages
            for accumulator in stage
        )

    def _of(self, event_type: str) -> list[dict]:
        return [
            event
            for event in self.events
            if event["Event"] == f"SparkListener{event_type}"
        ]


def event_log_settings(folder: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.ui.explainMode": "simple",
    }


@contextmanager
def recording(spark: SparkSession) -> Iterator[SparkEventLog]:
    """Yield a `SparkEventLog` that is populated with the block's events on exit."""
    sc = spark.sparkContext
    (log_path,) = Path(sc.getConf().get("spark.eventLog.dir")).glob(
        f"{sc.applicationId}*"
    )

    def flush() -> str:
        """Run a tagged job and return its unique marker, since Spark flushes the log when a job ends."""
        marker = uuid.uuid4().hex
        sc.setJobDescription(marker)
        spark.range(1, numPartitions=1).collect()
        sc.setJobDescription(None)
        sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        return marker

    flush()
    start_offset = log_path.stat().st_size
    event_log = SparkEventLog()
    yield event_log
    end_marker = flush().encode()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        event_log.events = [
            json.loads(line)
            for line in log_file.read().partition(end_marker)[0].split(b"\n")[:-1]
        ]
