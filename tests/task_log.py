"""Collect Spark task metrics from an event log written to the test's directory."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class TaskLog:
    def __init__(self) -> None:
        self.events: list[dict] = []

    def _per_task(self, metric_group: str, metric_name: str) -> list[int]:
        return [
            e["Task Metrics"][metric_group][metric_name]
            for e in self.events
            if "Task Metrics" in e
        ]

    @property
    def rows_shuffled(self) -> int:
        return sum(self._per_task("Shuffle Write Metrics", "Shuffle Records Written"))

    @property
    def rows_written(self) -> int:
        return sum(self._per_task("Output Metrics", "Records Written"))

    @property
    def rows_read(self) -> int:
        return sum(self._per_task("Input Metrics", "Records Read"))

    @property
    def most_rows_shuffled_to_a_task(self) -> int:
        return max(self._per_task("Shuffle Read Metrics", "Total Records Read"))

    @property
    def most_rows_from_an_operator(self) -> int:
        output_row_counts = Counter()
        for task_info in (e["Task Info"] for e in self.events if "Task Metrics" in e):
            for metric in task_info["Accumulables"]:
                if metric["Name"] == "number of output rows":
                    output_row_counts[metric["ID"]] += int(metric["Update"])
        return max(output_row_counts.values())

    @property
    def most_memory_of_a_task(self) -> int:
        """Peak on-heap execution memory (sorting and hashing) of any task, in bytes."""
        task_metrics = [e["Task Metrics"] for e in self.events if "Task Metrics" in e]
        return max(metrics["Peak On Heap Execution Memory"] for metrics in task_metrics)

    @property
    def most_memory_with_broadcasts(self) -> int:
        """Peak execution memory of any task, including broadcast join tables, in bytes."""
        task_metrics = [e["Task Metrics"] for e in self.events if "Task Metrics" in e]
        return max(metrics["Peak Execution Memory"] for metrics in task_metrics)

    @property
    def final_plans(self) -> list[str]:
        """The final physical plan of each query, with one operator per line."""

        def format_plan(node: dict) -> str:
            return "\n".join(
                [node["simpleString"], *map(format_plan, node["children"])]
            )

        latest_plans = {
            e["executionId"]: e["sparkPlanInfo"]
            for e in self.events
            if "sparkPlanInfo" in e
        }
        return [format_plan(plan) for plan in latest_plans.values()]


@contextmanager
def logged_tasks(spark: SparkSession, parent: Path) -> Iterator[TaskLog]:
    """Record the Spark jobs run inside the ``with`` block. The log is populated on exit."""
    log_dir = Path(tempfile.mkdtemp(dir=parent))
    log = TaskLog()
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield log
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    log.events = [
        json.loads(line) for line in (log_dir / "events").read_bytes().splitlines()
    ]
