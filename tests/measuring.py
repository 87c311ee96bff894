"""Collect read, shuffle and write row counts from a Spark event log."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Row counts summed over all tasks, plus the number of tasks per stage that read shuffle rows.

    ``task_memory`` is the highest peak execution memory (hash tables and sorts) of any task, in bytes.
    """

    read: int = 0
    shuffled: int = 0
    written: int = 0
    task_memory: int = 0
    shuffle_readers: Counter[int] = field(default_factory=Counter)


@contextmanager
def measured(spark: SparkSession, scratch: Path) -> Iterator[TaskMetrics]:
    """Collect task metrics for a ``with`` block, writing the event log under ``scratch``.

    The yielded metrics are only populated after the block exits.
    """
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(dir=scratch))
    totals = TaskMetrics()
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield totals
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "log").read_bytes().splitlines():
        event = json.loads(line)
        if metrics := event.get("Task Metrics"):
            totals.read += metrics["Input Metrics"]["Records Read"]
            totals.shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals.written += metrics["Output Metrics"]["Records Written"]
            totals.task_memory = max(
                totals.task_memory, metrics["Peak Execution Memory"]
            )
            if metrics["Shuffle Read Metrics"]["Total Records Read"]:
                totals.shuffle_readers[event["Stage ID"]] += 1
