"""Collect input, shuffle and output row counts and peak task memory from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    peak_task_bytes: int = 0


@contextmanager
def metered(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Write the block's event log to ``folder``. The yielded metrics are populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = f"events-{uuid4().hex}"
    metrics = ExecutionMetrics()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / log_name).read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.rows_written += task_metrics["Output Metrics"]["Records Written"]
            metrics.peak_task_bytes = max(
                metrics.peak_task_bytes, task_metrics["Peak Execution Memory"]
            )
