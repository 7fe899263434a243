"""Collect task metrics for a Spark action from an event log scoped to that action."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its jobs."""
    task_metrics = collect_task_metrics(spark, action)
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return the metrics of every task in its jobs."""
    tag = uuid.uuid4().hex
    stage_ids = set()
    task_metrics = []
    with tempfile.TemporaryDirectory() as log_dir:
        with _capture_event_log(spark, log_dir, tag):
            action()
        lines = Path(log_dir, tag).read_bytes().splitlines()
    for event in map(json.loads, lines):
        if event["Event"] == "SparkListenerJobStart" and tag in str(
            event["Properties"]
        ):
            stage_ids.update(event["Stage IDs"])
        elif "Task Metrics" in event and event["Stage ID"] in stage_ids:
            task_metrics.append(event["Task Metrics"])
    return task_metrics


@contextmanager
def _capture_event_log(spark: SparkSession, folder: str, tag: str) -> Iterator[None]:
    """Log all Spark events to ``<folder>/<tag>`` and tag the jobs submitted from this thread."""
    sc = spark.sparkContext
    jvm = spark._jvm
    scala_sc = spark._jsc.sc()
    conf = scala_sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        tag, jvm.scala.Option.empty(), jvm.java.net.URI(Path(folder).as_uri()), conf
    )
    listener.start()
    scala_sc.addSparkListener(listener)
    sc.addJobTag(tag)
    try:
        yield
    finally:
        sc.removeJobTag(tag)
        scala_sc.listenerBus().waitUntilEmpty(120_000)
        scala_sc.removeSparkListener(listener)
        listener.stop()
