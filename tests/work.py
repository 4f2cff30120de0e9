"""Collect counts of rows read, shuffled and written from the Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

METRICS = {
    "read": ("Input Metrics", "Records Read"),
    "shuffled": ("Shuffle Write Metrics", "Shuffle Records Written"),
    "written": ("Output Metrics", "Records Written"),
}


@contextmanager
def counted_rows(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of ``METRICS`` totals for all tasks run in the block, populated on exit."""
    jvm = spark._jvm
    jvm_context = spark._jsc.sc()
    log_name = uuid4().hex
    log_conf = jvm_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    totals = Counter()
    jvm_context.listenerBus().waitUntilEmpty()
    listener.start()
    jvm_context.addSparkListener(listener)
    try:
        yield totals
    finally:
        jvm_context.listenerBus().waitUntilEmpty()
        jvm_context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / log_name).read_text().splitlines():
        if line.startswith('{"Event":"SparkListenerTaskEnd"'):
            task_metrics = json.loads(line).get("Task Metrics")
            totals.update(
                {
                    key: task_metrics[group][field]
                    for key, (group, field) in METRICS.items()
                    if task_metrics
                }
            )
