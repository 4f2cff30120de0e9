"""Spark session setup for the CLI, and concurrent execution of independent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid the sort with a shuffled hash join when AQE finds all partitions of one side small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_THREADS = 8


def get_spark_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from spark-submit."""
    builder = SparkSession.builder.appName("stockwright")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's job group and tags, so cancelling a run cancels them too.
    """
    with_inherited_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, with_inherited_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
