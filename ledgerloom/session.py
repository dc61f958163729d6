"""SparkSession setup and configuration required by the jobs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

GROUP_ROWS_SETTING = "spark.ledgerloom.maxGroupRows"
DEFAULT_GROUP_ROWS = 250_000

REQUIRED_SETTINGS = {
    # Business dates are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions at runtime, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column operation takes longer than many of the queries do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming reruns the same stages every micro-batch, and they exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgerloom").config(map=_STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=dict(settings or {})).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and pickle this package by value so executors don't need it installed."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key or graph to process in a single task."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def side_by_side(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
