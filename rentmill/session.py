"""SparkSession setup for the CLI. Jobs can also run in any caller-provided session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# By default Arrow batches grow with task size up to 64 MB, and workers do not release that memory.
_PYTHON_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_TUNING_CONF = {
    **_PYTHON_BATCH_CONF,
    # Pages and records compress about 10x, so the default split size produces very long tasks.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    # A body can approach 1 MB, so the default batch of 4,096 would not fit in one column vector.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Small shuffles often feed expensive tasks, such as writing many files, so limit coalescing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    name: str = "rentmill",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a tuned session, leaving the master to ``spark-submit`` unless one is given."""
    builder = SparkSession.builder.appName(name).config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the tuning defaults for these jobs without overriding existing session settings."""
    _set_conf_defaults(spark, _TUNING_CONF)
    return spark


def limit_python_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless a limit is already set."""
    _set_conf_defaults(spark, _PYTHON_BATCH_CONF)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use idle cores, and return their results in order.

    If a step fails, its exception is raised after the other steps have finished.
    """
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_thread_target(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
