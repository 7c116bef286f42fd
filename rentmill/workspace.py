"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rentmill.sources import files

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a single machine may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="rentmill-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the application or enclosing :func:`scratch_scope` ends."""
    parent = _scoped_folder.get() or _application_folder(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so long-running streams don't leak storage."""
    with files.temporary_folder(spark, _application_folder(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads from it.

    This truncates the lineage, enables column pruning for each downstream read, and gives the
    planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("value")))
    return materialized, observation.get["value"]


def _application_folder(spark: SparkSession) -> str:
    parent = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        _application_folders[key] = files.create_temp_folder(spark, parent)
    return _application_folders[key]
