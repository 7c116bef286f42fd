"""Batch and streaming readers that apply the declared schemas to input tables.

A data folder stores each table as Parquet, under ``<name>.parquet`` or ``<name>``. Three tables also
support the native formats used by the crawler and its operators: ``listings`` as a folder of gzip
JSON Lines, ``locations`` as ``locations.csv``, and ``staged_files`` as a tree of gzip files, either
in the table's folder or directly in the data folder. This means the crawler's working folder and
any job's output root can both be used as a data folder.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmill.schemas import INPUT_SCHEMAS
from rentmill.session import limit_python_batches
from rentmill.settings import TREE_ROOT
from rentmill.sources import files
from rentmill.sources.outputs import Outputs
from rentmill.sources.tree import Tree

Dates = Iterable[datetime.date | str] | None
Cities = Iterable[tuple[str, str]] | None

_LOCATIONS_CSV = "locations.csv"
_FALLBACK_PATHS = {"locations": [_LOCATIONS_CSV], "staged_files": [TREE_ROOT]}
_TABLES_WITH_BODIES = {
    name
    for name, schema in INPUT_SCHEMAS.items()
    if {"html", "body"} & set(schema.names)
}


class MissingColumnsError(ValueError):
    """An input is missing declared columns, which Spark would otherwise silently fill with nulls."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` with exactly its declared columns.

    Calls :func:`limit_python_batches` for tables with bodies, because those are parsed in Python.
    """
    schema = INPUT_SCHEMAS[name]
    path = resolve_table_path(spark, data_dir, name)
    if name in _TABLES_WITH_BODIES:
        limit_python_batches(spark)
    if name == "staged_files" and (tree := find_input_tree(spark, data_dir)):
        return tree.read()
    if name == "listings" and not _is_parquet(spark, path):
        return Outputs(spark, data_dir).listings().read()
    if path.endswith(_LOCATIONS_CSV):
        return (
            _validate_columns(spark.read.csv(path, header=True), name)
            .to(schema)
            .fillna("")
        )
    if files.find_first_data_file(spark, path):
        _validate_columns(spark.read.parquet(path), name)
    archive = Outputs(spark, data_dir).archive()
    df = (
        archive.read()
        if path == archive.path
        else spark.read.schema(schema).parquet(path)
    )
    return df.select(*schema.names)


def read_bodies(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with :func:`read_table`, repartitioning small scans for parallel body parsing."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an append-only table as a stream. Its files must be immutable once written."""
    schema = INPUT_SCHEMAS[name]
    path = resolve_table_path(spark, data_dir, name)
    # A streaming query captures the session config at startup, so this cannot be set per batch.
    if name in _TABLES_WITH_BODIES:
        limit_python_batches(spark)
    # By default Spark skips late-arriving files that are over a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name == "listings" and not _is_parquet(spark, path):
        return Outputs(spark, data_dir).listings().read_stream(reader)
    if files.find_first_data_file(spark, path):
        _validate_columns(spark.read.parquet(path), name)
    if not files.is_folder(spark, path):
        # The file stream source accepts a folder or a glob, but not a single file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.schema(schema).parquet(path).select(*schema.names)


def find_input_tree(spark: SparkSession, data_dir: str) -> Tree | None:
    """Return the gzip file tree backing ``staged_files``, or None if it is a Parquet table."""
    path = resolve_table_path(spark, data_dir, "staged_files")
    if path.endswith(TREE_ROOT):
        return Tree(spark, data_dir, TREE_ROOT)
    return None if _is_parquet(spark, path) else Tree(spark, path)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half of the cores idle.

    HTML compresses so well that a single file split can take minutes to parse. Inputs with enough
    splits, including all large inputs, are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def select_snapshots(
    df: DataFrame, dates: Dates = None, cities: Cities = None
) -> DataFrame:
    """Filter to the given dates and (prefecture, city) pairs, using predicate pushdown.

    Fetches are filtered by the start date of their run.
    """
    if dates is not None:
        crawl_dates = [datetime.date.fromisoformat(str(day)) for day in dates]
        if "crawl_date" in df.columns:
            df = df.filter(F.col("crawl_date").isin(crawl_dates))
        else:
            df = df.filter(reduce(or_, map(_run_started_on, crawl_dates), F.lit(False)))
    if cities is not None:
        city_keys = [list(pair) for pair in cities]
        df = df.filter(F.col("city").isin([city for _, city in city_keys]))
        df = df.filter(
            F.array("prefecture", "city").isin([F.lit(pair) for pair in city_keys])
        )
    return df


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the first existing candidate path for an input table."""
    candidates = [f"{name}.parquet", name, *_FALLBACK_PATHS.get(name, [])]
    for candidate in candidates:
        if files.exists(spark, f"{data_dir}/{candidate}"):
            return f"{data_dir}/{candidate}"
    raise FileNotFoundError(f"{data_dir} holds none of {', '.join(candidates)}")


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return path.endswith(".parquet") or (
        files.find_first_data_file(spark, path) or ""
    ).endswith(".parquet")


def _run_started_on(day: datetime.date) -> Column:
    day_start = datetime.datetime.combine(day, datetime.time(), datetime.UTC)
    started_at = F.col("run_started_at")
    return (started_at >= day_start) & (
        started_at < day_start + datetime.timedelta(days=1)
    )


def _validate_columns(df: DataFrame, name: str) -> DataFrame:
    missing = [
        column for column in INPUT_SCHEMAS[name].names if column not in df.columns
    ]
    if missing:
        raise MissingColumnsError(
            f"the table {name} lacks the columns {', '.join(missing)}"
        )
    return df
