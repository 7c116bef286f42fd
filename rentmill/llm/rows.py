"""Helpers for assigning row ids, excluding rows and computing partition offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmill.operators.skew import Lookup, counter_chunk, with_preceding_aggregates
from rentmill.workspace import materialize


def identify(documents: DataFrame) -> DataFrame:
    """Return each document's unique ``row_id``, ``doc_id``, ``text`` and original ``row`` struct.

    doc_id is used as the row id if it is unique and non-null. Otherwise, surrogate ids are
    generated and materialized so that they stay stable across task retries.
    """
    df = documents.select(F.struct("*").alias("row"))
    doc_id = F.col("row.doc_id").cast("long")
    if (
        documents.groupBy("doc_id")
        .count()
        .filter("doc_id IS NULL OR count > 1")
        .count()
    ):
        df = materialize(df.withColumn("row_id", F.monotonically_increasing_id()))
    else:
        df = df.withColumn("row_id", doc_id)
    return df.select("row_id", doc_id.alias("doc_id"), "row.text", "row")


def dedup_sort_key(*tie_breakers: str) -> Column:
    """Return a sort key whose minimum marks the row to keep: lowest doc_id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", *tie_breakers, "row_id"
    )


def exclude_rows(keyed_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join :func:`identify` output with ``excluded_df`` on row_id and return original rows."""
    lookup = Lookup(excluded_df.select("row_id"), ["row_id"])
    remaining_df = lookup.join(
        keyed_df.select("row_id", "row"), "left_anti", hot_keys=False
    )
    return remaining_df.select("row.*")


def compute_partition_offsets(df: DataFrame, size: Column) -> DataFrame:
    """Return each ``part`` and its ``part_start``, the sum of ``size`` over earlier partitions."""
    part_sizes = materialize(df.groupBy("part").agg(F.sum(size).alias("size")))
    chunk = counter_chunk(part_sizes, "part")
    sums = {"part_start": F.col("size")}
    return with_preceding_aggregates(part_sizes, [], ["part"], chunk, sums).select(
        "part", "part_start"
    )
