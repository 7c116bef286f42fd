"""Joins and window operations that preserve parallelism on skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rentmill.limits import ExecutionLimits
from rentmill.workspace import materialize, materialize_with_metric

# Salt only the most frequent keys; any others hold too small a share of the rows to need it.
_MAX_HOT_KEYS = 10_000


class Lookup:
    """A lookup table with one row per key that supports skew-aware joins.

    The table is materialized once and its size estimated. A small table is broadcast to avoid
    shuffling the other side. Larger tables use :func:`salted_join`.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, size = materialize_with_metric(
            lookup_df, F.sum(estimate_row_bytes(lookup_df))
        )
        self.bytes = size or 0

    def join(
        self, df: DataFrame, how: str = "inner", hot_keys: bool = True
    ) -> DataFrame:
        """Join with ``df`` on the left: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        Pass ``hot_keys=False`` to skip counting keys when ``df`` cannot be skewed.
        """
        if self.bytes <= ExecutionLimits.of(df).broadcast_bytes:
            return df.join(F.broadcast(self.table), self.keys, how)
        if hot_keys:
            return salted_join(df, self.table, self.keys, how)
        return df.join(self.table.hint("merge"), self.keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``df`` in proportion to its row count.

    Matching rows of ``lookup_df`` are replicated to every salt bucket. Counting the keys requires
    an extra scan of the key columns of ``df``.
    """
    key_hash = F.xxhash64(*keys)
    num_buckets = F.coalesce("_ways", F.lit(1))
    hot_keys = materialize(
        df.groupBy(key_hash.alias("_hot"))
        .agg(F.ceil(F.count("*") / ExecutionLimits.of(df).group_rows).alias("_ways"))
        .filter("_ways > 1")
        .orderBy(F.desc("_ways"), "_hot")
        .limit(_MAX_HOT_KEYS)
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_buckets = side_df.withColumn("_hot", key_hash).join(
            F.broadcast(hot_keys), "_hot", "left"
        )
        return with_buckets.select(*side_df.columns, salt.alias("_salt"))

    # Exclude helper columns such as row numbers to keep the salt deterministic,
    # so a retried task sends each row to the same partition.
    hash_cols = [
        name for name in df.columns if name in keys or not name.startswith("_")
    ]
    salted = add_salt(df, F.pmod(F.xxhash64(*hash_cols), num_buckets))
    replicated = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0).cast("long"), num_buckets - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with one row per key via a single-use :class:`Lookup`."""
    return Lookup(lookup_df, keys).join(df, how)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    chunk: Column,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per group in the given order, excluding the current row.

    A plain window would sort a whole group in one task. Instead, each ``chunk`` is its own window
    partition, and only one row of totals per chunk is carried forward. ``chunk`` must be
    non-decreasing along ``order_by``, and keys must not be null. For a group's first row, sums are
    0 and maxima are null. ``df`` is read twice, so it should be cheap to compute or materialized.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_specs = {name: (F.sum, value) for name, value in sums.items()}
    agg_specs |= {name: (F.max, value) for name, value in maxima.items()}
    chunked = df.withColumn("_chunk", chunk)
    chunk_key = [*keys, "_chunk"]

    chunk_totals = chunked.groupBy(*chunk_key).agg(
        *(
            agg_fn(value).alias(f"_{name}")
            for name, (agg_fn, value) in agg_specs.items()
        )
    )
    chunk_window = preceding_rows_window(keys, ["_chunk"])
    row_window = preceding_rows_window(chunk_key, order_by)
    preceding_totals = chunk_totals.withColumns(
        {
            f"_{name}": agg_fn(f"_{name}").over(chunk_window)
            for name, (agg_fn, _) in agg_specs.items()
        }
    )
    results = {
        name: F.zeroifnull(f"_{name}") + F.zeroifnull(F.sum(value).over(row_window))
        for name, value in sums.items()
    }
    results |= {
        name: F.greatest(f"_{name}", F.max(value).over(row_window))
        for name, value in maxima.items()
    }
    return (
        chunked.join(preceding_totals, chunk_key)
        .withColumns(results)
        .select(*df.columns, *results)
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], counter_col: str, *values: str
) -> DataFrame:
    """Add ``previous``, a struct of the prior row's counter and values (null for a group's first).

    ``counter_col`` must be an integer column that is unique within each group.
    """
    previous = {"previous": F.struct(counter_col, *values)}
    return with_preceding_aggregates(
        df, keys, [counter_col], counter_chunk(df, counter_col), maxima=previous
    )


def counter_chunk(df: DataFrame, counter_col: str) -> Column:
    """Bucket an integer column into fixed-width chunks of consecutive values."""
    return F.call_function(
        "div", F.col(counter_col), F.lit(ExecutionLimits.of(df).chunk_width)
    )


def magnitude_chunk(value: Column | str) -> Column:
    """Bucket non-negative values into log-scale chunks about 1.5% wide."""
    return F.floor(F.log1p(value) * 64)


def preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all rows in the partition before the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` descending with nulls last."""
    return least_per_key(df, keys, [F.desc(name) for name in order_by])


def least_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``.

    Spark applies the ``row_number`` limit within each task before the shuffle, so only one row per
    task is shuffled for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes."""
    size = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    return size
