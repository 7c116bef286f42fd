"""An append-only Parquet table, bucketed and sorted by a unique key."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmill.sources import files

_FOLDER_PREFIX = "buckets-"


class BucketedTable:
    """A table at ``path``, bucketed so that a sort-merge join on ``key`` does not shuffle it.

    The bucket count is fixed at creation and defaults to the session's shuffle partition count.
    It is stored in a directory name, so later applications can open the table by path, with or
    without a metastore. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        buckets: int | None = None,
    ):
        files.claim(spark, path)
        stored_buckets = [
            int(name.removeprefix(_FOLDER_PREFIX))
            for name in files.list_child_names(spark, path)
        ]
        if stored_buckets and buckets not in (None, *stored_buckets):
            raise ValueError(f"{path} has {stored_buckets[0]} buckets, not {buckets}")
        default_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark, self.key = spark, key
        self.buckets = (
            stored_buckets[0] if stored_buckets else buckets or default_buckets
        )
        location = files.qualify_path(spark, f"{path}/{_FOLDER_PREFIX}{self.buckets}")
        files.touch(spark, f"{location}/_CREATED")
        self.name = f"rentmill_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING parquet "
            f"OPTIONS (compression 'zstd') CLUSTERED BY ({key}) SORTED BY ({key}) "
            f"INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )

    def read(self) -> DataFrame:
        """Return all stored rows."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).hint("merge")

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table, with one partition per bucket."""
        # observe() acts as an optimizer barrier. Without it, Spark pushes the join below the
        # upstream deduplication, and all rows for a hot key end up in one task.
        incoming_df = df.repartition(self.buckets, self.key).observe(
            "offered", F.count("*")
        )
        return incoming_df.join(self.read().select(self.key), self.key, "left_anti")

    def append_new(self, df: DataFrame) -> None:
        """Append the rows with new keys (see :meth:`lacking`). Their keys must be unique.

        Idempotent: a retry after a failure at any point appends only the rows still missing.
        """
        # Use a fresh attempt id: Hadoop commits everything in the attempt directory, including
        # files left by a killed job.
        attempt_property = (
            f"'mapreduce.job.application.attempt.id' = '{secrets.randbits(31)}'"
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET SERDEPROPERTIES ({attempt_property})"
        )
        self.lacking(df).select(*self.read().columns).write.insertInto(self.name)
