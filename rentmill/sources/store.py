"""Partitioned output tables that support append, partition overwrite, merge and upsert.

A table is a plain directory of Parquet or gzip JSON Lines files in ``column=value`` subdirectories,
so any engine can read it. A merge rewrites only the partitions that contain a matching key, and
appends files to the others. A table supports one writer at a time, and a directory that contains
files from any other source is never written to.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rentmill.operators.skew import Lookup
from rentmill.schemas import TEXT, struct
from rentmill.sources import files
from rentmill.workspace import materialize

# Parquet uses the compression codec configured on the session.
_WRITE_OPTIONS = {"parquet": {}, "json": {"compression": "gzip"}}
_JSON_FILES = {"pathGlobFilter": "*.{json,jsonl}.gz"}
_READ_OPTIONS = {
    "parquet": {},
    "json": {**_JSON_FILES, "mode": "FAILFAST"},
    "text": _JSON_FILES,
}

# Spark's partition directory naming: the escaped characters and the name for null or empty values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SMALL_FILE_BYTES = 4 << 20
MAX_SMALL_FILES = 8


class UnfinishedWriteError(RuntimeError):
    """Raised when reading a table with a partially committed write, as rows could be missing."""


@dataclass(frozen=True)
class Table:
    """A file-based table.

    Attributes:
        partition_by: The partition columns. String partition values are never null.
        sort_by: The sort order within each file. These columns need not be in the stored schema.
        file_format: ``parquet`` or ``json``.
        never_null: A column that is non-null in every real row. Spark cannot write an empty
            partition, so one whose rows are all deleted keeps a placeholder: a blank line, or in
            Parquet a row of nulls, which readers filter out using this column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    never_null: str | None = None

    def open(self) -> bool:
        """Claim the table for writing, replay pending journals, and return whether it has data."""
        files.claim(self.spark, self.path)
        for journal in self._pending_journals():
            self._apply(journal)
        return self._has_data()

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table was never written."""
        if self._pending_journals():
            raise UnfinishedWriteError(
                f"let the job that writes {self.path} finish, or rerun it"
            )
        return self._load([self.path] if self._has_data() else [])

    def read_lines(self) -> DataFrame:
        """Read each raw ``line`` of a JSON Lines table, with its partition columns."""
        schema = struct(
            StructType([self.schema[name] for name in self.partition_by]), line=TEXT
        )
        lines = Table(
            self.spark, self.path, schema, self.partition_by, file_format="text"
        ).read()
        return lines.filter("line != ''")

    def read_stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream the rows of each new file. A rewritten partition is emitted again in full."""
        fields = sorted(self.schema, key=lambda field: field.name in self.partition_by)
        reader = reader.options(
            ignoreMissingFiles=True, **_READ_OPTIONS[self.file_format]
        )
        return self._as_declared(
            reader.load(self.path, self.file_format, StructType(fields))
        )

    def read_partitions(self, partitions: DataFrame) -> DataFrame:
        """Open the table for writing and read only the partitions present in ``partitions``.

        Other partition directories are pruned without being listed.
        """
        return self._load(self._folders(partitions) if self.open() else [])

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append ``df`` as new files. The write is all-or-nothing, even if the job is interrupted.

        With ``arranged``, the existing partitioning and sort order of ``df`` are preserved.
        """
        with self._journal() as journal:
            self._stage_files(journal, df, arranged)

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self.open()
        self._write(df if arranged else self._arrange(df), self.path, "overwrite")

    def rewrite(self, df: DataFrame) -> None:
        """Like :meth:`overwrite`, but safe when ``df`` reads from the partitions it replaces."""
        with self._journal() as journal:
            self._stage_rewrite(journal, df, arranged=False)

    def adopt(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert the rows whose key is not yet in the table. ``df`` is read more than once."""
        if self.open():
            df = self._key_lookup(self.read_partitions(df), key_columns).join(
                df, "left_anti"
            )
        self.append(df)

    def merge(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        arranged: bool = False,
    ) -> None:
        """Merge existing and new rows per key with ``reduce_fn``. ``df`` is read more than once."""
        with self._journal() as journal:
            if self._has_data():
                matched_partitions = self._partitions_holding(
                    self._key_lookup(df, key_columns)
                )
                if matched_partitions.bytes:
                    existing = self.read_partitions(matched_partitions.table)
                    merged = reduce_fn(
                        existing.unionByName(matched_partitions.join(df, "left_semi"))
                    )
                    self._stage_rewrite(journal, merged, arranged)
                    df = matched_partitions.join(df, "left_anti")
            self._stage_files(journal, reduce_fn(df), arranged)

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        scope: DataFrame | None = None,
        is_stored: bool = False,
    ) -> None:
        """Upsert ``df``, replacing all existing rows for its keys. Other keys are unchanged.

        If ``scope`` is given, its keys are replaced instead, so any missing from ``df`` are deleted.
        Set ``is_stored`` to skip materializing ``df`` when it is cheap to read more than once.
        """
        if scope is not None and self.file_format != "json" and not self.never_null:
            raise ValueError(
                "rows can only be withdrawn from Parquet if never_null names a column"
            )
        with self._journal() as journal:
            if self._has_data():
                df = _with_input_order(df if is_stored else materialize(df))
                keys = self._key_lookup(df if scope is None else scope, key_columns)
                matched_partitions = self._partitions_holding(keys)
                if matched_partitions.bytes:
                    existing = _with_input_order(
                        self.read_partitions(matched_partitions.table)
                    )
                    unchanged = keys.join(existing, "left_anti")
                    updates = matched_partitions.join(df, "left_semi")
                    merged = unchanged.unionByName(updates, allowMissingColumns=True)
                    staged_partitions = self._stage_rewrite(
                        journal, merged, arranged=False
                    )
                    if scope is not None:
                        self._stage_vacant(
                            journal,
                            matched_partitions.table.subtract(staged_partitions),
                        )
                    df = matched_partitions.join(df, "left_anti")
            self._stage_files(journal, df, arranged=False)

    def compact(self, partitions: DataFrame) -> None:
        """Compact any of the given partitions that have too many small files."""

        def needs_compaction(folder: str) -> bool:
            sizes = files.list_file_sizes(self.spark, folder)
            return sum(size < _SMALL_FILE_BYTES for size in sizes) > MAX_SMALL_FILES

        if folders_to_compact := list(
            filter(needs_compaction, self._folders(partitions))
        ):
            self.rewrite(self._load(folders_to_compact))

    def _has_data(self) -> bool:
        return files.exists(self.spark, self.path) and bool(
            files.find_first_data_file(self.spark, self.path)
        )

    def _folders(self, partitions: DataFrame) -> list[str]:
        """Collect the existing partition paths, a list no larger than Spark's own file listing."""

        def format_path_segment(name: str, value: object) -> str:
            escaped = _PARTITION_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", str(value)
            )
            return (
                f"{name}={_HIVE_DEFAULT_PARTITION if value in (None, '') else escaped}"
            )

        partition_values = partitions.select(*self.partition_by).distinct().collect()
        folders = (
            "/".join([self.path, *map(format_path_segment, self.partition_by, row)])
            for row in partition_values
        )
        return sorted(folder for folder in folders if files.exists(self.spark, folder))

    def _key_lookup(self, df: DataFrame, key_columns: Sequence[str]) -> Lookup:
        columns = list(dict.fromkeys([*key_columns, *self.partition_by]))
        return Lookup(df.select(*columns).distinct(), columns)

    def _partitions_holding(self, keys: Lookup) -> Lookup:
        """Find the partitions that contain any of the keys. Only these need to be rewritten."""
        existing_keys = self.read_partitions(keys.table).select(*keys.keys)
        partitions = keys.join(existing_keys, "left_semi").select(*self.partition_by)
        return Lookup(partitions.distinct(), self.partition_by)

    @contextmanager
    def _journal(self) -> Iterator[str]:
        """Yield a journal directory where a change is fully staged, then commit it on exit.

        Spark's commit is not atomic: it deletes an old partition just before moving the new one in,
        and moves new files one by one. If a job fails midway, the next writer replays the journal.
        """
        self.open()
        with files.temporary_folder(self.spark, f"{self.path}/_journal") as journal:
            yield journal
            files.touch(self.spark, f"{journal}/_READY")
            self._apply(journal)

    def _pending_journals(self) -> list[str]:
        names = files.list_child_names(self.spark, f"{self.path}/_journal")
        journals = (f"{self.path}/_journal/{name}" for name in names)
        ready = (
            path for path in journals if files.exists(self.spark, f"{path}/_READY")
        )
        return [
            path for path in ready if not files.exists(self.spark, f"{path}/_APPLIED")
        ]

    def _stage_files(self, journal: str, df: DataFrame, arranged: bool) -> None:
        self._write(df if arranged else self._arrange(df), f"{journal}/files", "error")

    def _stage_rewrite(self, journal: str, df: DataFrame, arranged: bool) -> DataFrame:
        """Stage the replacement rows in write order and return their distinct partition values."""
        df = (df if arranged else self._arrange(df)).select(*self.schema.names)
        df.write.parquet(f"{journal}/rows")
        return self._staged(f"{journal}/rows").select(*self.partition_by).distinct()

    def _stage_vacant(self, journal: str, partitions: DataFrame) -> None:
        if not partitions.isEmpty():
            partitions.write.parquet(f"{journal}/vacant")

    def _staged(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _apply(self, journal: str) -> None:
        entries = files.list_child_names(self.spark, journal)
        if "rows" in entries:
            df = _with_input_order(self._staged(f"{journal}/rows"))
            sorted_df = df.sortWithinPartitions(*self.partition_by, "_arrival")
            self._write(sorted_df, self.path, "overwrite")
        if "vacant" in entries and self.file_format == "json":
            placeholders = self._staged(f"{journal}/vacant").select(
                *self.partition_by, F.lit("")
            )
            self._writer(placeholders, "overwrite").text(self.path, compression="gzip")
        elif "vacant" in entries:
            self._write(self._staged(f"{journal}/vacant"), self.path, "overwrite")
        if "files" in entries:
            files.move_into(self.spark, f"{journal}/files", self.path)
        files.touch(self.spark, f"{journal}/_APPLIED")

    def _arrange(self, df: DataFrame) -> DataFrame:
        if not self.partition_by:
            return df
        # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
        sort_columns = [name for name in self.sort_by if name in df.columns]
        df = _with_input_order(df).hint("rebalance", *self.partition_by)
        return df.sortWithinPartitions(*self.partition_by, *sort_columns, "_arrival")

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        writer = self._writer(df.select(*self.schema.names), mode)
        writer.save(path, self.file_format, **_WRITE_OPTIONS[self.file_format])

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        # Use a random attempt ID: Hadoop commits everything in the attempt directory, including
        # files left by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        writer = df.write.mode(mode).partitionBy(*self.partition_by)
        return writer.options(partitionOverwriteMode="dynamic", **attempt_options)

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_columns)
        reader = self.spark.read.options(
            basePath=self.path, **_READ_OPTIONS[self.file_format]
        )
        return self._as_declared(reader.load(paths, self.file_format, self.schema))

    def _as_declared(self, df: DataFrame) -> DataFrame:
        df = df.filter(F.isnotnull(self.never_null)) if self.never_null else df
        # Spark writes empty strings to the null partition, so restore them on read.
        string_partition_columns = [
            name for name in self.partition_by if self.schema[name].dataType == TEXT
        ]
        return df.fillna("", string_partition_columns).select(*self.schema.names)


def _with_input_order(df: DataFrame) -> DataFrame:
    """Add an ``_arrival`` tiebreaker so rows with equal sort keys stay in order after a shuffle."""
    if "_arrival" in df.columns:
        return df
    return df.withColumn("_arrival", F.monotonically_increasing_id())
