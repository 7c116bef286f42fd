"""Read and write the crawler's directory of gzip files as a table of ``object_key`` and ``body``.

Spark's data sources skip zero-byte files and cannot control output file names, so tasks list, read
and write the files through Arrow file systems instead: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import gzip
import math
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmill.schemas import TEXT
from rentmill.session import limit_python_batches
from rentmill.sources import files
from rentmill.workspace import materialize, materialize_with_metric

_ENTRY_SCHEMA = pa.schema({"object_key": pa.string(), "modified_micros": pa.int64()})
# The listing is repartitioned at the day and city directory levels.
_FAN_OUT_DEPTHS = (4, 6, math.inf)
_FILES_PER_TASK = 1_000
_STAGING_FOLDER = "_rentmill"


@dataclass(frozen=True)
class Tree:
    """The files under ``root/folder``, keyed by their path relative to ``root``."""

    spark: SparkSession
    root: str
    folder: str = ""

    def read(self) -> DataFrame:
        """List the files with :meth:`list_files` and load them with :meth:`with_bodies`."""
        return self.with_bodies(self.list_files())

    def list_files(self) -> DataFrame:
        """Return each file's ``object_key`` and ``modified_at`` as of this call."""
        entries = self.spark.range(1, numPartitions=1).select(
            F.lit(self.folder).alias("object_key"),
            F.expr("bigint(NULL) AS modified_micros"),
        )
        for depth in _FAN_OUT_DEPTHS:
            repartitioned = entries.repartition(
                self.spark.sparkContext.defaultParallelism, "object_key"
            )
            entries = repartitioned.mapInArrow(
                partial(_expand_folders, self._uri, depth), entries.schema.toDDL()
            )
        modified_at = F.timestamp_micros("modified_micros").alias("modified_at")
        return materialize(entries.select("object_key", modified_at))

    def with_bodies(self, entries: DataFrame) -> DataFrame:
        """Add each file's decompressed ``body``, or null if it is not valid gzipped UTF-8 text."""
        limit_python_batches(self.spark)
        entries, file_count = materialize_with_metric(entries, F.count("*"))
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, file_count // _FILES_PER_TASK
        )
        uri = self._uri

        def read_bodies(keys: pa.Array) -> pa.Array:
            filesystem = _file_system(uri)
            return pa.array(
                [_read_text(filesystem, key) for key in keys.to_pylist()], pa.string()
            )

        body = F.arrow_udf(read_bodies, TEXT)("object_key")
        return entries.repartition(num_partitions, "object_key").withColumn(
            "body", body
        )

    def write(self, df: DataFrame) -> DataFrame:
        """Write each ``body`` to its ``object_key``, and return the rows without that column.

        Each file is fully written to a temporary path, then moved into place, replacing any existing
        file. A null body produces a zero-byte file. A key with an empty, ``.`` or ``..`` path
        segment fails the job.
        """
        with files.temporary_folder(self.spark, self.root, _STAGING_FOLDER) as staging:
            write_batches = partial(
                _write_texts, self._uri, posixpath.basename(staging)
            )
            return materialize(df.mapInArrow(write_batches, df.drop("body").schema))

    @property
    def _uri(self) -> str:
        return files.qualify_path(self.spark, self.root)


def _file_system(uri: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at a Hadoop-style URI, which is not percent-encoded."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    scheme = "s3" if scheme == "s3a" else scheme
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{scheme}://{authority}{quote(path)}"
    )
    return fs.SubTreeFileSystem(base_path, filesystem)


def _expand_folders(
    uri: str, depth: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively list directories down to ``depth``. Directories have a null modification time."""
    filesystem = _file_system(uri)
    for batch in batches:
        pending = list(zip(*batch.to_pydict().values()))
        entries = []
        while pending:
            key, modified_micros = pending.pop()
            if modified_micros is not None or key.count("/") + 1 >= depth:
                entries.append((key, modified_micros))
            elif not key.startswith(_STAGING_FOLDER):
                for child in filesystem.get_file_info(
                    fs.FileSelector(key, allow_not_found=True)
                ):
                    child_modified_micros = (
                        child.mtime_ns // 1_000 if child.is_file else None
                    )
                    pending.append(
                        (posixpath.join(key, child.base_name), child_modified_micros)
                    )
            if len(entries) >= _FILES_PER_TASK or (entries and not pending):
                yield pa.record_batch(list(zip(*entries)), _ENTRY_SCHEMA)
                entries = []


def _read_text(filesystem: fs.FileSystem, key: str) -> str | None:
    try:
        with filesystem.open_input_stream(key, compression=None) as stream:
            content = stream.read()
        return gzip.decompress(content).decode("utf-8") if content else None
    except (
        FileNotFoundError,
        gzip.BadGzipFile,
        EOFError,
        zlib.error,
        UnicodeDecodeError,
    ):
        return None


def _write_texts(
    uri: str, staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem = _file_system(uri)
    temp_path = f"{staging}/{uuid.uuid4().hex}"
    for batch in batches:
        for key, body in zip(batch["object_key"].to_pylist(), batch["body"]):
            if {"", ".", ".."} & set(key.split("/")):
                raise ValueError(f"{key!r} is not a plain path inside the tree")
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(
                    gzip.compress(body.as_buffer(), 6, mtime=0)
                    if body.is_valid
                    else b""
                )
            if folder := posixpath.dirname(key):
                filesystem.create_dir(folder)
            filesystem.move(temp_path, key)
        yield batch.drop_columns("body")
