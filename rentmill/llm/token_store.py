"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

A store directory contains two tables. Parquet is used only as a container format, so that Spark
commits the output of retried tasks exactly once and any file system is supported.

``segments`` has one file per doc_id range partition (``part``). Each row holds consecutive whole
documents: the encoded ``blocks`` (see :mod:`rentmill.llm.pfor`), ``block_starts`` for random access
to any block, the ``doc_ids`` and ``lengths``, the min and max doc_id, and the ``segment_start``
offset within the partition. ``parts`` holds each partition's offset in the stream.
It is written last, so a store that can be opened is complete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmill.llm import pfor
from rentmill.llm.arrays import to_list_array, counts_to_offsets
from rentmill.llm.rows import compute_partition_offsets
from rentmill.llm.tokenizer import TextEncoder
from rentmill.operators.skew import Lookup

_SEGMENT_SCHEMA = (
    "part int, segment_start long, doc_ids array<long>, lengths array<long>, "
    "block_starts array<int>, blocks binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long"
# Each segment is about 200 KB, so keep row groups small enough to fit in reader memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#blocks": "false",
}


class TokenStore:
    """Reader and writer for a tokenized corpus stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_SEGMENT_SCHEMA}, least_id long, greatest_id long"
        self.segments = spark.read.schema(schema).parquet(f"{path}/segments")
        self.parts = Lookup(spark.read.parquet(f"{path}/parts"), ["part"])

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        encoder: TextEncoder,
        percentile: float = 0.9,
    ) -> TokenStore:
        """Tokenize each document in full and write a new store, sorted by ascending doc_id.

        ``percentile`` is the fraction of a block's token ids that must fit its bit width; the rest
        become exceptions. Null text encodes to just the end token. Null doc_ids sort first. Rows
        with duplicate doc_ids are all written, ordered by text hash. Each shuffle partition
        produces one part.
        """
        if not 0 < percentile <= 1:
            raise ValueError("percentile must be above 0 and at most 1")

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch, token_ids, offsets in encoder.encode(batches):
                blocks, block_starts = pfor.encode(token_ids, percentile)
                yield pa.record_batch(
                    {
                        "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                        "segment_start": [tokens_written],
                        "doc_ids": _single_list(batch["doc_id"]),
                        "lengths": _single_list(np.diff(offsets)),
                        "block_starts": _single_list(block_starts.astype(np.int32)),
                        "blocks": [blocks],
                    }
                )
                tokens_written += len(token_ids)

        spark = documents.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        keyed_df = documents.select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text").alias("tie_breaker"),
            "text",
        )
        partitioned_df = keyed_df.repartitionByRange(
            num_partitions, "doc_id", "tie_breaker"
        )
        sorted_df = partitioned_df.sortWithinPartitions("doc_id", "tie_breaker")
        segments = sorted_df.mapInArrow(encode_partition, _SEGMENT_SCHEMA).withColumns(
            {"least_id": F.array_min("doc_ids"), "greatest_id": F.array_max("doc_ids")}
        )
        segments.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")
        stored_segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
        lengths = stored_segments.select("part", F.explode("lengths").alias("length"))
        compute_partition_offsets(lengths, F.col("length")).write.parquet(
            f"{path}/parts"
        )
        return cls(spark, path)

    def read(
        self, first_id: int | None = None, last_id: int | None = None
    ) -> DataFrame:
        """Return each document's doc_id, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

        The optional doc_id bounds are inclusive. Only blocks with matching documents are decoded.
        """
        segments = self.segments
        if first_id is not None:
            segments = segments.filter(F.col("greatest_id") >= first_id)
        if last_id is not None:
            segments = segments.filter(F.col("least_id") <= last_id)

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for documents, token_ids, offsets in _decode_segments(
                batches, first_id, last_id
            ):
                yield documents.append_column(
                    "ids", to_list_array(offsets, token_ids.astype(np.int64))
                )

        joined_df = self.parts.join(segments, hot_keys=False)
        return joined_df.mapInArrow(
            decode_partition, f"{_DOCUMENT_SCHEMA}, ids array<long>"
        )

    def checksums(self) -> DataFrame:
        """Like :meth:`read`, but replace ``ids`` with ``ids_crc32`` (over little-endian uint32)."""

        def compute_checksums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for documents, token_ids, offsets in _decode_segments(batches):
                crcs = [
                    zlib.crc32(doc_tokens)
                    for doc_tokens in np.split(token_ids, offsets[1:-1])
                ]
                yield documents.append_column("ids_crc32", pa.array(crcs, pa.int64()))

        joined_df = self.parts.join(self.segments, hot_keys=False)
        return joined_df.mapInArrow(
            compute_checksums, f"{_DOCUMENT_SCHEMA}, ids_crc32 long"
        )


def _decode_segments(
    batches: Iterator[pa.RecordBatch],
    first_id: int | None = None,
    last_id: int | None = None,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (documents, token ids, offsets) for each segment, filtered to the doc_id bounds."""
    for batch in batches:
        for segment in batch.to_struct_array():
            doc_ids = segment["doc_ids"].values
            start, stop = _find_id_range(doc_ids, first_id, last_id)
            offsets = counts_to_offsets(segment["lengths"].values.to_numpy())[
                start : stop + 1
            ]
            first_block, offset_in_block = divmod(offsets[0], pfor.BLOCK)
            block_starts = segment["block_starts"].values[
                first_block : -(-offsets[-1] // pfor.BLOCK)
            ]
            token_ids = pfor.decode(
                segment["blocks"].as_buffer(), block_starts.to_numpy()
            )
            stream_offset = (
                segment["part_start"].as_py() + segment["segment_start"].as_py()
            )
            columns = [
                doc_ids[start:stop],
                stream_offset + offsets[:-1],
                np.diff(offsets),
            ]
            documents = pa.record_batch(columns, ["doc_id", "start", "n_tokens"])
            offsets = offsets - offsets[0]
            yield documents, token_ids[
                offset_in_block : offset_in_block + offsets[-1]
            ], offsets


def _find_id_range(
    doc_ids: pa.Array, first_id: int | None, last_id: int | None
) -> tuple[int, int]:
    """Return the index range of sorted ``doc_ids`` within the bounds. Any bound excludes nulls."""
    if first_id is None and last_id is None:
        return 0, len(doc_ids)
    non_null_ids = doc_ids.drop_null().to_numpy()
    start = 0 if first_id is None else np.searchsorted(non_null_ids, first_id)
    stop = (
        len(non_null_ids)
        if last_id is None
        else np.searchsorted(non_null_ids, last_id, "right")
    )
    return doc_ids.null_count + start, doc_ids.null_count + max(start, stop)


def _single_list(values: np.ndarray | pa.Array) -> pa.Array:
    return to_list_array(np.array([0, len(values)]), values)
