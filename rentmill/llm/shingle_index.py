"""Inverted index of a corpus's word shingles, grouped by document.

A shingle's posting list holds the documents that contain it. Single-document lists contribute no
overlap and are dropped. Shingles from a shared passage have identical lists, which are merged into
one list weighted by the shingle count. The overlap of two documents is then the total weight of
their common lists, and a document with a thousand shingles is typically in a few dozen lists.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmill.limits import ExecutionLimits
from rentmill.llm import words
from rentmill.llm.arrays import (
    to_binary_array,
    find,
    to_list_array,
    splitmix64,
    counts_to_offsets,
    concat_ranges,
    find_runs,
    slice_batches,
)
from rentmill.workspace import materialize

_POSTING_DTYPE = np.dtype("<u8")
# Expected sample count for a list at the size limit. A shingle sampled at least this often is hot.
_SAMPLED_PER_HOT_LIST = 16
# Any shingle ranked below this cutoff accounts for less than a millionth of all postings.
_MAX_HOT_SHINGLES = 1_000_000


@dataclass(frozen=True)
class ShingleIndex:
    """Builds posting lists for rows with a unique ``row_id`` and a ``text`` column.

    Attributes:
        width: Number of words per shingle.
        bucket_postings: Target number of postings a task sorts at a time.
    """

    width: int
    bucket_postings: int = 1_000_000

    def describe(self, df: DataFrame) -> DataFrame:
        """Return each row's row_id, doc_id, and the ``size`` and ``digest`` of its shingle set.

        ``sampled`` holds a small sample of postings that :meth:`lists` uses to detect hot shingles.
        """
        width = self.width
        sample_interval = max(
            ExecutionLimits.of(df).group_rows // _SAMPLED_PER_HOT_LIST, 1
        )

        def summarize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                shingles, row_ids, offsets = _build_postings(batch, width)
                shingle_sets = np.split(shingles, offsets[1:-1])
                sample_idx = np.flatnonzero(
                    splitmix64(shingles + row_ids) <= (2**64 - 1) // sample_interval
                )
                yield pa.record_batch(
                    {
                        "row_id": batch["row_id"],
                        "doc_id": batch["doc_id"],
                        "size": np.diff(offsets),
                        "digest": [
                            hashlib.blake2b(s, digest_size=16).digest()
                            for s in shingle_sets
                        ],
                        "sampled": to_list_array(
                            np.searchsorted(sample_idx, offsets),
                            shingles[sample_idx].view(np.int64),
                        ),
                    }
                )

        schema = (
            "row_id long, doc_id long, size long, digest binary, sampled array<long>"
        )
        return materialize(
            df.select("row_id", "doc_id", "text").mapInArrow(summarize_batches, schema)
        )

    def lists(self, df: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Return each row_id's sorted ``lists`` (length, list_id, weight) and ``shared`` weight.

        Postings are packed into one binary block per bucket for the shuffle. To avoid skew, a hot
        shingle's postings are spread across all buckets, so its list is not merged with identical
        lists and its length is an estimate. Overlaps do not depend on which shingles are hot.
        """
        width = self.width
        bucket_postings = self.bucket_postings
        group_limit = ExecutionLimits.of(df).group_rows
        num_postings = summary_df.agg(F.zeroifnull(F.sum("size"))).first()[0]
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = num_partitions * max(
            math.ceil(num_postings / bucket_postings / num_partitions), 1
        )
        hot, hot_counts = _find_hot_shingles(summary_df)
        hot_lengths = hot_counts * group_limit // _SAMPLED_PER_HOT_LIST

        def pack_postings(shingles: np.ndarray, row_ids: np.ndarray) -> pa.RecordBatch:
            bucket_keys = shingles.copy()
            hot_positions = np.flatnonzero(find(hot, shingles) >= 0)
            bucket_keys[hot_positions] = splitmix64(row_ids[hot_positions])
            bucket = ((bucket_keys >> 32) * num_buckets >> 32).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket, kind="stable")
            starts, counts = find_runs(bucket[order])
            return pa.record_batch(
                {
                    "bucket": bucket[order[starts]].astype(np.int32),
                    "shingles": to_binary_array(
                        counts_to_offsets(counts), shingles[order]
                    ),
                    "owners": to_binary_array(
                        counts_to_offsets(counts), row_ids[order]
                    ),
                }
            )

        def bucketize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in slice_batches(batches):
                buffer.append(_build_postings(batch, width)[:2])
                if sum(len(shingles) for shingles, _ in buffer) >= bucket_postings:
                    yield pack_postings(*map(np.concatenate, zip(*buffer)))
                    buffer = []
            if buffer:
                yield pack_postings(*map(np.concatenate, zip(*buffer)))

        def invert_bucket(blocks: pa.Table) -> pa.Table:
            shingles, row_ids = (
                np.frombuffer(b"".join(blocks[name].to_pylist()), _POSTING_DTYPE)
                for name in ("shingles", "owners")
            )
            return _build_inverted_lists(shingles, row_ids, hot, hot_lengths)

        blocks = df.select("row_id", "text").mapInArrow(
            bucketize_batches, "bucket int, shingles binary, owners binary"
        )
        # Buckets are few and equally sized, so round-robin balances partitions better than hashing.
        entries = (
            blocks.repartitionById(num_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(
                invert_bucket, "row_id long, length long, list_id long, weight long"
            )
        )
        merged = entries.repartition("row_id").groupBy("row_id", "length", "list_id")
        merged = merged.agg(F.sum("weight").alias("weight"))
        sorted_lists = F.sort_array(
            F.collect_list(F.struct("length", "list_id", "weight"))
        )
        shared_weight = F.sum("weight").alias("shared")
        return merged.groupBy("row_id").agg(sorted_lists.alias("lists"), shared_weight)


def _build_postings(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct shingles, a parallel array of row ids, and per-row offsets."""
    word_hashes = words.hash_words(batch["text"], words.WHITESPACE_SPLIT_TABLE)
    shingles, offsets = words.distinct(words.hash_shingles(word_hashes, width))
    row_ids = np.repeat(
        batch["row_id"].to_numpy().view(_POSTING_DTYPE), np.diff(offsets)
    )
    return shingles, row_ids, offsets


def _find_hot_shingles(summary_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hot shingles in ascending order, along with their sample counts."""
    counts = (
        summary_df.select(F.explode("sampled").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot_df = counts.filter(F.col("count") >= _SAMPLED_PER_HOT_LIST).orderBy(
        F.desc("count")
    )
    hot_table = hot_df.limit(_MAX_HOT_SHINGLES).toArrow()
    shingles = hot_table["shingle"].to_numpy().view(_POSTING_DTYPE)
    order = np.argsort(shingles)
    return shingles[order], hot_table["count"].to_numpy()[order]


def _build_inverted_lists(
    shingles: np.ndarray, row_ids: np.ndarray, hot: np.ndarray, hot_lengths: np.ndarray
) -> pa.Table:
    """Build the posting list entries for one bucket. A list's id is a hash of its row id set."""
    order = np.argsort(shingles)
    starts, counts = find_runs(shingles[order])
    hot_idx = find(hot, shingles[order[starts]])
    keep_mask = (counts > 1) | (hot_idx >= 0)
    counts = counts[keep_mask]
    hot_idx = hot_idx[keep_mask]
    row_ids = row_ids[order[concat_ranges(starts[keep_mask], counts)]]
    starts = counts_to_offsets(counts)[:-1]

    list_ids = np.add.reduceat(splitmix64(splitmix64(row_ids) + 1), starts)
    lengths = counts.copy()
    is_hot = hot_idx >= 0
    list_ids[is_hot], lengths[is_hot] = (
        hot[hot_idx[is_hot]],
        hot_lengths[hot_idx[is_hot]],
    )
    _, first_idx, weights = np.unique(list_ids, return_index=True, return_counts=True)
    counts = counts[first_idx]
    return pa.table(
        {
            "row_id": row_ids[concat_ranges(starts[first_idx], counts)].view(np.int64),
            "length": np.repeat(lengths[first_idx], counts),
            "list_id": np.repeat(list_ids[first_idx].view(np.int64), counts),
            "weight": np.repeat(weights, counts),
        }
    )
