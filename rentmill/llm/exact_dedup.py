"""Exact deduplication against a persistent index of text digests, using only Spark SQL.

The index stores one row per distinct text seen so far, bucketed and sorted by SHA-256. Each batch
of new documents is reduced to one row per digest and anti-joined against the index, using a
sort-merge join that does not shuffle the index. The remaining rows are appended.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single
space. Null text is treated as empty. The retained row is the one with the smallest doc_id (nulls
last) in the first batch containing the text. Of fully identical rows, only one is retained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmill.llm.buckets import BucketedTable
from rentmill.llm.rows import identify, dedup_sort_key, exclude_rows
from rentmill.operators.skew import salted_join
from rentmill.workspace import materialize, materialize_with_metric, new_scratch_path


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the whitespace-normalized text."""
    # Skip single spaces: they make up nearly all whitespace and need no replacement.
    normalized = F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return F.sha2(normalized, 256)


class DigestIndex:
    """An index mapping each text digest seen so far to the ``keep_id`` of its retained row.

    Args:
        path: Index directory. If omitted, the index lasts only as long as the application.
        buckets: Number of buckets for a new index. Use one per few million distinct texts.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        path = path or new_scratch_path(spark, "digests")
        self.table = BucketedTable(
            spark, path, "text_sha256 string, keep_id bigint", "text_sha256", buckets
        )

    def add(self, documents: DataFrame, increments: int = 1) -> DataFrame:
        """Index a batch of documents and return the deduplication decision for each row.

        The columns are doc_id, keep_id, group_size (rows with the same digest in this batch), kept
        and text_sha256. The call is idempotent: adding the same batch again leaves the index and
        result unchanged. A large backlog can be committed in several ``increments`` of ascending
        id ranges, with the same result.
        """
        return self._decide(identify(documents), increments).drop("row_id")

    def keep_new(self, documents: DataFrame, increments: int = 1) -> DataFrame:
        """Index a batch as in :meth:`add` and return the deduplicated documents."""
        with_ids_df = identify(documents)
        return exclude_rows(
            with_ids_df, self._decide(with_ids_df, increments).filter("NOT kept")
        )

    def _decide(self, with_ids_df: DataFrame, increments: int) -> DataFrame:
        if increments < 1:
            raise ValueError("increments must be at least 1")
        digests_df, (min_id, max_id) = materialize_with_metric(
            with_ids_df.select(
                "row_id", "doc_id", text_digest(F.col("text")).alias("text_sha256")
            ),
            F.array(F.zeroifnull(F.min("doc_id")), F.zeroifnull(F.max("doc_id"))),
        )
        range_key = F.coalesce("doc_id", F.lit(max_id))
        bounds = [
            min_id - (min_id - max_id - 1) * n // increments
            for n in range(increments + 1)
        ]
        for start, stop in zip(bounds, bounds[1:]):
            if start < stop:
                increment_df = digests_df.filter(range_key.between(start, stop - 1))
                keep_ids_df = increment_df.groupBy("text_sha256").agg(
                    F.min("doc_id").alias("keep_id")
                )
                self.table.append_new(keep_ids_df)

        groups_df = digests_df.groupBy("text_sha256").agg(
            F.count("*").alias("group_size"),
            F.min(dedup_sort_key())["row_id"].alias("first_row"),
        )
        groups_df = materialize(groups_df.join(self.table.read(), "text_sha256"))
        is_kept = F.expr("row_id = first_row AND doc_id <=> keep_id").alias("kept")
        joined_df = salted_join(digests_df, groups_df, ["text_sha256"])
        return joined_df.select(
            "row_id", "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
        )
