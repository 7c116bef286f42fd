"""Compact page-sized shards into a few large files and verify that no rows were lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmill.operators.skew import join_lookup, estimate_row_bytes
from rentmill.schemas import LISTINGS, PAGE_KEY, SNAPSHOT_KEY

_MIN_TASK_BYTES = 64 << 20


class CompactionError(RuntimeError):
    """Raised when the written files do not contain exactly the input rows."""


def plan_files(listings: DataFrame, target_bytes: int) -> DataFrame:
    """Compute each snapshot's size, checksum and number of output files of ``target_bytes``.

    The file count is capped at the snapshot's number of page shards, however small the target.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    snapshot_bytes = F.sum(estimate_row_bytes(listings))
    return listings.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("records"),
        _checksum(),
        snapshot_bytes.alias("bytes"),
        F.least(
            F.ceil(snapshot_bytes / target_bytes), F.count_distinct("listing_page")
        ).alias("files"),
    )


def repartition_by_plan(
    listings: DataFrame, plan: DataFrame, target_bytes: int
) -> DataFrame:
    """Distribute each snapshot's rows evenly across one partition per planned file."""
    total_bytes, max_files = plan.agg(F.sum("bytes"), F.max("files")).first()
    parallelism = listings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        max_files or 0,
        (total_bytes or 0) // max(target_bytes, _MIN_TASK_BYTES),
    )
    file_index = F.pmod(F.xxhash64("listing_page", "url_key"), F.col("files"))
    return (
        join_lookup(listings, plan.select(*SNAPSHOT_KEY, "files"), SNAPSHOT_KEY)
        .repartitionById(
            num_partitions,
            F.pmod(F.hash(*SNAPSHOT_KEY) + file_index, num_partitions).cast("int"),
        )
        .sortWithinPartitions(*PAGE_KEY)
        .select(*listings.columns)
    )


def describe_files(stored: DataFrame) -> DataFrame:
    """Compute file statistics per snapshot. ``stored`` must be read directly from its files."""
    by_page_and_file = stored.withColumn("file", F.input_file_name()).groupBy(
        *PAGE_KEY, "file", "crawl_ts"
    )
    totals = (
        by_page_and_file.agg(F.count("*").alias("records"), _checksum())
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("listing_page").alias("pages"),
            F.min("crawl_ts").alias("first_crawl_ts"),
            F.max("crawl_ts").alias("last_crawl_ts"),
            F.count_distinct("file").alias("files"),
            F.sum("checksum").alias("checksum"),
        )
    )
    advert_counts = stored.groupBy(*SNAPSHOT_KEY).agg(
        F.count_distinct("url_key").alias("adverts")
    )
    stat_cols = [
        "records",
        "pages",
        "adverts",
        "first_crawl_ts",
        "last_crawl_ts",
        "files",
        "checksum",
    ]
    return totals.join(advert_counts, SNAPSHOT_KEY).select(*SNAPSHOT_KEY, *stat_cols)


def verify_compaction(plan: DataFrame, file_stats: DataFrame) -> None:
    """Fail unless each planned snapshot was stored with the same row count and checksum."""
    mismatched = plan.join(
        file_stats, [*SNAPSHOT_KEY, "records", "checksum"], "left_anti"
    )
    examples = mismatched.select(*SNAPSHOT_KEY).take(3)
    if examples:
        raise CompactionError(
            f"the stored rows differ from the input, for example in {examples}"
        )


def _checksum() -> Column:
    return F.sum(F.hash(*LISTINGS.names).cast("long")).alias("checksum")
