"""Streaming jobs that ingest and publish incoming pages and records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmill.operators import (
    adverts,
    extraction,
    fetch_log,
    history,
    publishing,
    staging,
)
from rentmill.operators.skew import greatest_per_key, least_per_key
from rentmill.schemas import (
    ADVERT,
    CITY_KEY,
    FETCH_ORDER,
    PAGE_KEY,
    POSITION_COLUMNS,
    SNAPSHOT_KEY,
)
from rentmill.settings import DEFAULT_SITE, Site
from rentmill.sources.inputs import (
    find_input_tree,
    read_table,
    repartition_small_scan,
    stream_table,
)
from rentmill.sources.outputs import Outputs
from rentmill.sources.shards import replace_shards
from rentmill.streaming.runner import StateTable, run_stream
from rentmill.workspace import materialize, materialize_with_metric

_NEW_LISTING_COLUMNS = ["url", "property_name", "monthly_rent", "madori", "menseki"]
# Advert state spans all crawl dates, so it is partitioned by city and by a hash of the URL key.
_LINK_BUCKETS = 8
_LINK_PARTITION_COLUMNS = [*CITY_KEY, "bucket"]


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Archive and publish pages as their fetches arrive.

    If a late fetch shows that a page reached its final outcome earlier, records published by later
    attempts are deleted. Returns the stream's records with each unit's position, which the
    published JSON lines omit.
    """
    outputs = Outputs(spark, output_root)
    fetches = stream_table(spark, data_dir, "fetches", files_per_batch)
    schema = publishing.parse_attempts(fetches, site).schema
    state = StateTable(
        outputs.table("state/ingest/attempts", schema, SNAPSHOT_KEY), PAGE_KEY
    )

    def select_records(attempts: DataFrame) -> DataFrame:
        return publishing.get_selected_records(
            attempts, publishing.select_latest_accepted_attempts(attempts, site), site
        )

    def update_outputs(batch: DataFrame, attempts: DataFrame) -> None:
        select_latest_bodies = partial(
            publishing.arranged_bodies, hot=publishing.find_hot_page_keys(batch)
        )
        outputs.archive().merge(
            publishing.to_archive_rows(batch),
            PAGE_KEY,
            select_latest_bodies,
            arranged=True,
        )
        # Only pages where some attempt produced records can have records to delete.
        outputs.listings().upsert(
            select_records(attempts), PAGE_KEY, scope=attempts.filter("records > 0")
        )

    def process_batch(batch: DataFrame) -> None:
        state.record(
            publishing.parse_attempts(repartition_small_scan(batch), site),
            partial(update_outputs, batch),
        )

    run_stream(fetches, outputs.path("state/ingest/checkpoint"), process_batch, every)
    return select_records(state.table.read())


def stream_tree_ingest(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally ingest the crawler's HTML files and shards, and return each page's state.

    Bodies go to ``raw_pages``, valid lines to ``shard_records``, and invalid lines and unreadable
    files to ``shard_quarantine``. A newer version of a file replaces all rows loaded from it. File
    streams do not detect overwritten or empty files, so a directory tree is polled instead.
    """
    outputs = Outputs(spark, output_root)
    archive = outputs.archive()
    checkpoint = outputs.path("state/tree/checkpoint")
    metadata_table = outputs.table(
        "state/tree/files", staging.FILE_METADATA, SNAPSHOT_KEY
    )

    def filter_changed_files(files: DataFrame) -> DataFrame:
        recognized = staging.identify(files, site).filter("kind IS NOT NULL")
        loaded = metadata_table.read_partitions(recognized).selectExpr(
            "object_key", "modified_at AS loaded_at"
        )
        latest = greatest_per_key(recognized, ["object_key"], ["modified_at"])
        is_changed = "loaded_at IS NULL OR modified_at > loaded_at"
        return (
            latest.join(loaded, "object_key", "left")
            .filter(is_changed)
            .drop("loaded_at")
        )

    def load_files(files: DataFrame) -> None:
        files, file_count = materialize_with_metric(files, F.count("*"))
        if not file_count:
            return
        pages = staging.select_html_files(files, site)
        readable_pages = pages.filter("html IS NOT NULL").to(archive.schema)
        archive.upsert(readable_pages, PAGE_KEY, scope=pages, is_stored=True)
        files_to_parse = repartition_small_scan(files).filter(
            "kind = 'jsonl' OR body IS NULL"
        )
        lines = materialize(staging.parse_shard_lines(files_to_parse))
        replace_shards(outputs, files, lines)
        # Mark files as loaded only after all other writes have succeeded.
        metadata_table.upsert(
            staging.build_file_metadata(repartition_small_scan(files), lines, site),
            ["object_key"],
        )

    def poll_tree(_: DataFrame | None = None) -> None:
        load_files(tree.with_bodies(filter_changed_files(tree.list_files())))

    tree = find_input_tree(spark, data_dir)
    if not tree:
        files = stream_table(spark, data_dir, "staged_files", files_per_batch)
        run_stream(
            files,
            checkpoint,
            lambda batch: load_files(filter_changed_files(batch)),
            every,
        )
    elif every:
        trigger_stream = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        run_stream(trigger_stream, checkpoint, poll_tree, every)
    else:
        poll_tree()
    return staging.check_page_consistency(metadata_table.read())


def stream_new_listings(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the earliest record of each unpublished advert, from any page, into ``new_listings``.

    Published adverts are indexed when the stream first starts.
    """
    outputs = Outputs(spark, output_root)
    published = read_table(spark, data_dir, "listings").select(*ADVERT, _link_bucket())
    index = outputs.table(
        "state/new_listings/published",
        published.schema,
        _LINK_PARTITION_COLUMNS,
        ["url_key"],
    )
    if not index.open():
        index.append(published.distinct())

    def extract_listings(fetches: DataFrame) -> DataFrame:
        parsed = fetch_log.classify_fetches(
            fetch_log.filter_attempts(fetches), site, values=True
        )
        records = extraction.records(parsed, site, *FETCH_ORDER)
        return records.select(
            *ADVERT, *FETCH_ORDER, *POSITION_COLUMNS, *_NEW_LISTING_COLUMNS
        )

    def get_earliest_records(records: DataFrame) -> DataFrame:
        return least_per_key(
            records, adverts.ADVERT_KEY, [*FETCH_ORDER, *POSITION_COLUMNS]
        )

    def process_batch(batch: DataFrame) -> None:
        candidates = materialize(
            get_earliest_records(extract_listings(repartition_small_scan(batch)))
        )
        published_keys = index.read_partitions(
            candidates.select(*CITY_KEY, _link_bucket())
        )
        unpublished = candidates.join(published_keys, adverts.ADVERT_KEY, "left_anti")
        existing = table.read_partitions(candidates).join(
            candidates, adverts.ADVERT_KEY, "left_semi"
        )
        updates = get_earliest_records(existing.unionByName(unpublished)).subtract(
            existing
        )
        updates, update_count = materialize_with_metric(updates, F.count("*"))
        if update_count:
            table.upsert(updates, ADVERT, is_stored=True)

    fetches = stream_table(spark, data_dir, "fetches", files_per_batch)
    table = outputs.table("new_listings", extract_listings(fetches).schema, CITY_KEY)
    run_stream(
        fetches, outputs.path("state/new_listings/checkpoint"), process_batch, every
    )
    new_listings = table.read().withColumnRenamed("fetched_at", "first_fetched_at")
    return new_listings.select(*ADVERT, "first_fetched_at", *_NEW_LISTING_COLUMNS)


def stream_rent_changes(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ``rent_changes`` feed of rent decreases and increases.

    Late records can update or retract a change. The input may be the table written by the
    publishing jobs. Once ingested, a record still counts even if a rerun of its page deletes it.
    """
    outputs = Outputs(spark, output_root)
    listings = stream_table(spark, data_dir, "listings", files_per_batch)
    precedence_columns = adverts.get_precedence_columns(["monthly_rent"])
    observations = listings.select(
        "crawl_date", *ADVERT, *precedence_columns, _link_bucket()
    )
    state = StateTable(
        outputs.table(
            "state/rent_changes/sightings", observations.schema, _LINK_PARTITION_COLUMNS
        ),
        ADVERT,
    )
    schema = history.find_rent_changes(listings).schema
    feed = outputs.table("rent_changes", schema, SNAPSHOT_KEY, ["url_key"], "json")

    def update_feed(records: DataFrame) -> None:
        previous = history.find_rent_changes(records.filter("NOT is_new")).withColumn(
            "holds", F.lit(False)
        )
        combined = (
            history.find_rent_changes(records)
            .withColumn("holds", F.lit(True))
            .union(previous)
        )
        aggregates = (F.max("holds").alias("holds"), F.count("*").alias("sides"))
        diff = materialize(
            combined.groupBy(*schema.names).agg(*aggregates).filter("sides = 1")
        )
        feed.upsert(diff.filter("holds"), ADVERT, scope=diff, is_stored=True)

    process_batch = partial(state.record, update=update_feed)
    run_stream(
        observations,
        outputs.path("state/rent_changes/checkpoint"),
        process_batch,
        every,
    )
    return feed.read()


def _link_bucket() -> Column:
    return F.pmod(F.hash("url_key"), F.lit(_LINK_BUCKETS)).alias("bucket")
