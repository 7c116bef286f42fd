"""Jobs that maintain the page archive (``raw_pages``) and the published records (``listings``).

All jobs are safe to rerun after an interruption, and a failed write fails the job. Jobs that extend
an input table first copy any of its pages missing from the output root; use the same folder for
input and output to update in place. ``dates`` and ``cities`` limit what a job reads, writes and
returns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmill.functions.keys import object_key
from rentmill.operators import fetch_log, frontier, migration, publishing
from rentmill.operators.skew import Lookup
from rentmill.schemas import CITY_KEY, PAGE_KEY, SNAPSHOT_KEY
from rentmill.session import run_concurrently
from rentmill.settings import DEFAULT_SITE, TREE_ROOT, Site
from rentmill.sources import files
from rentmill.sources.inputs import (
    Cities,
    Dates,
    resolve_table_path,
    read_bodies,
    read_table,
    select_snapshots,
    repartition_small_scan,
)
from rentmill.sources.outputs import Outputs
from rentmill.sources.store import Table
from rentmill.sources.tree import Tree
from rentmill.workspace import materialize


def crawl_all_locations(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
    dates: Dates = None,
    cities: Cities = None,
) -> DataFrame:
    """Archive every planned page of the listed cities and publish records from accepted pages.

    This is the main job. Returns a manifest of the stored data, which is also saved to ``manifest``.
    """
    outputs = Outputs(spark, output_root)
    fetches = select_snapshots(read_table(spark, data_dir, "fetches"), dates, cities)
    locations = read_table(spark, data_dir, "locations")
    page_counts = frontier.build_page_count_lookup(
        frontier.get_listed_city_plans(locations, repartition_small_scan(fetches), site)
    )
    archive = outputs.archive()

    def archive_bodies() -> None:
        bodies = publishing.to_archive_rows(
            frontier.get_planned_attempts(fetches, page_counts)
        )
        keep_latest = partial(
            publishing.arranged_bodies, hot=publishing.find_hot_page_keys(fetches)
        )
        archive.merge(bodies, PAGE_KEY, keep_latest, arranged=True)

    def publish_records() -> tuple[DataFrame, DataFrame]:
        attempts = frontier.get_planned_attempts(
            repartition_small_scan(fetches), page_counts
        )
        parsed = materialize(publishing.parse_attempts(attempts, site))
        latest_accepted = materialize(
            publishing.select_latest_accepted_attempts(parsed, site)
        )
        outputs.listings().upsert(
            publishing.get_selected_records(parsed, latest_accepted, site), PAGE_KEY
        )
        return parsed, latest_accepted

    _, (parsed, latest_accepted) = run_concurrently(
        spark, archive_bodies, publish_records
    )
    page_keys = parsed.select(*PAGE_KEY).distinct()
    archived = archive.read_partitions(parsed).join(page_keys, PAGE_KEY, "left_semi")
    return outputs.save(
        "manifest", publishing.build_manifest(archived, latest_accepted, site)
    )


def page_archive_sink(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    dates: Dates = None,
    cities: Cities = None,
) -> DataFrame:
    """Merge fetched bodies into the archive, keeping the latest per page even if it is invalid.

    Returns the archive, with checksums in place of the bodies.
    """
    archive = Outputs(spark, output_root).archive()
    fetches = select_snapshots(read_table(spark, data_dir, "fetches"), dates, cities)
    bodies = publishing.to_archive_rows(fetches)
    if seed_rows := _bootstrap_table(archive, data_dir, "raw_pages", dates, cities):
        bodies = bodies.unionByName(seed_rows)
    keep_latest = partial(
        publishing.arranged_bodies, hot=publishing.find_hot_page_keys(fetches)
    )
    archive.merge(bodies, PAGE_KEY, keep_latest, arranged=True)
    source_table = F.when(F.col("run_id").isNull(), "raw_pages").otherwise("fetches")
    stored = select_snapshots(archive.read(), dates, cities)
    pages = stored.select(
        *PAGE_KEY, "fetched_at", source_table.alias("taken_from"), "html"
    )
    return publishing.with_body_checksum(pages)


def publish_pages(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
    dates: Dates = None,
    cities: Cities = None,
) -> DataFrame:
    """Replace the published records of each accepted page, leaving other pages unchanged."""
    published = Outputs(spark, output_root).listings()
    seed_rows = _bootstrap_table(published, data_dir, "listings", dates, cities)
    fetches = select_snapshots(read_table(spark, data_dir, "fetches"), dates, cities)
    records = publishing.extract_accepted_records(repartition_small_scan(fetches), site)
    if seed_rows:
        published.append(publishing.apply_rerun(seed_rows, records))
    else:
        published.upsert(records, PAGE_KEY)
    return select_snapshots(published.read(), dates, cities)


def archive_backfill(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
    dates: Dates = None,
    cities: Cities = None,
) -> DataFrame:
    """Backfill archived pages that have no published records, and report growth per snapshot.

    Each new page is appended in full to new files, so published files are never rewritten.
    """
    published = Outputs(spark, output_root).listings()
    seed_rows = _bootstrap_table(published, data_dir, "listings", dates, cities)
    existing_records = seed_rows or select_snapshots(published.read(), dates, cities)
    counts_before = materialize(publishing.count_records_per_page(existing_records))
    archive = select_snapshots(read_table(spark, data_dir, "raw_pages"), dates, cities)
    new_records = publishing.extract_unpublished_records(
        repartition_small_scan(archive), counts_before, site
    )
    published.append(
        new_records.unionByName(seed_rows, allowMissingColumns=True)
        if seed_rows
        else new_records
    )
    return publishing.compute_snapshot_growth(
        counts_before, select_snapshots(published.read(), dates, cities)
    )


def publish_into_tree(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    tree_root: str | None = None,
    site: Site = DEFAULT_SITE,
    dates: Dates = None,
    cities: Cities = None,
) -> DataFrame:
    """Publish a crawl into the crawler's folder tree, with one named file per page and file type.

    If ``tree_root`` (the folder containing ``data/raw``) is set, the job updates that tree in place
    without copying or modifying other files. Otherwise it uses a copy of ``staged_files`` in the
    output root. Returns every file in the tree with its outcome.
    """
    if tree_root:
        tree = Tree(spark, tree_root, TREE_ROOT)
    else:
        tree = Tree(spark, Outputs(spark, output_root).path("staged_files"))
        files.claim(spark, tree.root)
        staged_files = read_table(spark, data_dir, "staged_files")
        tree.write(staged_files.join(tree.list_files(), "object_key", "left_anti"))
    existing_files = tree.list_files()
    fetches = select_snapshots(read_table(spark, data_dir, "fetches"), dates, cities)
    parsed = materialize(
        publishing.parse_attempts(repartition_small_scan(fetches), site)
    )
    written_files = tree.write(publishing.build_page_files(fetches, parsed, site))
    return publishing.build_tree_report(existing_files, written_files, tree.read())


def schema_upgrade(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Migrate published version 1 records to the current schema and recompute their keys.

    Only partitions containing such records are rewritten. ``key_changes`` maps old keys to new
    ones, and ``unsupported_listings`` lists the records that could not be upgraded. Returns the
    full table with each record's outcome.
    """
    outputs = Outputs(spark, output_root)
    published = outputs.listings()
    outcome = F.col("outcome")
    seed_rows = _bootstrap_table(published, data_dir, "listings")
    upgraded = migration.upgrade_listings(seed_rows or published.read())
    snapshots = (
        upgraded.filter(outcome == migration.UPGRADED).select(*SNAPSHOT_KEY).distinct()
    )
    affected_partitions = Lookup(snapshots, SNAPSHOT_KEY)
    affected_rows = materialize(affected_partitions.join(upgraded, "left_semi"))

    # Save the key mapping first, because the old keys cannot be recovered after the rewrite.
    key_changes = migration.get_key_changes(affected_rows)
    outputs.table("key_changes", key_changes.schema, CITY_KEY).adopt(
        key_changes, key_changes.columns
    )
    if seed_rows:
        published.append(upgraded)
    elif affected_partitions.bytes:
        published.rewrite(affected_rows)

    result = affected_rows.unionByName(
        migration.upgrade_listings(
            affected_partitions.join(published.read(), "left_anti")
        )
    )
    outputs.save(
        "unsupported_listings", result.filter(outcome == migration.UNSUPPORTED)
    )
    return result


def listing_jsonl_sink(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Export records as gzip JSON Lines partitioned by date and city; return the stored lines."""
    export = Outputs(spark, output_root).listings()
    export.upsert(read_table(spark, data_dir, "listings"), PAGE_KEY, is_stored=True)
    keys = F.from_json("line", "listing_page int, url_key string")
    lines = export.read_lines().withColumn("keys", keys).select("*", "keys.*")
    return lines.select(
        *PAGE_KEY, "url_key", object_key("jsonl", site).alias("object_key"), "line"
    )


def rerun_changes(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Preview the additions and removals per page from publishing a same-day rerun."""
    records = publishing.extract_accepted_records(
        read_bodies(spark, data_dir, "fetches"), site
    )
    return publishing.preview_rerun(read_table(spark, data_dir, "listings"), records)


def archive_reconcile(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Check that reparsing each archived page reproduces its published records."""
    archive = read_bodies(spark, data_dir, "raw_pages")
    return publishing.reconcile(archive, read_table(spark, data_dir, "listings"), site)


def archive_overwrite_losses(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find pages where an invalid body overwrites a valid one, and the fetch to restore from."""
    fetches = read_bodies(spark, data_dir, "fetches")
    return publishing.find_overwrite_losses(
        fetch_log.label_attempts_from_log(fetches, site)
    )


def _bootstrap_table(
    table: Table, data_dir: str, name: str, dates: Dates = None, cities: Cities = None
) -> DataFrame | None:
    """Seed ``table`` with any pages it is missing from the input table ``name``.

    If ``table`` is still empty, return the input rows instead, so the caller can combine them with
    its own rows in a single write.
    """
    spark, has_data = table.spark, table.open()
    if files.qualify_path(
        spark, resolve_table_path(spark, data_dir, name)
    ) == files.qualify_path(spark, table.path):
        return None
    seed_rows = select_snapshots(read_table(spark, data_dir, name), dates, cities).to(
        table.schema
    )
    if not has_data:
        return seed_rows
    table.adopt(seed_rows, PAGE_KEY)
    return None
