"""Jobs that process the crawler's staged files.

They read ``staged_files``, which is either a table of file contents or the folder tree itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentmill.functions.keys import object_key
from rentmill.operators import publishing, staging
from rentmill.schemas import PAGE_KEY
from rentmill.settings import DEFAULT_SITE, Site
from rentmill.sources.inputs import read_bodies, read_table
from rentmill.sources.outputs import Outputs
from rentmill.sources.shards import replace_shards
from rentmill.workspace import materialize


def page_scan(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Load HTML files into the page archive, recording unreadable ones in ``unreadable_pages``.

    Returns the archive, with checksums in place of the bodies.
    """
    outputs = Outputs(spark, output_root)
    pages = staging.select_html_files(read_table(spark, data_dir, "staged_files"), site)
    outputs.save("unreadable_pages", pages.filter("html IS NULL").drop("html"))
    archive = outputs.archive()
    readable = pages.filter("html IS NOT NULL").to(archive.schema)
    archive.merge(readable, PAGE_KEY, publishing.arranged_bodies, arranged=True)
    key = object_key("html", site).alias("object_key")
    stored = archive.read().select(*PAGE_KEY, key, "fetched_at", "html")
    return publishing.with_body_checksum(stored)


def shard_tree_load(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Load valid shard lines into ``shard_records`` and invalid ones into ``shard_quarantine``.

    Reloading a shard replaces its rows in both tables, deleting them if it now yields no rows.
    """
    shards = staging.select_shard_files(
        read_bodies(spark, data_dir, "staged_files"), site
    )
    lines = materialize(staging.parse_shard_lines(shards))
    return replace_shards(Outputs(spark, output_root), shards, lines).read()


def staged_tree_audit(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Report unexpected, unreadable, empty, truncated and unpaired files in the crawler's tree."""
    return staging.audit_tree(read_table(spark, data_dir, "staged_files"), site)


def upload_backlog(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Overwrite ``upload_backlog`` with the files pending upload to the object store."""
    files = read_table(spark, data_dir, "staged_files")
    backlog = staging.find_pending_uploads(
        files, read_table(spark, data_dir, "uploads"), site
    )
    return Outputs(spark, output_root).save("upload_backlog", backlog)
