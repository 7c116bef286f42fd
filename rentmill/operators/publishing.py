"""Select the fetch to archive and the fetch to publish for each page, and report the changes.

The archive keeps a page's latest body, valid or not. Published records come from its latest
accepted attempt, so a failed rerun never removes records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentmill.functions.jsonl import serialize_record
from rentmill.functions.keys import object_key
from rentmill.limits import ExecutionLimits
from rentmill.operators import extraction, fetch_log
from rentmill.operators.adverts import filter_to_snapshots
from rentmill.operators.fetch_log import ACCEPTED
from rentmill.operators.skew import Lookup, join_lookup, greatest_per_key
from rentmill.schemas import (
    CONTENT_COLUMNS,
    FETCH_KEY,
    FETCH_ORDER,
    PAGE_KEY,
    POSITION_COLUMNS,
    SNAPSHOT_KEY,
)
from rentmill.settings import Site
from rentmill.workspace import materialize

_PAGES_PER_FILE = 1_024


def to_archive_rows(fetches: DataFrame) -> DataFrame:
    """Convert fetch attempts to the archive schema. Probes are never archived."""
    attempts = fetch_log.describe(fetch_log.filter_attempts(fetches))
    return attempts.select(*PAGE_KEY, "fetched_at", "html", *FETCH_KEY)


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return each page's latest archive row. Ties prefer a fetch over a body of unknown origin."""
    return greatest_per_key(pages, PAGE_KEY, FETCH_ORDER)


def find_hot_page_keys(fetches: DataFrame) -> Lookup:
    """Find the page keys with too many requests for one task, without reading response bodies."""
    request_counts = fetch_log.describe(fetches).groupBy(*PAGE_KEY).count()
    hot = request_counts.filter(
        F.col("count") > ExecutionLimits.of(fetches).group_rows // _PAGES_PER_FILE + 1
    )
    return Lookup(hot.drop("count"), PAGE_KEY)


def arranged_bodies(pages: DataFrame, hot: Lookup | None = None) -> DataFrame:
    """Return the same rows as :func:`get_latest_pages`, partitioned and sorted for writing.

    Rows are partitioned by snapshot and page range, so bodies are shuffled only once. Only ``hot``
    pages are deduplicated beforehand.
    """
    if hot and hot.bytes:
        latest_hot_pages = get_latest_pages(hot.join(pages, "left_semi"))
        pages = hot.join(pages, "left_anti").unionByName(latest_hot_pages)
    file_key = [*SNAPSHOT_KEY, "_range"]
    bucketed = pages.withColumn(
        "_range", F.floor(F.col("listing_page") / _PAGES_PER_FILE)
    )
    partitioned = bucketed.repartition(*file_key)
    return greatest_per_key(partitioned, [*file_key, "listing_page"], FETCH_ORDER).drop(
        "_range"
    )


def with_body_checksum(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its length in bytes and its SHA-1 checksum."""
    checksum_columns = {
        "html_bytes": F.octet_length("html").cast("long"),
        "html_sha1": F.sha1("html"),
    }
    return pages.withColumns(checksum_columns).drop("html")


def parse_attempts(fetches: DataFrame, site: Site) -> DataFrame:
    """Parse each logged attempt, reducing its body to the ``kept`` buildings needed to publish."""
    classified = fetch_log.classify_fetches(
        fetch_log.filter_attempts(fetches), site, values=True
    )
    return classified.select(*fetch_log.REQUEST_COLUMNS, "blocked", "records", "kept")


def select_latest_accepted_attempts(parsed: DataFrame, site: Site) -> DataFrame:
    """Return the latest accepted attempt per page key, without its parsed buildings."""
    labelled = fetch_log.label_attempts(
        fetch_log.deduplicate_fetches(parsed, "blocked", "records"), site.retry
    )
    accepted = labelled.filter(F.col("label") == ACCEPTED)
    candidates = accepted.select(*PAGE_KEY, *FETCH_KEY, "fetched_at", "records")
    return greatest_per_key(candidates, PAGE_KEY, FETCH_ORDER)


def get_selected_records(
    parsed: DataFrame, selected: DataFrame, site: Site, *extra_columns: str
) -> DataFrame:
    """Return the records of the selected attempts. Each page is shuffled as one nested row."""
    non_empty = parsed.filter("records > 0").dropDuplicates(FETCH_KEY)
    return extraction.records(
        non_empty.join(selected, FETCH_KEY, "left_semi"), site, *extra_columns
    )


def extract_accepted_records(fetches: DataFrame, site: Site) -> DataFrame:
    """Extract the records to publish from a fetch log, parsing each body only once."""
    parsed = materialize(parse_attempts(fetches, site))
    return get_selected_records(
        parsed, select_latest_accepted_attempts(parsed, site), site
    )


def build_page_files(fetches: DataFrame, parsed: DataFrame, site: Site) -> DataFrame:
    """Build the ``object_key``, ``body`` and metadata of each page's HTML file and JSONL shard."""
    html_files = get_latest_pages(to_archive_rows(fetches)).select(
        object_key("html", site).alias("object_key"),
        *FETCH_KEY,
        F.col("html").alias("body"),
    )
    records = get_selected_records(
        parsed, select_latest_accepted_attempts(parsed, site), site, *FETCH_KEY
    )
    line = F.concat(serialize_record(), F.lit("\n")).alias("line")
    sorted_lines = F.sort_array(F.collect_list(F.struct(*POSITION_COLUMNS, line)))[
        "line"
    ]
    shards = records.groupBy(
        object_key("jsonl", site).alias("object_key"), *FETCH_KEY
    ).agg(F.array_join(sorted_lines, "").alias("body"), F.count("*").alias("records"))
    return html_files.unionByName(shards, allowMissingColumns=True)


def build_tree_report(
    before: DataFrame, written: DataFrame, after: DataFrame
) -> DataFrame:
    """Report each file in a tree as kept, replaced or added by writing :func:`build_page_files`."""
    existing_files = before.select("object_key", F.lit(True).alias("existed"))
    action = F.expr("if(run_id IS NULL, 'kept', if(existed, 'replaced', 'added'))")
    return (
        after.select("object_key", F.sha1("body").alias("body_sha1"))
        .join(written, "object_key", "left")
        .join(existing_files, "object_key", "left")
        .withColumn("body_sha1", F.when(F.isnull("records"), F.col("body_sha1")))
        .select(
            "object_key", action.alias("action"), *FETCH_KEY, "records", "body_sha1"
        )
    )


def build_manifest(archived: DataFrame, selected: DataFrame, site: Site) -> DataFrame:
    """Build a manifest with one row per stored page and file type, identifying its source fetch."""

    def build_entries(pages: DataFrame, kind: str) -> DataFrame:
        key = object_key(kind, site).alias("object_key")
        source_columns = [*FETCH_KEY, "fetched_at", "records"]
        return pages.select(*PAGE_KEY, F.lit(kind).alias("kind"), key, *source_columns)

    html_pages = archived.withColumn("records", F.lit(None).cast("long"))
    return build_entries(html_pages, "html").unionByName(
        build_entries(selected, "jsonl")
    )


def find_overwrite_losses(labelled: DataFrame) -> DataFrame:
    """Find the pages that have published records but whose archived body has none."""
    attempt = F.struct(*FETCH_ORDER, "blocked", "records")
    return (
        labelled.groupBy(*PAGE_KEY)
        .agg(
            F.max(attempt).alias("archived"),
            F.max(F.when(F.col("label") == ACCEPTED, attempt)).alias("published"),
        )
        .filter("published IS NOT NULL AND archived.records = 0")
        .select(
            *PAGE_KEY,
            F.col("archived.run_id").alias("archived_run_id"),
            F.col("archived.fetch_seq").alias("archived_seq"),
            F.when(F.col("archived.blocked"), "blocked")
            .otherwise("empty")
            .alias("cause"),
            F.col("published.run_id").alias("published_run_id"),
            F.col("published.fetch_seq").alias("published_seq"),
            "published.records",
        )
    )


def apply_rerun(published: DataFrame, new_records: DataFrame) -> DataFrame:
    """Upsert by page: new records replace all published records with the same page key."""
    updates = materialize(new_records.select(*published.columns))
    unchanged = join_lookup(
        published, updates.select(*PAGE_KEY).distinct(), PAGE_KEY, "left_anti"
    )
    return updates.unionByName(unchanged)


def preview_rerun(published: DataFrame, new_records: DataFrame) -> DataFrame:
    """Count the links a rerun would keep, add and remove on each page with old and new records.

    A removed link is ``lost`` only if no other page of the snapshot would still contain it.
    """
    link_key = [*PAGE_KEY, "url_key"]
    new_links = materialize(
        new_records.select(*link_key, F.lit(True).alias("replaced"))
    )
    affected = filter_to_snapshots(
        published.select(*link_key), new_links.select(*SNAPSHOT_KEY).distinct()
    )
    old_links = join_lookup(
        affected, new_links.select(*PAGE_KEY, "replaced").distinct(), PAGE_KEY, "left"
    )
    link_counts = materialize(
        old_links.fillna(False, "replaced")
        .withColumn("is_new", F.lit(False))
        .unionByName(new_links.withColumn("is_new", F.lit(True)))
        .groupBy(*link_key, "replaced")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    in_old = F.col("old") > 0
    in_new = F.col("new") > 0
    lost_links = (
        link_counts.groupBy(*SNAPSHOT_KEY, "url_key")
        .agg(F.bool_and(F.col("replaced") & ~in_new).alias("vanishes"))
        .filter("vanishes")
    )
    return (
        join_lookup(
            link_counts.filter("replaced"),
            lost_links,
            [*SNAPSHOT_KEY, "url_key"],
            "left",
        )
        .groupBy(*PAGE_KEY)
        .agg(
            F.sum("old").alias("old_records"),
            F.sum("new").alias("new_records"),
            F.count_if(in_old & in_new).alias("kept"),
            F.count_if(~in_old).alias("added"),
            F.count_if(~in_new).alias("removed"),
            F.count_if("vanishes").alias("lost"),
        )
        .filter("old_records > 0")
    )


def count_records_per_page(published: DataFrame) -> DataFrame:
    """Count the ``records`` of each published page."""
    return published.groupBy(*PAGE_KEY).agg(F.count("*").alias("records"))


def extract_unpublished_records(
    archive: DataFrame, published_pages: DataFrame, site: Site
) -> DataFrame:
    """Extract records from archived pages that were never published. Other pages are not parsed."""
    unpublished_pages = join_lookup(
        archive, published_pages.select(*PAGE_KEY), PAGE_KEY, "left_anti"
    )
    return extraction.extract_records(unpublished_pages, site)


def compute_snapshot_growth(
    pages_before: DataFrame, records_after: DataFrame
) -> DataFrame:
    """Count the pages and records added per snapshot since an earlier :func:`count_records_per_page`."""
    counts_before = pages_before.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("pages_before"), F.sum("records").alias("records_before")
    )
    counts_after = records_after.groupBy(*SNAPSHOT_KEY).agg(
        F.count_distinct("listing_page").alias("pages"),
        F.count("*").alias("records"),
        F.count_distinct("url_key").alias("adverts_after"),
    )
    return (
        counts_after.join(counts_before, SNAPSHOT_KEY, "left")
        .fillna(0, ["pages_before", "records_before"])
        .select(
            *SNAPSHOT_KEY,
            "pages_before",
            "records_before",
            (F.col("pages") - F.col("pages_before")).alias("pages_added"),
            (F.col("records") - F.col("records_before")).alias("records_added"),
            "adverts_after",
        )
    )


def reconcile(archive: DataFrame, published: DataFrame, site: Site) -> DataFrame:
    """Check whether re-extracting each page's archived body reproduces its published records.

    Records are compared by a SHA-256 digest, so their full content is never shuffled.
    """
    parsed = materialize(
        extraction.parse(archive, site).select(*PAGE_KEY, "fetched_at", "kept")
    )
    content_hash = F.unhex(
        F.sha2(F.to_json(F.struct(*CONTENT_COLUMNS, "url_key")), 256)
    ).alias("content")

    def tag_source(df: DataFrame, name: str, *columns) -> DataFrame:
        return df.select(*PAGE_KEY, F.lit(name).alias("side"), *columns)

    sources = ("body", "archived", "published")
    hash_counts = (
        tag_source(extraction.records(parsed, site), "archived", content_hash)
        .unionByName(tag_source(published, "published", content_hash))
        .unionByName(tag_source(parsed, "body"), allowMissingColumns=True)
        .groupBy(*PAGE_KEY, "content")
        .agg(*(F.count_if(F.col("side") == name).alias(name) for name in sources))
    )
    pages = hash_counts.groupBy(*PAGE_KEY).agg(
        F.when(F.sum("body") > 0, F.sum("archived")).alias("archived_records"),
        F.sum("published").alias("published_records"),
        F.sum(F.least("archived", "published")).alias("matched_records"),
    )
    archived_count, published_count, matched_count = (
        F.col(f"{name}_records") for name in ("archived", "published", "matched")
    )
    state = (
        F.when(archived_count.isNull(), "not_archived")
        .when(archived_count == 0, "archive_without_records")
        .when(published_count == 0, "not_published")
        .when(
            (archived_count == matched_count) & (published_count == matched_count),
            "same",
        )
        .otherwise("different")
    )
    return pages.withColumn("state", state)
