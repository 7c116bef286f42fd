"""Validate files staged on the crawler's disk and track their upload to the object store.

Each page has an HTML file and a JSON Lines *shard*. Paths matching neither are flagged ``stray``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentmill.functions import jsonl
from rentmill.functions.keys import parse_object_key
from rentmill.functions.text import names_where, strip
from rentmill.operators import extraction
from rentmill.schemas import (
    DATE,
    BOOLEAN,
    INT,
    LONG,
    PAGE_KEY,
    SNAPSHOT_KEY,
    TEXT,
    TIMESTAMP,
    struct,
)
from rentmill.settings import Site

FILE_METADATA = struct(
    crawl_date=DATE,
    prefecture=TEXT,
    city=TEXT,
    listing_page=INT,
    kind=TEXT,
    object_key=TEXT,
    modified_at=TIMESTAMP,
    unreadable=BOOLEAN,
    html_records=LONG,
    good_lines=LONG,
    bad_lines=LONG,
)


def identify(files: DataFrame, site: Site) -> DataFrame:
    """Add each file's ``kind`` and page key from its path; both are null for unrecognised paths."""
    return files.withColumns(parse_object_key("object_key", site))


def select_html_files(files: DataFrame, site: Site) -> DataFrame:
    """Return the HTML files as page rows. ``html`` is null for unreadable files."""
    return (
        identify(files, site)
        .filter("kind = 'html'")
        .withColumnsRenamed({"modified_at": "fetched_at", "body": "html"})
        .select(*PAGE_KEY, "object_key", "fetched_at", "html")
    )


def select_shard_files(files: DataFrame, site: Site) -> DataFrame:
    """Return the JSON Lines shards with their snapshot keys."""
    return (
        identify(files, site)
        .filter("kind = 'jsonl'")
        .select("object_key", *SNAPSHOT_KEY, "body")
    )


def parse_shard_lines(shards: DataFrame) -> DataFrame:
    """Return one row per non-blank line or unreadable shard, with a ``record`` or a ``problem``.

    Materialize the result before filtering it, or each filter will reparse the lines.
    """
    line, decoded = F.col("line"), F.col("decoded")
    lines = shards.select(
        "object_key",
        *SNAPSHOT_KEY,
        F.posexplode_outer(F.split("body", "\n")).alias("index", "line"),
    )
    parsed = (
        lines.filter(line.isNull() | (strip(line) != ""))
        .withColumn("decoded", jsonl.decode_line(line))
        .withColumn("whole", jsonl.is_single_json_object(decoded, line))
        .withColumn(
            "record", F.when(F.col("whole"), jsonl.extract_valid_record(decoded))
        )
    )
    is_invalid = F.col("record").isNull()
    error_type = (
        F.when(line.isNull(), "unreadable")
        .when(~F.col("whole"), "not_an_object")
        .when(is_invalid, "wrong_fields")
    )
    return parsed.select(
        "object_key",
        *SNAPSHOT_KEY,
        (F.col("index") + 1).alias("line_number"),
        "record",
        error_type.alias("problem"),
        F.when(is_invalid, line).alias("line"),
    )


def build_file_metadata(
    identified_files: DataFrame, lines: DataFrame, site: Site
) -> DataFrame:
    """Build :data:`FILE_METADATA` for HTML files and shards, using :func:`parse_shard_lines` output."""
    files = identified_files.withColumn("unreadable", F.isnull("body"))
    is_readable = ~F.col("unreadable")
    pages = files.filter("kind = 'html'").withColumnRenamed("body", "html")
    record_count = F.when(is_readable, extraction.count_page_records().cast("long"))
    pages = extraction.parse(pages, site, values=False).withColumn(
        "html_records", record_count
    )
    line_counts = lines.groupBy("object_key").agg(
        F.count_if(F.isnull("problem")).alias("good_lines"),
        F.count("problem").alias("bad_lines"),
    )
    count_cols = {
        name: F.when(is_readable, F.zeroifnull(name))
        for name in line_counts.columns[1:]
    }
    shards = (
        files.filter("kind = 'jsonl'")
        .drop("body")
        .join(line_counts, "object_key", "left")
    )
    metadata = pages.unionByName(
        shards.withColumns(count_cols), allowMissingColumns=True
    )
    return metadata.select(*FILE_METADATA.names)


def check_page_consistency(metadata: DataFrame) -> DataFrame:
    """Check that each page has an HTML file and a valid shard with the same record count."""
    state = (
        F.when(F.bool_or("unreadable"), "unreadable")
        .when(F.max("html_records").isNull(), "no_html")
        .when(F.max("good_lines").isNull(), "no_shard")
        .when(
            F.expr("max(bad_lines) = 0 AND max(good_lines) = max(html_records)"),
            "complete",
        )
        .otherwise("damaged")
    )
    metric_cols = ("modified_at", "html_records", "good_lines", "bad_lines")
    max_exprs = (F.max(name).alias(name) for name in metric_cols)
    return metadata.groupBy(*PAGE_KEY).agg(*max_exprs, state.alias("state"))


def audit_tree(files: DataFrame, site: Site) -> DataFrame:
    """Return one row per file and failed check. Valid files produce no rows."""
    body, kind = F.col("body"), F.col("kind")
    metadata = identify(files, site).select(
        "object_key",
        "kind",
        *PAGE_KEY,
        body.isNull().alias("unreadable"),
        (body == "").alias("empty"),
        body.endswith("\n").alias("terminated"),
    )
    # A page has at most two files. Stray files share a null page key, so partition them by path.
    page_window = Window.partitionBy(
        *PAGE_KEY, F.when(kind.isNull(), F.col("object_key"))
    )
    is_shard = kind == "jsonl"
    is_unpaired = F.col("alone")
    findings = {
        "stray": kind.isNull(),
        "unreadable": kind.isNotNull() & F.col("unreadable"),
        "empty_shard": is_shard & F.col("empty"),
        "torn_shard": is_shard & ~F.col("empty") & ~F.col("terminated"),
        "no_html": is_shard & is_unpaired,
        "no_shard": ~is_shard & is_unpaired,
    }
    return metadata.withColumn("alone", F.count("*").over(page_window) == 1).select(
        "object_key", F.explode(names_where(findings)).alias("finding"), *PAGE_KEY
    )


def select_uploadable_files(files: DataFrame, site: Site) -> DataFrame:
    """Return the files eligible for upload: readable HTML files and non-empty shards."""
    return (
        identify(files, site)
        .filter("body IS NOT NULL AND (kind = 'html' OR kind = 'jsonl' AND body != '')")
        .withColumn("body_bytes", F.octet_length("body").cast("long"))
        .select("object_key", "modified_at", "body_bytes")
    )


def find_pending_uploads(files: DataFrame, uploads: DataFrame, site: Site) -> DataFrame:
    """Return uploadable files with no successful upload since they were last modified."""
    succeeded = F.col("succeeded")
    finished_at = F.col("finished_at")
    failure = F.when(~succeeded, F.struct("finished_at", "upload_id", "error_text"))
    upload_stats = uploads.groupBy("object_key").agg(
        F.max(F.when(succeeded, finished_at)).alias("stored_at"),
        F.count_distinct(F.when(~succeeded, F.col("upload_id"))).alias("failed_tries"),
        F.max(finished_at).alias("last_try_at"),
        F.max(failure)["error_text"].alias("last_error"),
    )
    state = (
        F.when(F.col("stored_at").isNotNull(), "stale")
        .when(F.col("last_try_at").isNotNull(), "failed")
        .otherwise("never_tried")
    )
    return (
        select_uploadable_files(files, site)
        .join(upload_stats, "object_key", "left")
        .filter("stored_at IS NULL OR stored_at < modified_at")
        .select(
            "object_key",
            state.alias("state"),
            F.zeroifnull("failed_tries").alias("failed_tries"),
            "last_try_at",
            "last_error",
            "body_bytes",
        )
    )
