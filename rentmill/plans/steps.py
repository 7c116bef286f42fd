"""Diagnostic jobs that expose each extraction and publishing step as a DataFrame.

These jobs are read-only and help trace how a record was derived. Each uses the same operators and
expressions as the corresponding production jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmill.functions import clock, keys, text
from rentmill.functions import page as rules
from rentmill.functions.jsonl import serialize_record
from rentmill.functions.markup import UNIT_SPANS, extract_page_title
from rentmill.operators import extraction, fetch_log, publishing
from rentmill.schemas import FETCH_KEY, PAGE_KEY, POSITION_COLUMNS, RUN_KEY
from rentmill.settings import DEFAULT_SITE, Site
from rentmill.sources.inputs import read_bodies, read_table
from rentmill.workspace import materialize

_BUILDING_KEY = [*PAGE_KEY, "building_pos"]
_UNIT_KEY = [*PAGE_KEY, *POSITION_COLUMNS]


def parse_pages(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the nested raw strings parsed from each archived page, before any rules apply."""
    return _read_parsed_archive(spark, data_dir, site).select(*PAGE_KEY, "page.*")


def page_count(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each archived page's last pagination item and the page count parsed from it."""
    count = rules.page_count(F.col("page")).alias("page_count")
    parsed = extraction.parse(
        read_bodies(spark, data_dir, "raw_pages"), site, values=False
    )
    return parsed.select(*PAGE_KEY, "page.last_page_item", count)


def soft_block_filter(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return archived pages and their titles, excluding soft-block pages."""
    pages = read_bodies(spark, data_dir, "raw_pages")
    page_titles = pages.select(*PAGE_KEY, extract_page_title("html").alias("title"))
    return page_titles.filter(~rules.is_blocked(F.col("title"), site))


def building_unnest(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each archived building, its first missing field (if any) and whether it is retained."""
    exploded_buildings = F.posexplode("page.buildings").alias(
        "building_pos", "building"
    )
    buildings = _read_parsed_archive(spark, data_dir, site).select(
        *PAGE_KEY, F.size("kept").alias("sound"), exploded_buildings
    )
    return buildings.select(
        *_BUILDING_KEY,
        "building.property_name",
        rules.first_missing_building_field(F.col("building")).alias("defect"),
        (F.col("building_pos") < F.col("sound")).alias("kept"),
    )


def building_fields(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the name, address, age and height of each retained building."""
    buildings = extraction.buildings(_read_parsed_archive(spark, data_dir, site))
    return buildings.select(
        *_BUILDING_KEY, "property_name", "location", "building_age", "building_type"
    )


def station_list(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the non-blank station entries of each retained building, in page order."""
    return extraction.buildings(_read_parsed_archive(spark, data_dir, site)).select(
        *_BUILDING_KEY, "stations"
    )


def building_unit_flatten(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each unit with the attributes inherited from its building."""
    building_columns = [
        "property_name",
        "location",
        "stations",
        "building_age",
        "building_type",
    ]
    return _read_archive_units(spark, data_dir, site).select(
        *_UNIT_KEY, *building_columns
    )


def unit_fields(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each unit's prices, floor plan and area, with null for missing elements."""
    return _read_archive_units(spark, data_dir, site).select(
        *_UNIT_KEY, *(f"unit.{name}" for name in UNIT_SPANS)
    )


def unit_floor(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each unit's floor, which is identified only by position (the row's third cell)."""
    return _read_archive_units(spark, data_dir, site).select(
        *_UNIT_KEY, "unit.apartment_floor"
    )


def unit_reject_filter(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the units that have all required fields and therefore become records."""
    complete_units = _read_archive_units(spark, data_dir, site).filter(
        rules.is_complete(F.col("unit"))
    )
    return complete_units.select(*_UNIT_KEY, "unit.*")


def detail_url(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each unit's href and the detail URL built from it."""
    url = keys.detail_url("unit.href", site).alias("url")
    return _read_archive_units(spark, data_dir, site).select(
        *_UNIT_KEY, "unit.href", url
    )


def record_json(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the JSON line that each archived unit is serialized to for publishing."""
    records = extraction.records(_read_parsed_archive(spark, data_dir, site), site)
    return records.select(*_UNIT_KEY, serialize_record().alias("line"))


def crawl_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl timestamp assigned to each archived page's records."""
    timestamp = clock.format_crawl_ts("fetched_at").alias("crawl_ts")
    return read_table(spark, data_dir, "raw_pages").select(
        *PAGE_KEY, "fetched_at", timestamp
    )


def page_url(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the URL that each archived page was fetched from."""
    url = keys.page_url(F.col("listing_page"), site).alias("page_url")
    return read_table(spark, data_dir, "raw_pages").select(*PAGE_KEY, url)


def object_keys(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the crawler's object keys for each archived page's records and body."""
    return read_table(spark, data_dir, "raw_pages").select(
        *PAGE_KEY,
        keys.object_key("jsonl", site).alias("shard_key"),
        keys.object_key("html", site).alias("archive_key"),
    )


def url_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each published URL's key and count the records whose stored key differs."""
    expected_key = keys.url_key("url")
    return (
        read_table(spark, data_dir, "listings")
        .groupBy("url")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("url_key") != expected_key).alias("miskeyed"),
        )
        .withColumn("url_key", expected_key)
    )


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response body's length before and after stripping surrounding whitespace."""
    responses = read_table(spark, data_dir, "fetches").filter("html IS NOT NULL")
    stripped_length = F.length(text.strip("html")).alias("stripped_length")
    return responses.select(
        *FETCH_KEY, F.length("html").alias("length"), stripped_length
    ).distinct()


def crawl_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's crawl date and the number of its fetches made on other UTC dates."""
    log = fetch_log.describe(read_table(spark, data_dir, "fetches"))
    date_mismatch_count = F.count_if(
        clock.utc_date("fetched_at") != F.col("crawl_date")
    )
    requests = log.select(*RUN_KEY, "fetch_seq", "fetched_at").distinct()
    return requests.groupBy(*RUN_KEY).agg(
        F.count("*").alias("fetches"), date_mismatch_count.alias("on_other_days")
    )


def http_error_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's HTTP status and error flag. HTTP errors never stop extraction."""
    log = fetch_log.describe(read_table(spark, data_dir, "fetches"))
    return log.select(*FETCH_KEY, "status", "http_error").distinct()


def page_record_counts(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count the records per attempt, including attempts with no records."""
    attempts = fetch_log.filter_attempts(read_bodies(spark, data_dir, "fetches"))
    return (
        fetch_log.classify_fetches(attempts, site)
        .select(*FETCH_KEY, *PAGE_KEY, "records")
        .distinct()
    )


def attempt_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the attempts per run and page, without parsing their bodies."""
    attempts = fetch_log.describe(
        fetch_log.filter_attempts(read_table(spark, data_dir, "fetches"))
    )
    return fetch_log.number_attempts(
        materialize(attempts.select(*FETCH_KEY, *PAGE_KEY).distinct())
    )


def retry_backoff(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the backoff delay and earliest retry time for each failed attempt."""
    labelled = fetch_log.label_attempts_from_log(
        read_bodies(spark, data_dir, "fetches"), site
    )
    retry_after = clock.add_seconds("fetched_at", F.col("wait_seconds")).alias(
        "retry_after"
    )
    failed = labelled.dropna(subset="wait_seconds")
    return failed.select(*FETCH_KEY, *PAGE_KEY, "attempt", "wait_seconds", retry_after)


def latest_page_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt that the archive would retain for each page, with its body checksum."""
    bodies = publishing.to_archive_rows(read_table(spark, data_dir, "fetches"))
    return publishing.get_latest_pages(publishing.with_body_checksum(bodies))


def rerun_merge(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Preview the published records after merging in the fetched pages."""
    records = publishing.extract_accepted_records(
        read_bodies(spark, data_dir, "fetches"), site
    )
    return publishing.apply_rerun(read_table(spark, data_dir, "listings"), records)


def _read_parsed_archive(spark: SparkSession, data_dir: str, site: Site) -> DataFrame:
    return extraction.parse(read_bodies(spark, data_dir, "raw_pages"), site)


def _read_archive_units(spark: SparkSession, data_dir: str, site: Site) -> DataFrame:
    return extraction.units(_read_parsed_archive(spark, data_dir, site))
