"""Jobs that plan a crawl and audit its fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentmill.operators import crawl_health, fetch_log, frontier
from rentmill.schemas import FETCH_KEY, PAGE_KEY
from rentmill.settings import DEFAULT_SITE, Site
from rentmill.sources.inputs import read_bodies, read_table
from rentmill.sources.outputs import Outputs


def location_seed(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Validate the manually maintained city list and build a seed URL for each valid city."""
    return frontier.build_seed_locations(read_table(spark, data_dir, "locations"), site)


def resolve_page_count(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Resolve each run's page count from its probes, keeping runs whose count is unknown."""
    return frontier.resolve_page_counts(read_table(spark, data_dir, "fetches"), site)


def page_frontier(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Expand each listed city's probed page count into URLs and write them to ``frontier``."""
    locations = read_table(spark, data_dir, "locations")
    pages = frontier.plan_frontier(
        locations, read_table(spark, data_dir, "fetches"), site
    )
    return Outputs(spark, output_root).save("frontier", pages)


def crawl_resume(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Overwrite the ``remaining_pages`` queue with the pages that still have no records."""
    pages = frontier.find_remaining_pages(read_bodies(spark, data_dir, "fetches"), site)
    return Outputs(spark, output_root).save("remaining_pages", pages)


def fetch_flags(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Flag failed and blocked requests, and summarise the content of each response."""
    classified = fetch_log.classify_fetches(
        read_bodies(spark, data_dir, "fetches"), site
    )
    flags = [
        "is_probe",
        "answered",
        "http_error",
        "title",
        "blocked",
        "page_count",
        "records",
    ]
    return classified.select(*FETCH_KEY, *PAGE_KEY, *flags).distinct()


def attempt_labels(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Number each page's fetch attempts and label them with a retry decision and wait time."""
    labelled = fetch_log.label_attempts_from_log(
        read_bodies(spark, data_dir, "fetches"), site
    )
    return labelled.select(
        *FETCH_KEY, *PAGE_KEY, "attempt", "records", "label", "wait_seconds"
    )


def page_outcome(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write the final outcome or next retry time per run and page to ``page_outcomes``.

    The attempt limit and backoff come from ``site.retry``.
    """
    labelled = fetch_log.label_attempts_from_log(
        read_bodies(spark, data_dir, "fetches"), site
    )
    outcomes = fetch_log.compute_page_outcomes(labelled).drop("last_seq")
    return Outputs(spark, output_root).save("page_outcomes", outcomes)


def run_summary(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Report each run's progress against its plan and its final status."""
    return frontier.summarise_runs(read_bodies(spark, data_dir, "fetches"), site)


def fetch_health_rollup(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Roll up hourly requests, errors, blocks and bytes at city, prefecture and site level."""
    return crawl_health.compute_hourly_health(
        read_table(spark, data_dir, "fetches"), site
    )


def block_episodes(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find the periods during which the site blocked a run, and when each ended."""
    return crawl_health.find_block_episodes(
        read_table(spark, data_dir, "fetches"), site
    )


def retry_yield(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count the pages that succeed at each attempt number, to help tune the attempt limit."""
    fetches = read_bodies(spark, data_dir, "fetches")
    return crawl_health.summarise_retry_outcomes(
        fetch_log.label_attempts_from_log(fetches, site)
    )


def pacing_violations(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find requests sent before the crawl delay or retry backoff had elapsed."""
    return crawl_health.pacing_violations(read_bodies(spark, data_dir, "fetches"), site)


def pagination_drift(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Report how the page count changed during each run, and how many pages its plan missed."""
    return crawl_health.compute_pagination_drift(
        read_bodies(spark, data_dir, "fetches"), site
    )


def markup_drift(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Track each field's daily missing-element rate to detect markup changes."""
    return crawl_health.compute_markup_drift(
        read_bodies(spark, data_dir, "fetches"), site
    )


def unknown_block_titles(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """List the titles of responses without buildings, as candidates for ``site.block_titles``."""
    return crawl_health.find_unknown_titles(
        read_bodies(spark, data_dir, "fetches"), site
    )
