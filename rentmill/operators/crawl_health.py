"""Crawl health metrics: blocking, retries, request pacing, and pagination and markup drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmill.functions import page as rules
from rentmill.functions.clock import seconds_between, utc_hour
from rentmill.functions.markup import UNIT_FIELDS
from rentmill.operators import fetch_log
from rentmill.operators.fetch_log import (
    ABANDONED,
    ACCEPTED,
    IGNORED,
    RETRY_BLOCKED,
    RETRY_EMPTY,
)
from rentmill.operators.frontier import plan_runs
from rentmill.operators.skew import (
    counter_chunk,
    with_preceding_aggregates,
    with_previous_row,
)
from rentmill.schemas import CITY_KEY, FETCH_ORDER, RUN_KEY
from rentmill.settings import Site
from rentmill.workspace import materialize, materialize_with_metric

# Clocks and sleeps are not exact, so a request may come this many seconds early.
_PACING_SLACK = 0.001


def compute_hourly_health(fetches: DataFrame, site: Site) -> DataFrame:
    """Aggregate hourly requests, failures, blocks and bytes at city, prefecture and site level."""
    log = fetch_log.deduplicate_fetches(
        fetch_log.flag_blocked_fetches(fetches, site), "blocked", "html_bytes"
    )
    keys = ["hour_start", *CITY_KEY]
    level = F.get(F.lit(["city", "prefecture", "site"]), F.bit_count(F.grouping_id()))
    return (
        log.withColumn("hour_start", utc_hour("fetched_at"))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"),
            F.count("*").alias("fetches"),
            F.count_if(~F.col("answered")).alias("unanswered"),
            F.count_if("http_error").alias("http_errors"),
            F.count_if("blocked").alias("blocked"),
            F.sum("html_bytes").alias("html_bytes"),
        )
        .select(
            "hour_start",
            "level",
            *CITY_KEY,
            "fetches",
            "unanswered",
            "http_errors",
            "blocked",
            (F.col("blocked") / F.col("fetches")).alias("blocked_share"),
            "html_bytes",
        )
    )


def find_block_episodes(fetches: DataFrame, site: Site) -> DataFrame:
    """Return each episode of consecutive blocked responses in a run, with its recovery time.

    An episode and the fetch that ends it have the same preceding unblocked fetch, so that fetch
    serves as the grouping key.
    """
    log = materialize(
        fetch_log.deduplicate_fetches(
            fetch_log.flag_blocked_fetches(fetches, site), "blocked"
        )
    )
    blocked = F.col("blocked")

    def if_blocked(name: str) -> Column:
        return F.when(blocked, F.col(name))

    anchor = {"anchor": F.when(~blocked, F.col("fetch_seq"))}
    return (
        with_preceding_aggregates(
            log, RUN_KEY, ["fetch_seq"], counter_chunk(log, "fetch_seq"), maxima=anchor
        )
        .groupBy(*RUN_KEY, "anchor")
        .agg(
            F.min(if_blocked("fetch_seq")).alias("first_seq"),
            F.max(if_blocked("fetch_seq")).alias("last_seq"),
            F.count_if(blocked).alias("fetches"),
            F.count_distinct(if_blocked("listing_page")).alias("pages"),
            F.min(if_blocked("fetched_at")).alias("started_at"),
            F.max(if_blocked("fetched_at")).alias("ended_at"),
            F.max(F.when(~blocked & F.col("answered"), F.col("fetched_at"))).alias(
                "recovered_at"
            ),
        )
        .filter("fetches > 0")
        .drop("anchor")
    )


def summarise_retry_outcomes(labelled_attempts: DataFrame) -> DataFrame:
    """Summarise outcome counts and acceptance rates by attempt number."""
    label = F.col("label")
    label_by_column = {
        "accepted": ACCEPTED,
        "abandoned": ABANDONED,
        "blocked": RETRY_BLOCKED,
        "empty": RETRY_EMPTY,
    }
    attempt_stats, total_pages = materialize_with_metric(
        labelled_attempts.filter(label != IGNORED)
        .groupBy("attempt")
        .agg(
            F.count("*").alias("pages"),
            *(
                F.count_if(label == value).alias(name)
                for name, value in label_by_column.items()
            ),
            F.sum("records").alias("records"),
        ),
        F.max("pages"),
    )
    accepted = F.col("accepted")
    chunk = counter_chunk(attempt_stats, "attempt")
    return with_preceding_aggregates(
        attempt_stats, [], ["attempt"], chunk, sums={"sooner": accepted}
    ).select(
        *attempt_stats.columns,
        (accepted / F.col("pages")).alias("accept_rate"),
        ((F.col("sooner") + accepted) / F.lit(total_pages)).alias("cumulative_share"),
    )


def pacing_violations(fetches: DataFrame, site: Site) -> DataFrame:
    """Return requests sent before the previous request's pause and backoff had elapsed."""
    log = fetch_log.digest(fetches, site)
    timeline = materialize(
        fetch_log.label_attempts(fetch_log.filter_attempts(log), site.retry)
        .unionByName(log.filter("is_probe OR NOT answered"), allowMissingColumns=True)
        .select(*RUN_KEY, "fetch_seq", "listing_page", "fetched_at", "wait_seconds")
    )
    backoff = F.col("previous.wait_seconds")
    gap = seconds_between("previous.fetched_at", "fetched_at")
    required_gap = site.retry.pause + F.zeroifnull(backoff)
    violation_kind = (
        F.when(gap < 0, "clock").when(backoff.isNotNull(), "backoff").otherwise("pause")
    )
    return (
        with_previous_row(timeline, RUN_KEY, "fetch_seq", "fetched_at", "wait_seconds")
        .filter(gap < required_gap - _PACING_SLACK)
        .select(
            *RUN_KEY,
            "fetch_seq",
            "listing_page",
            F.col("previous.fetch_seq").alias("previous_seq"),
            gap.alias("gap_seconds"),
            required_gap.alias("required_seconds"),
            violation_kind.alias("kind"),
        )
    )


def compute_pagination_drift(fetches: DataFrame, site: Site) -> DataFrame:
    """Compare each run's planned page count with the counts shown on its accepted pages."""
    log = fetch_log.digest(fetches, site)
    page_count = F.col("page_count")
    observed_counts = materialize(
        fetch_log.label_attempts(fetch_log.filter_attempts(log), site.retry)
        .filter((F.col("label") == ACCEPTED) & (page_count != 1))
        .select(*RUN_KEY, "fetch_seq", "page_count")
    )
    drift_stats = (
        with_previous_row(observed_counts, RUN_KEY, "fetch_seq", "page_count")
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.min(page_count).alias("min_shown"),
            F.max(page_count).alias("max_shown"),
            F.max_by(page_count, "fetch_seq").alias("last_shown"),
            F.count_if(page_count != F.col("previous.page_count")).alias("changes"),
        )
    )
    pages_beyond_plan = F.greatest(F.col("last_shown") - F.col("total_pages"), F.lit(0))
    plans = plan_runs(log).select(*RUN_KEY, "total_pages")
    return plans.join(drift_stats, RUN_KEY).withColumn(
        "pages_beyond_plan", pages_beyond_plan
    )


def compute_markup_drift(fetches: DataFrame, site: Site) -> DataFrame:
    """Count missing and empty HTML elements per crawl date and field.

    Buildings and units are counted within their page's row, so duplicate fetches can be dropped
    without exploding the arrays.
    """
    attempts = fetch_log.filter_attempts(fetches)
    pages = fetch_log.classify_fetches(attempts, site, values=True).filter(
        ~F.col("blocked")
    )
    buildings = F.col("page.buildings")

    def get_building_values(name: str) -> Column:
        return F.transform(
            buildings,
            lambda building: rules.extract_building_attributes(building)[name],
        )

    def count_field_values(name: str) -> Column:
        total_count = F.size(name)
        non_null_values = F.array_compact(name)
        return F.struct(
            F.lit(name).alias("field"),
            total_count.alias("checked"),
            (total_count - F.size(non_null_values)).alias("absent"),
            (total_count - F.size(F.array_remove(name, ""))).alias("empty"),
        )

    building_fields = ["property_name", "location", "building_age", "building_type"]
    field_values = {name: get_building_values(name) for name in building_fields}
    field_values |= {name: rules.flatten_units(buildings)[name] for name in UNIT_FIELDS}
    page_stats = pages.withColumns(field_values).withColumn(
        "tallies", F.array(*map(count_field_values, field_values))
    )
    field_window = Window.partitionBy("field").orderBy("crawl_date")
    return (
        fetch_log.deduplicate_fetches(page_stats, "tallies")
        .select("crawl_date", F.inline("tallies"))
        .groupBy("crawl_date", "field")
        .agg(*(F.sum(name).alias(name) for name in ("checked", "absent", "empty")))
        .filter("checked > 0")
        .withColumn("absent_share", F.col("absent") / F.col("checked"))
        .withColumn("previous_share", F.lag("absent_share").over(field_window))
    )


def find_unknown_titles(fetches: DataFrame, site: Site) -> DataFrame:
    """Group responses that have no buildings and are not known block pages by title and status."""
    responses = fetch_log.classify_fetches(
        fetches.filter(F.col("html").isNotNull()), site
    )
    unknown_responses = responses.filter(
        ~F.col("blocked") & (F.size("page.buildings") == 0)
    )
    latest_fetch = F.max(F.struct(*FETCH_ORDER))
    return (
        fetch_log.deduplicate_fetches(unknown_responses, "title", "status")
        .groupBy("title", "status")
        .agg(
            F.count("*").alias("fetches"),
            F.count_distinct(*CITY_KEY).alias("cities"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            latest_fetch["run_id"].alias("example_run_id"),
            latest_fetch["fetch_seq"].alias("example_seq"),
        )
    )
