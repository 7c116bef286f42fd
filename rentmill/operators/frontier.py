"""Plan the crawl frontier and track progress against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmill.functions.keys import is_url_safe, page_url
from rentmill.limits import ExecutionLimits
from rentmill.operators import fetch_log
from rentmill.operators.fetch_log import ABANDONED, ACCEPTED, PENDING
from rentmill.operators.skew import Lookup, join_lookup
from rentmill.schemas import CITY_KEY, PAGE_KEY, RUN_KEY, RUN_PAGE_KEY, SNAPSHOT_KEY
from rentmill.settings import Site
from rentmill.workspace import materialize


def build_seed_locations(locations: DataFrame, site: Site) -> DataFrame:
    """Deduplicate locations and add the first page URL where prefecture and city are URL-safe."""
    return (
        locations.groupBy(*CITY_KEY)
        .agg(F.count("*").alias("times_listed"))
        .withColumn("usable", is_url_safe("prefecture") & is_url_safe("city"))
        .withColumn("first_page_url", F.when(F.col("usable"), page_url(F.lit(1), site)))
    )


def plan_runs(observed_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each run's planned page count, followed by any ``extra_aggs``.

    An unparseable response also yields a count of 1, so the first probe with any other count is
    used. If there is none, the run is unresolved and plans page 1 only.
    """
    deciding_seq = F.when(
        F.col("is_probe") & (F.col("page_count") != 1), F.col("fetch_seq")
    )
    return observed_counts.groupBy(*RUN_KEY).agg(
        F.coalesce(F.min_by("page_count", deciding_seq), F.lit(1)).alias("total_pages"),
        F.min(deciding_seq).isNotNull().alias("resolved"),
        F.min(deciding_seq).alias("deciding_seq"),
        *extra_aggs,
    )


def extract_probe_page_counts(fetches: DataFrame, site: Site) -> DataFrame:
    """Return each probe's page count, plus one placeholder row per run with non-probe requests.

    Only probes are parsed.
    """
    probes = fetch_log.classify_fetches(fetches.filter("is_probe"), site)
    non_probes = fetch_log.describe(fetches.filter(~F.col("is_probe"))).select(
        *RUN_KEY, "is_probe"
    )
    observed_counts = probes.select(*RUN_KEY, "is_probe", "fetch_seq", "page_count")
    return observed_counts.unionByName(non_probes, allowMissingColumns=True).distinct()


def resolve_page_counts(fetches: DataFrame, site: Site) -> DataFrame:
    """Return each run's planned page count and the number of probes needed to resolve it."""
    observed_counts = materialize(extract_probe_page_counts(fetches, site))
    plan_columns = ["total_pages", "resolved", "deciding_seq"]
    probes_needed = F.count_if(F.col("fetch_seq") <= F.col("deciding_seq"))
    return (
        join_lookup(observed_counts, plan_runs(observed_counts), RUN_KEY)
        .groupBy(*RUN_KEY, *plan_columns)
        .agg(
            F.count_if("is_probe").alias("probes"),
            F.nullifzero(probes_needed).alias("probes_needed"),
        )
        .select(*RUN_KEY, "probes", *plan_columns, "probes_needed")
    )


def expand_pages(plans: DataFrame, site: Site) -> DataFrame:
    """Return one row per ``listing_page`` from 1 to ``total_pages``, with its ``page_url``.

    The count comes from the site and can be very large, so page ranges are split into chunks and
    repartitioned before they are exploded.
    """
    chunk_width = ExecutionLimits.of(plans).chunk_width
    total_pages = F.col("total_pages")
    start = F.col("_first")
    chunk_starts = F.explode(F.sequence(F.lit(1), total_pages, F.lit(chunk_width)))
    chunks = plans.filter(total_pages >= 1).withColumn("_first", chunk_starts)
    num_partitions = plans.sparkSession.sparkContext.defaultParallelism
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn(
            "listing_page",
            F.explode(F.sequence(start, F.least(start + chunk_width - 1, total_pages))),
        )
        .withColumn("page_url", page_url(F.col("listing_page"), site))
        .drop("_first")
    )


def get_listed_city_plans(
    locations: DataFrame, fetches: DataFrame, site: Site
) -> DataFrame:
    """Return the plans of runs whose city key exactly matches a row in ``locations``."""
    return plan_runs(extract_probe_page_counts(fetches, site)).join(
        locations.distinct(), CITY_KEY, "left_semi"
    )


def plan_frontier(locations: DataFrame, fetches: DataFrame, site: Site) -> DataFrame:
    """Return the planned pages and URLs for each run of a listed city."""
    pages = expand_pages(get_listed_city_plans(locations, fetches, site), site)
    return pages.select(*RUN_PAGE_KEY, "total_pages", "resolved", "page_url")


def build_page_count_lookup(plans: DataFrame) -> Lookup:
    """Build a lookup of planned page counts, keyed by run."""
    return Lookup(plans.select(*RUN_KEY, "total_pages"), RUN_KEY)


def filter_to_planned_pages(df: DataFrame, page_counts: Lookup) -> DataFrame:
    """Keep rows whose page number is between 1 and their run's planned page count."""
    joined = page_counts.join(df)
    return joined.filter(F.col("listing_page").between(1, F.col("total_pages"))).drop(
        "total_pages"
    )


def get_planned_attempts(fetches: DataFrame, page_counts: Lookup) -> DataFrame:
    """Return the unparsed attempts for pages in the frontier."""
    return filter_to_planned_pages(
        fetch_log.describe(fetch_log.filter_attempts(fetches)), page_counts
    )


def find_remaining_pages(fetches: DataFrame, site: Site) -> DataFrame:
    """Return the planned pages, per city and day, from which no run has accepted records."""
    log = fetch_log.digest(fetches, site)
    label = F.col("label")
    plans = (
        plan_runs(log)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("total_pages").alias("total_pages"))
    )
    visited_pages = (
        fetch_log.label_attempts(fetch_log.filter_attempts(log), site.retry)
        .groupBy(*PAGE_KEY)
        .agg(
            F.when(F.bool_or(label == ACCEPTED), ACCEPTED)
            .when(F.bool_or(label == ABANDONED), ABANDONED)
            .otherwise(PENDING)
            .alias("state"),
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
        )
    )
    return (
        expand_pages(plans, site)
        .join(visited_pages, PAGE_KEY, "left")
        .fillna({"state": "unvisited", "attempts": 0})
        .filter(F.col("state") != ACCEPTED)
        .select(
            *PAGE_KEY, "total_pages", "state", "attempts", "last_attempt_at", "page_url"
        )
    )


def summarise_runs(fetches: DataFrame, site: Site) -> DataFrame:
    """Count each run's planned pages by outcome and derive the run's final state."""
    log = fetch_log.digest(fetches, site)
    runs = plan_runs(
        log,
        F.count("*").alias("fetches"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("answered", "fetch_seq").alias("last_answered"),
    )
    labelled_attempts = fetch_log.label_attempts(
        fetch_log.filter_attempts(log), site.retry
    )
    outcome_by_column = {
        f"{outcome}_pages": outcome for outcome in (ACCEPTED, ABANDONED, PENDING)
    }
    progress = (
        filter_to_planned_pages(
            fetch_log.compute_page_outcomes(labelled_attempts),
            build_page_count_lookup(runs),
        )
        .groupBy(*RUN_KEY)
        .agg(
            *(
                F.count_if(F.col("outcome") == value).alias(name)
                for name, value in outcome_by_column.items()
            ),
            F.count("*").alias("visited"),
            F.sum("records").alias("records"),
        )
    )
    unvisited_count = F.greatest("total_pages", F.lit(0)) - F.col("visited")
    state = (
        F.when(~F.col("resolved"), "unresolved")
        .when(F.col("pending_pages") + unvisited_count == 0, "finished")
        .when(~F.col("last_answered"), "crashed")
        .otherwise("stopped")
    )
    return (
        runs.join(progress, RUN_KEY, "left")
        .fillna(0, [*outcome_by_column, "visited", "records"])
        .select(
            *RUN_KEY,
            "total_pages",
            *outcome_by_column,
            unvisited_count.alias("unvisited_pages"),
            "records",
            "fetches",
            "last_fetched_at",
            state.alias("state"),
        )
    )
