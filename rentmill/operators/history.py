"""Advert history: master table, price versions, snapshot diffs and time on market.

Windows are partitioned by advert or by city. Both have at most one row per day, so partition size
is bounded by the number of crawl dates, even for hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rentmill.functions.text import names_where
from rentmill.operators import adverts
from rentmill.operators.adverts import ADVERT_KEY
from rentmill.operators.skew import join_lookup
from rentmill.schemas import (
    ADVERT,
    CITY_KEY,
    CONTENT_COLUMNS,
    PRICE_COLUMNS,
    SNAPSHOT_KEY,
)


def build_master_rows(listings: DataFrame) -> DataFrame:
    """Aggregate the snapshots into one master table row per advert.

    Crawl dates are stored as a set, and the first and last sightings include their ordering
    columns. This makes :func:`combine_master` order-independent and idempotent.
    """
    return listings.groupBy(*ADVERT_KEY).agg(
        adverts.last_sighting(CONTENT_COLUMNS).alias("latest"),
        adverts.first_sighting(["monthly_rent"]).alias("first"),
        F.sort_array(F.collect_set("crawl_date")).alias("days"),
    )


def combine_master(rows: DataFrame) -> DataFrame:
    """Merge several batches of :func:`build_master_rows` output into one row per advert."""
    return rows.groupBy(*ADVERT_KEY).agg(
        F.max("latest").alias("latest"),
        F.max("first").alias("first"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days"),
    )


def flatten_master_table(master: DataFrame) -> DataFrame:
    """Flatten the master table and flag the adverts in their city's latest snapshot as ``live``."""
    last_seen = F.col("latest.crawl_date")
    latest_dates = master.groupBy(*CITY_KEY).agg(F.max(last_seen).alias("last_date"))
    return join_lookup(master, latest_dates, CITY_KEY).select(
        *ADVERT,
        *(f"latest.{name}" for name in CONTENT_COLUMNS),
        F.col("first.crawl_date").alias("first_seen"),
        last_seen.alias("last_seen"),
        F.size("days").cast("long").alias("days_seen"),
        F.col("first.monthly_rent").alias("first_monthly_rent"),
        (last_seen == F.col("last_date")).alias("live"),
    )


def get_daily_prices(listings: DataFrame) -> DataFrame:
    """Convert each sighting to a single-day price version, as input to :func:`price_versions`."""
    return adverts.get_sightings(listings, *PRICE_COLUMNS).select(
        *ADVERT,
        F.lit(0).alias("version"),
        *PRICE_COLUMNS,
        F.col("crawl_date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(1).cast("long").alias("sightings"),
        F.array("crawl_date").alias("days"),
    )


def price_versions(rows: DataFrame) -> DataFrame:
    """Rebuild the SCD Type 2 price history from stored versions and :func:`get_daily_prices`.

    Each version stores the dates on which it was seen, so a reprocessed date counts once, with its
    new prices, and late-arriving data can split a version.
    """
    advert_window = Window.partitionBy(*ADVERT_KEY).orderBy("day", "version")
    prices = F.struct(*PRICE_COLUMNS)
    daily_prices = (
        rows.select(*ADVERT, "version", *PRICE_COLUMNS, F.explode("days").alias("day"))
        .withColumn(
            "repeated", F.lag("day").over(advert_window).eqNullSafe(F.col("day"))
        )
        .filter("NOT repeated")
        .withColumn("opens", ~F.lag(prices).over(advert_window).eqNullSafe(prices))
        .withColumn("number", F.count_if("opens").over(advert_window).cast("int"))
    )
    versions = daily_prices.groupBy(
        *ADVERT_KEY, F.col("number").alias("version"), *PRICE_COLUMNS
    ).agg(
        F.min("day").alias("valid_from"),
        F.count("*").alias("sightings"),
        F.sort_array(F.collect_list("day")).alias("days"),
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(*ADVERT_KEY).orderBy("version")
    )
    return versions.withColumn("valid_to", next_valid_from).select(*rows.columns)


def diff_snapshots(listings: DataFrame) -> DataFrame:
    """Return the adverts added, removed or changed between each city's consecutive snapshots."""
    calendar = adverts.build_snapshot_calendar(listings).select(
        *SNAPSHOT_KEY, "previous_date", "next_date"
    )
    adjacent_sightings = {
        "before": F.lag(F.struct("crawl_date", *CONTENT_COLUMNS)).over(
            _advert_history_window()
        ),
        "next_seen": F.lead("crawl_date").over(_advert_history_window()),
    }
    sightings = join_lookup(
        adverts.get_sightings(listings, *CONTENT_COLUMNS), calendar, SNAPSHOT_KEY
    ).withColumns(adjacent_sightings)

    in_previous = (F.col("before.crawl_date") == F.col("previous_date")).eqNullSafe(
        True
    )
    field_changed = {
        name: in_previous & (F.col(name) != F.col(f"before.{name}"))
        for name in CONTENT_COLUMNS
    }
    has_upsert = F.col("previous_date").isNotNull() & (
        ~in_previous | F.greatest(*field_changed.values())
    )
    has_removal = F.col("next_date").isNotNull() & ~F.col("next_seen").eqNullSafe(
        F.col("next_date")
    )
    upsert_event = F.struct(
        "crawl_date",
        "previous_date",
        F.when(in_previous, "changed").otherwise("added").alias("change"),
        names_where(field_changed).alias("changed_fields"),
        F.when(in_previous, F.col("before.monthly_rent")).alias("old_rent"),
        F.col("monthly_rent").alias("new_rent"),
    )
    removal_event = F.struct(
        F.col("next_date").alias("crawl_date"),
        F.col("crawl_date").alias("previous_date"),
        F.lit("removed").alias("change"),
        F.array().cast("array<string>").alias("changed_fields"),
        F.col("monthly_rent").alias("old_rent"),
        F.lit(None).cast("string").alias("new_rent"),
    )
    events = F.array_compact(
        F.array(F.when(has_upsert, upsert_event), F.when(has_removal, removal_event))
    )
    change_feed = sightings.filter(has_upsert | has_removal).select(
        *ADVERT, F.inline(events)
    )
    return change_feed.select(
        "crawl_date", *(name for name in change_feed.columns if name != "crawl_date")
    )


def compute_on_market_periods(
    listings: DataFrame, max_missed_snapshots: int = 1
) -> DataFrame:
    """Sessionize each advert into on-market periods, allowing gaps up to ``max_missed_snapshots``."""
    calendar = adverts.build_snapshot_calendar(listings).select(
        *SNAPSHOT_KEY, "ordinal", "snapshots"
    )
    missed_snapshots = (
        F.col("ordinal") - F.lag("ordinal").over(_advert_history_window()) - 1
    )
    start = F.min("crawl_date")
    end = F.max("crawl_date")
    return (
        join_lookup(
            listings.select("crawl_date", *ADVERT).distinct(), calendar, SNAPSHOT_KEY
        )
        .withColumn("returns", missed_snapshots > max_missed_snapshots)
        .withColumn(
            "spell",
            (F.count_if("returns").over(_advert_history_window()) + 1).cast("int"),
        )
        .groupBy(*ADVERT, "spell")
        .agg(
            start.alias("start_date"),
            end.alias("end_date"),
            (F.date_diff(end, start) + 1).alias("days"),
            F.count("*").alias("sightings"),
            (F.min(F.col("snapshots") - F.col("ordinal")) > max_missed_snapshots).alias(
                "ended"
            ),
        )
    )


def find_rent_changes(listings: DataFrame) -> DataFrame:
    """Return the sightings whose rent in yen differs from the advert's previous known rent."""
    rents = adverts.with_measures(
        adverts.get_sightings(listings, "monthly_rent"), "rent_yen"
    )
    rent_pairs = rents.filter("rent_yen > 0").select(
        *ADVERT,
        "crawl_date",
        F.lag("crawl_date").over(_advert_history_window()).alias("previous_date"),
        F.lag("rent_yen").over(_advert_history_window()).alias("old_rent_yen"),
        F.col("rent_yen").alias("new_rent_yen"),
    )
    change = F.col("new_rent_yen") - F.col("old_rent_yen")
    return rent_pairs.withColumn("change_yen", change).filter("change_yen != 0")


def compute_matched_rent_index(listings: DataFrame) -> DataFrame:
    """Compute a chained rent index per city from adverts present in consecutive snapshots.

    Rent ratios are pre-aggregated by their start and end dates, so only that small table has to be
    checked against the city's snapshot dates.
    """
    rents = adverts.with_measures(
        adverts.get_sightings(listings, "monthly_rent"), "rent_yen"
    )
    rents = rents.select("crawl_date", *ADVERT, F.nullifzero("rent_yen").alias("rent"))
    rent_ratios = rents.select(
        *SNAPSHOT_KEY,
        F.lag("crawl_date").over(_advert_history_window()).alias("since"),
        (F.col("rent") / F.lag("rent").over(_advert_history_window())).alias("ratio"),
    )
    metrics = {
        "matched": F.count("ratio"),
        "cuts": F.count_if(F.col("ratio") < 1),
        "rises": F.count_if(F.col("ratio") > 1),
        "log_link": F.avg(F.log("ratio")),
    }
    intervals = rent_ratios.groupBy(*SNAPSHOT_KEY, "since").agg(
        *(v.alias(k) for k, v in metrics.items())
    )
    shortest_intervals = intervals.groupBy(*SNAPSHOT_KEY).agg(
        F.max(F.struct("since", *metrics)).alias("span")
    )
    city_window = Window.partitionBy(*CITY_KEY).orderBy("crawl_date")
    is_consecutive = F.col("span.since") == F.lag("crawl_date").over(city_window)
    links = shortest_intervals.withColumn(
        "span", F.when(is_consecutive, F.col("span"))
    ).select(
        *SNAPSHOT_KEY, *(F.zeroifnull(f"span.{name}").alias(name) for name in metrics)
    )
    index_columns = {
        "link": F.exp("log_link"),
        "rent_index": 100 * F.exp(F.sum("log_link").over(city_window)),
    }
    return links.withColumns(index_columns).drop("log_link")


def compute_survival_curve(listings: DataFrame) -> DataFrame:
    """Compute each city's Kaplan-Meier curve of time on site, for adverts with a known start."""
    lifetimes = listings.groupBy(*ADVERT).agg(
        F.min("crawl_date").alias("first_seen"), F.max("crawl_date").alias("last_seen")
    )
    is_live = F.col("last_seen") == F.col("last_date")
    event_counts = (
        adverts.with_city_date_range(lifetimes, listings)
        .filter("first_seen > first_date")
        .groupBy(*CITY_KEY, (F.date_diff("last_seen", "first_seen") + 1).alias("days"))
        .agg(F.count_if(~is_live).alias("gone"), F.count_if(is_live).alias("censored"))
    )
    city_window = Window.partitionBy(*CITY_KEY)
    at_risk = F.sum(F.col("gone") + F.col("censored")).over(
        city_window.orderBy(F.desc("days"))
    )
    survival = F.product(1 - F.col("gone") / F.col("at_risk")).over(
        city_window.orderBy("days")
    )
    risk_table = event_counts.select(
        *CITY_KEY, "days", at_risk.alias("at_risk"), "gone", "censored"
    )
    return risk_table.withColumn("survival", survival)


def _advert_history_window() -> WindowSpec:
    return Window.partitionBy(*ADVERT_KEY).orderBy("crawl_date")
