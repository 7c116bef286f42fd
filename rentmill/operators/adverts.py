"""Parse published listing records and deduplicate them into adverts.

A *snapshot* is one city's records for one day, and an *advert* is one URL within a city. Pagination
shifts and reruns can record an advert several times a day; its *sighting* is the row kept for that
day after deduplication. An advert is *live* if it appears in its city's latest snapshot.

Each task deduplicates locally before the shuffle, so a placeholder URL shared by thousands of units
does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmill.functions import display
from rentmill.functions.clock import parse_crawl_ts
from rentmill.operators.skew import Lookup, join_lookup, greatest_per_key
from rentmill.schemas import (
    ADVERT,
    CITY_KEY,
    CONTENT_COLUMNS,
    LISTINGS,
    PAGE_KEY,
    SNAPSHOT_KEY,
)

# Deduplication order: for each advert and day, keep the row that sorts highest on these columns.
PRECEDENCE_COLUMNS = [
    "crawl_ts",
    "listing_page",
    "schema_version",
    "source",
    *CONTENT_COLUMNS,
]

# The URL hash comes first so that sorts resolve nearly every comparison on the leading bytes.
ADVERT_KEY = ["url_key", *CITY_KEY]

# Maps each typed output column to its parser and source field.
MEASURES = {
    "rent_yen": (display.yen, "monthly_rent"),
    "fee_yen": (display.yen, "management_fee"),
    "deposit_yen": (display.yen, "deposit"),
    "gratuity_yen": (display.yen, "gratuity"),
    "area_m2": (display.area_m2, "menseki"),
    "floor_number": (display.floor_number, "apartment_floor"),
    "age_years": (display.age_years, "building_age"),
    "storeys": (display.storeys, "building_type"),
    "walk_minutes": (display.walk_minutes, "stations"),
}


def with_measures(df: DataFrame, *names: str) -> DataFrame:
    """Add the named :data:`MEASURES` as columns."""
    return df.withColumns(
        {name: MEASURES[name][0](MEASURES[name][1]) for name in names}
    )


def filter_priced_rows(df: DataFrame, *required_measures: str) -> DataFrame:
    """Keep rows with a positive rent and area and non-null ``required_measures``.

    All of these measures are added as columns.
    """
    parsed = with_measures(df, "rent_yen", "area_m2", *required_measures)
    non_null = (
        parsed.dropna(subset=list(required_measures)) if required_measures else parsed
    )
    return non_null.filter("rent_yen > 0 AND area_m2 > 0")


def parse_listing_fields(listings: DataFrame) -> DataFrame:
    """Parse each record's display strings into numeric columns and a crawl timestamp."""
    crawled_at = parse_crawl_ts("crawl_ts").alias("crawled_at")
    parsed = with_measures(listings, *MEASURES)
    return parsed.select(*PAGE_KEY, "url_key", crawled_at, "madori", *MEASURES)


def get_precedence_columns(fields: Sequence[str]) -> list[str]:
    """Return the shortest prefix of :data:`PRECEDENCE_COLUMNS` that includes all ``fields``.

    Later columns cannot affect the values selected for these fields.
    """
    return PRECEDENCE_COLUMNS[: max(map(PRECEDENCE_COLUMNS.index, fields)) + 1]


def last_sighting(fields: Sequence[str]) -> Column:
    """Aggregate an advert's rows to a struct of its last sighting, starting with ``crawl_date``."""
    return F.max(F.struct("crawl_date", *get_precedence_columns(fields)))


def first_sighting(fields: Sequence[str]) -> Column:
    """Aggregate an advert's rows to a struct of its first sighting, including ``crawl_date``."""
    negated_date = (-F.unix_date("crawl_date")).alias("earliness")
    return F.max(F.struct(negated_date, "crawl_date", *get_precedence_columns(fields)))


def get_sightings(listings: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate to one row per advert and day, with the given record fields."""
    sightings = greatest_per_key(
        listings, [*ADVERT_KEY, "crawl_date"], get_precedence_columns(fields)
    )
    return sightings.select("crawl_date", *ADVERT, *fields)


def get_sightings_with_counts(listings: DataFrame) -> DataFrame:
    """Return sightings with all columns, plus the advert's row and page counts for that day."""
    key = [*ADVERT_KEY, "crawl_date"]
    counts = listings.groupBy(*key).agg(
        F.count("*").alias("copies"), F.count_distinct("listing_page").alias("pages")
    )
    sightings = greatest_per_key(listings, key, PRECEDENCE_COLUMNS).join(
        counts.hint("merge"), key
    )
    return sightings.select(*LISTINGS.names, "copies", "pages")


def get_latest_adverts(listings: DataFrame, *fields: str) -> DataFrame:
    """Return one row per advert ever seen, with the given fields from its latest sighting."""
    latest = greatest_per_key(
        listings, ADVERT_KEY, ["crawl_date", *get_precedence_columns(fields)]
    )
    return latest.select(*ADVERT, *fields)


def filter_to_snapshots(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Keep rows in the given distinct snapshots, pruning all other dates from the scan."""
    lookup = Lookup(snapshots, SNAPSHOT_KEY)
    crawl_dates = lookup.table.agg(F.collect_set("crawl_date")).first()[0]
    return lookup.join(df.filter(F.col("crawl_date").isin(crawl_dates)), "left_semi")


def get_live_adverts(listings: DataFrame, *fields: str) -> DataFrame:
    """Return :func:`get_latest_adverts` for live adverts, reading only the latest snapshots."""
    latest_snapshots = listings.groupBy(*CITY_KEY).agg(
        F.max("crawl_date").alias("crawl_date")
    )
    projected = listings.select("crawl_date", *ADVERT, *get_precedence_columns(fields))
    return get_sightings(
        filter_to_snapshots(projected, latest_snapshots), *fields
    ).drop("crawl_date")


def build_snapshot_calendar(listings: DataFrame) -> DataFrame:
    """Return each snapshot with its ordinal, adjacent dates and snapshot count within its city.

    A city has at most one snapshot per day.
    """
    city_window = Window.partitionBy(*CITY_KEY).orderBy("crawl_date")
    calendar_cols = {
        "ordinal": F.row_number().over(city_window),
        "previous_date": F.lag("crawl_date").over(city_window),
        "next_date": F.lead("crawl_date").over(city_window),
        "snapshots": F.count("*").over(Window.partitionBy(*CITY_KEY)),
    }
    return listings.select(*SNAPSHOT_KEY).distinct().withColumns(calendar_cols)


def with_city_date_range(adverts: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``first_date`` and ``last_date``, the dates of the city's first and last snapshots."""
    date_ranges = listings.groupBy(*CITY_KEY).agg(
        F.min("crawl_date").alias("first_date"), F.max("crawl_date").alias("last_date")
    )
    return join_lookup(adverts, date_ranges, CITY_KEY)
