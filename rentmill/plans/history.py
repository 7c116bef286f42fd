"""Jobs that derive tables of adverts and their history from the daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentmill.operators import adverts, history
from rentmill.schemas import ADVERT, CITY_KEY, SNAPSHOT_KEY
from rentmill.sources.inputs import Cities, Dates, read_table, select_snapshots
from rentmill.sources.outputs import Outputs


def typed_listings(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    dates: Dates = None,
    cities: Cities = None,
) -> DataFrame:
    """Parse numeric and timestamp fields and write the records to ``typed_listings``."""
    listings = select_snapshots(read_table(spark, data_dir, "listings"), dates, cities)
    return Outputs(spark, output_root).save(
        "typed_listings", adverts.parse_listing_fields(listings), SNAPSHOT_KEY
    )


def daily_listings(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    dates: Dates = None,
    cities: Cities = None,
) -> DataFrame:
    """Deduplicate listings to one row per advert and day, and write them to ``daily_listings``."""
    listings = select_snapshots(read_table(spark, data_dir, "listings"), dates, cities)
    daily = adverts.get_sightings_with_counts(listings)
    return Outputs(spark, output_root).save("daily_listings", daily, SNAPSHOT_KEY)


def current_listings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    dates: Dates = None,
    cities: Cities = None,
) -> DataFrame:
    """Upsert snapshots into ``advert_master``, which has one row for every advert ever seen.

    The merge is idempotent and accepts snapshots in any order.
    """
    listings = select_snapshots(read_table(spark, data_dir, "listings"), dates, cities)
    updates = history.build_master_rows(listings)
    master_table = Outputs(spark, output_root).table(
        "advert_master", updates.schema, CITY_KEY, ["url_key"]
    )
    master_table.merge(updates, ADVERT, history.combine_master)
    return history.flatten_master_table(master_table.read())


def price_history(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    dates: Dates = None,
    cities: Cities = None,
) -> DataFrame:
    """Merge snapshots into ``price_history``, an SCD Type 2 table of each advert's prices.

    The merge is idempotent and accepts snapshots in any order.
    """
    listings = select_snapshots(read_table(spark, data_dir, "listings"), dates, cities)
    updates = history.get_daily_prices(listings)
    sort_cols = ["url_key", "version"]
    history_table = Outputs(spark, output_root).table(
        "price_history", updates.schema, CITY_KEY, sort_cols
    )
    history_table.merge(updates, ADVERT, history.price_versions)
    return history_table.read().drop("days")


def snapshot_diff(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the adverts added, removed or changed in each snapshot to ``snapshot_changes``."""
    changes = history.diff_snapshots(read_table(spark, data_dir, "listings"))
    return Outputs(spark, output_root).save("snapshot_changes", changes, ["crawl_date"])


def market_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advert's continuous on-market periods, tolerating gaps of one crawl."""
    return history.compute_on_market_periods(read_table(spark, data_dir, "listings"))


def matched_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a matched-sample rent index per city, so advert turnover does not affect it."""
    return history.compute_matched_rent_index(read_table(spark, data_dir, "listings"))


def time_on_market_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's survival curve: the share of new adverts still active after N days."""
    return history.compute_survival_curve(read_table(spark, data_dir, "listings"))
