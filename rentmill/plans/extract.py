"""Jobs that extract data from archived pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmill.operators import extraction
from rentmill.schemas import PAGE_KEY, SNAPSHOT_KEY
from rentmill.settings import DEFAULT_SITE, Site
from rentmill.sources.inputs import (
    Cities,
    Dates,
    read_bodies,
    read_table,
    select_snapshots,
    repartition_small_scan,
)
from rentmill.sources.outputs import Outputs
from rentmill.workspace import materialize


def listing_records(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
    dates: Dates = None,
    cities: Cities = None,
) -> DataFrame:
    """Extract every rental unit from the page archive and upsert the records into ``listings``.

    A page with records replaces its existing rows. The result also includes each unit's position
    on the page, which the published output encodes only through line order.
    """
    pages = select_snapshots(read_table(spark, data_dir, "raw_pages"), dates, cities)
    records = materialize(
        extraction.extract_records(repartition_small_scan(pages), site)
    )
    Outputs(spark, output_root).listings().upsert(records, PAGE_KEY, is_stored=True)
    return records


def partitioned_layout(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Publish the archive's records and list the resulting date and city partition directories."""
    outputs = Outputs(spark, output_root)
    listing_records(spark, data_dir, outputs.root, site=site)
    encoded_path = F.substring_index(
        F.substring_index(F.input_file_name(), "/", -4), "/", 3
    )
    # Escape "+": it is literal in a URI path, but url_decode would convert it to a space.
    partition_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return (
        outputs.listings()
        .read()
        .select(*PAGE_KEY, partition_path.alias("folder"))
        .groupBy(*SNAPSHOT_KEY, "folder")
        .agg(
            F.count_distinct("listing_page").alias("pages"),
            F.count("*").alias("records"),
        )
    )


def building_rows(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract the buildings from archived pages, including those with no units."""
    return extraction.extract_buildings(read_bodies(spark, data_dir, "raw_pages"), site)


def rejected_units(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write the units skipped by extraction, with their missing fields, to ``rejected_units``."""
    rejected = extraction.extract_rejected_units(
        read_bodies(spark, data_dir, "raw_pages"), site
    )
    return Outputs(spark, output_root).save("rejected_units", rejected)


def page_prefix_cut(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Reconcile unit counts per page: extracted, rejected or dropped after a malformed building."""
    return extraction.reconcile_unit_counts(
        read_bodies(spark, data_dir, "raw_pages"), site
    )


def foreign_page_screen(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Apply the site's extraction rules to a general web crawl to find pages with listings."""
    return extraction.screen_web_pages(read_bodies(spark, data_dir, "pages"), site)
