"""Extract buildings, units and records from HTML pages.

Each page is parsed once and then only exploded, so nothing here shuffles. Filter pages by day or
city before :func:`parse`: later filters cannot be pushed down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmill.functions import page as rules
from rentmill.functions.clock import format_crawl_ts
from rentmill.functions.keys import detail_url, url_key
from rentmill.functions.markup import UNIT_FIELDS, parse_page
from rentmill.schemas import (
    PAGE_KEY,
    POSITION_COLUMNS,
    RECORD,
    RECORD_VERSION,
    SNAPSHOT_KEY,
)
from rentmill.settings import Site


def parse(
    pages: DataFrame, site: Site, values: bool = True, **html_exprs: Column
) -> DataFrame:
    """Replace ``html`` with the parsed ``page``, and add ``blocked`` and ``kept`` (extractable buildings).

    Jobs that only count buildings and units can save time with ``values=False``. ``html_exprs`` adds
    further columns derived from the HTML. If added separately, each would need its own Python worker.
    """
    page = F.col("page")
    parsed_pages = pages.withColumns(
        {**html_exprs, "page": parse_page("html", site.markup, values)}
    )
    return parsed_pages.drop("html").withColumns(
        {
            "blocked": rules.is_blocked(page["title"], site),
            "kept": rules.get_extractable_buildings(page, site),
        }
    )


def buildings(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per extractable building, with its position, five attributes and ``units``."""
    exploded = parsed_pages.select(
        "*", F.posexplode("kept").alias("building_pos", "building")
    )
    building_columns = {
        **rules.extract_building_attributes(F.col("building")),
        "units": F.col("building.units"),
    }
    return exploded.withColumns(building_columns).drop("page", "kept", "building")


def units(parsed_pages: DataFrame) -> DataFrame:
    """Explode extractable buildings to one row per ``unit``, complete or not, with building attributes."""
    exploded = buildings(parsed_pages).select(
        "*", F.posexplode("units").alias("unit_pos", "unit")
    )
    return exploded.drop("units")


def records(parsed_pages: DataFrame, site: Site, *extra_columns: str) -> DataFrame:
    """Return one published record per complete unit, followed by its position and ``extra_columns``."""
    timestamped_pages = parsed_pages.withColumn(
        "crawl_ts", format_crawl_ts("fetched_at")
    )
    unit = F.col("unit")
    url = detail_url(unit["href"], site)
    record_columns = {
        "schema_version": F.lit(RECORD_VERSION),
        "source": F.lit(site.source),
        **{name: unit[name] for name in UNIT_FIELDS},
        "url": url,
        "url_key": url_key(url),
    }
    complete_units = units(timestamped_pages).filter(rules.is_complete(unit))
    return complete_units.withColumns(record_columns).select(
        *SNAPSHOT_KEY, *RECORD.names, *POSITION_COLUMNS, *extra_columns
    )


def extract_records(pages: DataFrame, site: Site) -> DataFrame:
    """Extract records from a DataFrame with the page key, ``fetched_at`` and ``html`` columns."""
    return records(parse(pages, site), site)


def count_page_records() -> Column:
    """Count the records that a parsed page yields."""
    return rules.count_complete_units(rules.flatten_units(F.col("kept")))


def extract_buildings(pages: DataFrame, site: Site) -> DataFrame:
    """Return extractable buildings, including those without units, with total and complete unit counts."""
    return buildings(parse(pages, site)).select(
        *PAGE_KEY,
        "building_pos",
        "property_name",
        "location",
        "stations",
        "building_age",
        "building_type",
        F.size("units").alias("units"),
        rules.count_complete_units(F.col("units")).alias("complete_units"),
    )


def extract_rejected_units(pages: DataFrame, site: Site) -> DataFrame:
    """Return the incomplete units of extractable buildings, with their missing fields."""
    unit = F.col("unit")
    rejected = units(parse(pages, site)).filter(~rules.is_complete(unit))
    return rejected.withColumn("missing", rules.get_missing_fields(unit)).select(
        *PAGE_KEY,
        *POSITION_COLUMNS,
        "property_name",
        detail_url(unit["href"], site).alias("url"),
        F.get("missing", 0).alias("reason"),
        "missing",
    )


def reconcile_unit_counts(pages: DataFrame, site: Site) -> DataFrame:
    """Break down each unblocked page's unit count into extracted, rejected and truncated units.

    Extraction stops at the first malformed building; units from there on count as ``cut_units``.
    """
    all_buildings = F.col("page.buildings")
    page_stats = (
        parse(pages, site, values=False)
        .filter(~F.col("blocked"))
        .select(
            *PAGE_KEY,
            F.size(all_buildings).alias("buildings"),
            F.size(rules.flatten_units(all_buildings)).alias("units"),
            F.size("kept").alias("sound"),
            F.get(all_buildings, F.size("kept")).alias("malformed"),
            F.size(rules.flatten_units(F.col("kept"))).alias("kept_units"),
            count_page_records().alias("records"),
        )
    )
    is_truncated = F.col("sound") < F.col("buildings")
    return page_stats.select(
        *PAGE_KEY,
        "buildings",
        "units",
        F.when(is_truncated, F.col("sound")).alias("cut_pos"),
        F.when(
            is_truncated, rules.first_missing_building_field(F.col("malformed"))
        ).alias("cut_reason"),
        "records",
        (F.col("kept_units") - F.col("records")).alias("rejected_units"),
        (F.col("units") - F.col("kept_units")).alias("cut_units"),
    )


def screen_web_pages(web_pages: DataFrame, site: Site) -> DataFrame:
    """Apply the site's parsing rules to arbitrary web pages and summarise the result per page."""
    return parse(web_pages, site, values=False).select(
        "page_id",
        url_key("url").alias("url_key"),
        "page.title",
        "blocked",
        rules.page_count(F.col("page")).alias("page_count"),
        F.size("page.buildings").alias("buildings"),
        count_page_records().alias("records"),
    )
