"""Entity resolution jobs that match units, buildings and addresses across spellings and URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentmill.operators import identity
from rentmill.settings import DEFAULT_SITE, Site
from rentmill.sources.inputs import read_table
from rentmill.sources.outputs import Outputs


def duplicate_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active adverts for the same unit and identify the cheapest in each group."""
    return identity.find_duplicate_adverts(read_table(spark, data_dir, "listings"))


def relisted_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect relistings by linking new adverts to recently ended adverts for the same unit."""
    return identity.find_relisted_units(read_table(spark, data_dir, "listings"))


def building_catalog(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write active adverts, nested under their buildings, to ``building_catalog``."""
    catalog = identity.create_building_catalog(read_table(spark, data_dir, "listings"))
    return Outputs(spark, output_root).save("building_catalog", catalog)


def building_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match building names at the same address that differ by one or two edits."""
    return identity.building_name_matches(read_table(spark, data_dir, "listings"))


def building_entities(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Resolve all name and address variants of a building to a single entity."""
    return identity.resolve_building_entities(
        read_table(spark, data_dir, "listings"), site
    )


def address_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse advert addresses into standard components for joins with maps and public statistics."""
    return identity.normalize_addresses(read_table(spark, data_dir, "listings"))
