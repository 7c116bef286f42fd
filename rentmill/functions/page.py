"""Extraction rules, as column expressions over a parsed page.

Errors are handled at two levels: an incomplete unit is skipped on its own, while a malformed
building stops extraction for the rest of the page, because the structure after it is unreliable.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentmill.functions.markup import UNIT_FIELDS
from rentmill.functions.text import DIGIT, normalize_digits, matches, names_where
from rentmill.settings import Site


def is_blocked(title: Column, site: Site) -> Column:
    """Check whether a title exactly matches one of the site's block page titles; false if null."""
    return F.coalesce(title.isin(*site.block_titles), F.lit(False))


def page_count(page: Column) -> Column:
    """Parse the page count from the last pagination item, defaulting to 1."""
    last_item = page["last_page_item"]
    is_number = matches(last_item, rf"[+-]?{DIGIT}{{1,9}}")
    return F.when(is_number, normalize_digits(last_item).try_cast("int")).otherwise(1)


def extract_building_attributes(building: Column) -> dict[str, Column]:
    """Return the five building attributes that its units inherit."""
    return {
        "property_name": building["property_name"],
        "location": building["location"],
        "stations": F.array_remove(building["station_texts"], ""),
        "building_age": building["building_age"],
        "building_type": building["building_type"],
    }


def first_missing_building_field(building: Column) -> Column:
    """Return the label of a building's first missing field, or null if the building is valid."""
    return (
        F.when(building["property_name"].isNull(), "name")
        .when(building["location"].isNull(), "col1")
        .when(building["station_texts"].isNull(), "col2")
        .when(~building["has_facts"], "col3")
        .when(building["building_type"].isNull(), "col3_divs")
    )


def count_leading_valid_buildings(buildings: Column) -> Column:
    """Count the buildings before the first malformed one, or all of them if all are valid."""
    malformed = F.transform(
        buildings, lambda building: first_missing_building_field(building).isNotNull()
    )
    return (F.array_position(F.array_append(malformed, True), True) - 1).cast("int")


def get_extractable_buildings(page: Column, site: Site) -> Column:
    """Return the leading valid buildings to extract records from, or none for a blocked page."""
    length = F.when(is_blocked(page["title"], site), 0).otherwise(
        count_leading_valid_buildings(page["buildings"])
    )
    return F.slice(page["buildings"], 1, length)


def is_complete(unit: Column) -> Column:
    """Check whether all of a unit's fields are non-null. Empty strings count as present."""
    return reduce(and_, (unit[name].isNotNull() for name in UNIT_FIELDS))


def get_missing_fields(unit: Column) -> Column:
    """Return the names of a unit's null fields."""
    return names_where({name: unit[name].isNull() for name in UNIT_FIELDS})


def flatten_units(buildings: Column) -> Column:
    """Flatten the units of all buildings into one array, including incomplete units."""
    return F.flatten(buildings["units"])


def count_complete_units(units: Column) -> Column:
    """Count the units with no missing fields."""
    return F.size(F.filter(units, is_complete))
