"""Infer replacement CSS selectors after the site changes its markup.

Many units on a damaged page were published before the change, so their links and values are known.
Elements that consistently enclose known links are taken as the new unit and building *containers*.
An unused element that consistently matches a missing field's known value gives its new selector.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmill.functions import page as rules
from rentmill.functions.keys import detail_url, url_key
from rentmill.functions.markup import UNIT_SPANS
from rentmill.functions.structure import extract_classed_elements, find_link_containers
from rentmill.functions.text import fold, names_where
from rentmill.operators import adverts, extraction, fetch_log
from rentmill.operators.skew import join_lookup, greatest_per_key
from rentmill.schemas import (
    ADVERT,
    CONTENT_COLUMNS,
    FETCH_KEY,
    LISTINGS,
    PAGE_KEY,
    POSITION_COLUMNS,
)
from rentmill.settings import Site
from rentmill.workspace import materialize

# (markup field, fallback selector) pairs.
Selectors = Sequence[tuple[str, str]]

_CONTAINERS = ["building", "unit"]
_BOX_FIELDS = ["station_box", "station", "facts_box"]
_BUILDING_FIELDS = ["property_name", "location", *_BOX_FIELDS]
_LINK_FIELD = "link"
_FLAT_FIELDS = ["apartment_floor", "madori", "menseki"]

# Accept a selector if its match rate is at least 50% with 97.5% confidence.
_Z_SCORE = 1.96
_MIN_CONFIDENCE = 0.5
# Exceeding this limit suggests that the site randomises its class names.
_MAX_SELECTORS = 1_000


def find_damaged_pages(fetches: DataFrame, site: Site) -> DataFrame:
    """Return unblocked attempts with more ``units`` than records, or advert links but no units."""
    attempts = fetch_log.filter_attempts(fetches).withColumn("body", F.col("html"))
    unit_count = F.size(rules.flatten_units(F.col("page.buildings")))
    has_undetected_units = (unit_count == 0) & F.col("body").contains(site.advert_path)
    return (
        fetch_log.classify_fetches(attempts, site)
        .filter(
            ~F.col("blocked") & ((unit_count > F.col("records")) | has_undetected_units)
        )
        .select(*FETCH_KEY, *PAGE_KEY, "fetched_at", unit_count.alias("units"), "body")
        .withColumnRenamed("body", "html")
        .dropDuplicates(FETCH_KEY)
    )


def learn_container_selectors(
    damaged: DataFrame, listings: DataFrame, site: Site
) -> DataFrame:
    """Infer unit and building selectors from pages where no units were found.

    The elements enclosing a known advert's link match if the inner one contains its floor area.
    """
    links = damaged.filter("units = 0").withColumn(
        "links", find_link_containers("html", site.markup)
    )
    selector_map = F.create_map(
        *(part for name in _CONTAINERS for part in (F.lit(name), name))
    )
    candidates = (
        links.select(*FETCH_KEY, *PAGE_KEY, F.inline("links"))
        .select("*", F.explode(selector_map).alias("field", "selectors"))
        .filter(
            ~F.arrays_overlap(
                "selectors", F.split(_configured_selector(site), r"\s*,\s*")
            )
        )
    )
    joined = _join_published_values(candidates, listings, site, "unit_text")
    area_matches = fold("unit_text").contains(fold(F.col("published")["menseki"]))
    return _filter_supported_selectors(joined.withColumn("agrees", area_matches), site)


def learn_fields(damaged: DataFrame, listings: DataFrame, site: Site) -> DataFrame:
    """Infer selectors for the fields inside the containers.

    A text candidate matches if it equals the advert's published value. A link candidate matches if
    its unit has the linked advert's floor, floor plan and area. Unpublished adverts are ignored.
    """
    field, element = F.col("field"), F.col("element")
    building = F.get("classed", "building_pos")
    unit_elements = F.get(building["units"], "unit_pos")
    nearby_elements = F.when(
        field.isin(_BUILDING_FIELDS), building["elements"]
    ).otherwise(unit_elements)

    def is_unambiguous(selector: Column) -> Column:
        """Require a unique match except for stations; a shared class could pick the wrong price."""
        matches = F.filter(
            "nearby", lambda other: F.array_contains(other["selectors"], selector)
        )
        return (field == "station") | (F.size(matches) == 1)

    links = (
        F.when(field == _LINK_FIELD, F.array(element["href"]))
        .when(F.col("unit.href").isNull(), unit_elements["href"])
        .otherwise(F.array("unit.href"))
    )
    unit_values = F.map_from_arrays(
        F.lit(_FLAT_FIELDS), F.array(*(f"unit.{name}" for name in _FLAT_FIELDS))
    )
    candidate_values = F.when(field == _LINK_FIELD, unit_values).otherwise(
        F.create_map(field, element["text"])
    )
    # A box with one entry has the same text as that entry, so box fields must also match on tag.
    has_valid_tag = ~field.isin(_BOX_FIELDS) | (
        _selector_tag(F.get("selectors", 0))
        == _selector_tag(_configured_selector(site))
    )
    candidates = (
        _extract_units_with_status(
            damaged, site, classed=extract_classed_elements("html", site.markup)
        )
        .withColumn("field", F.explode("lacking"))
        .withColumn("nearby", nearby_elements)
        .withColumn(
            "element", F.explode(F.filter("nearby", lambda other: other["spare"]))
        )
        .withColumn("selectors", F.filter(element["selectors"], is_unambiguous))
        .withColumn("href", F.explode(links))
        .withColumn("claim", F.map_entries(candidate_values))
        .filter(has_valid_tag)
    )

    def matches_published(entry: Column) -> Column:
        published = F.try_element_at("published", entry["key"])
        return entry["value"].isNull() | (fold(entry["value"]) == fold(published))

    joined = _join_published_values(candidates, listings, site, "claim")
    return _filter_supported_selectors(
        joined.withColumn("agrees", F.forall("claim", matches_published)), site
    )


def collect_selectors(learned_selectors: DataFrame) -> Selectors:
    """Collect the learned selectors to the driver as sorted (field, selector) pairs."""
    pairs = learned_selectors.select("field", "selector").take(_MAX_SELECTORS + 1)
    if len(pairs) > _MAX_SELECTORS:
        raise ValueError(
            f"over {_MAX_SELECTORS} selectors would be needed to read these pages"
        )
    return sorted(map(tuple, pairs))


def with_fallbacks(site: Site, selectors: Selectors) -> Site:
    """Return a copy of the site settings with ``selectors`` appended as fallbacks."""
    markup = asdict(site.markup)
    for field, selector in selectors:
        markup[field] += f", {selector}"
    return replace(site, markup=replace(site.markup, **markup))


def recover_units(damaged: DataFrame, selectors: Selectors, site: Site) -> DataFrame:
    """Reparse with the fallback ``selectors`` and return records for previously dropped units."""
    pairs = F.lit([list(pair) for pair in selectors]).cast("array<array<string>>")
    html = F.col("html")
    page_selectors = F.filter(
        pairs, lambda pair: html.contains(F.substring_index(pair[1], ".", -1))
    )
    pages = damaged.drop("units").withColumn("on_page", page_selectors)
    parsed = extraction.parse(pages, with_fallbacks(site, selectors))
    unit_key = [*FETCH_KEY, *POSITION_COLUMNS]
    container_selectors = [p for p in selectors if p[0] in _CONTAINERS]
    baseline = _extract_units_with_status(
        damaged, with_fallbacks(site, container_selectors)
    )
    missing_containers = F.filter(F.lit(_CONTAINERS), lambda _: F.col("units") == 0)
    dropped_units = baseline.filter("lost OR units = 0").withColumn(
        "gaps", F.concat(missing_containers, "lacking")
    )
    used_selectors = F.filter("on_page", lambda pair: F.array_contains("gaps", pair[0]))
    fields = F.array_intersect(
        F.lit(list(asdict(site.markup))), F.transform(used_selectors, lambda p: p[0])
    )
    return (
        extraction.records(parsed, site, *FETCH_KEY, "on_page")
        .join(dropped_units.select(*unit_key, "gaps"), unit_key)
        .withColumns(
            {
                "repaired_fields": fields,
                "selectors": F.transform(used_selectors, lambda p: p[1]),
            }
        )
        .select(
            *FETCH_KEY,
            *LISTINGS.names,
            *POSITION_COLUMNS,
            "repaired_fields",
            "selectors",
        )
    )


def _join_published_values(
    candidates: DataFrame, listings: DataFrame, site: Site, value_col: str
) -> DataFrame:
    """Join each candidate ``selector`` to the latest ``published`` values of its linked advert."""
    candidates = materialize(
        candidates.filter(F.col("href").contains(site.advert_path))
        .withColumn("url_key", url_key(detail_url("href", site)))
        .select(
            *FETCH_KEY,
            *ADVERT,
            "field",
            value_col,
            F.explode("selectors").alias("selector"),
        )
    )
    linked_listings = join_lookup(
        listings, candidates.select(*ADVERT).distinct(), ADVERT, "left_semi"
    )
    values = {
        name: F.col(name)
        for name in ["property_name", "location", *UNIT_SPANS, *_FLAT_FIELDS]
    } | {
        "station_box": F.array_join("stations", ""),
        "station": F.get("stations", 0),
        "facts_box": F.concat("building_age", "building_type"),
    }
    published = F.map_from_arrays(F.lit(list(values)), F.array(*values.values())).alias(
        "published"
    )
    latest_values = adverts.get_latest_adverts(
        linked_listings, *CONTENT_COLUMNS
    ).select(*ADVERT, published)
    return join_lookup(candidates, latest_values, ADVERT)


def _filter_supported_selectors(candidates: DataFrame, site: Site) -> DataFrame:
    """Return each ``selector`` that meets the confidence threshold, with its ``field`` and scores.

    A field can have a different selector in each layout. A selector is assigned only to its
    best-matching field, and is dropped unless it ranks first in most of its occurrences.
    """
    selector_key = ["field", "selector"]
    score_cols = ["confidence", "likeness"]
    votes = candidates.groupBy(*FETCH_KEY, *ADVERT, *selector_key).agg(
        F.bool_or("agrees").alias("agrees")
    )
    votes = materialize(votes)
    scored = (
        votes.groupBy(*ADVERT, *selector_key)
        .agg(F.bool_or("agrees").alias("agrees"))
        .groupBy(*selector_key)
        .agg(
            F.count("agrees").alias("witnesses"), F.count_if("agrees").alias("agreeing")
        )
        .withColumn(
            "confidence", _wilson_lower_bound(F.col("agreeing"), F.col("witnesses"))
        )
        .filter(F.col("confidence") >= _MIN_CONFIDENCE)
        .withColumn("likeness", -F.levenshtein("selector", _configured_selector(site)))
    )
    eligible = materialize(
        greatest_per_key(scored, ["selector"], [*score_cols, "field"])
    )
    occurrences = join_lookup(votes, eligible, selector_key)
    top_ranked = greatest_per_key(
        occurrences, [*FETCH_KEY, *ADVERT, "field"], [*score_cols, "selector"]
    )
    top_counts = top_ranked.groupBy(*selector_key).agg(F.count("*").alias("wins"))
    accepted = top_counts.join(
        occurrences.groupBy(*selector_key).count(), selector_key
    ).filter("2 * wins > count")
    return eligible.join(accepted, selector_key, "left_semi").drop("likeness")


def _extract_units_with_status(
    pages: DataFrame, site: Site, **extra_columns: Column
) -> DataFrame:
    """Return one row per unit with its missing fields (``lacking``) and dropped flag (``lost``)."""
    building, unit = F.col("building"), F.col("unit")
    missing_flags = {
        name: building[name].isNull() for name in ("property_name", "location")
    } | {
        "station_box": building["station_texts"].isNull(),
        "station": F.get(building["station_texts"], 0).isNull(),
        "facts_box": ~building["has_facts"],
        **{name: unit[name].isNull() for name in UNIT_SPANS},
        _LINK_FIELD: unit["href"].isNull(),
    }
    is_dropped = (F.col("building_pos") >= F.size("kept")) | ~rules.is_complete(unit)
    return (
        extraction.parse(pages, site, **extra_columns)
        .select("*", F.posexplode("page.buildings").alias("building_pos", "building"))
        .select("*", F.posexplode(building["units"]).alias("unit_pos", "unit"))
        .withColumns({"lacking": names_where(missing_flags), "lost": is_dropped})
    )


def _configured_selector(site: Site) -> Column:
    """Look up the configured selector for the row's ``field``."""
    markup = asdict(site.markup)
    by_field = F.map_from_arrays(F.lit(list(markup)), F.lit(list(markup.values())))
    return F.try_element_at(by_field, "field")


def _selector_tag(selector: Column) -> Column:
    return F.substring_index(selector, ".", 1)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    spread = F.sqrt(
        F.try_divide(successes, trials) * (trials - successes) + _Z_SCORE**2 / 4
    )
    return (successes + _Z_SCORE**2 / 2 - _Z_SCORE * spread) / (trials + _Z_SCORE**2)
