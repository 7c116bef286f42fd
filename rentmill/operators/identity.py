"""Entity resolution: match adverts for the same flat and names for the same building."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmill.functions import address
from rentmill.functions.display import yen
from rentmill.functions.text import fold
from rentmill.operators import adverts
from rentmill.operators.fuzzy import find_similar_pairs
from rentmill.operators.graph import connected_components
from rentmill.operators.skew import join_lookup, greatest_per_key
from rentmill.schemas import ADVERT, CITY_KEY
from rentmill.settings import Site
from rentmill.workspace import materialize

FLAT_FIELDS = ["property_name", "location", "apartment_floor", "madori", "menseki"]
FLAT_KEY = ["flat", *CITY_KEY]

# Identifies a card: a building's raw name and address as entered by an agent.
CARD_KEY = [*CITY_KEY, "property_name", "location"]


def normalized_signature(*fields: str) -> Column:
    """Join the normalized fields with spaces, which they never contain; null if any is empty."""
    normalized = F.array(*map(fold, fields))
    return F.when(~F.array_contains(normalized, ""), F.array_join(normalized, " "))


def find_duplicate_adverts(listings: DataFrame) -> DataFrame:
    """Return live adverts whose flat is also listed under another URL, with the cheapest offer."""
    live_adverts = adverts.get_live_adverts(listings, *FLAT_FIELDS, "monthly_rent")
    signature = normalized_signature(*FLAT_FIELDS).alias("flat")
    rent = yen("monthly_rent").alias("rent_yen")
    offers = materialize(live_adverts.select(*ADVERT, signature, rent)).dropna(
        subset="flat"
    )
    cheapest = F.min(F.when(F.col("rent_yen") > 0, F.struct("rent_yen", "url_key")))
    groups = offers.groupBy(*FLAT_KEY).agg(
        F.min("url_key").alias("group_key"),
        F.count("*").alias("group_size"),
        cheapest["url_key"].alias("cheapest_key"),
        cheapest["rent_yen"].alias("cheapest_rent_yen"),
    )
    return join_lookup(offers, groups.filter("group_size > 1"), FLAT_KEY).select(
        *ADVERT,
        "group_key",
        "group_size",
        "rent_yen",
        "cheapest_key",
        "cheapest_rent_yen",
    )


def find_relisted_units(listings: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Link adverts to a predecessor for the same flat that ended up to ``max_gap_days`` earlier.

    Adverts are first aggregated to one row per flat and day, so the lookback window runs over days
    and avoids pairwise comparisons, however many adverts a flat has.
    """
    lifetimes = listings.groupBy(*adverts.ADVERT_KEY).agg(
        adverts.first_sighting(["monthly_rent"]).alias("first"),
        adverts.last_sighting(FLAT_FIELDS).alias("last"),
    )
    lifetimes = materialize(
        lifetimes.select(
            *ADVERT,
            normalized_signature(*(f"last.{name}" for name in FLAT_FIELDS)).alias(
                "flat"
            ),
            F.col("first.crawl_date").alias("first_seen"),
            F.col("last.crawl_date").alias("last_seen"),
            yen("first.monthly_rent").alias("new_rent_yen"),
            yen("last.monthly_rent").alias("old_rent_yen"),
        )
    ).dropna(subset="flat")

    boundary_dates = F.posexplode(F.array("first_seen", "last_seen")).alias(
        "is_end", "day"
    )
    end_event = F.when(
        F.col("is_end") == 1, F.struct("last_seen", "url_key", "old_rent_yen")
    )
    lookback_window = (
        Window.partitionBy(*FLAT_KEY)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-max_gap_days, -1)
    )
    predecessors = (
        lifetimes.select("*", boundary_dates)
        .groupBy(*FLAT_KEY, "day")
        .agg(
            F.min(end_event).alias("ending"),
            F.bool_or(F.col("is_end") == 0).alias("has_start"),
        )
        .withColumn("previous", F.max("ending").over(lookback_window))
        .filter("has_start AND previous IS NOT NULL")
        .select(*FLAT_KEY, F.col("day").alias("first_seen"), "previous")
    )
    return join_lookup(lifetimes, predecessors, [*FLAT_KEY, "first_seen"]).select(
        *ADVERT,
        "first_seen",
        F.col("previous.url_key").alias("previous_key"),
        F.date_diff("first_seen", "previous.last_seen").alias("gap_days"),
        "previous.old_rent_yen",
        "new_rent_yen",
    )


def create_building_catalog(listings: DataFrame) -> DataFrame:
    """Aggregate live adverts into one row per building, with a nested array of units."""
    unit_columns = ["apartment_floor", "madori", "menseki", "monthly_rent"]
    live_adverts = adverts.get_live_adverts(
        listings, "property_name", "location", "stations", *unit_columns
    )
    stations = F.array_compact(F.array_distinct(F.flatten(F.collect_set("stations"))))
    return (
        live_adverts.withColumn("rent", F.nullifzero(yen("monthly_rent")))
        .groupBy(*CARD_KEY)
        .agg(
            F.count("*").alias("adverts"),
            F.sort_array(stations).alias("stations"),
            F.min("rent").alias("min_rent_yen"),
            F.max("rent").alias("max_rent_yen"),
            F.sort_array(F.collect_list(F.struct("url_key", *unit_columns))).alias(
                "units"
            ),
        )
    )


def building_name_matches(listings: DataFrame, min_length: int = 5) -> DataFrame:
    """Find pairs of normalized names at the same address with an edit distance of one or two.

    Names shorter than ``min_length`` are excluded, as two edits would let them match almost anything.
    """
    names = (
        listings.select(*CARD_KEY)
        .distinct()
        .select(
            *CITY_KEY,
            fold("location").alias("location"),
            fold("property_name").alias("name"),
        )
    )
    is_matchable = (F.col("location") != "") & (F.length("name") >= min_length)
    return find_similar_pairs(
        materialize(names).filter(is_matchable).distinct(),
        [*CITY_KEY, "location"],
        "name",
    )


def resolve_building_entities(listings: DataFrame, site: Site) -> DataFrame:
    """Map each card to a building entity, using the entity's first card in sort order as canonical.

    Cards match if they have the same normalized name and address, or if one advert showed both.
    Matches of the first kind share a vertex, so the graph only needs edges for adverts whose card
    changed. These edges all point to the advert's minimum vertex.
    """
    advert_url_key = F.when(
        F.col("url").contains(site.advert_path), F.col("url_key")
    ).alias("url_key")
    raw_signature = F.concat(
        F.lit(" "), F.to_json(F.array("property_name", "location"))
    )
    vertex = F.sha2(
        F.coalesce(normalized_signature("property_name", "location"), raw_signature),
        256,
    )
    advert_cards = materialize(
        listings.select(*CARD_KEY, advert_url_key)
        .distinct()
        .withColumn("vertex", vertex)
    )

    advert_vertices = advert_cards.dropna(subset="url_key").select(*ADVERT, "vertex")
    changed_adverts = (
        advert_vertices.groupBy(*adverts.ADVERT_KEY)
        .agg(F.min("vertex").alias("other"), F.max("vertex").alias("greatest"))
        .filter("other != greatest")
        .drop("greatest")
    )
    edges = (
        join_lookup(advert_vertices, changed_adverts, ADVERT)
        .filter("vertex != other")
        .drop("url_key")
        .distinct()
    )
    cards = advert_cards.drop("url_key").distinct()
    labelled = join_lookup(
        cards, connected_components(edges, CITY_KEY), [*CITY_KEY, "vertex"], "left"
    )
    entity = F.coalesce("component", "vertex").alias("entity")
    labelled = materialize(labelled.select(*CARD_KEY, entity))

    canonical_card = F.min(F.struct("property_name", "location"))
    entities = labelled.groupBy("entity", *CITY_KEY).agg(
        canonical_card.alias("least"), F.count("*").alias("n")
    )
    return join_lookup(
        labelled, entities.filter("n > 1"), ["entity", *CITY_KEY], "left"
    ).select(
        *CARD_KEY,
        F.coalesce("least.property_name", "property_name").alias("entity_name"),
        F.coalesce("least.location", "location").alias("entity_location"),
        F.coalesce("n", F.lit(1)).alias("cards"),
    )


def normalize_addresses(listings: DataFrame) -> DataFrame:
    """Parse each advert's latest address into standardized components.

    A missing prefecture or municipality is imputed from the city's most common pair and flagged as
    ``inferred``, unless the component that is present conflicts with that pair.
    """
    latest_adverts = adverts.get_latest_adverts(listings, "location")
    normalized = latest_adverts.withColumn(
        "spelling", address.standard_spelling("location")
    )
    parts = normalized.withColumn("parts", address.split_address("spelling"))
    parsed = materialize(
        parts.select(*ADVERT, "location", *address.named_parts(F.col("parts")))
    )

    area_columns = ["address_prefecture", "municipality"]
    area_counts = (
        parsed.dropna(subset=area_columns).groupBy(*CITY_KEY, *area_columns).count()
    )
    default_areas = greatest_per_key(area_counts, CITY_KEY, ["count", *area_columns])
    is_compatible = F.expr(
        " AND ".join(
            f"({name} IS NULL OR {name} = usual.{name})" for name in area_columns
        )
    )
    imputed = {
        name: F.coalesce(name, F.when(is_compatible, F.col("usual")[name]))
        for name in area_columns
    }
    is_inferred = F.greatest(
        *(~value.eqNullSafe(F.col(name)) for name, value in imputed.items())
    )
    full_address = F.concat_ws("", *area_columns, "ward", "town", "block")
    return (
        join_lookup(
            parsed,
            default_areas.select(*CITY_KEY, F.struct(*area_columns).alias("usual")),
            CITY_KEY,
            "left",
        )
        .withColumns({**imputed, "inferred": is_inferred})
        .withColumn("standard_address", F.nullif(full_address, F.lit("")))
        .drop("usual")
    )
