"""Parsers for the site's display text. Text that does not fully match a format yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentmill.functions.text import DIGIT, normalize_digits, matches, anchor_pattern

_NUMBER_PATTERN = DIGIT + "{1,7}"
_NAME_PATTERN = "[^/ ]+"
_WALK_ENTRY_PATTERN = rf"{_NAME_PATTERN}/{_NAME_PATTERN} 歩{_NUMBER_PATTERN}分"
_BUS_ENTRY_PATTERN = rf"{_NAME_PATTERN}/{_NAME_PATTERN} バス{_NUMBER_PATTERN}分 \(バス停\){_NAME_PATTERN} 歩{_NUMBER_PATTERN}分"


def yen(price: Column | str) -> Column:
    """Parse a price in yen: ``6.55万円`` is 65500, ``3,000円`` is 3000 and ``-`` is 0."""
    text = F.replace(price, F.lit(","))
    price_10k = normalize_digits(text, dropping="万円").try_cast("decimal(11,4)")
    return (
        F.when(text == "-", F.lit(0).cast("long"))
        .when(
            matches(text, rf"{_NUMBER_PATTERN}(\.{DIGIT}{{1,4}})?万円"),
            (price_10k * 10_000).cast("long"),
        )
        .when(
            matches(text, f"{_NUMBER_PATTERN}円"),
            normalize_digits(text, dropping="円").try_cast("long"),
        )
    )


def area_m2(menseki: Column | str) -> Column:
    """Parse a floor area such as ``25.5m2`` into square metres."""
    area = normalize_digits(F.substring_index(menseki, "m", 1)).try_cast("decimal(9,2)")
    return F.when(
        matches(menseki, rf"{_NUMBER_PATTERN}(\.{DIGIT}{{1,2}})?m[2２]"), area
    )


def floor_number(floor: Column | str) -> Column:
    """Parse a unit's floor: ``3階`` and ``3-4階`` are 3, and the basement ``B1階`` is -1."""
    return F.coalesce(
        _extract_number(floor, f"({_NUMBER_PATTERN})(?:-{_NUMBER_PATTERN})?階"),
        -_extract_number(floor, f"B({_NUMBER_PATTERN})階"),
    )


def age_years(age: Column | str) -> Column:
    """Parse a building's age in years: ``新築`` is 0, and ``築8年`` and ``築8年以上`` are 8."""
    return F.when(matches(age, "新築"), 0).otherwise(
        _extract_number(age, f"築({_NUMBER_PATTERN})年(?:以上)?")
    )


def storeys(height: Column | str) -> Column:
    """Parse the above-ground floor count: ``5階建`` and ``地下1地上5階建`` are 5, ``平屋`` is 1."""
    return F.when(matches(height, "平屋"), 1).otherwise(
        _extract_number(
            height, f"(?:地下{_NUMBER_PATTERN}地上)?({_NUMBER_PATTERN})階建"
        )
    )


def parse_access_mode(entry: Column) -> Column:
    """Classify a station entry as ``walk``, ``bus``, or ``other`` if it cannot be parsed."""
    is_walk = matches(entry, _WALK_ENTRY_PATTERN)
    is_bus = matches(entry, _BUS_ENTRY_PATTERN)
    return F.when(is_walk, "walk").when(is_bus, "bus").otherwise("other")


def parse_railway_line(entry: Column) -> Column:
    """Extract the railway line from a walk or bus entry."""
    return F.when(_is_parseable(entry), F.substring_index(entry, "/", 1))


def station_name(entry: Column) -> Column:
    """Extract the station name from a walk or bus entry."""
    return F.when(
        _is_parseable(entry),
        F.substring_index(F.substring_index(entry, " ", 1), "/", -1),
    )


def parse_walk_minutes(entry: Column) -> Column:
    """Extract the walking minutes to the station (walk entry) or bus stop (bus entry)."""
    return F.when(_is_parseable(entry), _parse_trailing_minutes(entry))


def parse_bus_minutes(entry: Column) -> Column:
    """Extract the ride time in minutes from a bus entry."""
    return F.when(
        matches(entry, _BUS_ENTRY_PATTERN),
        _parse_trailing_minutes(F.substring_index(entry, " ", 2)),
    )


def direct_walk(entry: Column) -> Column:
    """Extract a walk entry's minutes; return null for a bus entry, whose walk is to the stop."""
    return F.when(matches(entry, _WALK_ENTRY_PATTERN), _parse_trailing_minutes(entry))


def walk_minutes(stations: Column | str) -> Column:
    """Return the shortest walking time to any station, in minutes."""
    return F.array_min(F.transform(stations, direct_walk))


def nearest_station(stations: Column | str) -> Column:
    """Return the station with the shortest walk, taking the first listed on ties."""
    position = F.array_position(
        F.transform(stations, direct_walk), walk_minutes(stations)
    )
    return station_name(F.get(stations, position.cast("int") - 1))


def station_names(stations: Column | str) -> Column:
    """Return the distinct station names in walk and bus entries."""
    return F.array_compact(F.array_distinct(F.transform(stations, station_name)))


def _is_parseable(entry: Column) -> Column:
    return matches(entry, f"{_WALK_ENTRY_PATTERN}|{_BUS_ENTRY_PATTERN}")


def _parse_trailing_minutes(text: Column) -> Column:
    return normalize_digits(
        F.substring_index(text, " ", -1), dropping="バス歩分"
    ).try_cast("int")


def _extract_number(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of a full match as an integer."""
    return normalize_digits(
        F.regexp_extract(text, anchor_pattern(pattern), 1)
    ).try_cast("int")
