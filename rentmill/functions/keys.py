"""Expressions for URLs, URL keys and the object storage keys of crawled pages."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentmill.functions.text import matches, anchor_pattern
from rentmill.settings import Site

# File names relative to the partition directory, by kind. ``%06d`` is the page number.
_FILE_NAME_FORMATS = {
    "jsonl": "page-%06d-part-0000.jsonl.gz",
    "html": "html/page-%06d.html.gz",
}
_PARTITION_PATH_FORMAT = "/crawl_date=%s/prefecture=%s/city=%s/"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PADDED_PAGE_PATTERN = "(?:(?!000000)[0-9]{6}|[1-9][0-9]{6,8})"


def url_key(url: Column | str) -> Column:
    """Return the SHA-1 hex digest of a URL, without normalizing it."""
    return F.sha1(url)


def detail_url(href: Column | str, site: Site) -> Column:
    """Prepend the site origin to a unit's href. Normalizing it would change published keys."""
    return F.concat(F.lit(site.origin), href)


def page_url(page: Column, site: Site) -> Column:
    """Build the URL of a results page for the row's prefecture and city."""
    placeholders = {
        "origin": F.lit(site.origin),
        "prefecture": F.col("prefecture"),
        "city": F.col("city"),
        "page": page.cast("string"),
    }
    parts = []
    for literal, name, _, _ in string.Formatter().parse(site.page_url):
        parts.append(F.lit(literal))
        if name in placeholders:
            parts.append(placeholders[name])
        elif name is not None:
            raise ValueError(
                f"page_url can use {', '.join(placeholders)}, but not {name!r}"
            )
    return F.concat(*parts)


def is_url_safe(name: Column | str) -> Column:
    """Check whether a place name can be used unescaped in URLs and directory names."""
    return matches(name, "[a-z0-9_-]+")


def object_key(kind: str, site: Site) -> Column:
    """Build the object key of the ``jsonl`` or ``html`` file for the row's page."""
    suffix = F.format_string(
        _PARTITION_PATH_FORMAT + _FILE_NAME_FORMATS[kind],
        F.col("crawl_date").cast("string"),
        "prefecture",
        "city",
        "listing_page",
    )
    return F.concat(F.lit(site.key_prefix), suffix)


def parse_object_key(key: Column | str, site: Site) -> dict[str, Column]:
    """Parse an :func:`object_key` into ``kind`` and the page key columns, all null if invalid."""
    file_pattern = "|".join(
        re.escape(template).replace("%06d", _PADDED_PAGE_PATTERN)
        for template in _FILE_NAME_FORMATS.values()
    )
    pattern = (
        re.escape(site.key_prefix)
        + _PARTITION_PATH_FORMAT % (f"({_DATE_PATTERN})", "([^/]+)", "([^/]+)")
        + f"({file_pattern})"
    )
    date_text, prefecture, city, file_name = (
        F.regexp_extract(key, anchor_pattern(pattern), n) for n in (1, 2, 3, 4)
    )
    crawl_date = date_text.try_cast("date")
    parts = {
        "kind": F.when(file_name.startswith("html/"), "html").otherwise("jsonl"),
        "crawl_date": crawl_date,
        "prefecture": prefecture,
        "city": city,
        "listing_page": F.regexp_extract(file_name, "[0-9]+", 0).try_cast("int"),
    }
    return {
        column: F.when(crawl_date.isNotNull(), value) for column, value in parts.items()
    }
