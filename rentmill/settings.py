"""Site-specific configuration: URLs, CSS selectors and retry policy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

# Root path of the crawler's files, both on its local disk and in the object store.
TREE_ROOT = "data/raw"


@dataclass(frozen=True)
class Markup:
    """CSS selectors for the fields on a result page.

    Each selector has the form ``tag.class``. While a site is migrating its markup, list both the
    old and new selectors, separated by a comma.
    """

    pagination: str = "ol.pagination-parts"
    building: str = "div.cassetteitem"
    property_name: str = "div.cassetteitem_content-title"
    location: str = "li.cassetteitem_detail-col1"
    station_box: str = "li.cassetteitem_detail-col2"
    station: str = "div.cassetteitem_detail-text"
    facts_box: str = "li.cassetteitem_detail-col3"
    unit: str = "tr.js-cassette_link"
    monthly_rent: str = "span.cassetteitem_price--rent"
    management_fee: str = "span.cassetteitem_price--administration"
    deposit: str = "span.cassetteitem_price--deposit"
    gratuity: str = "span.cassetteitem_price--gratuity"
    madori: str = "span.cassetteitem_madori"
    menseki: str = "span.cassetteitem_menseki"
    link: str = "a.js-cassette_link_href"


@dataclass(frozen=True)
class RetryPolicy:
    """The crawler's rate limiting and exponential backoff settings. Durations are in seconds.

    The crawler waits ``pause`` after every request, plus ``base_delay * multiplier ** n`` after
    failed attempt ``n``. It stops retrying a page at the first empty response on or after attempt
    ``max_attempts``.
    """

    max_attempts: int = 20
    base_delay: float = 3.0
    multiplier: float = 1.2
    pause: float = 1.0


@dataclass(frozen=True)
class Site:
    """A listing site. The defaults describe an example site; real ones come from a settings file.

    Attributes:
        source: Source identifier written into every record and object key.
        origin: Base URL prepended to a unit's href to build its detail URL.
        page_url: Result page URL template, with origin, prefecture, city and page placeholders.
        advert_path: Substring that distinguishes real advert URLs from placeholder links.
        block_titles: Titles of the soft-block pages served instead of results when the site is busy.
    """

    source: str = "example"
    origin: str = "https://listings.example"
    page_url: str = "{origin}/rent/{prefecture}/sa_{city}/?page={page}&pc=50"
    advert_path: str = "/rent/"
    block_titles: tuple[str, ...] = (
        "【EXAMPLE】ただいま混雑中です",
        "【EXAMPLE】 しばらくお待ちください。",
    )
    markup: Markup = Markup()
    retry: RetryPolicy = RetryPolicy()

    @property
    def key_prefix(self) -> str:
        """The object key prefix under which the crawler stores this site's pages."""
        return f"{TREE_ROOT}/{self.source}"

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Site:
        """Build a site from a nested mapping, using defaults for missing keys."""
        converters = {
            "block_titles": lambda titles: (
                (titles,) if isinstance(titles, str) else tuple(titles)
            ),
            "markup": lambda section: Markup(**section),
            "retry": lambda section: RetryPolicy(**section),
        }
        return cls(
            **{key: converters.get(key, str)(value) for key, value in values.items()}
        )


DEFAULT_SITE = Site()
