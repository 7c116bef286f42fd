"""Builders for synthetic test pages, fetches and records."""

import datetime
import hashlib

from rentmill.settings import DEFAULT_SITE

DAY = datetime.date(2025, 3, 8)
NOON = datetime.datetime(2025, 3, 8, 12)
DEFAULT_CITY = {"prefecture": "north", "city": "harbour"}

_SPANS = {
    "monthly_rent": ("cassetteitem_price--rent", "6.5万円"),
    "management_fee": ("cassetteitem_price--administration", "3000円"),
    "deposit": ("cassetteitem_price--deposit", "-"),
    "gratuity": ("cassetteitem_price--gratuity", "-"),
    "madori": ("cassetteitem_madori", "1K"),
    "menseki": ("cassetteitem_menseki", "25.5m2"),
}


def seconds(count: float) -> datetime.timedelta:
    return datetime.timedelta(seconds=count)


def day(offset: int) -> datetime.date:
    return DAY + datetime.timedelta(days=offset)


def sha1(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()


def unit(href="/rent/1/", floor="2階", **overrides) -> str:
    """Build the HTML table row for a rental unit. Pass ``None`` to omit a field."""
    spans = "".join(
        f'<span class="{css_class}">{overrides.get(name, default)}</span>'
        for name, (css_class, default) in _SPANS.items()
        if overrides.get(name, default) is not None
    )
    href_attr = "" if href is None else f' href="{href}"'
    cells = (
        "" if floor is None else f"<td></td><td><img src=plan.png></td><td>{floor}</td>"
    )
    link = f'<a class="js-cassette_link_href"{href_attr}>more</a>'
    return f'<tr class="js-cassette_link">{cells}<td>{spans}{link}</td></tr>'


def building(
    *units, name="青葉ハイツ", stations=("東線/北駅 歩5分",), without=""
) -> str:
    station_divs = "".join(
        f'<div class="cassetteitem_detail-text">{station}</div>' for station in stations
    )
    floors_div = "" if without == "col3_divs" else "<div>5階建</div>"
    parts = {
        "name": f'<div class="cassetteitem_content-title">{name}</div>',
        "col1": '<li class="cassetteitem_detail-col1">北野県港市青葉1</li>',
        "col2": f'<li class="cassetteitem_detail-col2">{station_divs}</li>',
        "col3": f'<li class="cassetteitem_detail-col3"><div>築8年</div>{floors_div}</li>',
    }
    header = "".join(part for label, part in parts.items() if label != without)
    return f'<div class="cassetteitem">{header}<table>{"".join(units)}</table></div>'


def make_page(*buildings, title="Rentals", last=None) -> str:
    head = "" if title is None else f"<title>{title}</title>"
    pagination = (
        ""
        if last is None
        else f'<ol class="pagination-parts"><li>1</li><li>{last}</li></ol>'
    )
    return (
        f"<html><head>{head}</head><body>{''.join(buildings)}{pagination}</body></html>"
    )


def make_results_page(*links, last=None) -> str:
    """Build a valid results page with one unit per link ID."""
    return make_page(building(*(unit(f"/rent/{link}/") for link in links)), last=last)


BLOCKED_PAGE = make_page(title=DEFAULT_SITE.block_titles[0])
EMPTY_PAGE = make_page(title="No results")


def make_fetch(seq: int, html: str | None, listing_page: int = 1, **columns) -> dict:
    defaults = {
        "run_id": "morning",
        "run_started_at": NOON,
        **DEFAULT_CITY,
        "is_probe": False,
        "fetched_at": NOON + seconds(10 * seq),
        "status": None if html is None else 200,
    }
    return {
        **defaults,
        "fetch_seq": seq,
        "listing_page": listing_page,
        "html": html,
        **columns,
    }


def make_raw_page(listing_page: int, html: str, **columns) -> dict:
    defaults = {
        "crawl_date": DAY,
        **DEFAULT_CITY,
        "listing_page": listing_page,
        "fetched_at": NOON,
    }
    return {**defaults, "html": html, **columns}


def make_listing(link: object, offset: int = 0, **columns) -> dict:
    """Build a published listing row that matches :func:`make_results_page` for the same link."""
    url = columns.get("url", f"{DEFAULT_SITE.origin}/rent/{link}/")
    return {
        "crawl_date": day(offset),
        **DEFAULT_CITY,
        "schema_version": 2,
        "source": "example",
        "crawl_ts": f"{day(offset)}T12:00:00+00:00Z",
        "listing_page": 1,
        "property_name": "青葉ハイツ",
        "location": "北野県港市青葉1",
        "stations": ["東線/北駅 歩5分"],
        "monthly_rent": "6.5万円",
        "management_fee": "3000円",
        "deposit": "-",
        "gratuity": "-",
        "apartment_floor": "2階",
        "madori": "1K",
        "menseki": "25.5m2",
        "building_age": "築8年",
        "building_type": "5階建",
        "url": url,
        "url_key": sha1(url),
        **columns,
    }


def file_key(
    kind, listing_page, crawl_date=DAY, prefecture="north", city="harbour"
) -> str:
    prefix = (
        f"data/raw/example/crawl_date={crawl_date}/prefecture={prefecture}/city={city}"
    )
    if kind == "html":
        return f"{prefix}/html/page-{listing_page:06d}.html.gz"
    return f"{prefix}/page-{listing_page:06d}-part-0000.jsonl.gz"
