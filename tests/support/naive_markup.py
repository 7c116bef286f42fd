"""Unoptimised reference page extraction on a full DOM tree built with the standard library's parser."""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

from rentmill.settings import DEFAULT_SITE

SPANS = {
    "monthly_rent": "cassetteitem_price--rent",
    "management_fee": "cassetteitem_price--administration",
    "deposit": "cassetteitem_price--deposit",
    "gratuity": "cassetteitem_price--gratuity",
    "madori": "cassetteitem_madori",
    "menseki": "cassetteitem_menseki",
}


@dataclass
class Node:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def select(self, tag: str, css_class: str | None = None) -> list[Node]:
        tag_matches = (
            node for node in self.walk() if isinstance(node, Node) and node.tag == tag
        )
        return [
            n
            for n in tag_matches
            if not css_class or css_class in n.attributes.get("class", "").split()
        ]

    def texts(self, tag: str, css_class: str | None = None) -> list[str]:
        return [
            "".join(
                descendant for descendant in node.walk() if isinstance(descendant, str)
            ).strip()
            for node in self.select(tag, css_class)
        ]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("")]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs})
        self.path[-1].children.append(node)
        if tag not in ("br", "img", "meta", "hr", "input", "link"):
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def _get_or_none(items: list, index: int = 0):
    return items[index] if len(items) > index else None


def _parse_unit(row: Node) -> dict:
    link = _get_or_none(row.select("a", "js-cassette_link_href"))
    return {
        **{
            name: _get_or_none(row.texts("span", css_class))
            for name, css_class in SPANS.items()
        },
        "href": link and link.attributes.get("href"),
        "apartment_floor": _get_or_none(row.texts("td"), 2),
    }


def _parse_building(card: Node) -> dict:
    stations_node, details_node = (
        _get_or_none(card.select("li", f"cassetteitem_detail-col{n}")) for n in (2, 3)
    )
    return {
        "property_name": _get_or_none(card.texts("div", "cassetteitem_content-title")),
        "location": _get_or_none(card.texts("li", "cassetteitem_detail-col1")),
        "station_texts": stations_node
        and stations_node.texts("div", "cassetteitem_detail-text"),
        "has_facts": details_node is not None,
        "building_age": details_node and _get_or_none(details_node.texts("div")),
        "building_type": details_node and _get_or_none(details_node.texts("div"), 1),
        "units": [_parse_unit(row) for row in card.select("tr", "js-cassette_link")],
    }


def find_defect(building: dict) -> str | None:
    for reason, value in zip(("name", "col1", "col2"), building.values()):
        if value is None:
            return reason
    if building["building_type"] is None:
        return "col3_divs" if building["has_facts"] else "col3"
    return None


class Page:
    """A parsed HTML page. ``units`` flattens the ``kept`` buildings into unit rows with building fields."""

    def __init__(self, html: str | None):
        builder = _TreeBuilder()
        builder.feed(html or "")
        builder.close()
        root = builder.path[0]
        pagination = _get_or_none(root.select("ol", "pagination-parts"))
        self.title = _get_or_none(root.texts("title"))
        self.blocked = self.title in DEFAULT_SITE.block_titles
        self.last_page_item = pagination and _get_or_none(pagination.texts("li")[::-1])
        last_item = self.last_page_item or ""
        self.count = (
            int(last_item) if re.fullmatch("[+-]?[0-9０-９]{1,9}", last_item) else 1
        )
        self.buildings = [
            _parse_building(card) for card in root.select("div", "cassetteitem")
        ]
        valid_prefix = itertools.takewhile(
            lambda building: not find_defect(building), self.buildings
        )
        self.kept = [
            {
                **building,
                "building_pos": position,
                "stations": [text for text in building["station_texts"] if text],
            }
            for position, building in enumerate([] if self.blocked else valid_prefix)
        ]
        self.units = [
            {
                **building,
                **row,
                "unit_pos": position,
                "missing": [name for name in row if row[name] is None],
            }
            for building in self.kept
            for position, row in enumerate(building["units"])
        ]
        self.records = [row for row in self.units if not row["missing"]]


read = cache(Page)
