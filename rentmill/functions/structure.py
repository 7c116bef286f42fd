"""Extract page structure beyond the configured selectors, to detect and repair markup drift."""

from __future__ import annotations

import re
from dataclasses import astuple
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rentmill.functions.markup import scan_bodies, to_struct_array
from rentmill.functions.scanner import ElementIndex
from rentmill.schemas import BOOLEAN, TEXT, TEXT_ARRAY, struct
from rentmill.settings import Markup

_ELEMENT_SCHEMA = struct(selectors=TEXT_ARRAY, text=TEXT, href=TEXT, spare=BOOLEAN)
_CLASSED_ELEMENTS_SCHEMA = struct(
    elements=ArrayType(_ELEMENT_SCHEMA), units=ArrayType(ArrayType(_ELEMENT_SCHEMA))
)
_LINK_SCHEMA = struct(href=TEXT, unit_text=TEXT, unit=TEXT_ARRAY, building=TEXT_ARRAY)

_NUMERIC_ID_PATTERN = re.compile("[0-9]{3,}")


def extract_page_outline(html: Column | str) -> Column:
    """Return the sorted, distinct ``parent>tag`` and ``parent>tag.class`` edges in a body.

    Long numbers in class names are usually ids unrelated to layout, so they are masked with ``#``.
    """
    edges = F.flatten(scan_bodies(html, read_outlines, ArrayType(TEXT_ARRAY)))
    return F.sort_array(F.array_distinct(edges))


def extract_classed_elements(html: Column | str, markup: Markup) -> Column:
    """Extract the elements with a CSS class from each building and each of its units.

    The ``spare`` field flags elements that match no selector in ``markup``.
    """
    return scan_bodies(
        html,
        partial(read_classed_elements, markup=markup),
        ArrayType(_CLASSED_ELEMENTS_SCHEMA),
    )


def find_link_containers(html: Column | str, markup: Markup) -> Column:
    """Return the selectors of each link's candidate unit and building containers.

    Only the tag names in ``markup`` are used. The unit is the nearest ancestor with the unit tag.
    The building is the nearest ancestor with the building tag that also contains an element with
    the location tag outside any unit.
    """
    return scan_bodies(
        html, partial(read_link_containers, markup=markup), ArrayType(_LINK_SCHEMA)
    )


def read_outlines(bodies: list[bytes]) -> pa.Array:
    """Process one batch of bodies for :func:`extract_page_outline`.

    Each body yields one list of edges per distinct parent-child pair.
    """
    index = ElementIndex(bodies)
    children = index.matching("*")
    num_shapes = len(index.labels)
    # Encode each (parent shape, child shape) pair as a single integer key.
    pair_keys = np.zeros(len(index.shape), np.int64)
    pair_keys[children] = (
        index.shape[index.enclosing(children, children)] * num_shapes
        + index.shape[children]
    )
    body_pair_keys = (
        np.searchsorted(index.bodies, children) * num_shapes**2 + pair_keys[children]
    )
    first_occurrences = np.sort(
        children[np.unique(body_pair_keys, return_index=True)[1]]
    )

    def format_edges(pair_key: int) -> list[str]:
        parent, child = (
            index.labels[shape] or [""] for shape in divmod(pair_key, num_shapes)
        )
        return [_NUMERIC_ID_PATTERN.sub("#", f"{parent[0]}>{label}") for label in child]

    def read_edges(elements: np.ndarray) -> pa.Array:
        distinct, inverse = np.unique(pair_keys[elements], return_inverse=True)
        return pa.array(map(format_edges, distinct), pa.list_(pa.string())).take(
            inverse
        )

    return index.each(first_occurrences, index.bodies, read_edges)


def read_classed_elements(bodies: list[bytes], markup: Markup) -> pa.Array:
    """Process one batch of bodies for :func:`extract_classed_elements`."""
    index = ElementIndex(bodies)
    selectors = pa.array([labels[1:] for labels in index.labels], pa.list_(pa.string()))
    matched = index.matching(",".join(astuple(markup)))
    classed = np.flatnonzero(selectors.value_lengths().to_numpy()[index.shape])
    containers = index.enclosing(
        classed, index.matching(f"{markup.building},{markup.unit}")
    )

    def read_elements(elements: np.ndarray) -> pa.Array:
        element_selectors = selectors.take(index.shape[elements])
        is_unmatched = pa.array(~np.isin(elements, matched))
        return to_struct_array(
            _ELEMENT_SCHEMA,
            element_selectors,
            index.text(elements),
            index.href(elements),
            is_unmatched,
        )

    def read_contents(parents: np.ndarray) -> pa.Array:
        return index.each(classed[np.isin(containers, parents)], parents, read_elements)

    def read_buildings(cards: np.ndarray) -> pa.Array:
        return to_struct_array(
            _CLASSED_ELEMENTS_SCHEMA,
            read_contents(cards),
            index.each(index.matching(markup.unit), cards, read_contents),
        )

    return index.each(index.matching(markup.building), index.bodies, read_buildings)


def read_link_containers(bodies: list[bytes], markup: Markup) -> pa.Array:
    """Process one batch of bodies for :func:`find_link_containers`."""
    index = ElementIndex(bodies)
    selectors = pa.array([labels[1:] for labels in index.labels], pa.list_(pa.string()))
    rows, links, locations, cards = (
        index.matching(re.split("[.,]", selector)[0])
        for selector in (markup.unit, markup.link, markup.location, markup.building)
    )
    links = links[np.isin(index.enclosing(links, rows), rows)]
    locations = locations[~np.isin(index.enclosing(locations, rows), rows)]
    has_class = selectors.value_lengths().to_numpy()[index.shape[cards]] > 0
    cards = cards[
        has_class
        & (locations.searchsorted(cards) < locations.searchsorted(index.ends[cards]))
    ]

    def read_links(elements: np.ndarray) -> pa.Array:
        row = index.enclosing(elements, rows)
        card = index.enclosing(elements, cards)
        container_selectors = (
            selectors.take(index.shape[container]) for container in (row, card)
        )
        return to_struct_array(
            _LINK_SCHEMA, index.href(elements), index.text(row), *container_selectors
        )

    return index.each(links, index.bodies, read_links)
