"""Arrow UDFs that extract raw strings from HTML columns.

These functions only extract strings. The rules for blocked pages, malformed buildings and complete
units are Spark expressions in :mod:`rentmill.functions.page`. Throughout, null means that an
element is absent and ``""`` that it is present but empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from rentmill.functions.scanner import ABSENT, ElementIndex, Reader
from rentmill.schemas import BOOLEAN, PRICE_COLUMNS, TEXT, TEXT_ARRAY, struct
from rentmill.settings import Markup

UNIT_SPANS = [*PRICE_COLUMNS, "madori", "menseki"]
UNIT_FIELDS = [*UNIT_SPANS, "href", "apartment_floor"]

UNIT_SCHEMA = struct(**dict.fromkeys(UNIT_FIELDS, TEXT))
BUILDING_SCHEMA = struct(
    property_name=TEXT,
    location=TEXT,
    station_texts=TEXT_ARRAY,
    has_facts=BOOLEAN,
    building_age=TEXT,
    building_type=TEXT,
    units=ArrayType(UNIT_SCHEMA),
)
PAGE_SCHEMA = struct(
    title=TEXT, last_page_item=TEXT, buildings=ArrayType(BUILDING_SCHEMA)
)

_CELLS_BEFORE_FLOOR = 2

# Arrow batches are scanned in slices of about this size to keep intermediate arrays small.
_SLICE_BYTES = 2 << 20


def parse_page(html: Column | str, markup: Markup, values: bool = True) -> Column:
    """Parse a body into a :data:`PAGE_SCHEMA` struct. Null and non-HTML bodies have no elements.

    With ``values=False``, all text within a building is returned as ``""``, which is enough for
    counting.
    """
    return scan_bodies(
        html, partial(read_pages, markup=markup, values=values), PAGE_SCHEMA
    )


def extract_page_title(html: Column | str) -> Column:
    """Extract only the page title, which is much cheaper than calling :func:`parse_page`."""
    return scan_bodies(html, read_titles, TEXT)


def read_pages(bodies: list[bytes], markup: Markup, values: bool = True) -> pa.Array:
    """Parse one batch of bodies for :func:`parse_page`."""
    index = ElementIndex(bodies)
    first = index.first
    text = index.text if values else _mark_present

    def read_matches(selector: str, parents: np.ndarray, reader: Reader) -> pa.Array:
        return index.each(index.matching(selector), parents, reader)

    def read_units(rows: np.ndarray) -> pa.Array:
        return to_struct_array(
            UNIT_SCHEMA,
            *(text(first(getattr(markup, name), rows)) for name in UNIT_SPANS),
            index.href(first(markup.link, rows)),
            text(first("td", rows, skip=_CELLS_BEFORE_FLOOR)),
        )

    def read_buildings(cards: np.ndarray) -> pa.Array:
        facts = first(markup.facts_box, cards)
        return to_struct_array(
            BUILDING_SCHEMA,
            text(first(markup.property_name, cards)),
            text(first(markup.location, cards)),
            read_matches(markup.station, first(markup.station_box, cards), text),
            pa.array(facts != ABSENT),
            text(first("div", facts)),
            text(first("div", facts, skip=1)),
            read_matches(markup.unit, cards, read_units),
        )

    return to_struct_array(
        PAGE_SCHEMA,
        index.text(first("title", index.bodies)),
        index.text(index.last("li", first(markup.pagination, index.bodies))),
        read_matches(markup.building, index.bodies, read_buildings),
    )


def read_titles(bodies: list[bytes]) -> pa.Array:
    """Extract one batch of titles for :func:`extract_page_title`.

    Content after a closed title cannot affect it, so a body is only scanned in full if the prefix
    up to its first ``</title>`` contains no closed title.
    """
    prefix_index = ElementIndex(
        [body[: body.find(b"</title>") + len(b"</title>")] for body in bodies]
    )
    titles = prefix_index.first("title", prefix_index.bodies)
    body_ends = prefix_index.ends[prefix_index.bodies]
    needs_full_scan = (titles == ABSENT) | (prefix_index.ends[titles] == body_ends)
    full_index = ElementIndex([bodies[i] for i in np.flatnonzero(needs_full_scan)])
    fallback_titles = full_index.text(full_index.first("title", full_index.bodies))
    return pc.replace_with_mask(
        prefix_index.text(titles), needs_full_scan, fallback_titles
    )


def to_struct_array(schema: StructType, *columns: pa.Array) -> pa.Array:
    """Combine arrays, given in schema field order, into a struct array."""
    return pa.StructArray.from_arrays(columns, schema.names)


def scan_bodies(
    html: Column | str, reader: Callable[[list[bytes]], pa.Array], return_type: DataType
) -> Column:
    """Apply ``reader`` to batches of bodies, passed as valid UTF-8 with nulls as empty bodies."""

    def scan_html(batch: pa.Array) -> pa.Array:
        # Slices are zero-copy views, so the full batch is never copied at once.
        slice_ids = (
            np.cumsum(pc.binary_length(batch).fill_null(0).to_numpy()) // _SLICE_BYTES
        )
        offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        results = [
            _scan_slice(batch[start:stop], reader) for start, stop in pairwise(offsets)
        ]
        return pa.concat_arrays(results)

    # Mark as nondeterministic so the optimizer does not copy the UDF into filters and scan twice.
    return F.arrow_udf(scan_html, return_type).asNondeterministic()(html)


def _scan_slice(html: pa.Array, reader: Callable[[list[bytes]], pa.Array]) -> pa.Array:
    # Deduplicate bodies so block pages and rows logged twice are scanned only once per slice.
    encoded = html.cast(pa.large_binary()).fill_null(b"").dictionary_encode()
    bodies = encoded.dictionary.to_pylist()
    try:
        html.validate(full=True)
    except pa.ArrowInvalid:
        bodies = [body.decode(errors="replace").encode() for body in bodies]
    return reader(bodies).take(encoded.indices)


def _mark_present(elements: np.ndarray) -> pa.Array:
    return pc.if_else(elements == ABSENT, None, "")
