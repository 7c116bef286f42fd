"""Lenient HTML scanner, covering the one extraction step that has no built-in Spark function.

An end tag closes the nearest open element of the same name and any open descendants. Unmatched end
tags are ignored, and unclosed elements extend to the end of the body. Comments, scripts and styles
contribute neither elements nor text. Malformed markup never raises an error.

Scanning is vectorized over a batch of bodies. Python loops only process distinct tags and the few
positions where the markup is irregular.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentmill.functions.text import WHITE_SPACE

ABSENT = -1
_BODY_BOUNDARY = 1

Reader = Callable[[np.ndarray], pa.Array]

# Matches one tag. In order: a whole script or style, start tag, end tag, comment or declaration.
_ATTR_EQUALS_PATTERN = r"""\s*+=\s*+["']?+"""
_ATTR_VALUE_PATTERN = r"""(?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+"""
_TAG_PATTERN = re.compile(
    rf"""<(?:
          (?P<raw>script|style)[\s/>].*?</(?P=raw)(?=[\s/>])[^>]*+
        | (?!(?:script|style)[\s/>])(?P<start>[a-z][^\s/>]*+)
          (?>\s*+(?:
              class{_ATTR_EQUALS_PATTERN}(?P<classes>{_ATTR_VALUE_PATTERN})["']?
            | href(?:{_ATTR_EQUALS_PATTERN}|(?=[\s>]))(?P<href>{_ATTR_VALUE_PATTERN})["']?
            | [^\s/>=]++ | {_ATTR_EQUALS_PATTERN}(?:{_ATTR_VALUE_PATTERN})["']? | /(?!>)
          ))*\s*+(?P<empty>/)?
        | /(?P<end>[a-z][^\s/>]*+)?[^>]*+
        | !--(?:-?|.*?--!?)
        | (?!!--)[!?][^>]*+
    )>""".encode(),
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_GROUP_INDICES = [
    _TAG_PATTERN.groupindex[name]
    for name in ("start", "end", "classes", "empty", "href")
]
_EMPTY_TAG_GROUPS = (None,) * len(_TAG_GROUP_INDICES)
_IS_TAG_START_BYTE = np.array(
    [bytes([byte]).isalpha() or byte in b"/!?" for byte in range(256)]
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML void elements, which never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class ElementIndex:
    """Index of the HTML elements in a batch of bodies, which must be non-null, valid UTF-8.

    An element is identified by the index of its start tag among all tags in the batch, so its
    descendants form an index range up to its entry in ``ends``. Each body also has a root element,
    listed in ``bodies``. Methods take and return arrays of element indices, using :data:`ABSENT`
    for a missing element.

    Tags with the same name and classes share a ``shape``, an index into ``labels``, which lists
    the ``tag`` and ``tag.class`` selectors that match such a start tag.
    """

    def __init__(self, bodies: list[bytes]):
        # Mark boundaries with an empty sentinel tag before each body and after the last one.
        source = b"<!>".join([b"", *bodies, b""])
        boundaries = np.cumsum([0, *(len(body) + 3 for body in bodies)])
        starts, stops, self._codes, self._tags = _find_tags(source, boundaries)
        boundaries = np.searchsorted(starts, boundaries)
        self.bodies = boundaries[:-1]

        shapes: dict[tuple, int] = {}
        shape_ids = [shapes.setdefault(tag[:-1], len(shapes)) for tag in self._tags]
        self.shape = np.take(shape_ids, self._codes)
        self.labels, signed_ids = _parse_distinct_tags(shapes)
        self.ends = _match_tags(signed_ids[self.shape], boundaries)
        self._pieces = _pieces(source, starts, stops)
        by_shape = np.argsort(
            self.shape.astype(np.min_scalar_type(len(shapes))), kind="stable"
        )
        self._of_shape = np.split(by_shape, np.bincount(self.shape).cumsum())

    def matching(self, selector: str) -> np.ndarray:
        """Return all elements matching ``*``, ``tag``, ``tag.class`` or a comma-separated list."""
        selectors = {alternative.strip() for alternative in selector.split(",")}
        shapes = zip(self._of_shape, self.labels)
        matches = [
            elements
            for elements, labels in shapes
            if labels and selectors & {"*", *labels}
        ]
        return np.sort(np.concatenate([np.arange(0), *matches]), kind="stable")

    def first(self, selector: str, parents: np.ndarray, skip: int = 0) -> np.ndarray:
        """Return each parent's first matching descendant, after skipping ``skip`` matches."""
        matches = np.append(self.matching(selector), [len(self.ends)] * (skip + 1))
        following = matches[np.searchsorted(matches, parents, "right") + skip]
        return np.where(
            (parents != ABSENT) & (following < self.ends[parents]), following, ABSENT
        )

    def last(self, selector: str, parents: np.ndarray) -> np.ndarray:
        """Return each parent's last matching descendant, in start tag order."""
        matches = np.append(ABSENT, self.matching(selector))
        preceding = matches[matches.searchsorted(self.ends[parents]) - 1]
        return np.where((parents != ABSENT) & (preceding > parents), preceding, ABSENT)

    def each(
        self, matches: np.ndarray, parents: np.ndarray, reader: Reader
    ) -> pa.ListArray:
        """Apply ``reader`` to the ``matches`` inside each parent; absent parents yield null."""
        starts = matches.searchsorted(parents, "right")
        stops = matches.searchsorted(self.ends[parents])
        return _read_ranges_as_lists(
            starts, stops, parents == ABSENT, lambda indices: reader(matches[indices])
        )

    def text(self, elements: np.ndarray) -> pa.Array:
        """Return each element's text content, unescaped and trimmed, or null if it is absent."""

        def read_text_after(tags: np.ndarray) -> pa.Array:
            return _unescape_all(
                self._pieces.take(2 * tags + 1).cast(pa.binary()).view(pa.string())
            )

        fragments = _read_ranges_as_lists(
            elements, self.ends[elements], elements == ABSENT, read_text_after
        )
        return pc.utf8_trim(pc.binary_join(fragments, ""), WHITE_SPACE)

    def href(self, elements: np.ndarray) -> pa.Array:
        """Return each element's unescaped ``href``; null if the element or attribute is absent."""
        values = [self._tags[code][-1] for code in self._codes[elements].tolist()]
        return _unescape_all(pa.array(values, pa.string()))

    def enclosing(self, elements: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return each element's nearest ancestor in ``candidates``, falling back to its body."""
        candidates = np.union1d(candidates, self.bodies)
        sorted_ends = np.sort(self.ends[candidates])
        num_tags = len(self.ends)

        def get_depth(positions: np.ndarray) -> np.ndarray:
            return np.searchsorted(candidates, positions) - np.searchsorted(
                sorted_ends, positions
            )

        # The nearest ancestor is the last preceding candidate that is one level higher.
        depth_keys = np.sort(
            np.where(np.isin(candidates, self.bodies), 0, get_depth(candidates))
            * num_tags
            + candidates
        )
        return (
            depth_keys[
                np.searchsorted(
                    depth_keys, (get_depth(elements) - 1) * num_tags + elements
                )
                - 1
            ]
            % num_tags
        )


def _find_tags(source: bytes, boundaries: np.ndarray) -> tuple:
    """Return tag start and stop offsets, dictionary codes, and the capture groups for each code."""
    # Fast path: assume that every tag ends at the next angle bracket.
    raw = np.frombuffer(source, np.uint8)
    brackets = np.flatnonzero((raw == ord("<")) | (raw == ord(">")))
    brackets = brackets[
        (raw[brackets] == ord(">"))
        | _IS_TAG_START_BYTE[raw.take(brackets + 1, mode="clip")]
    ]
    opening = np.flatnonzero(raw[brackets] == ord("<"))
    starts = brackets[opening]
    stops = brackets[opening + 1]
    stops += raw[stops] == ord(">")
    candidates = (
        _pieces(source, starts, stops)
        .take(2 * np.arange(len(starts)))
        .dictionary_encode()
    )
    codes = candidates.indices.to_numpy().astype(np.intp)
    distinct = candidates.dictionary.to_numpy(zero_copy_only=False)
    tags = [
        tag and tag.group(*_TAG_GROUP_INDICES)
        for tag in map(_TAG_PATTERN.match, distinct)
    ]

    # Scripts, comments and tags with quoted brackets extend past the next bracket. Rescan them
    # and discard the false positives they contain.
    is_tag, scanned_to = np.ones(len(starts), bool), 0
    unmatched = np.flatnonzero(np.take([tag is None for tag in tags], codes))
    limits = boundaries[np.searchsorted(boundaries, starts[unmatched])]
    for i, start, limit in zip(
        unmatched.tolist(), starts[unmatched].tolist(), limits.tolist()
    ):
        if start >= scanned_to:
            tag, codes[i] = _TAG_PATTERN.match(source, start, limit), len(tags)
            tags.append(tag.group(*_TAG_GROUP_INDICES) if tag else _EMPTY_TAG_GROUPS)
            stops[i] = scanned_to = tag.end() if tag else limit
            is_tag[i + 1 : starts.searchsorted(scanned_to)] = False
    return (
        starts[is_tag],
        stops[is_tag],
        codes[is_tag],
        [tag or _EMPTY_TAG_GROUPS for tag in tags],
    )


def _parse_distinct_tags(
    shapes: dict[tuple, int],
) -> tuple[list[list[str]], np.ndarray]:
    """Return each shape's selectors and signed tag name id: +n opens, -n closes, 0 does neither."""
    labels, signed_ids, name_ids = [], [], {}
    for start, end, classes, self_closing in shapes:
        name = (start or end or b"").decode().lower()
        class_names = _unescape((classes or b"").decode()).split()
        labels.append(
            [name, *(f"{name}.{class_name}" for class_name in class_names)]
            if start
            else []
        )
        sign = (
            -1
            if end
            else int(bool(start) and not self_closing and name not in _VOID_TAGS)
        )
        signed_ids.append(
            sign * name_ids.setdefault(name, _BODY_BOUNDARY + 1 + len(name_ids))
        )
    return labels, np.array(signed_ids, np.int32)


def _match_tags(signed_ids: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return the index of each tag's closing tag, or its own index if it has no content."""
    ends = np.arange(len(signed_ids))
    signed_ids[boundaries] = _BODY_BOUNDARY
    positions = np.flatnonzero(signed_ids)
    signed_ids = signed_ids[positions]
    # Match and remove adjacent start/end tag pairs, one nesting level per pass.
    while True:
        pairs = np.flatnonzero(
            (signed_ids[:-1] > 0) & (signed_ids[:-1] == -signed_ids[1:])
        )
        if len(pairs) <= len(signed_ids) / 64:
            break
        ends[positions[pairs]] = positions[pairs + 1]
        signed_ids[pairs] = signed_ids[pairs + 1] = 0
        remaining = np.flatnonzero(signed_ids != 0)
        positions = positions[remaining]
        signed_ids = signed_ids[remaining]

    # Fall back to a stack for the remaining irregular markup.
    stack, open_by_name = [], defaultdict(list)
    for position, signed_id in zip(positions.tolist(), signed_ids.tolist()):
        open_tags = open_by_name[abs(signed_id)]
        closed = None
        # A boundary both ends one body and starts the next.
        if signed_id <= _BODY_BOUNDARY and open_tags:
            while closed is not open_tags:
                closed = stack.pop()
                ends[closed.pop()] = position
        if signed_id > 0:
            open_tags.append(position)
            stack.append(open_tags)
    return ends


def _pieces(source: bytes, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Return a zero-copy view of the source as an array of alternating tags and text."""
    offsets = np.column_stack([starts, stops]).ravel()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(source)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _read_ranges_as_lists(
    starts: np.ndarray, stops: np.ndarray, null_mask: np.ndarray, reader: Reader
) -> pa.ListArray:
    """Return one list of ``reader`` results per index range, or null where ``null_mask`` is set."""
    lengths = np.where(null_mask, 0, np.maximum(stops - starts, 0))
    offsets = np.append(0, np.cumsum(lengths))
    indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.ListArray.from_arrays(offsets, reader(indices), mask=pa.array(null_mask))


def _unescape_all(texts: pa.Array) -> pa.Array:
    has_ampersand = pc.match_substring(texts, "&")
    encoded = texts.filter(has_ampersand).dictionary_encode()
    unescaped = pa.array(map(_unescape, encoded.dictionary.to_pylist()), texts.type)
    return pc.replace_with_mask(texts, has_ampersand, unescaped.take(encoded.indices))


def _unescape(text: str) -> str:
    # Truncate numeric entities to eight digits, which is already outside the Unicode range, to
    # avoid Python's digit limit on int conversion.
    return html.unescape(
        _NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )
