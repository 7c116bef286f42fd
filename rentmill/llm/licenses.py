"""Shuffle-free detection of license notices in full texts, using template automata."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmill.llm import words
from rentmill.llm.arrays import make_text_udf
from rentmill.llm.templates import Automaton, find_all

# Phrases that indicate license terms on their own, by label. Each is a template without markup.
BASE_PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

_NOTICE_ARROW_TYPE = pa.struct(
    {"label": pa.string(), "base": pa.bool_()}
    | dict.fromkeys(["start_word", "n_words", "exact_words"], pa.int64())
)
_SCAN_RESULT_SCHEMA = (
    "n_words long, notices array<struct<"
    "label string, base boolean, start_word long, n_words long, exact_words long>>"
)
# A notice with this many exactly matched words scores 0.5.
_EVEN_ODDS_WORDS = 2


def load_builtin_templates() -> dict[str, list[str]]:
    """Load the bundled license templates, keyed by label."""
    return tomllib.loads(
        (resources.files(__package__) / "licenses.toml").read_text("utf-8")
    )


def scan_licenses(
    documents: DataFrame, templates: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return one row per document with the license notices found in its text.

    Words are split on non-alphanumeric ASCII characters and indexed from 0. The output has doc_id
    and n_words, then the base phrase columns n_base, first_word and last_word (start positions of
    the first and last match, or null) and base_labels. These are followed by ``labels`` for base
    phrases and templates combined, a ``score`` that rises from 0 towards 1 with the highest count
    of exactly matched words, and the ``notices`` with their positions. Labels are deduplicated,
    sorted and comma-separated.

    A match contained in a longer match of the same template is not reported. Null text is treated
    as empty and has no notices. Rows are processed independently, so ids may be null or duplicated.
    """
    templates = load_builtin_templates() if templates is None else templates
    rules = [(label, True, phrase) for label, phrase in BASE_PHRASES.items()]
    rules += [
        (label, False, markup)
        for label, variants in templates.items()
        for markup in variants
    ]
    automata = [Automaton(markup) for _, _, markup in rules]

    def scan_batch(texts: pa.Array) -> pa.Array:
        hashed = words.hash_words(texts, words.PUNCTUATION_SPLIT_TABLE)
        notices = [[] for _ in range(len(texts))]
        for (label, is_base, _), spans in zip(rules, find_all(automata, hashed)):
            max_stop = 0
            sorted_spans = sorted(
                spans.tolist(), key=lambda span: (span[0], -span[1], -span[2])
            )
            for start, stop, n_exact in sorted_spans:
                if stop > max_stop:
                    doc_index = hashed.offsets.searchsorted(start, "right") - 1
                    max_stop = stop
                    start_word = start - hashed.offsets[doc_index]
                    notices[doc_index].append(
                        (label, is_base, start_word, stop - start, n_exact)
                    )
        sorted_notices = [
            sorted(doc_notices, key=lambda notice: notice[2]) for doc_notices in notices
        ]
        fields = [
            np.diff(hashed.offsets),
            pa.array(sorted_notices, pa.list_(_NOTICE_ARROW_TYPE)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "notices"])

    scanned = documents.select(
        "doc_id", make_text_udf(scan_batch, _SCAN_RESULT_SCHEMA)("text").alias("found")
    )
    notices = F.col("found.notices")
    base_notices = F.filter(notices, lambda notice: notice["base"])
    max_exact_words = F.zeroifnull(F.array_max(notices["exact_words"]))
    return scanned.select(
        "doc_id",
        "found.n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["start_word"]).alias("first_word"),
        F.array_max(base_notices["start_word"]).alias("last_word"),
        _format_labels(base_notices).alias("base_labels"),
        _format_labels(notices).alias("labels"),
        (max_exact_words / (max_exact_words + _EVEN_ODDS_WORDS)).alias("score"),
        notices,
    )


def _format_labels(notices: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")
