"""Detect benchmark contamination in documents using SimHash over sliding windows.

A window with the same shingle count as a benchmark item slides over each full text, one word at a
time. Its fingerprint is looked up in a multi-index of item fingerprints, which returns all
candidates within the Hamming radius. A candidate matches if the exact weighted Jaccard similarity
of the two shingle multisets meets the threshold. Windows are pruned before fingerprinting if too
little of their weight comes from shingles of same-size items, as they cannot meet the threshold.

Case, punctuation and whitespace are ignored. Shingles are weighted by inverse document frequency
across items, so shared instructions or question templates do not count as contamination. An item
shorter than the shingle width is a single shingle and must match in full. Items and texts that are
null or contain no words never match. A text shorter than an item is treated as a single window.
Matching depends only on the text, so null and duplicate ids have no effect. Items with identical
text are deduplicated, keeping the smallest id.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmill.llm import words
from rentmill.llm.arrays import (
    find,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    make_text_udf,
)
from rentmill.llm.hamming import HammingIndex, simhash
from rentmill.llm.rows import identify
from rentmill.operators.skew import Lookup, join_lookup
from rentmill.workspace import materialize, materialize_with_metric

_MATCHES_SCHEMA = "array<struct<similarity double, item_id long, start_word long, n_words long, bits long>>"
_MATCH_ARROW_TYPE = pa.struct(
    {"similarity": pa.float64()}
    | dict.fromkeys(["item_id", "start_word", "n_words", "bits"], pa.int64())
)
# Weight of a shingle that occurs in at most one item. Weights are integers so that sums are exact.
_FULL_WEIGHT = 64


@dataclass(frozen=True)
class Decontaminator:
    """Match documents against a benchmark with ``item_id`` and ``text`` columns.

    Attributes:
        width: Number of words per shingle.
        threshold: Minimum similarity for a match.
        radius: Maximum Hamming distance for a candidate fingerprint. A verbatim copy has distance
            0. At similarity 0.8 the distance is about 10, and exceeds 19 in 0.1% of cases.
        block_shingles: Approximate number of benchmark shingles sent to tasks at a time. A larger
            benchmark is split into blocks, and the documents are scanned once per block.
    """

    width: int = 5
    threshold: float = 0.8
    radius: int = 19
    block_shingles: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            min(self.width, self.block_shingles, self.radius + 1) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and threshold above 0 and at most 1"
            )

    def matches(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's doc_id and ``matches``, sorted by descending similarity.

        Each match is the best window for one benchmark item, with its similarity, item_id,
        start_word (zero-based), n_words and ``bits`` (the Hamming distance).
        """
        scanned_df = self._scan(documents.select("doc_id", "text"), benchmark)
        return scanned_df.select("row.doc_id", "matches")

    def keep_clean(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents with no benchmark match, without shuffling them."""
        return (
            self._scan(documents, benchmark)
            .filter(F.size("matches") == 0)
            .select("row.*")
        )

    def _scan(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Match the first benchmark block inline and join in the matches from any other blocks."""
        first_block, *extra_blocks = self._blocks(benchmark)
        empty_matches = F.array().cast(_MATCHES_SCHEMA)
        df = documents.select(F.struct("*").alias("row")).withColumn(
            "earlier", empty_matches
        )
        if extra_blocks:
            df = identify(documents).select("row_id", "row")
            match_dfs = (
                df.select("row_id", F.explode(self._find(block)))
                for block in extra_blocks
            )
            by_row = reduce(DataFrame.union, map(materialize, match_dfs)).groupBy(
                "row_id"
            )
            match_lookup = Lookup(
                by_row.agg(F.collect_list("col").alias("earlier")), ["row_id"]
            )
            df = match_lookup.join(df, "left", hot_keys=False)
        matches = F.concat(
            F.coalesce("earlier", empty_matches), self._find(first_block)
        )
        return df.withColumn("matches", F.sort_array(matches, asc=False))

    def _find(self, block: DataFrame) -> Column:
        matcher = _Matcher(block.toArrow(), self.threshold, self.radius)
        return make_text_udf(matcher.match, _MATCHES_SCHEMA)("row.text")

    def _blocks(self, benchmark: DataFrame) -> list[DataFrame]:
        """Compute each item's weighted shingles and split the items into size-bounded blocks."""
        width = self.width

        def compute_shingles(texts: pa.Array) -> pa.Array:
            word_hashes = hash_normalized_words(texts)
            shingles, offsets = words.hash_shingles(word_hashes, width)
            widths = np.minimum(np.diff(word_hashes.offsets), width)
            fields = [widths, to_list_array(offsets, shingles.view(np.int64))]
            return pa.StructArray.from_arrays(fields, ["width", "shingles"])

        item_col = make_text_udf(compute_shingles, "width long, shingles array<long>")(
            "text"
        ).alias("item")
        deduped_df = benchmark.groupBy("text").agg(
            F.min("item_id").cast("long").alias("item_id")
        )
        items_df = deduped_df.select(
            "item_id", F.sha2("text", 256).alias("key"), item_col
        )
        items_df, (num_items, num_shingles) = materialize_with_metric(
            items_df.select("item_id", "key", "item.*").filter("width > 0"),
            F.array(F.count("*"), F.zeroifnull(F.sum(F.size("shingles")))),
        )
        item_shingles_df = items_df.select(
            F.explode(F.array_distinct("shingles")).alias("shingle")
        )
        shared_counts_df = (
            item_shingles_df.groupBy("shingle").count().filter("count > 1")
        )
        exploded_df = items_df.select(
            "*", F.posexplode("shingles").alias("at", "shingle")
        ).drop("shingles")
        idf = F.log1p(num_items / F.coalesce("count", F.lit(1))) / math.log1p(
            max(num_items, 1)
        )
        weight = (
            F.greatest(F.round(_FULL_WEIGHT * idf), F.lit(1))
            .cast("long")
            .alias("weight")
        )
        ordered_shingles = F.sort_array(
            F.collect_list(F.struct("at", "shingle", weight))
        ).alias("places")
        weighted_items = join_lookup(
            exploded_df, shared_counts_df, ["shingle"], "left"
        ).groupBy("item_id", "key", "width")
        weighted_items = materialize(weighted_items.agg(ordered_shingles))
        num_blocks = max(math.ceil(num_shingles / self.block_shingles), 1)
        block_id = F.pmod(F.xxhash64("key"), F.lit(num_blocks))
        columns = ["item_id", "width", "places.shingle", "places.weight"]
        return [
            weighted_items.filter(block_id == i).select(*columns)
            for i in range(num_blocks)
        ]


def hash_normalized_words(texts: pa.Array) -> words.Hashes:
    """Hash the alphanumeric tokens of each text after NFKC normalization and case folding."""
    strings = texts.fill_null("").to_pylist()
    non_ascii_indices = [i for i, text in enumerate(strings) if not text.isascii()]
    normalized = [
        unicodedata.normalize("NFKC", strings[i]).casefold() for i in non_ascii_indices
    ]
    cleaned = pc.replace_substring_regex(
        pa.array(normalized, pa.large_string()), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    for i, text in zip(non_ascii_indices, cleaned.to_pylist()):
        strings[i] = text
    return words.hash_words(
        pa.array(strings, pa.large_string()), words.PUNCTUATION_SPLIT_TABLE
    )


class _Matcher:
    """A matcher for one benchmark block, serialized and sent to tasks."""

    def __init__(self, items: pa.Table, threshold: float, radius: int):
        self.indexes = {
            width: _ItemIndex(
                items.filter(pc.field("width") == width), threshold, radius
            )
            for width in items["width"].unique().to_pylist()
        }

    def match(self, texts: pa.Array) -> pa.Array:
        word_hashes = hash_normalized_words(texts)
        matches = [[] for _ in range(len(texts))]
        for width, index in self.indexes.items():
            shingles = words.hash_shingles(word_hashes, width)
            for (
                text_idx,
                similarity,
                item_id,
                start,
                size,
                distance,
            ) in index.best_windows(shingles):
                matches[text_idx].append(
                    (similarity, item_id, start, size + width - 1, distance)
                )
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))


class _ItemIndex:
    """An index of benchmark items with the same shingle width."""

    def __init__(self, items: pa.Table, threshold: float, radius: int):
        self.threshold = threshold
        self.item_ids = items["item_id"].to_pylist()
        self.sizes = pc.list_value_length(items["shingle"]).to_numpy().astype(np.int64)
        self.offsets = counts_to_offsets(self.sizes)
        shingles = pc.list_flatten(items["shingle"]).to_numpy().view(np.uint64)
        weights = pc.list_flatten(items["weight"]).to_numpy()
        fingerprints = simhash(shingles, weights, self.offsets[:-1], self.offsets[1:])
        self.prints = HammingIndex(fingerprints, radius)
        self.totals = np.add.reduceat(weights, self.offsets[:-1])

        self.known, first_indices, shingle_ids = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        self.entries = shingle_ids.astype(np.int32)
        self.weights = weights[first_indices].astype(np.int8)
        # Per-shingle bitmask, with bit ``size % 64`` set for the size of each item containing it.
        self.size_bits = np.zeros(len(self.known), np.int64)
        np.bitwise_or.at(
            self.size_bits, shingle_ids, 1 << np.repeat(self.sizes, self.sizes) % 64
        )
        # A hash-prefix filter rejects most corpus shingles without a binary search.
        self.shift = 64 - max(len(self.known).bit_length() + 3, 18)
        self.leading = np.zeros(1 << 64 - self.shift, bool)
        self.leading[self.known >> self.shift] = True

    def best_windows(self, shingles: words.Hashes) -> Iterator[tuple]:
        """Yield the best window for each matching (text, item) pair.

        Each result is (text index, similarity, item id, start, size, Hamming distance).
        """
        prefix_hits = np.flatnonzero(
            self.leading.take((shingles.values >> self.shift).view(np.int64))
        )
        lookup_ids = find(self.known, shingles.values[prefix_hits])
        hits = prefix_hits[lookup_ids >= 0]
        if not len(hits):
            return
        shingle_ids = np.full(len(shingles.values), -1)
        shingle_ids[prefix_hits] = lookup_ids
        weights = np.full(len(shingle_ids), _FULL_WEIGHT)
        weights[hits] = self.weights[shingle_ids[hits]]
        cum_weights = counts_to_offsets(weights)
        best_matches = {}

        size_bits = self.size_bits[shingle_ids[hits]]
        for size in np.unique(self.sizes).tolist():
            size_hits = hits[size_bits >> size % 64 & 1 == 1]
            if not len(size_hits):
                continue
            text_indices, starts, stops = _find_covering_windows(
                size_hits, size, shingles.offsets
            )
            cum_hit_weights = counts_to_offsets(weights[size_hits])
            hit_weights = np.diff(
                cum_hit_weights[size_hits.searchsorted([starts, stops])], axis=0
            )[0]
            window_weights = cum_weights[stops] - cum_weights[starts]
            can_match = hit_weights / window_weights >= self.threshold
            windows = np.column_stack([text_indices, starts, stops, window_weights])[
                can_match
            ]
            fingerprints = simhash(
                shingles.values, weights, starts[can_match], stops[can_match]
            )
            for window_indices, item_indices, distances in self.prints.search(
                fingerprints
            ):
                is_same_size = self.sizes[item_indices] == size
                candidates = np.column_stack(
                    [windows[window_indices], item_indices, distances]
                )[is_same_size]
                for (
                    text_idx,
                    start,
                    stop,
                    window_weight,
                    item_idx,
                    distance,
                ) in candidates.tolist():
                    similarity = self._similarity(
                        shingle_ids[start:stop], window_weight, item_idx
                    )
                    if similarity >= self.threshold:
                        match = (
                            -similarity,
                            start - shingles.offsets[text_idx],
                            stop - start,
                            distance,
                        )
                        best_matches[text_idx, item_idx] = min(
                            match, best_matches.get((text_idx, item_idx), match)
                        )
        for (text_idx, item_idx), (
            neg_similarity,
            *window_fields,
        ) in best_matches.items():
            yield text_idx, -neg_similarity, self.item_ids[item_idx], *window_fields

    def _similarity(
        self, window: np.ndarray, window_weight: int, item_idx: int
    ) -> float:
        item_shingles = self.entries[
            self.offsets[item_idx] : self.offsets[item_idx + 1]
        ]
        intersection = list(
            (Counter(window.tolist()) & Counter(item_shingles.tolist())).elements()
        )
        overlap = int(self.weights[intersection].sum())
        return overlap / (window_weight + int(self.totals[item_idx]) - overlap)


def _find_covering_windows(
    positions: np.ndarray, size: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and stop of each window covering any of the sorted positions."""
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    text_starts = offsets[text_indices]
    text_ends = offsets[text_indices + 1]
    last_starts = np.minimum(positions, np.maximum(text_ends - size, text_starts))
    first_starts = np.maximum(
        np.maximum(positions - size + 1, text_starts),
        np.append(0, last_starts[:-1] + 1),
    )
    counts = last_starts - first_starts + 1
    starts = concat_ranges(first_starts, counts)
    return (
        np.repeat(text_indices, counts),
        starts,
        np.minimum(starts + size, np.repeat(text_ends, counts)),
    )
