"""Similarity self-join that finds all string pairs within edit distance 2 without a cross join.

Each string gets signatures such that strings within two edits always share one, while others rarely
do. Only strings that share a signature are compared. Strings of any length are matched in full.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmill.limits import ExecutionLimits
from rentmill.operators.skew import Lookup, join_lookup
from rentmill.workspace import materialize

_MAX_EDIT_DISTANCE = 2

# Up to this length, deleting characters produces fewer signatures than masking segments.
_SHORT_TEXT_LENGTH = 28
_NUM_SEGMENTS = 8
# A signature shared by more long strings than this is refined using their masked substrings.
_HOT_SIGNATURE_THRESHOLD = 32


def find_similar_pairs(
    df: DataFrame, scope: Sequence[str], text_column: str
) -> DataFrame:
    """Find pairs among the distinct rows of ``df`` that share a scope and are within two edits.

    The result has the scope columns, ``<text_column>_a``, ``<text_column>_b`` (the greater of the
    two strings) and their Levenshtein ``distance``.
    """
    df = materialize(df)
    multi_row_scopes = df.groupBy(*scope).count().filter("count > 1").drop("count")
    comparable_rows = join_lookup(df, multi_row_scopes, scope, "left_semi")
    indexed = materialize(
        comparable_rows.withColumn("id", F.monotonically_increasing_id())
    )
    texts = indexed.select(
        "id", F.xxhash64(*scope).alias("scope"), F.col(text_column).alias("text")
    )
    candidates = generate_candidate_pairs(texts).distinct()
    right = indexed.withColumnsRenamed({"id": "other_id", text_column: "other"})
    pairs = candidates.join(indexed, "id").join(right, ["other_id", *scope])
    return pairs.select(
        *scope,
        F.least(text_column, "other").alias(f"{text_column}_a"),
        F.greatest(text_column, "other").alias(f"{text_column}_b"),
        F.levenshtein(text_column, "other", _MAX_EDIT_DISTANCE).alias("distance"),
    ).filter("distance > 0")


def generate_candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return an (``id``, ``other_id``) pair per signature shared by two (id, scope, text) rows.

    To limit skew, rows with a frequent signature are hashed into blocks, and each pair of blocks
    gets its own join key.
    """
    signatures = materialize(_generate_signatures(texts).distinct())
    num_blocks = F.ceil(
        F.count("*") / math.isqrt(ExecutionLimits.of(texts).group_rows)
    ).alias("blocks")
    frequent_signatures = (
        signatures.groupBy("signature").agg(num_blocks).filter("blocks > 1")
    )
    salted = join_lookup(signatures, frequent_signatures, ["signature"], "left").fillna(
        1, "blocks"
    )
    salted = salted.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    salted = salted.select(
        "signature", "id", "own", _explode_range(F.lit(0), F.col("blocks") - 1)
    )
    left = salted.toDF("signature", "id", "block", "other_block").hint("merge")
    right = salted.toDF("signature", "other_id", "other_block", "block")
    pairs = left.join(right, ["signature", "block", "other_block"])
    return pairs.filter("id < other_id").select("id", "other_id")


def _generate_signatures(texts: DataFrame) -> DataFrame:
    """Generate signatures per id. Each pass reduces strings with a hot signature to a quarter of their length."""
    length, signature_dfs = F.col("length"), []
    while True:
        num_partitions = texts.sparkSession.sparkContext.defaultParallelism
        texts = texts.withColumn("length", F.length("text")).repartition(
            num_partitions, "id"
        )
        signature_dfs.append(
            _deletion_signatures(
                texts.filter(length <= _SHORT_TEXT_LENGTH + _MAX_EDIT_DISTANCE)
            )
        )
        segment_signatures = _segment_signatures(
            texts.filter(length > _SHORT_TEXT_LENGTH)
        )
        text_counts = segment_signatures.groupBy("signature").agg(
            F.count_distinct("id").alias("texts")
        )
        hot_signatures = Lookup(
            text_counts.filter(F.col("texts") > _HOT_SIGNATURE_THRESHOLD).drop("texts"),
            ["signature"],
        )
        signature_dfs.append(
            hot_signatures.join(segment_signatures.drop("rest"), "left_anti")
        )
        if not hot_signatures.bytes:
            return reduce(DataFrame.unionByName, signature_dfs)
        texts = materialize(
            _extract_differing_substrings(
                hot_signatures.join(segment_signatures, "left_semi")
            )
        )


def _extract_differing_substrings(hot_rows: DataFrame) -> DataFrame:
    """Return the masked substrings of each signature group, without their common prefix and suffix.

    Trimming preserves edit distances. Groups that end up identical share a scope and are deduplicated.
    """
    hot_rows = materialize(hot_rows.distinct())
    reversed_text = F.reverse("rest")
    prefix_length = _common_prefix_length(F.min("rest"), F.max("rest"))
    max_suffix_length = _common_prefix_length(
        F.min(reversed_text), F.max(reversed_text)
    )
    suffix_length = F.least(max_suffix_length, F.min(F.length("rest")) - prefix_length)
    trim_lengths = hot_rows.groupBy("signature").agg(
        prefix_length.alias("start"), suffix_length.alias("end")
    )
    trimmed_text = F.expr(
        "substr(rest, start + 1, length(rest) - start - `end`)"
    ).alias("text")
    trimmed = join_lookup(hot_rows, trim_lengths, ["signature"]).select(
        "signature", "id", trimmed_text
    )
    scopes = trimmed.groupBy("signature").agg(
        F.bit_xor(F.xxhash64("id", "text")).alias("scope")
    )
    return (
        join_lookup(trimmed, scopes, ["signature"])
        .select("id", "scope", "text")
        .distinct()
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two strings, or 0 if they are equal."""
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    return F.greatest(F.array_position(char_matches, False) - 1, F.lit(0)).cast("int")


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash each variant of a string with up to two characters deleted. Deleting past the end is a no-op."""
    first_pos = F.col("first")
    length = F.col("length")
    variant = F.overlay(
        F.overlay("text", F.lit(""), first_pos, 1), F.lit(""), "second", 1
    )
    return (
        texts.withColumn("first", _explode_range(F.lit(1), length + 1))
        .withColumn("second", _explode_range(first_pos, F.greatest(first_pos, length)))
        .select("id", F.xxhash64("scope", variant).alias("signature"))
    )


def _segment_signatures(texts: DataFrame) -> DataFrame:
    """Hash each variant of a string with two of its equal-length segments masked.

    Two edits affect at most two segments. Segment boundaries come from the shorter string of a
    pair, whose length is ``base``. In the longer string, the first edit may shift the part between
    the masked segments. The masked text is returned as ``rest``.
    """
    length, base, first, second = (
        F.col(name) for name in ("length", "base", "first", "second")
    )

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * base / _NUM_SEGMENTS).cast("int")

    def slice_text(start: Column, stop: Column) -> Column:
        return F.substr("text", start + 1, stop - start)

    shift = F.col("shift")
    suffix_start = length - base + segment_start(second + 1)
    prefix = F.left("text", segment_start(first))
    suffix = slice_text(suffix_start, length)
    middle = slice_text(segment_start(first + 1) + shift, segment_start(second) + shift)
    masked = F.concat(
        slice_text(segment_start(first), segment_start(first + 1) + shift),
        slice_text(segment_start(second) + shift, suffix_start),
    )
    signature = F.xxhash64("scope", base, first, second, prefix, middle, suffix)
    return (
        texts.withColumn(
            "base",
            _explode_range(
                F.greatest(length - _MAX_EDIT_DISTANCE, F.lit(_SHORT_TEXT_LENGTH + 1)),
                length,
            ),
        )
        .withColumn("first", _explode_range(F.lit(0), F.lit(_NUM_SEGMENTS - 2)))
        .withColumn("second", _explode_range(first + 1, F.lit(_NUM_SEGMENTS - 1)))
        .withColumn("shift", _explode_range(F.lit(-1), F.lit(1)))
        .select("id", signature.alias("signature"), masked.alias("rest"))
    )


def _explode_range(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start, end))
