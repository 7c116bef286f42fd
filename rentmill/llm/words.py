"""Vectorized 64-bit hashing of words and word shingles for batches of texts.

Two different words or shingles collide with a probability of about 2^-64. The operators only
compare hashes within a pair of texts, so the collision risk does not accumulate over a corpus.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rentmill.llm.arrays import splitmix64, counts_to_offsets, concat_ranges

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class Hashes(NamedTuple):
    """A flat array of hashes for a batch of texts, with each text's offset into it."""

    values: np.ndarray
    offsets: np.ndarray


def build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte table for :func:`hash_words` that lowercases A-Z and marks separators.

    ``separator_pattern`` is a regex character class that must include the space. Separators map to
    zero, and all other bytes are incremented by one.
    """
    pattern = re.compile(separator_pattern)
    lowercased = bytes(range(256)).lower()
    return bytes(
        0 if pattern.match(bytes([code])) else min(code + 1, 255) for code in lowercased
    )


WHITESPACE_SPLIT_TABLE = build_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_SPLIT_TABLE = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def hash_words(texts: pa.Array, translation_table: bytes) -> Hashes:
    """Hash the words of each text in order. A null text produces no hashes."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(joined, np.uint8) != 0
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = np.ascontiguousarray(boundaries[::2])
    lengths = boundaries[1::2] - starts
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 - np.minimum(remaining_bytes, 8)).view(np.uint64) << 3
        return splitmix64(uint64_view[positions] << excess_bits)

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_word_idx] - 1) >> 3
    word_idx = np.repeat(long_word_idx, tail_chunk_counts)
    offsets = concat_ranges(1, tail_chunk_counts) << 3
    tail_hashes = splitmix64(
        hash_chunks(starts[word_idx] + offsets, lengths[word_idx] - offsets)
        + offsets.view(np.uint64)
    )
    hashes[long_word_idx] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_chunk_counts)[:-1]
    )
    text_starts = counts_to_offsets(
        np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    )
    return Hashes(hashes, np.searchsorted(starts, text_starts))


def hash_shingles(words: Hashes, width: int) -> Hashes:
    """Hash each shingle of ``width`` consecutive words, in order.

    A non-empty text with fewer words produces one shingle, hashed as if ``width`` were its word
    count.
    """
    word_counts = np.diff(words.offsets)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    num_windows = max(len(padded) - width + 1, 0)
    combined = padded[width - 1 :].copy()
    for offset in reversed(range(width - 1)):
        combined *= _ODD_MULTIPLIER
        combined += padded[offset : offset + num_windows]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    return Hashes(
        splitmix64(combined[concat_ranges(starts, shingle_counts)]),
        counts_to_offsets(shingle_counts),
    )


def distinct(hashes: Hashes) -> Hashes:
    """Sort each text's hashes in ascending order and deduplicate them."""
    values = hashes.values.copy()
    bounds = hashes.offsets.tolist()
    for start, stop in zip(bounds, bounds[1:]):
        values[start:stop].sort()
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_duplicate[hashes.offsets] = False
    dropped_before = np.searchsorted(np.flatnonzero(is_duplicate), hashes.offsets)
    return Hashes(values[~is_duplicate[:-1]], hashes.offsets - dropped_before)
