"""Windowed SimHash fingerprints and a multi-index for Hamming radius search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rentmill.llm.arrays import counts_to_offsets, concat_ranges

_BLOCKS, _BLOCK_BITS = 4, 16
_PROBES_PER_BATCH = 1 << 20
_WINDOWS_PER_BATCH = 1 << 12


def simhash(
    features: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the 64-bit SimHash of each window ``features[start:stop]``. Bounds must be sorted.

    Each bit is set by a weighted majority vote of the features (Charikar, "Similarity Estimation
    Techniques from Rounding Algorithms", 2002). Overlapping windows share prefix sums.
    """
    fingerprints = np.zeros(len(starts), "<u8")
    for batch_offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_offset, batch_offset + _WINDOWS_PER_BATCH)
        batch_starts = starts[batch]
        batch_stops = stops[batch]
        new_counts = batch_stops - np.maximum(
            batch_starts, np.append(batch_starts[0], batch_stops[:-1])
        )
        feature_indices = concat_ranges(batch_stops - new_counts, new_counts)
        local_stops = new_counts.cumsum()
        batch_features = features[feature_indices]
        batch_weights = weights[feature_indices]
        cum_weights = counts_to_offsets(batch_weights)
        local_starts = local_stops - (batch_stops - batch_starts)
        for bit in range(64):
            cum_votes = counts_to_offsets(
                (batch_features >> bit & 1).view(np.int64) * batch_weights
            )
            is_set = (
                2 * (cum_votes[local_stops] - cum_votes[local_starts])
                > cum_weights[local_stops] - cum_weights[local_starts]
            )
            fingerprints[batch] |= is_set.astype("<u8") << bit
    return fingerprints


class HammingIndex:
    """An index of fingerprints, keyed by each of their four 16-bit blocks.

    Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // 4`` bits in at
    least one block, so probing all block values within that distance finds every match (Norouzi,
    Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.prints = fingerprints
        self.radius = radius
        self.block_radius = radius // _BLOCKS
        block_values = np.arange(1 << _BLOCK_BITS, dtype="<u2")
        self.flips = block_values[np.bitwise_count(block_values) <= self.block_radius]
        blocks = _blocks(fingerprints).T
        self.filed = np.argsort(blocks, axis=1).astype(np.int32)
        counts = [np.bincount(block, minlength=len(block_values)) for block in blocks]
        self.offsets = np.array([counts_to_offsets(row) for row in counts], np.int32)

    def search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, entry indices, Hamming distances).

        Each pair within the radius appears exactly once.
        """
        batch_size = max(_PROBES_PER_BATCH // len(self.flips), 1)
        for block_idx, (postings, offsets) in enumerate(zip(self.filed, self.offsets)):
            is_occupied = offsets[1:] > offsets[:-1]
            for start in range(0, len(queries), batch_size):
                probes = (
                    _blocks(queries[start : start + batch_size])[:, [block_idx]]
                    ^ self.flips
                ).ravel()
                hits = np.flatnonzero(is_occupied.take(probes))
                block_values = probes[hits].astype(np.int64)
                counts = offsets[block_values + 1] - offsets[block_values]
                query_indices = start + np.repeat(hits // len(self.flips), counts)
                entry_indices = postings[concat_ranges(offsets[block_values], counts)]
                diff_bits = queries[query_indices] ^ self.prints[entry_indices]
                matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self.radius)
                block_distances = np.bitwise_count(_blocks(diff_bits[matches]))
                new_matches = matches[
                    (block_distances[:, :block_idx] > self.block_radius).all(axis=1)
                ]
                yield query_indices[new_matches], entry_indices[
                    new_matches
                ], np.bitwise_count(diff_bits[new_matches])


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints, "<u8").view("<u2").reshape(-1, _BLOCKS)
