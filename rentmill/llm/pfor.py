"""Vectorized patched frame-of-reference (PFOR) codec for unsigned 32-bit integers.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression", 2006. Each block stores 128
values as deltas from the block minimum. The block layout is (sizes in bytes, little-endian):

====================  =========================================================================
4                     base value (the block minimum)
1, 1, 1               bit *width*, number of *exceptions*, *patch size* in bytes
16 * width            bit planes, least significant first, each with one bit per value
exceptions            positions of the deltas that overflow the bit width
exceptions * size     patches: the high bits of those deltas
====================  =========================================================================
"""

from __future__ import annotations

import math

import numpy as np

from rentmill.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)

BLOCK = 128

_PLANE_BYTES = BLOCK // 8
_HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_size", "u1")]
)


def encode(values: np.ndarray, percentile: float = 0.9) -> tuple[bytes, np.ndarray]:
    """Encode ``values`` and return the encoded bytes and the byte offset of each block.

    Each block uses the smallest bit width that fits the ``percentile`` fraction of its deltas. A
    partial final block is padded with its minimum value.
    """
    pad_length = -len(values) % BLOCK
    padding = np.full(
        pad_length, values[pad_length - BLOCK :].min(initial=2**32 - 1), "<u4"
    )
    blocks = np.append(values.astype("<u4", copy=False), padding).reshape(-1, BLOCK)
    sorted_blocks = np.sort(blocks, axis=1)
    base = sorted_blocks[:, 0]
    deltas = blocks - base[:, None]
    width = _bit_length(sorted_blocks[:, math.ceil(percentile * BLOCK) - 1] - base)
    patch_size = (_bit_length(sorted_blocks[:, -1] - base) - width + 7) // 8
    max_packed_delta = ((1 << width) - 1).astype("<u4")
    block_idx, positions = np.divmod(
        np.flatnonzero(deltas > max_packed_delta[:, None]), BLOCK
    )
    n_exceptions = np.bincount(block_idx, minlength=len(blocks))

    offsets = counts_to_offsets(
        _HEADER.itemsize + _PLANE_BYTES * width + n_exceptions * (1 + patch_size)
    )
    starts = offsets[:-1]
    data = np.zeros(offsets[-1], np.uint8)
    header = np.rec.fromarrays([base, width, n_exceptions, patch_size], _HEADER)
    _unaligned_view(data, _HEADER)[starts] = header
    planes = _unaligned_view(data, np.dtype(f"V{_PLANE_BYTES}"))
    for bit in range(width.max(initial=0)):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8)
        plane = np.packbits(byte & (1 << bit % 8), bitorder="little")
        mask = width > bit
        planes[_plane_start(starts[mask], bit)] = plane.view(planes.dtype)[mask]

    position_offsets, patch_offsets = _exception_offsets(
        starts, width, n_exceptions, patch_size
    )
    data[position_offsets] = positions
    patches = deltas[block_idx, positions] >> width[block_idx]
    for byte_idx in range(patch_size.max(initial=0)):
        mask = patch_size[block_idx] > byte_idx
        data[patch_offsets[mask] + byte_idx] = patches[mask] >> 8 * byte_idx & 0xFF
    return data.tobytes(), starts


def decode(encoded: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode only the blocks at the given byte offsets, including any padding values."""
    data = np.frombuffer(encoded, np.uint8)
    starts = np.asarray(starts, np.int64)
    header = _unaligned_view(data, _HEADER)[starts]
    width, n_exceptions, patch_size = (
        header[name].astype(np.int64) for name in _HEADER.names[1:]
    )
    deltas = np.zeros((len(starts), BLOCK), "<u4")
    planes = _unaligned_view(data, np.dtype(f"V{_PLANE_BYTES}"))
    max_width = width.max(initial=0)
    for low_bit in range(0, max_width, 8):
        byte = np.zeros(deltas.size, np.uint8)
        for bit in reversed(range(low_bit, min(low_bit + 8, max_width))):
            plane = np.zeros(len(starts), planes.dtype)
            mask = width > bit
            plane[mask] = planes[_plane_start(starts[mask], bit)]
            byte += byte
            byte |= np.unpackbits(plane.view(np.uint8), bitorder="little")
        deltas |= byte.reshape(deltas.shape).astype("<u4") << low_bit

    position_offsets, patch_offsets = _exception_offsets(
        starts, width, n_exceptions, patch_size
    )
    block_idx = counts_to_parent_indices(n_exceptions)
    patches = np.zeros(len(patch_offsets), np.int64)
    for byte_idx in range(patch_size.max(initial=0)):
        mask = patch_size[block_idx] > byte_idx
        patches[mask] |= (
            data[patch_offsets[mask] + byte_idx].astype(np.int64) << 8 * byte_idx
        )
    deltas[block_idx, data[position_offsets]] |= (patches << width[block_idx]).astype(
        "<u4"
    )
    deltas += header["base"][:, None]
    return deltas.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _unaligned_view(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a ``dtype`` view with a one-byte stride, so it can be indexed by byte offset."""
    return np.ndarray(max(len(data) - dtype.itemsize + 1, 0), dtype, data, strides=1)


def _plane_start(starts: np.ndarray, bit: np.ndarray | int) -> np.ndarray:
    return starts + _HEADER.itemsize + _PLANE_BYTES * bit


def _exception_offsets(
    starts: np.ndarray,
    width: np.ndarray,
    n_exceptions: np.ndarray,
    patch_size: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of each exception's position and patch."""
    block_idx = counts_to_parent_indices(n_exceptions)
    exception_idx = concat_ranges(0, n_exceptions)
    start = _plane_start(starts, width)[block_idx]
    return (
        start + exception_idx,
        start + n_exceptions[block_idx] + exception_idx * patch_size[block_idx],
    )
