"""NumPy and Arrow helpers for vectorized batch processing.

Nested lists use the Arrow layout: a flat values array plus an *offsets* array containing the start
of each list, followed by the total length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# These limits keep a task's working arrays small enough to fit mostly in the CPU cache.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 10


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``counts``, with a leading zero."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(sorted_values))


def value_counts(
    values: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts, or their summed weights if given."""
    if weights is None:
        sorted_values = np.sort(values)
        starts, counts = find_runs(sorted_values)
        return sorted_values[starts], counts
    order = np.argsort(values, kind="stable")
    starts, _ = find_runs(values[order])
    return values[order[starts]], np.add.reduceat(weights[order], starts)


def find(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    positions = np.minimum(
        np.searchsorted(sorted_values, values), len(sorted_values) - 1
    )
    return np.where(sorted_values[positions] == values, positions, -1)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one list."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. An oversized text gets its own slice."""
    _, offsets = to_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterator[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying :func:`iter_text_slices` to their ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes, max_rows):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to each text slice from :func:`iter_text_slices`."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]).cast(arrow_type)
            for row_slice in iter_text_slices(texts)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for every filter on its result.
    return F.arrow_udf(apply_to_slices, spark_type).asNondeterministic()
