"""Bounded-space online bin packing of documents into training sequences.

Each task keeps a fixed number of windows (bins) open and places each document in the best-fitting
one. If none fits and the open window limit is reached, the fullest window is closed (Csirik and
Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First", 2001). Windows still open
when the tasks finish are repacked in merge rounds with bounded fan-in until none remain. As a
result, texts are never shuffled and a task's memory use is independent of its input size.
"""

from __future__ import annotations

import bisect
import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentmill.llm.rows import compute_partition_offsets
from rentmill.llm.tokenizer import TextEncoder
from rentmill.operators.skew import Lookup
from rentmill.workspace import materialize_with_metric

_PIECE_ARROW_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_WINDOW_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "number": pa.int64(),
        "closed": pa.bool_(),
        "pieces": pa.list_(_PIECE_ARROW_TYPE),
        "token_ids": pa.binary(),
    }
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_WINDOWS_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        head = Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:length])
        return head, Piece(
            self.doc_id, self.start + length, self.doc_tokens, self.ids[length:]
        )


Windows = Iterator[tuple[list[Piece], bool]]


@dataclass
class _Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)


@dataclass(frozen=True)
class BestFitPacker:
    """Best-fit bin packing within a single task.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        open_windows: Maximum number of sequences open at once.
        max_padding: Fraction of a sequence that may be padding. A window with more free space is
            filled on eviction with the leading tokens of the incoming document. If set to 1, only
            documents longer than a sequence are split.
    """

    capacity: int = 2_048
    open_windows: int = 64
    max_padding: float = 0.005

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_windows) < 1 or self.max_padding < 0:
            raise ValueError(
                "capacity and open_windows must be positive, max_padding not negative"
            )

    def fill(self, pieces: Iterable[Piece]) -> Windows:
        """Pack the pieces, yielding each window's contents and whether it was closed."""
        windows: list[_Window] = []
        get_free_space = attrgetter("room")
        for piece in pieces:
            while len(piece.ids) >= self.capacity:
                head, piece = piece.cut(self.capacity)
                yield [head], True
            if not len(piece.ids):
                continue
            if len(windows) == self.open_windows and windows[-1].room < len(piece.ids):
                fullest = windows.pop(0)
                if fullest.room > self.max_padding * self.capacity:
                    head, piece = piece.cut(fullest.room)
                    fullest.pieces.append(head)
                yield fullest.pieces, True
            best_index = bisect.bisect_left(windows, len(piece.ids), key=get_free_space)
            window = (
                windows.pop(best_index)
                if best_index < len(windows)
                else _Window(self.capacity)
            )
            # Copy the ids: a view would keep the whole batch in memory while the window is open.
            window.pieces.append(piece._replace(ids=piece.ids.copy()))
            window.room -= len(piece.ids)
            if window.room:
                bisect.insort(windows, window, key=get_free_space)
            else:
                yield window.pieces, True
        yield from ((window.pieces, False) for window in windows)

    def finish(self, pieces: Iterable[Piece]) -> Windows:
        """Run :meth:`fill`, then repack any open windows with ``open_windows=1`` and close them."""
        remaining = []
        for contents, is_closed in self.fill(pieces):
            if is_closed:
                yield contents, True
            else:
                remaining += contents
        yield from (
            (contents, True)
            for contents, _ in replace(self, open_windows=1).fill(remaining)
        )


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    packer: BestFitPacker = BestFitPacker(),
    merge_fan_in: int = 64,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``pieces`` and ``token_ids``.

    Sequence ids are consecutive from 0. ``token_ids`` are little-endian 32-bit ids without padding.
    ``merge_fan_in`` is the number of tasks whose open windows are repacked by one merge task.

    Every token belongs to exactly one piece, even for duplicate rows and null doc_ids. A null text
    yields only the end token, and empty input yields no sequences. Which documents share a sequence
    depends on the input partitioning; the result is materialized, so repeated reads are consistent.
    """
    if merge_fan_in < 2:
        raise ValueError("merge_fan_in must be at least 2")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            Piece(doc_id, 0, len(token_ids), token_ids)
            for batch, ids, offsets in encoder.encode(batches)
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            )
        )
        return _to_record_batches(packer.fill(pieces), level=0)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    windows = texts.mapInArrow(pack_partition, from_arrow_schema(_WINDOW_SCHEMA))
    closed_by_level = []
    while True:
        windows, n_open = materialize_with_metric(windows, F.count_if(~F.col("closed")))
        closed_by_level.append(windows.where("closed"))
        if not n_open:
            break
        n_partitions = math.ceil(n_open / (packer.open_windows * merge_fan_in))
        windows = _merge_open_windows(
            windows.where("NOT closed"), packer, n_partitions, len(closed_by_level)
        )

    closed_windows = functools.reduce(DataFrame.unionByName, closed_by_level)
    with_offsets = Lookup(
        compute_partition_offsets(closed_windows, F.lit(1)), ["part"]
    ).join(closed_windows, hot_keys=False)
    sequence_id = (F.col("part_start") + F.col("number")).alias("sequence_id")
    return with_offsets.select(sequence_id, "pieces", "token_ids")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``token_ids`` and their CRC-32."""
    exploded = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    byte_offset, byte_length = (
        F.col(name).cast("int") * _TOKEN_ID_DTYPE.itemsize
        for name in ("offset", "length")
    )
    ids = F.substring("token_ids", byte_offset + 1, byte_length)
    return exploded.select(
        *("doc_id", "start", "length", F.crc32(ids).alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", ids.alias("token_ids")),
    )


def _merge_open_windows(
    open_windows: DataFrame, packer: BestFitPacker, n_partitions: int, level: int
) -> DataFrame:
    def repack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [piece for batch in batches for piece in _deserialize_pieces(batch)]
        pieces.sort(key=lambda piece: -len(piece.ids))
        return _to_record_batches(
            packer.finish(pieces) if n_partitions == 1 else packer.fill(pieces), level
        )

    repartitioned = open_windows.repartition(n_partitions).sortWithinPartitions(
        "part", "number"
    )
    return repartitioned.mapInArrow(repack_partition, from_arrow_schema(_WINDOW_SCHEMA))


def _to_record_batches(windows: Windows, level: int) -> Iterator[pa.RecordBatch]:
    partition_key = level << 32 | TaskContext.get().partitionId()
    rows = []
    for window_index, (pieces, is_closed) in enumerate(windows):
        piece_metadata, offset = [], 0
        for doc_id, start, doc_tokens, ids in pieces:
            piece_metadata.append((doc_id, start, len(ids), doc_tokens, offset))
            offset += len(ids)
        rows.append(
            (
                partition_key,
                window_index,
                is_closed,
                piece_metadata,
                b"".join(piece.ids for piece in pieces),
            )
        )
        if len(rows) == _WINDOWS_PER_BATCH:
            yield pa.record_batch(list(zip(*rows)), _WINDOW_SCHEMA)
            rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows)), _WINDOW_SCHEMA)


def _deserialize_pieces(windows: pa.RecordBatch) -> Iterator[Piece]:
    for window in windows.to_pylist():
        window_tokens = np.frombuffer(window["token_ids"], _TOKEN_ID_DTYPE)
        for piece in window["pieces"]:
            piece_tokens = window_tokens[
                piece["offset"] : piece["offset"] + piece["length"]
            ]
            yield Piece(
                piece["doc_id"], piece["start"], piece["doc_tokens"], piece_tokens
            )
