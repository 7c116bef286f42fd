"""Batch text tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rentmill.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    slice_batches,
    iter_text_slices,
    to_utf8_buffers,
)

# GPT-2 and CLIP (normalizer, pre-tokenizer) configs. Their tokens never cross a _SPLIT_PATTERNS
# boundary.
_WORD_SPLITTABLE_CONFIGS = [
    (
        None,
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": True,
        },
    ),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {
                        "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                    },
                    "behavior": "Removed",
                    "invert": True,
                },
                {
                    "type": "ByteLevel",
                    "add_prefix_space": False,
                    "trim_offsets": True,
                    "use_regex": False,
                },
            ],
        },
    ),
]

# Bytes that cannot start whitespace or a special token.
_SAFE_START_BYTE_PATTERN = rb"[\x21-\x3B\x3D-\x7E\xC3-\xE0\xE4-\xF4]"
# Adjacent-byte patterns. Text is split before the first pair, and between the bytes of the others.
_SPLIT_PATTERNS = [
    (rb"[ \n]", _SAFE_START_BYTE_PATTERN),
    (rb"\n", _SAFE_START_BYTE_PATTERN),
    (rb"[A-Za-z]", rb"[.,;:!?]"),
]
_AS_LEFT, _AS_RIGHT = (
    bytes(
        sum(
            bool(re.match(pair[side], bytes([code]))) << bit
            for bit, pair in enumerate(_SPLIT_PATTERNS)
        )
        for code in range(256)
    )
    for side in (0, 1)
)
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x130))))

_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 1 << 14


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("pass a tokenizer's folder or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


class TextEncoder:
    """Encodes text as ``encode(text, add_special_tokens=False)`` does, then appends ``end_id``.

    The tokenizer file is read on the driver and serialized with the tasks, so executors need no
    local copy. If the tokenizer is known to encode words independently, each task encodes each
    distinct word once and caches up to ``max_cached_words`` results. Any other tokenizer is given
    whole texts.
    """

    def __init__(self, path: str, end_id: int, max_cached_words: int = 1_000_000):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.remembered_words = max_cached_words
        config = json.loads(self.definition)
        self.word_by_word = (
            (config["normalizer"], config["pre_tokenizer"]) in _WORD_SPLITTABLE_CONFIGS
            and not config["model"].get("dropout")
            and all(_is_never_split(token) for token in config["added_tokens"])
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield small batches of rows with their token ids and row offsets. Runs inside a task.

        A null ``text`` is treated as empty, so it produces only the end id.
        """
        cache = None
        for batch in slice_batches(batches, _BATCH_BYTES, _BATCH_ROWS):
            if cache is None:
                cache = _TokenCache(self.definition, self.word_by_word)
            if (
                len(cache) > self.remembered_words
                or cache.bytes > 32 * self.remembered_words
            ):
                cache.forget()
            slices = list(iter_text_slices(batch["text"]))
            splits = [
                _split_texts(batch["text"][rows], self.word_by_word) for rows in slices
            ]
            indices_by_slice = cache.number([pieces for pieces, _ in splits])
            for rows, (_, piece_offsets), cache_indices in zip(
                slices, splits, indices_by_slice
            ):
                starts = cache.offsets[cache_indices]
                counts = cache.offsets[cache_indices + 1] - starts
                offsets = counts_to_offsets(counts)[piece_offsets]
                ids = np.insert(
                    cache.ids[concat_ranges(starts, counts)], offsets[1:], self.end_id
                )
                yield batch[rows], ids, offsets + np.arange(len(offsets))
            _release_memory()
        del cache
        _release_memory()


class _TokenCache:
    """Per-task cache of text pieces and their token ids, indexed in insertion order."""

    def __init__(self, definition: str, word_by_word: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spelling = self._model_spelling() if word_by_word else None
        self.is_plain_word = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch
        self.forget()

    def __len__(self) -> int:
        return len(self.pieces)

    @property
    def bytes(self) -> int:
        return self.pieces.nbytes

    def forget(self) -> None:
        self.pieces = pa.array([], pa.large_string())
        self.ids, self.offsets = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def number(self, arrays: list[pa.Array]) -> list[np.ndarray]:
        """Return the cache index of every piece, encoding and caching any new ones."""
        num_cached = len(self)
        # Arrow's default allocator would retain the memory of each batch's hash table.
        pool = pa.system_memory_pool()
        pieces = pa.concat_arrays([self.pieces, *arrays], memory_pool=pool)
        encoded = pc.dictionary_encode(pieces, memory_pool=pool)
        self.pieces, ids, end_offsets = encoded.dictionary, array("I"), array("q")
        for start in range(num_cached, len(self), _BATCH_ROWS):
            for piece in self.pieces[start : start + _BATCH_ROWS].to_pylist():
                ids.fromlist(self._encode(piece))
                end_offsets.append(len(ids))
        self.offsets = np.append(self.offsets, len(self.ids) + np.asarray(end_offsets))
        self.ids = np.append(self.ids, ids)
        bounds = np.cumsum([num_cached, *map(len, arrays)])
        return np.split(encoded.indices.to_numpy(), bounds)[1:-1]

    def _encode(self, piece: str) -> list[int]:
        if self.spelling and self.is_plain_word(piece):
            tokens = self.tokenizer.model.tokenize(piece.translate(self.spelling))
            return [token.id for token in tokens]
        return self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[
            0
        ].ids

    def _model_spelling(self) -> dict[int, str]:
        """Map each letter, and a word's leading space, to its normalized, pre-tokenized form."""

        def preprocess(text: str) -> str:
            normalizer = self.tokenizer.normalizer
            text = normalizer.normalize_str(text) if normalizer else text
            return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

        return {ord(letter): preprocess(letter) for letter in _LATIN_LETTERS} | {
            ord(" "): preprocess(" a").removesuffix("a")
        }


def _split_texts(texts: pa.Array, split_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Return independently encodable pieces of the texts and each text's offset into them."""
    data, offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_words and len(data):
        raw = data.tobytes()
        left, right = (
            np.frombuffer(raw.translate(t), np.uint8) for t in (_AS_LEFT, _AS_RIGHT)
        )
        match_bits = np.append(left[:-1] & right[1:], np.uint8(0))
        match_bits[offsets[1:] - 1] = 0
        is_boundary[:-1] = match_bits & 1
        is_boundary[1:] |= match_bits > 1
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return pieces, np.searchsorted(boundaries, offsets)


def _is_never_split(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip")
    )
    return not is_context_sensitive and bool(
        re.fullmatch(r"<[\w|/]+>", added_token["content"])
    )


def _release_memory() -> None:
    """Release unused Arrow memory to the OS, since the worker process outlives its task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
