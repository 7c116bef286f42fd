"""Compile licence template markup into word-level finite automata.

Supports a subset of the SPDX licence list markup:

``<<beginOptional>> ... <<endOptional>>``
    Optional text. Optional regions can be nested.
``<<var;name="holder";original="the author";match=".+">>``
    Replaceable text. ``match`` is ``.+`` or ``.*`` for any words, a range such as ``.{2,8}``
    counted in *words*, or literal alternatives such as ``licensed|made available``.

All other text is required and must match word for word, ignoring ASCII case, punctuation and
whitespace. Regions have bounded length, so the automata are acyclic.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from rentmill.llm import words

# Maximum number of words matched by ``.+`` and ``.*``. Templates can set a wider range explicitly.
REPLACEABLE_WORDS = 12

_TAG_PATTERN = re.compile(r'<<(beginOptional|endOptional|var)((?:;\s*\w+="[^"]*")*)>>')
_WORD_COUNT_PATTERN = re.compile(r"\.\{(\d+),(\d+)\}")
_ANY_WORD, _NO_WORD = "any word", "no word"


class Automaton:
    """A nondeterministic finite automaton (NFA) with states numbered in topological order."""

    def __init__(self, markup: str):
        self.steps: list[list[tuple[int | str, int]]] = [[]]
        optional_starts = []
        parts = _TAG_PATTERN.split(markup)
        self._add_wording(parts[0])
        for tag, attributes, literal in zip(parts[1::3], parts[2::3], parts[3::3]):
            if tag == "var":
                self._add_replaceable(dict(re.findall(r'(\w+)="([^"]*)"', attributes)))
            elif tag == "beginOptional":
                optional_starts.append(self._last)
            elif optional_starts:
                self._join([optional_starts.pop(), self._last])
            else:
                raise ValueError(
                    f"an optional region ends that never began: {markup!r}"
                )
            self._add_wording(literal)
        if optional_starts:
            raise ValueError(f"an optional region never ends: {markup!r}")
        if self._last in self._reachable({_NO_WORD, _ANY_WORD}):
            raise ValueError(f"a template needs some mandatory wording: {markup!r}")
        first_symbols = {
            symbol
            for state in self._reachable({_NO_WORD})
            for symbol, _ in self.steps[state]
        }
        self.first_words = first_symbols - {_NO_WORD}

    def run(self, word_hashes: words.Hashes, starts: np.ndarray) -> np.ndarray:
        """Return (start, stop, literal word count) for every match beginning at one of ``starts``.

        All candidate runs advance together, one state at a time, and never cross a text boundary.
        """
        ends = word_hashes.offsets[
            np.searchsorted(word_hashes.offsets, starts, "right")
        ]
        pending = defaultdict(
            list, {0: [np.array([starts, starts, np.zeros_like(starts), ends])]}
        )
        while pending:
            state = min(pending)
            incoming = pending.pop(state)
            runs = (
                incoming[0]
                if len(incoming) == 1
                else np.unique(np.hstack(incoming), axis=1)
            )
            if state == self._last:
                return runs[:3].T
            for symbol, target in self.steps[state]:
                next_runs = runs
                if symbol != _NO_WORD:
                    can_advance = runs[1] < runs[3]
                    if symbol != _ANY_WORD:
                        can_advance &= (
                            word_hashes.values.take(runs[1], mode="clip") == symbol
                        )
                    next_runs = runs[:, can_advance] + [
                        [0],
                        [1],
                        [symbol != _ANY_WORD],
                        [0],
                    ]
                if next_runs.size:
                    pending[target].append(next_runs)
        return np.zeros((0, 3), np.int64)

    @property
    def _last(self) -> int:
        return len(self.steps) - 1

    def _add_step(self, symbol: int | str, source: int | None = None) -> None:
        self.steps[self._last if source is None else source].append(
            (symbol, self._last + 1)
        )
        self.steps.append([])

    def _join(self, sources: list[int]) -> None:
        for source in set(sources):
            self.steps[source].append((_NO_WORD, self._last + 1))
        self.steps.append([])

    def _add_wording(self, literal: str) -> None:
        if "<<" in literal:
            raise ValueError(f"unknown markup in {literal!r}")
        for word_hash in words.hash_words(
            pa.array([literal]), words.PUNCTUATION_SPLIT_TABLE
        ).values:
            self._add_step(int(word_hash))

    def _add_replaceable(self, attributes: dict[str, str]) -> None:
        shorthands = {
            ".+": f".{{1,{REPLACEABLE_WORDS}}}",
            ".*": f".{{0,{REPLACEABLE_WORDS}}}",
        }
        pattern = attributes.get("match", ".+")
        pattern = shorthands.get(pattern, pattern)
        entry_state = self._last
        exit_states = []
        if range_match := _WORD_COUNT_PATTERN.fullmatch(pattern):
            min_words, max_words = sorted(map(int, range_match.groups()))
            for _ in range(max_words):
                self._add_step(_ANY_WORD)
            exit_states = list(
                range(entry_state + min_words, entry_state + max_words + 1)
            )
        elif re.search(r"[][(){}*+?\\]", pattern):
            raise ValueError(
                f"match must be a count of words or a list of wordings: {pattern!r}"
            )
        else:
            for alternative in pattern.split("|"):
                self._add_step(_NO_WORD, entry_state)
                self._add_wording(alternative)
                exit_states.append(self._last)
        self._join(exit_states)

    def _reachable(self, symbols: set[str]) -> set[int]:
        reachable = {0}
        for state, transitions in enumerate(self.steps):
            if state in reachable:
                reachable |= {
                    target for symbol, target in transitions if symbol in symbols
                }
        return reachable


def find_all(automata: list[Automaton], word_hashes: words.Hashes) -> list[np.ndarray]:
    """Return each automaton's matches, searching from every occurrence of its first words."""
    first_words = set().union(*(automaton.first_words for automaton in automata))
    positions = {
        word: np.flatnonzero(word_hashes.values == word)
        for word in first_words - {_ANY_WORD}
    }
    positions[_ANY_WORD] = np.arange(len(word_hashes.values))
    return [
        automaton.run(
            word_hashes,
            np.concatenate([positions[word] for word in automaton.first_words]),
        )
        for automaton in automata
    ]
