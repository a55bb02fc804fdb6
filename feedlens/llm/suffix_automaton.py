"""A generalised suffix automaton over word sequences, which reports where windows of them occur in a text."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from itertools import repeat

import numpy as np


class SuffixAutomaton:
    """Recognises every run of words of its items.

    A window is ``window`` consecutive words of an item; a shorter item is one window as a whole.
    """

    def __init__(self, items: Iterable[tuple[Hashable, Sequence[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        own: dict[int, dict[int, set]] = {}
        sequences = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for item, words in items if words]
        #: Every two words that follow each other in an item, as one number each, in order.
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *(self._pairs(np.array(words, np.int64)) for _, words in sequences)]))
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in sequences:
            size, state, length = min(window, len(words)), 0, 0
            for word in words:
                state, length = self.next[state][word], length + 1
                while self.length[self.link[state]] >= size:  # the state of the last ``size`` words
                    state = self.link[state]
                length = min(length, size)
                if length == size:
                    own.setdefault(state, {}).setdefault(size, set()).add(item)
        self.shortest = min((size for sizes in own.values() for size in sizes), default=1)
        #: For each state the windows that end there, those of its suffixes included: (length, items).
        self.ending: list[tuple[tuple[int, frozenset], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            found = tuple((size, frozenset(items)) for size, items in own.get(state, {}).items())
            self.ending[state] = found + self.ending[self.link[state]]

    def _pairs(self, words: np.ndarray) -> np.ndarray:
        return words[:-1] * len(self.vocabulary) + words[1:]

    def _add(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """Adds a word after state ``last`` and returns the state of the longer sequence."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, known, word)
        state, at = self._add({}, self.length[last] + 1, 0), last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at != -1:
            known = self.next[at][word]
            self.link[state] = known if self.length[known] == self.length[at] + 1 else self._clone(at, known, word)
        return state

    def _clone(self, at: int, state: int, word: int) -> int:
        """Splits off the shorter sequences of a state, which also end elsewhere."""
        clone = self._add(dict(self.next[state]), self.length[at] + 1, self.link[state])
        self.link[state] = clone
        while at != -1 and self.next[at].get(word) == state:
            self.next[at][word] = clone
            at = self.link[at]
        return clone

    def matches(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged ranges of word positions that lie in an occurrence of a window, and the items of these windows."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]]))).reshape(-1, 2)
        ranges: list[tuple[int, int]] = []
        found: set = set()
        for begin, end in edges[edges[:, 1] - edges[:, 0] >= self.shortest].tolist():  # only known words can match
            for first, last in self._runs_of_pairs(ids, begin, end):
                self._match(ids, first, last, ranges, found)
        return ranges, found

    def _runs_of_pairs(self, ids: np.ndarray, begin: int, end: int) -> list[list[int]]:
        """The parts of a run of known words in which each two words follow each other in some item too."""
        pairs = self._pairs(ids[begin:end])
        places = np.searchsorted(self.pairs, pairs)
        apart = np.flatnonzero(self.pairs.take(places, mode="clip") != pairs) + begin + 1 if len(self.pairs) else np.arange(begin + 1, end)
        bounds = np.concatenate([[begin], apart, [end]])
        return np.stack([bounds[:-1], bounds[1:]], axis=1)[np.diff(bounds) >= self.shortest].tolist()

    def _match(self, ids: np.ndarray, begin: int, end: int, ranges: list[tuple[int, int]], found: set) -> None:
        """Adds what occurs between two positions to the ranges and items found before."""
        state = length = 0
        for at, word in enumerate(ids[begin:end].tolist(), begin + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            for size, items in self.ending[state]:
                if size <= length:
                    found |= items
                    start = at - size
                    while ranges and ranges[-1][1] >= start:
                        start = min(start, ranges.pop()[0])
                    ranges.append((start, at))
