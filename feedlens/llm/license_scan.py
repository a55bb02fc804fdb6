"""Licence scans: passages of documents compared with licence notices by the Dice coefficient of their word pairs.

Windows of words slide over the whole text, wherever enough word pairs of a template stand together, so a
notice is found beside other text, across lines and next to another notice. Two sets of pairs can only
reach a coefficient if their sizes are close, which bounds the windows that a template meets.

A null or empty text has no licence, repeated rows have the same, and an empty table gives no rows.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.llm.decontamination import words_of
from feedlens.llm.documents import id_text_chunks, with_bytes
from feedlens.llm.license_templates import TEMPLATES

Pairs = set[tuple[bytes, bytes]]


def pairs_of(words: Sequence[bytes]) -> Pairs:
    return set(zip(words, words[1:]))


def dice(a: Pairs, b: Pairs) -> float:
    return 2 * len(a & b) / (len(a) + len(b)) if a and b else 0.0


def versions(words: Sequence[bytes]) -> set[tuple[bytes, ...]]:
    """Version numbers that the words name, without a last zero: 2.0 is 2."""
    found = set()
    for at, word in enumerate(words):
        if word in (b"version", b"v"):
            number = tuple(takewhile(bytes.isdigit, words[at + 1 : at + 3]))
            found.add(number[:1] if number[1:] == (b"0",) else number)
    return found - {()}


class LicenseMatcher:
    """Templates in order of size; ``least`` is the coefficient from which a passage counts as a licence.

    A template of fewer than four word pairs must be there in full, and a passage that names a version only
    matches templates with that version or none.
    """

    def __init__(self, templates: Iterable[tuple[str, str]] = TEMPLATES, least: float = 0.8):
        if least < 2 / 3:
            raise ValueError("least must be two thirds or more")
        self.least = least
        texts = [(words_of(text.encode()), name) for name, text in templates]
        texts.sort(key=lambda t: len(pairs_of(t[0])))
        self.templates = [(pairs_of(words), name) for words, name in texts]
        self.lengths = [len(words) - 1 for words, _ in texts]
        self.versions = [versions(words) for words, _ in texts]
        self.sizes = [len(pairs) for pairs, _ in self.templates]
        self.owners: dict[tuple[bytes, bytes], list[int]] = {}
        for t, (pairs, _) in enumerate(self.templates):
            for pair in pairs:
                self.owners.setdefault(pair, []).append(t)

    def least_of(self, template: int) -> float:
        return 1.0 if self.sizes[template] < 4 else self.least

    def best(self, words: Sequence[bytes], named: set[tuple[bytes, ...]] | None = None) -> tuple[float, str] | None:
        """The closest template and its coefficient, the first by name if several are equally close.

        ``named`` are the versions that the passage names, its own if not given.
        """
        pairs, named = pairs_of(words), versions(words) if named is None else named
        low, high = len(pairs) * self.least / (2 - self.least), len(pairs) * (2 - self.least) / self.least
        scored = []
        for t in range(bisect_left(self.sizes, low - 1e-9), bisect_right(self.sizes, high + 1e-9)):
            template, name = self.templates[t]
            score = dice(pairs, template)
            if score >= self.least_of(t) and (not named or not self.versions[t] or named & self.versions[t]):
                scored.append((-score, name))
        score, name = min(scored, default=(0.0, ""))
        return (-score, name) if name else None

    def windows(self, pairs: Sequence[tuple[bytes, bytes]]) -> Iterator[tuple[int, float, int, int]]:
        """Shared pairs, coefficient, first and last place of windows that are close enough to some template.

        The closest window begins and ends with a pair of the template, so only these places are tried.
        """
        places: dict[int, list[int]] = {}
        for place, owners in enumerate(map(self.owners.get, pairs)):
            for t in owners or ():
                places.setdefault(t, []).append(place)
        for t, at in places.items():
            template, size = self.templates[t][0], self.sizes[t]
            if len(at) < (fewest := math.ceil(size * self.least / (2 - self.least) - 1e-9)):
                continue
            reach = int(self.lengths[t] * (2 - self.least) / self.least + 1e-9)
            near: Counter[tuple[bytes, bytes]] = Counter()  # the template's pairs within reach
            end = 0
            for first in at:
                while end < len(at) and at[end] < first + reach:
                    near[pairs[at[end]]] += 1
                    end += 1
                if len(near) >= fewest:
                    seen: Pairs = set()
                    shared, best = 0, (0.0, 0, 0)
                    for place in range(first, min(first + reach, len(pairs))):
                        if pairs[place] not in seen:
                            seen.add(pairs[place])
                            if pairs[place] in template:
                                shared += 1
                                best = max(best, (2 * shared / (len(seen) + size), shared, place))
                    if best[0] >= self.least_of(t):
                        yield best[1], best[0], first, best[2]
                near[pairs[first]] -= 1
                if not near[pairs[first]]:
                    del near[pairs[first]]

    def find(self, text: bytes) -> dict[str, float]:
        """The licences of a text, each with its best coefficient. Of windows that overlap, the one that shares most counts."""
        found: dict[str, float] = {}
        words = words_of(text)
        taken: list[tuple[int, int]] = []
        for _, _, first, last in sorted(self.windows(list(zip(words, words[1:]))), reverse=True):
            at = bisect_left(taken, (first, first))
            if (at < len(taken) and taken[at][0] <= last) or (at and taken[at - 1][1] >= first):
                continue
            taken.insert(at, (first, last))
            if match := self.best(words[first : last + 2], versions(words[first : last + 4])):  # a version may end the passage
                found[match[1]] = max(found.get(match[1], 0.0), match[0])
        return found


def scan(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id, the number of licences, their names in order, and the best coefficient, null without any."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(least=least)
        for doc_ids, texts in id_text_chunks(batches):
            found = [matcher.find(t) for t in texts]
            columns = [pa.array(map(len, found), pa.int64()), pa.array(map(sorted, found), pa.list_(pa.string())), pa.array([max(f.values(), default=None) for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([doc_ids, *columns], ["doc_id", "n_licenses", "licenses", "best_dice"])

    return with_bytes(docs).mapInArrow(find, "doc_id long, n_licenses long, licenses array<string>, best_dice double")
