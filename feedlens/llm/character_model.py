"""How likely strings are by their pairs of neighbouring characters."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class CharacterPairs:
    """The pairs of neighbouring characters in ASCII strings, where a zero stands for both edges."""

    def __init__(self, strings: Sequence[bytes]):
        codes = np.frombuffer(b"\0" + b"".join(s + b"\0" for s in strings), np.uint8).astype(np.int64)
        self.pairs = codes[:-1] * 128 + codes[1:]
        self.owner = np.repeat(np.arange(len(strings)), [len(s) + 1 for s in strings])
        self.n = len(strings)

    def table(self, weights: np.ndarray, prior: float = 5.0) -> np.ndarray:
        """log2 probability of each character after each other one, in these strings by weight."""
        counts = np.bincount(self.pairs, weights[self.owner], 128 * 128).reshape(128, 128)
        single = (counts.sum(axis=0) + 0.5) / (counts.sum() + 64)
        return np.log2((counts + prior * single) / (counts.sum(axis=1, keepdims=True) + prior)).ravel()

    def log_chances(self, table: np.ndarray) -> np.ndarray:
        """log2 probability of each string and its end."""
        return np.bincount(self.owner, table[self.pairs], self.n)
