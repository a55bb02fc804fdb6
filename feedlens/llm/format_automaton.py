"""Probabilistic automata of string formats, learned by merging compatible states of a prefix tree."""

from __future__ import annotations

import math
from collections.abc import Iterable

#: Digits and a to f are one symbol, other small letters, capitals, and each mark on its own.
FORMAT = bytes(ord("h") if chr(c) in "0123456789abcdef" else ord("l") if chr(c).islower() else ord("U") if chr(c).isupper() else c for c in range(128)) + bytes(range(128, 256))
#: Characters behind each symbol, over which its probability is spread.
SYMBOL_SIZE = {ord("h"): 16, ord("l"): 20, ord("U"): 26}


class FormatAutomaton:
    """States with counts of arrivals, ends and moves; two states are merged if Hoeffding bounds don't tell them apart.

    States are merged from the root outwards, each with the first compatible state already kept, and
    what follows a merged state is merged along with it.
    """

    def __init__(self, examples: Iterable[bytes], alpha: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.arrived, self.ended, self.moves = [0], [0], [{}]  # moves: symbol -> [state, count]
        for example in examples:
            self._add(example.translate(FORMAT))
        kept = [0]
        border = [m[0] for m in self.moves[0].values()]
        while border:
            state = border.pop(0)
            into = next((k for k in kept if self._compatible(k, state)), None)
            if into is None:
                kept.append(state)
            else:
                self._redirect(kept, state, into)
                self._fold(into, state)
            known = set(kept)
            border = sorted({m[0] for k in kept for m in self.moves[k].values()} - known)

    def _add(self, symbols: bytes) -> None:
        state = 0
        self.arrived[0] += 1
        for symbol in symbols:
            if symbol not in self.moves[state]:
                self.moves[state][symbol] = [len(self.moves), 0]
                self.arrived.append(0)
                self.ended.append(0)
                self.moves.append({})
            move = self.moves[state][symbol]
            move[1] += 1
            state = move[0]
            self.arrived[state] += 1
        self.ended[state] += 1

    def _alike(self, n: int, of: int, m: int, out_of: int) -> bool:
        return abs(n / of - m / out_of) <= self.bound * (1 / math.sqrt(of) + 1 / math.sqrt(out_of))

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states, and the states that follow them, end and move on alike."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            if not self._alike(self.ended[a], self.arrived[a], self.ended[b], self.arrived[b]):
                return False
            for symbol in self.moves[a].keys() | self.moves[b].keys():
                to_a, n = self.moves[a].get(symbol, (None, 0))
                to_b, m = self.moves[b].get(symbol, (None, 0))
                if not self._alike(n, self.arrived[a], m, self.arrived[b]):
                    return False
                if to_a is not None and to_b is not None:
                    todo.append((to_a, to_b))
        return True

    def _redirect(self, kept: list[int], state: int, into: int) -> None:
        for k in kept:
            for move in self.moves[k].values():
                if move[0] == state:
                    move[0] = into

    def _fold(self, into: int, state: int) -> None:
        """Adds the counts of a subtree to the state that takes its place."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.arrived[into] += self.arrived[state]
            self.ended[into] += self.ended[state]
            for symbol, (to, n) in self.moves[state].items():
                if symbol in self.moves[into]:
                    self.moves[into][symbol][1] += n
                    todo.append((self.moves[into][symbol][0], to))
                else:
                    self.moves[into][symbol] = [to, n]

    def score(self, text: bytes, smoothing: float = 0.01) -> float:
        """Mean log2 probability of a string's characters and its end; a symbol never seen in a state costs ``smoothing``."""
        symbols = text.translate(FORMAT)
        state, total = 0, 0.0
        for at, symbol in enumerate(symbols):
            to, n = self.moves[state].get(symbol, (None, 0))
            total += math.log2((n + smoothing) / (self.arrived[state] + 1) / SYMBOL_SIZE.get(symbol, 1))
            if to is None:
                return (total + (len(symbols) - at) * math.log2(smoothing / 26)) / (len(symbols) + 1)
            state = to
        return (total + math.log2((self.ended[state] + smoothing) / (self.arrived[state] + 1))) / (len(symbols) + 1)
