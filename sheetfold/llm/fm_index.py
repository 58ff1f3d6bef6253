"""A compressed full-text index over integer symbols, built and searched with numpy.

Symbol 0 separates runs of text; patterns never contain it.  Searches handle
many patterns at once: backward search narrows each pattern's range of
suffixes with rank queries on a wavelet matrix, and occurrences are located by
stepping back to the nearest sampled text position.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes.  Every separator is a symbol of its own, ordered by position."""
    n = len(text)
    gaps = text == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, text.astype(np.int64) + gaps.sum())
    _, rank = np.unique(rank, return_inverse=True)
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.empty(n, np.int64)
        fresh[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if fresh[order[-1]] == n - 1:
            return order
        rank, step = fresh, step * 2
        if step >= n:
            return np.argsort(rank, kind="stable")


class WaveletMatrix:
    """Rank queries over a sequence: how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(max(1, int(top).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones))).astype(np.int32)
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start, end = np.zeros_like(position), position
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            a, b = before[start], before[end]
            start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
        return end - start


class FMIndex:
    """Index of a text of symbols from 0 (separator) to ``top``."""

    def __init__(self, text: np.ndarray, top: int, sample_rate: int = 8):
        order = suffix_array(text)
        self.n = len(text)
        self.last = text[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=top + 1))))
        self.tree = WaveletMatrix(self.last, top)
        # Starts of runs are sampled too, so that no walk crosses a separator.
        marked = (order % sample_rate == 0) | (self.last == 0)
        self.marks = np.concatenate(([0], np.cumsum(marked)))
        self.sampled = order[marked]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each pattern (one a row, padded at the end)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.n, np.int64)
        for back in range(1, int(lengths.max(initial=0)) + 1):
            live = np.flatnonzero((lengths >= back) & (high > low))
            if not len(live):
                break
            symbol = patterns[live, lengths[live] - back]
            low[live] = self.first[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.tree.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their rank."""
        found, steps = np.empty(len(rows), np.int64), 0
        at, live = rows.copy(), np.arange(len(rows))
        while len(live):
            here = at[live]
            done = self.marks[here + 1] > self.marks[here]
            found[live[done]] = self.sampled[self.marks[here[done]]] + steps
            live, here = live[~done], here[~done]
            symbol = self.last[here]
            at[live] = self.first[symbol] + self.tree.rank(symbol, here)
            steps += 1
        return found
