"""Suffix arrays and an FM-index over integer sequences, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; a suffix sorts before its extensions.

    Each round doubles the length by which suffixes are compared and sorts only
    those that still tie with another one.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.full(n + 1, -1, dtype=np.int64)
    slots = np.arange(n)
    keys = symbols[order][:, None]
    length = 1
    while len(slots):
        # slots are the places in `order` that are being sorted; equal keys stand side by side.
        fresh = np.ones(len(slots), dtype=bool)
        fresh[1:] = (keys[1:] != keys[:-1]).any(axis=1)
        rank[order[slots]] = np.maximum.accumulate(np.where(fresh, slots, 0))
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        slots = slots[tied]
        suffixes = order[slots]
        keys = np.stack([rank[suffixes], rank[np.minimum(suffixes + length, n)]], axis=1)
        by = np.lexsort((keys[:, 1], keys[:, 0]))
        order[slots], keys = suffixes[by], keys[by]
        length *= 2
    return order


class FmIndex:
    """Backward search over a sequence of symbols from 1 on."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        text = np.append(symbols, 0)
        suffixes = suffix_array(text)
        self._last = text[suffixes - 1]
        self._smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self._sampled = np.concatenate([[0], np.cumsum(suffixes % sample == 0)])
        self._positions = suffixes[suffixes % sample == 0]
        self.size = len(text)
        self._levels: list[tuple[int, int, np.ndarray]] = []
        column = self._last
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = column >> bit & 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self._levels.append((bit, len(column) - int(before[-1]), before))
            column = np.concatenate([column[ones == 0], column[ones == 1]])

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before the given row."""
        start = np.zeros_like(row)
        for bit, zeros, before in self._levels:
            one = (symbol >> bit & 1).astype(bool)
            row = np.where(one, zeros + before[row], row - before[row])
            start = np.where(one, zeros + before[start], start - before[start])
        return row - start

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that start with ``symbol`` followed by what rows ``low`` to ``high`` start with."""
        known = symbol < len(self._smaller) - 1
        symbol = np.where(known, symbol, 0)
        first = self._smaller[symbol]
        return np.where(known, first + self._rank(symbol, low), 0), np.where(known, first + self._rank(symbol, high), 0)

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that start with each window (one per line)."""
        low = np.zeros(len(windows), dtype=np.int64)
        high = np.full(len(windows), self.size, dtype=np.int64)
        alive = np.arange(len(windows))
        for column in windows.T[::-1]:
            low[alive], high[alive] = self.extend(column[alive], low[alive], high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: step back through the text to a sampled suffix."""
        rows, found, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            at = rows[open_]
            hit = self._sampled[at + 1] > self._sampled[at]
            found[open_[hit]] = self._positions[self._sampled[at[hit]]] + steps
            open_, at = open_[~hit], at[~hit]
            rows[open_] = self._smaller[self._last[at]] + self._rank(self._last[at], at)
            steps += 1
        return found
