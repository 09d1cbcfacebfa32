"""An FM-index over word numbers, built and searched with whole-array operations.

It answers many phrases at once: each step prepends one word to every phrase still alive.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order. The last symbol must be smaller than all others.

    Suffixes are sorted by their first symbol, then by twice as many symbols each time. Only those still tied with
    another are sorted again.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    rank = np.empty(n, np.int64)
    slots, key, reach = np.arange(n), text[order].astype(np.int64), 1
    while True:
        first = np.diff(key, prepend=key[0] - 1) != 0
        heads = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
        rank[order[slots]] = heads
        tied = ~first | ~np.append(first[1:], True)
        slots = slots[tied]
        if not len(slots):
            return order
        own = order[slots]
        key = heads[tied] * n + rank[own + reach]
        by = np.argsort(key, kind="stable")
        order[slots], key = own[by], key[by]
        reach *= 2


class WaveletMatrix:
    """Rank queries on a sequence of numbers, one bit of them at a time."""

    def __init__(self, values: np.ndarray, bits: int):
        self.ones, self.zeros = [], []
        for b in reversed(range(bits)):
            bit = (values >> b) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate([values[bit == 0], values[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before position ``end``."""
        start, end = np.zeros_like(end), end.copy()
        for b, ones, zeros in zip(reversed(range(len(self.ones))), self.ones, self.zeros, strict=True):
            up = (symbol >> b) & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Finds phrases in a sequence of numbers from 1 on; a closing 0 is added here."""

    def __init__(self, text: np.ndarray, every: int = 16):
        text = np.append(text, 0)
        suffixes = suffix_array(text)
        self.last = text[suffixes - 1]  # the symbol before each suffix
        sizes = np.bincount(text)
        self.first = np.cumsum(sizes) - sizes
        self.ranks = WaveletMatrix(self.last, max(1, int(text.max()).bit_length()))
        marked = suffixes % every == 0
        self.marked = np.concatenate([[0], np.cumsum(marked)])
        self.known = suffixes[marked]

    def search(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The phrases that occur, and where: phrase ``p`` is ``words[starts[p] : starts[p] + sizes[p]]``."""
        phrase = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.last), np.int64)
        found = [(phrase[:0], low[:0], high[:0])]
        step = 1
        while len(phrase):
            symbol = words[starts[phrase] + sizes[phrase] - step]
            known = symbol < len(self.first)
            phrase, low, high, symbol = phrase[known], low[known], high[known], symbol[known]
            both = self.ranks.rank(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
            low, high = self.first[symbol] + both[: len(symbol)], self.first[symbol] + both[len(symbol) :]
            alive = low < high
            over = alive & (sizes[phrase] == step)
            found.append((phrase[over], low[over], high[over]))
            phrase, low, high = (x[alive & ~over] for x in (phrase, low, high))
            step += 1
        phrase, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
        many = high - low
        rows = np.repeat(high - np.cumsum(many), many) + np.arange(many.sum())
        return np.repeat(phrase, many), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows, by stepping back through the text to the next position that was kept."""
        found, steps = np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            hit = self.marked[rows + 1] > self.marked[rows]
            found[open_[hit]] = self.known[self.marked[rows[hit]]] + steps
            open_, rows = open_[~hit], rows[~hit]
            symbol = self.last[rows]
            rows = self.first[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return found
