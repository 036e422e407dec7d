"""A full-text index over a sequence of symbols: it counts and locates every
occurrence of many patterns at once, in steps that depend on the patterns'
length and not on the text's."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The start of each suffix, in the suffixes' order, by doubling the
    length they are compared over."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    order, reach = np.argsort(rank, kind="stable"), 1
    while n and rank.max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:n - reach] = rank[reach:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.ones(n, np.int64)
        new[0] = 0
        new[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        reach *= 2
    return order


class WaveletMatrix:
    """Counts a symbol's occurrences before a place, one bit of it after another."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for shift in range(self.bits - 1, -1, -1):
            bit = (symbols >> shift) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        first = np.zeros_like(place)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            one = (symbol >> (self.bits - 1 - level)) & 1 == 1
            place, first = (np.where(one, zeros + ones[x], x - ones[x]) for x in (place, first))
        return place - first

    def at(self, place: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(place)
        for ones, zeros in zip(self.ones, self.zeros):
            one = ones[place + 1] - ones[place]
            symbol = 2 * symbol + one
            place = np.where(one == 1, zeros + ones[place], place - ones[place])
        return symbol


class FMIndex:
    """Index of a sequence of positive numbers."""

    SAMPLED = 8  #: The place in the text is kept for each suffix that starts at a multiple of this.

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_array(text)
        last = text[order - 1]
        self.size = len(text)
        self.before = WaveletMatrix(last)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        kept = order % self.SAMPLED == 0
        self.kept, self.nth, self.places = kept, np.cumsum(kept) - 1, order[kept]

    def ranges(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of patterns, the range of the suffixes that begin with it."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        alive = np.flatnonzero((patterns < len(self.smaller) - 1).all(1))
        dead = np.setdiff1d(np.arange(len(patterns)), alive)
        high[dead] = 0
        for column in patterns.T[::-1]:
            symbol = column[alive]
            for ends in (low, high):
                ends[alive] = self.smaller[symbol] + self.before.rank(symbol, ends[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where suffixes start, by going back in the text to places that were kept."""
        suffixes, places = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        open_, steps = np.arange(len(suffixes)), 0
        while len(open_):
            found = self.kept[suffixes[open_]]
            places[open_[found]] = self.places[self.nth[suffixes[open_[found]]]] + steps
            open_ = open_[~found]
            symbol = self.before.at(suffixes[open_])
            suffixes[open_] = self.smaller[symbol] + self.before.rank(symbol, suffixes[open_])
            steps += 1
        return places

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of patterns, place) for every occurrence of every pattern."""
        low, high = self.ranges(patterns)
        n = high - low
        pattern = np.repeat(np.arange(len(patterns)), n)
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return pattern, self.locate(low[pattern] + nth)
