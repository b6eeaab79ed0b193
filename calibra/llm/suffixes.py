"""Suffix arrays and an index for searching them backwards, in numpy."""

from __future__ import annotations

import numpy as np


def _group_starts(new: np.ndarray) -> np.ndarray:
    """For each place, the latest place at or before it where a group begins."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by Larsson and Sadakane's refinement.

    Suffixes sorted by their first h symbols are sorted by 2h symbols with the ranks
    found so far; only groups that are still tied take part. With ``depth``, ties beyond
    that many symbols may stay in any order.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    bits = int(symbols.max() + 1).bit_length()
    h = max(1, min(63 // bits, n))
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(h, np.int64))
    keys = np.zeros(n, np.int64)
    for k in range(h):  # the first h symbols side by side in one number
        keys = (keys << bits) | padded[k : k + n]
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    rank = np.empty(n, np.int64)
    rank[order] = _group_starts(new)
    slots = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(slots) and (depth is None or h < depth):
        at = order[slots]
        after = at + h
        key = rank[at] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[slots] = at
        new = np.append(True, key[1:] != key[:-1])
        rank[at] = slots[_group_starts(new)]
        slots = slots[~(new & np.append(new[1:], True))]
        h *= 2
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before it, up to ``most``.

    Kasai's rule, for all places at once: where the symbols before two neighbours are
    equal, the prefix is one shorter than that of the place before. Only the others are
    compared, a symbol at a time; those that differ drop out.
    """
    n = len(symbols)
    if n < 2:
        return np.zeros(n, np.int64)
    neighbour = np.full(n, -1)
    neighbour[order[1:]] = order[:-1]
    padded = np.append(symbols.astype(np.int64), [-1, -2])
    follows = neighbour > 0
    follows[0] = False
    follows[1:] &= neighbour[:-1] >= 0
    follows[1:] &= padded[: n - 1] == padded[neighbour[1:] - 1]
    heads = np.flatnonzero(~follows)
    lengths = np.zeros(n, np.int64)
    open_ = heads[neighbour[heads] >= 0]
    one, other = open_.copy(), neighbour[open_]
    h = 0
    while len(open_):
        same = padded[np.minimum(one + h, n)] == padded[np.where(other + h < n, other + h, n + 1)]
        lengths[open_[~same]] = h
        open_, one, other = open_[same], one[same], other[same]
        h += 1
    head = heads[np.cumsum(~follows) - 1]
    return np.minimum(lengths[head] - (np.arange(n) - head), most)[order]


class WaveletMatrix:
    """Counts of any symbol in any prefix of a sequence, one bit of the symbols at a time."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for shift in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            bits = (symbols >> shift) & 1
            ones = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(bits, out=ones[1:])
            zeros = len(symbols) - int(ones[-1])
            self.levels.append((shift, ones, zeros))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before the place ``stop``."""
        start = np.zeros_like(stop)
        for shift, ones, zeros in self.levels:
            bit = (symbol >> shift) & 1 == 1
            start = np.where(bit, zeros + ones[start], start - ones[start])
            stop = np.where(bit, zeros + ones[stop], stop - ones[stop])
        return stop - start


class FmIndex:
    """Finds patterns in a sequence of positive integers by backward search.

    Every ``step``-th position of the text is stored; an occurrence elsewhere walks back
    to the nearest stored one.
    """

    def __init__(self, text: np.ndarray, step: int = 8):
        text = np.append(text, 0)
        order = suffix_array(text)
        self.last = text[order - 1]  # the symbol before each suffix
        self.ranks = WaveletMatrix(self.last)
        self.below = np.append(0, np.cumsum(np.bincount(text)))
        self.stored = order % step == 0
        self.places = order[self.stored]
        self.slot = np.cumsum(self.stored) - 1

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one suffix that begins with each row of ``patterns``."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last), np.int64)
        alive = np.arange(len(patterns))
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[alive, column]
            known = symbol < len(self.below) - 1
            high[alive[~known]] = low[alive[~known]]
            alive, symbol = alive[known], symbol[known]
            low[alive] = self.below[symbol] + self.ranks.rank(symbol, low[alive])
            high[alive] = self.below[symbol] + self.ranks.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their place in sorted order."""
        suffixes, walked = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        todo = np.flatnonzero(~self.stored[suffixes])
        while len(todo):
            symbol = self.last[suffixes[todo]]
            suffixes[todo] = self.below[symbol] + self.ranks.rank(symbol, suffixes[todo])
            walked[todo] += 1
            todo = todo[~self.stored[suffixes[todo]]]
        return self.places[self.slot[suffixes]] + walked
