"""An FM-index over the words of a shard of texts, with batched search in numpy.

Symbols are small integers; 0 separates runs of words and never matches. The
index holds the Burrows-Wheeler transform as a wavelet matrix, and the text
position of a sample of suffixes. Searching works backwards through all
patterns of one length at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


class Bits:
    """A bit vector with constant-time rank."""

    def __init__(self, bits: np.ndarray):
        self.ones = np.zeros(len(bits) + 1, np.int32)
        np.cumsum(bits, out=self.ones[1:])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Number of set bits before each position."""
        return self.ones[at]

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.ones[at + 1] > self.ones[at]


class WaveletMatrix:
    """Rank and access over a sequence of integers, one level for each binary digit."""

    def __init__(self, values: np.ndarray, n_digits: int):
        self.levels = []
        for digit in range(n_digits - 1, -1, -1):
            bit = ((values >> digit) & 1).astype(bool)
            self.levels.append((digit, Bits(bit), len(values) - int(bit.sum())))
            values = np.concatenate([values[~bit], values[bit]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start = np.zeros_like(at)
        for digit, bits, zeros in self.levels:
            one = ((symbol >> digit) & 1).astype(bool)
            start_ones, at_ones = bits.rank(start), bits.rank(at)
            start = np.where(one, zeros + start_ones, start - start_ones)
            at = np.where(one, zeros + at_ones, at - at_ones)
        return at - start

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        symbol = np.zeros_like(at)
        for digit, bits, zeros in self.levels:
            one, ones = bits[at], bits.rank(at)
            symbol |= one.astype(symbol.dtype) << digit
            at = np.where(one, zeros + ones, at - ones)
        return symbol


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length. Each separator sorts by its own position.

    So a comparison never runs past the end of a run of words, and only
    suffixes that are still tied are sorted again.
    """
    n = len(text)
    separators = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(separators)
    rank[separators] = np.arange(len(separators))
    order = np.argsort(rank, kind="stable")
    length = 1

    def regroup(at: np.ndarray, key: np.ndarray, base: np.ndarray) -> np.ndarray:
        """Give suffixes ``at``, now sorted by ``key``, the first place of their group as rank; return the tied ones."""
        new = np.append(True, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(new, base, 0))
        rank[order[at]] = first
        return ~(new & np.append(new[1:], True))

    places = np.arange(n)
    tied = places[regroup(places, rank[order], places)] if n else places
    while len(tied):
        suffixes = order[tied]
        following = np.where(suffixes + length < n, rank[np.minimum(suffixes + length, n - 1)] + 1, 0)
        key = rank[suffixes] * (n + 2) + following
        by = np.argsort(key, kind="stable")
        order[tied] = suffixes[by]
        tied = tied[regroup(tied, key[by], tied)]
        length *= 2
    return order


class FMIndex:
    """The index of one shard. ``text`` holds symbols below ``n_symbols`` and starts with a separator."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        self.n = len(text)
        suffixes = suffix_array(text)
        before = text[suffixes - 1]  # the suffix at 0 is a separator, and nothing searches beyond it
        self.transform = WaveletMatrix(before.astype(np.int32), max(1, int(n_symbols - 1).bit_length()))
        self.first = np.zeros(n_symbols + 1, np.int64)
        np.cumsum(np.bincount(text, minlength=n_symbols), out=self.first[1:])
        # The start of each run is sampled too, so that locating never steps over a separator.
        sampled = (suffixes % SAMPLE == 0) | (before == 0)
        self.sampled, self.positions = Bits(sampled), suffixes[sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each pattern; ``patterns`` has one row each."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.n, np.int64)
        for symbol in patterns.T[::-1].astype(np.int64):
            low = self.first[symbol] + self.transform.rank(symbol, low)
            high = self.first[symbol] + self.transform.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to the next sampled one."""
        found, at, steps = np.zeros(len(rows), np.int64), rows.astype(np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            here = self.sampled[at]
            found[open_[here]] = self.positions[self.sampled.rank(at[here])] + steps
            open_, at = open_[~here], at[~here]
            symbol = self.transform.access(at)
            at = self.first[symbol] + self.transform.rank(symbol, at)
            steps += 1
        return found
