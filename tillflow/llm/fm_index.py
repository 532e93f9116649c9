"""A compressed full-text index over a sequence of word numbers.

The sequence is stored as its Burrows-Wheeler transform in a wavelet matrix: one
bit a place for each bit of the largest word number, with counts every 64 places.
Backward search finds how often a pattern occurs, and where in the sorted order,
by two rank queries a word, whatever the length of the text.

Suffixes are sorted by their first ``CONTEXT`` words only. That is enough for
patterns up to that length and takes a few sorts of numbers.
"""

from __future__ import annotations

import numpy as np

#: Longest pattern that can be searched for.
CONTEXT = 16


class WaveletMatrix:
    """Counts of a symbol before a place."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, dtype=np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            counts = np.zeros(len(words), dtype=np.int32)
            np.cumsum(np.bitwise_count(words[:-1]), out=counts[1:])
            self.levels.append((bit, words, counts, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, places: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place; ``begin`` is where the symbol's run starts (see ``starts``)."""
        return self._walk(symbols, places) - begin

    def starts(self, size: int) -> np.ndarray:
        """Where each symbol's places end up after all levels."""
        symbols = np.arange(size)
        return self._walk(symbols, np.zeros(size, dtype=np.int64))

    def _walk(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, words, counts, zeros in self.levels:
            at = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[at] + np.bitwise_count(words[at] & below)
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places


class FMIndex:
    """Backward search over ``text``, whole numbers below ``size``; it ends with a 0, which no pattern has."""

    def __init__(self, text: np.ndarray, size: int):
        order, reach = text.astype(np.int64), 1
        while True:
            base = int(order.max()) + 2
            ahead = 1 + (base ** 3 < 1 << 63)  # as many following numbers as fit into 64 bits
            key = order.copy()
            for k in range(1, ahead + 1):
                key *= base
                key[:-k * reach] += order[k * reach:] + 1
            reach *= ahead + 1
            if reach >= CONTEXT:
                break
            order = np.unique(key, return_inverse=True)[1]
        #: Places of the text in the order of what follows them.
        self.places = np.argsort(key, kind="stable")
        self.counts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.matrix = WaveletMatrix(text[self.places - 1], size)
        self.begin = self.matrix.starts(size)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of ``places`` that begin with each row of ``patterns``."""
        last = patterns[:, -1]
        low, high = self.counts[last], self.counts[last + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            symbol = patterns[:, column]
            low = self.counts[symbol] + self.matrix.rank(symbol, low, self.begin[symbol])
            high = self.counts[symbol] + self.matrix.rank(symbol, high, self.begin[symbol])
        return low, high
