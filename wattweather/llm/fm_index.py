"""An FM-index over integer symbols, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """How often a symbol occurs before a position, from one packed bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.frombuffer(packed.tobytes() + bytes(16 - len(packed) % 8), np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, words, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def ranks(self, symbols: np.ndarray, *positions: np.ndarray) -> list[np.ndarray]:
        """Occurrences of each symbol before each of its positions, less a constant per symbol."""
        found = [p.copy() for p in positions]
        for bit, words, before, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            for i, at in enumerate(found):
                below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                ones = before[at >> 6] + np.bitwise_count(words[at >> 6] & below)
                found[i] = np.where(one, zeros + ones, at - ones)
        return found


class FMIndex:
    """Backward search for patterns of up to ``depth`` symbols.

    ``following`` gives each position's next position in its text.  Every text must
    end in a position of its own with symbol 0, followed by the last position,
    which also holds 0.  Suffixes are
    sorted by their first ``depth`` symbols, which is all that such patterns need.
    """

    def __init__(self, symbols: np.ndarray, following: np.ndarray, depth: int):
        order, step = symbols.astype(np.int64), following
        for _ in range((depth - 1).bit_length()):
            _, order = np.unique(order * (len(order) + 1) + order[step], return_inverse=True)
            step = step[step]
        self.suffixes = np.argsort(order, kind="stable")
        previous = np.full(len(symbols), len(symbols) - 1)
        inner = following != len(symbols) - 1
        previous[following[inner]] = np.flatnonzero(inner)
        self.bwt = WaveletMatrix(symbols[previous[self.suffixes]], int(symbols.max()).bit_length() or 1)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        zero = np.zeros(len(self.starts) - 1, np.int64)
        self.base = self.bwt.ranks(np.arange(len(zero)), zero)[0]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals ``[low, high)`` of the patterns, one per row."""
        last = patterns[:, -1]
        low, high = self.starts[last], self.starts[last + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            symbol = patterns[:, column]
            low, high = self.bwt.ranks(symbol, low, high)
            low, high = (self.starts[symbol] + x - self.base[symbol] for x in (low, high))
        return low, high
