"""Wavelet matrices: whole numbers in bit planes that answer access, count and lookup.

The first plane holds the highest bit of every number in order.  Before each
next plane the numbers are parted, those with a 0 first, each part in its old
order.  So equal numbers end side by side, and a running count of ones is all
it takes to follow a number from plane to plane or back.
"""

from __future__ import annotations

import numpy as np

WORD_BITS, WORDS = 64, 8
#: Bits between two stored counts of ones.
BLOCK = WORD_BITS * WORDS


class WaveletMatrix:
    """``planes`` (a row of 64-bit words each, highest bit first) and the ones before each block of 512 bits."""

    def __init__(self, size: int, planes: np.ndarray, ranks: np.ndarray):
        self.size, self.planes, self.ranks = size, planes, ranks
        self.zeros = size - ranks[:, -1].astype(np.int64)

    @classmethod
    def build(cls, numbers: np.ndarray) -> WaveletMatrix:
        size, depth = len(numbers), max(1, int(numbers.max(initial=0)).bit_length())
        numbers = numbers.astype(np.uint16 if depth <= 16 else np.uint32 if depth <= 32 else np.uint64)
        blocks = size // BLOCK + 1
        planes, ranks = np.zeros((depth, blocks * WORDS), np.uint64), np.zeros((depth, blocks + 1), np.uint32)
        for level in range(depth):
            ones = (numbers >> (depth - 1 - level) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes[level].view(np.uint8)[:len(packed)] = packed
            np.cumsum(np.bitwise_count(planes[level]).reshape(-1, WORDS).sum(axis=1), out=ranks[level, 1:])
            numbers = np.concatenate([numbers[np.flatnonzero(~ones)], numbers[np.flatnonzero(ones)]])
        return cls(size, planes, ranks)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").view(bool)

    def numbers(self) -> np.ndarray:
        """All numbers in order, joined plane by plane from the last one."""
        out = np.zeros(self.size, np.uint64 if len(self.planes) > 32 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones, parted = self._bits(level), out
            out = np.empty_like(parted)
            out[np.flatnonzero(~ones)] = parted[:self.zeros[level]]
            out[np.flatnonzero(ones)] = parted[self.zeros[level]:] | parted.dtype.type(1 << len(self.planes) - 1 - level)
        return out

    def _ones_before(self, level: int, places: np.ndarray) -> np.ndarray:
        block = places // BLOCK
        found = self.ranks[level, block].astype(np.int64)
        for word in range(WORDS):
            inside = np.clip(places - block * BLOCK - word * WORD_BITS, 0, WORD_BITS).astype(np.uint64)
            mask = np.where(inside > 0, ~np.uint64(0) >> (np.uint64(64) - np.maximum(inside, 1)), np.uint64(0))
            found += np.bitwise_count(self.planes[level, block * WORDS + word] & mask)
        return found

    def access(self, places: np.ndarray) -> np.ndarray:
        """The numbers at some places."""
        places = np.asarray(places, np.int64)
        out = np.zeros(len(places), np.int64)
        for level in range(len(self.planes)):
            before = self._ones_before(level, places)
            one = self._ones_before(level, places + 1) > before
            places = np.where(one, self.zeros[level] + before, places - before)
            out = out << 1 | one
        return out

    def _range(self, number: int, start: int, stop: int) -> np.ndarray:
        """Where the number's occurrences between two places lie after the last plane."""
        ends = np.array([start, stop], np.int64)
        if not 0 <= number < 1 << len(self.planes):
            return ends[:1].repeat(2)
        for level in range(len(self.planes)):
            before = self._ones_before(level, ends)
            ends = self.zeros[level] + before if number >> len(self.planes) - 1 - level & 1 else ends - before
        return ends

    def count(self, number: int, start: int = 0, stop: int | None = None) -> int:
        """How often the number occurs from ``start`` to before ``stop``."""
        first, last = self._range(number, start, self.size if stop is None else stop)
        return int(last - first)

    def find(self, number: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The places at which the number occurs, in order."""
        places = np.arange(*self._range(number, start, self.size if stop is None else stop))
        for level in reversed(range(len(self.planes) if len(places) else 0)):
            one = number >> len(self.planes) - 1 - level & 1
            places = self._select(level, one, places - self.zeros[level] * one)
        return places

    def _select(self, level: int, bit: int, order: np.ndarray) -> np.ndarray:
        """The place of the plane's bits equal to ``bit`` with the given numbers in order, from 0."""
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK - before
        block = np.searchsorted(before, order, side="right") - 1
        near, at = np.unique(block, return_inverse=True)
        words = self.planes[level].reshape(-1, WORDS)[near]
        bits = np.unpackbits((words if bit else ~words).view(np.uint8), axis=1, bitorder="little")
        row, place = np.nonzero(bits)
        firsts = np.searchsorted(row, np.arange(len(near)))
        return block * BLOCK + place[firsts[at] + order - before[block]]
