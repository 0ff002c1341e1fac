"""A suffix array indexed by a wavelet tree. All methods are vectorized over arrays of queries."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Order statistics on ranges of a permutation, stored level by level without pointers."""

    def __init__(self, values: np.ndarray) -> None:
        self.size = len(values)
        self._levels = []
        for bit in reversed(range(self.size.bit_length())):
            is_zero = values & (1 << bit) == 0
            zeros_before = np.zeros(self.size + 1, np.int32)
            np.cumsum(is_zero, out=zeros_before[1:])
            self._levels.append((1 << bit, zeros_before))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def successor(self, ranges: np.ndarray, lower_bound: np.ndarray) -> np.ndarray:
        """Return the smallest value >= ``lower_bound`` in each range, or ``size`` if there is none.

        ``ranges`` has two rows: the inclusive start and exclusive end of each range.
        """
        num_smaller = self._count_below(ranges, np.minimum(lower_bound, self.size))
        return np.where(
            num_smaller < ranges[1] - ranges[0],
            self._nth(ranges, num_smaller),
            self.size,
        )

    def _count_below(self, ranges: np.ndarray, bound: np.ndarray) -> np.ndarray:
        count = np.zeros(len(bound), np.int64)
        for bit_mask, zeros_before in self._levels:
            zero_ranks = zeros_before[ranges]
            bit_is_set = bound & bit_mask != 0
            count += bit_is_set * (zero_ranks[1] - zero_ranks[0])
            ranges = np.where(
                bit_is_set, zeros_before[-1] + ranges - zero_ranks, zero_ranks
            )
        return count

    def _nth(self, ranges: np.ndarray, n: np.ndarray) -> np.ndarray:
        value = np.zeros(len(n), np.int64)
        for bit_mask, zeros_before in self._levels:
            zero_ranks = zeros_before[ranges]
            bit_is_set = n >= zero_ranks[1] - zero_ranks[0]
            value += bit_is_set * bit_mask
            n = n - bit_is_set * (zero_ranks[1] - zero_ranks[0])
            ranges = np.where(
                bit_is_set, zeros_before[-1] + ranges - zero_ranks, zero_ranks
            )
        return value


class SuffixIndex:
    """A suffix array built by prefix doubling. The sequence must end with a unique sentinel.

    ``ranks[k][i]`` is the first index in the suffix array whose suffix starts with the same 2^k
    symbols as suffix i. Each pass sorts only the suffixes that are still tied.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.size = len(symbols)
        self.ranks: list[np.ndarray] = []
        suffix_array, rank = np.empty((2, self.size), np.int32)
        slots = tied = np.arange(self.size)
        keys = symbols
        while len(tied):
            order = np.argsort(keys)
            tied, keys = tied[order], keys[order]
            is_group_start = np.append(True, keys[1:] != keys[:-1])
            suffix_array[slots] = tied
            rank = rank.copy()
            rank[tied] = np.maximum.accumulate(slots * is_group_start)
            still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
            slots = slots.compress(still_tied)
            tied = tied.compress(still_tied)
            keys = (
                rank[tied].astype(np.int64) * self.size
                + rank[tied + (1 << len(self.ranks))]
            )
            self.ranks.append(rank)
        self.positions = WaveletTree(suffix_array)

    def repeated_blocks(self, level: int) -> np.ndarray:
        """Find the aligned blocks of 2^level symbols that also occur elsewhere in the sequence.

        Returns four rows: each block's position, width, and suffix array range start and end.
        """
        rank, width = self.ranks[level], 1 << level
        occurrences = np.bincount(rank)[rank[::width]]
        blocks = np.flatnonzero(occurrences > 1)
        range_starts = rank[blocks * width]
        widths = np.full(len(blocks), width)
        return np.stack(
            [blocks * width, widths, range_starts, range_starts + occurrences[blocks]]
        )

    def stretch(
        self, anchor: np.ndarray, period: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the maximal periodic run covering ``[anchor, anchor + period)``."""
        start, match_end = anchor.copy(), anchor.copy()
        for level, rank in reversed(list(enumerate(self.ranks))):
            width = 1 << level
            match_end += width * (rank[match_end] == rank[match_end + period])
            candidate_start = np.maximum(start - width, 0)
            start -= width * (
                (start >= width)
                & (rank[candidate_start] == rank[candidate_start + period])
            )
        return start, match_end + period
