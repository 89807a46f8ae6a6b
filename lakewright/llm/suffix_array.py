"""Suffix array over one shard of words, with vectorized binary search for multiple patterns."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lakewright.llm.words import changes


class Matches(NamedTuple):
    """The patterns at offsets ``starts`` share a prefix of ``length`` symbols with the suffixes ``order[low:high]``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. ``symbols`` must be non-negative.

    Uses prefix doubling and re-sorts only the suffixes that are still tied (Larsson and Sadakane, "Faster suffix
    sorting", 2007). In natural language text, few ties remain after the first three words.
    """
    size = len(symbols)
    base = int(symbols.max(initial=0)) + 2
    depth = min(62 // base.bit_length(), 4)
    padded = np.pad(symbols.astype(np.int64) + 1, (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys * base + padded[offset : offset + size]
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(tied):
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = order[tied][sort_indices]
        is_group_start = changes(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start) + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[order[tied]] * (size + 1) + rank[np.minimum(order[tied] + depth, size)]
        )
        depth *= 2
    return order


class SuffixArray:
    """Suffix array over ``symbols``, which must end in a sentinel found in no pattern so matches cannot cross it."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = sort_suffixes(symbols)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low

    def search(self, patterns: np.ndarray) -> Iterator[Matches]:
        """Yield the matches for every suffix of ``patterns``, at each length from 1 up to the longest match.

        Negative symbols never match, and ``patterns`` must end in one.
        """
        starts, length = np.flatnonzero(patterns >= 0), 0
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        while True:
            targets = patterns[starts + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            found = low < high
            if not found.any():
                return
            starts = starts[found]
            low = low[found]
            high = high[found]
            length = length + 1
            yield Matches(length, starts, low, high)
