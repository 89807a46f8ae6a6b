"""Compute MinHash signatures using a single hash per shingle.

One-permutation hashing (Li, Owen and Zhang, NIPS 2012) splits the hash range into bins and keeps the minimum hash in
each. Optimal densification (Shrivastava, ICML 2017) fills an empty bin from the first non-empty bin in a random
probe sequence. Each bin has its own probe sequence, which is the same for all documents.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from lakewright.llm.words import GOLDEN, Texts, Words, changes, mix64


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after lowercasing A-Z."""
    hashes, bounds = Words(Texts(texts), lower=True).shingles(shingle_words)
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(bounds[:-1], bounds[1:])
    )
    return [text_hashes[changes(text_hashes)] for text_hashes in sorted_hashes]


@dataclass(frozen=True)
class LshBands:
    """Banding scheme for MinHash locality-sensitive hashing (LSH).

    Two sets with Jaccard similarity ``s`` share no bucket with probability about ``(1 - s ** n_rows) ** n_bands``.
    With the defaults, this false negative rate is 3 in a million at 0.8 and less than 1 in a trillion at 0.9.
    """

    n_bands: int = 32
    n_rows: int = 5

    @property
    def n_bins(self) -> int:
        return self.n_bands * self.n_rows

    @cached_property
    def _bin_starts(self) -> np.ndarray:
        return np.arange(self.n_bins, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // self.n_bins
        )

    @cached_property
    def _probe_times(self) -> np.ndarray:
        """Pseudorandom sort keys for densification: bin ``i`` probes the other bins in ascending order of row ``i``."""
        return mix64(
            np.arange(1, self.n_bins**2 + 1, dtype=np.uint64) * GOLDEN
        ).reshape(self.n_bins, self.n_bins)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a sorted set, with one hash per bin, or all zeros if the set is empty."""
        if not len(hashes):
            return np.zeros(self.n_bins, np.uint64)
        min_idx = np.searchsorted(hashes, self._bin_starts)
        is_occupied = np.append(min_idx[1:], len(hashes)) > min_idx
        if not is_occupied.all():
            min_idx[~is_occupied] = min_idx[is_occupied][
                self._probe_times[~is_occupied][:, is_occupied].argmin(axis=1)
            ]
        return hashes[min_idx]

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of ``n_bands`` LSH bucket IDs per set."""
        signatures = np.array([self.signature(hashes) for hashes in sets]).reshape(
            -1, self.n_rows, self.n_bands
        )
        buckets = np.arange(self.n_bands, dtype=np.uint64)
        for row in range(self.n_rows):
            buckets = mix64(buckets ^ signatures[:, row])
        return buckets.view(np.int64)
