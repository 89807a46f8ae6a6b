"""Compact windows, which group all sufficiently long subsequences of a text by their min-hash.

In the Cartesian tree over a text's token hashes, the node at ``c`` whose subtree spans ``l..r`` is the minimum of
every subsequence within that span that contains ``c``. The tuple ``(l, c, r)`` therefore represents all of them,
and only about ``2n / t`` of ``n`` nodes span the minimum length of ``t`` tokens (Peng, Wang and Deng,
"Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation", SIGMOD 2023).
"""

from typing import NamedTuple

import numpy as np

from lakewright.llm.words import changes, coverage, bounds_to_segment_ids, ranges


class CompactWindows(NamedTuple):
    """Nodes spanning ``left..right`` of a ``text``, whose min-hash occurs first at ``anchor`` and last at ``until``."""

    text: np.ndarray
    left: np.ndarray
    anchor: np.ndarray
    until: np.ndarray
    right: np.ndarray

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's half-open interval of start positions for subsequences of ``width`` tokens."""
        return (
            np.maximum(self.left, self.anchor - width + 1),
            np.minimum(self.until, self.right - width + 1) + 1,
        )


def _range_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values by repeatedly doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _nearest_ancestors(
    values: np.ndarray, text_ids: np.ndarray, is_ancestor: np.ufunc
) -> np.ndarray:
    """Return the index of each node's nearest predecessor in the same text that satisfies ``is_ancestor``, or -1."""
    nearest = np.where(changes(text_ids), -1, np.arange(len(values)) - 1)
    unresolved = np.flatnonzero(nearest >= 0)
    while len(unresolved):
        unresolved = unresolved[
            ~is_ancestor(values[nearest[unresolved]], values[unresolved])
        ]
        nearest[unresolved] = nearest[nearest[unresolved]]
        unresolved = unresolved[nearest[unresolved] >= 0]
    return nearest


class PrunedCartesianTrees:
    """Cartesian trees for the texts delimited by ``bounds``, pruned to nodes spanning at least ``width`` tokens.

    These nodes are exactly the minima of sliding windows of ``width`` tokens, and they include all their ancestors.
    The rest of the tree is never built, and a node's span ends at the nearest ancestor on either side.
    """

    def __init__(self, bounds: np.ndarray, width: int):
        self._bounds = bounds
        self._width = width
        self._text = bounds_to_segment_ids(bounds)
        self._places = np.arange(bounds[-1], dtype=np.uint64)
        self._run_starts = ranges(
            bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0)
        )

    def windows(self, hashes: np.ndarray) -> CompactWindows:
        """Build compact windows, comparing hashes by their upper 32 bits and breaking ties by leftmost position.

        Adjacent nodes for the same token are merged, so a run of repeated words produces a single window.
        """
        sort_keys = hashes & np.uint64(0xFFFFFFFF_00000000) | self._places
        minima = _range_minima(sort_keys, self._width)[self._run_starts]
        nodes = (minima[changes(minima)] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        is_group_start = changes(self._text[nodes], hashes[nodes])
        anchor = nodes[is_group_start]
        last_anchor = nodes[np.roll(is_group_start, -1)]
        text_ids = self._text[anchor]
        values = hashes[anchor] >> 32
        left_ancestors = _nearest_ancestors(values, text_ids, np.less_equal)
        right_ancestors = _nearest_ancestors(values[::-1], text_ids[::-1], np.less)[
            ::-1
        ]
        left = np.where(
            left_ancestors >= 0, last_anchor[left_ancestors] + 1, self._bounds[text_ids]
        )
        right = (
            np.where(
                right_ancestors >= 0,
                anchor[::-1][right_ancestors],
                self._bounds[text_ids + 1],
            )
            - 1
        )
        return CompactWindows(text_ids, left, anchor, last_anchor, right)


def find_interval_overlaps(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return ``(group, start, end)`` for each range covered by at least ``depth`` intervals in the same group."""
    events = np.sort(
        np.concatenate(
            [(group_ids << 32 | starts) << 1 | 1, (group_ids << 32 | ends) << 1]
        )
    )
    is_last_at_position = np.roll(changes(events >> 1), -1)
    meets_depth = np.cumsum(2 * (events & 1) - 1)[is_last_at_position] >= depth
    boundaries = (events >> 1)[is_last_at_position][np.diff(meets_depth, prepend=False)]
    return (
        boundaries[::2] >> 32,
        boundaries[::2] & 0xFFFFFFFF,
        boundaries[1::2] & 0xFFFFFFFF,
    )


def _distinct_counts(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count distinct tokens in each sliding window of size ``width`` by counting only first occurrences in it."""
    order = np.argsort(tokens, kind="stable")
    positions = np.arange(len(tokens))
    previous_positions = np.empty_like(order)
    previous_positions[order] = np.where(changes(tokens[order]), -1, np.roll(order, 1))
    first_window_starts = np.maximum(previous_positions, positions - width) + 1
    return coverage(first_window_starts, positions + 1, len(tokens))[
        : len(tokens) - width + 1
    ]


def are_windows_similar(
    left: np.ndarray, right: np.ndarray, width: int, threshold_percent: int
) -> np.ndarray:
    """Return whether each aligned pair of ``width``-token windows meets the Jaccard similarity threshold."""
    n_union = _distinct_counts(np.column_stack([left, right]).ravel(), 2 * width)[::2]
    n_intersection = (
        _distinct_counts(left, width) + _distinct_counts(right, width) - n_union
    )
    return 100 * n_intersection >= threshold_percent * n_union
