"""Find maximal repeats in short strings using the LCP interval tree of an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from coachyard.llm.arrays import lengths_to_offsets, concat_ranges

# Pads a row after the end of its string. This byte never occurs in valid UTF-8.
PADDING = 0xFF


@dataclass(frozen=True)
class Repeats:
    """Maximal repeats and their occurrences.

    Repeat ``i`` has ``lengths[i]`` bytes and the occurrences ``offsets[i]:offsets[i + 1]``. For each
    occurrence, ``strings`` holds the row index and ``starts`` the offset within that row.
    ``owns_window`` is true if the repeat contains a minimum-length substring that occurs nowhere
    outside it. The other repeats are redundant: they cover no extra bytes and link no extra strings.
    """

    lengths: np.ndarray
    offsets: np.ndarray
    strings: np.ndarray
    starts: np.ndarray
    owns_window: np.ndarray


def find_maximal_repeats(
    rows: np.ndarray, lengths: np.ndarray, has_duplicates: np.ndarray, min_length: int
) -> Repeats:
    """Find repeats of at least ``min_length`` bytes that cannot be extended in all occurrences.

    ``rows`` holds distinct padded strings. A string flagged in ``has_duplicates`` represents several
    copies, so it is itself a repeat. Each string end acts as a unique sentinel that matches nothing.
    """
    counts = lengths - min_length + 1
    string_ids = np.concatenate(
        [np.repeat(np.arange(len(rows)), counts), np.flatnonzero(has_duplicates)]
    )
    starts = np.concatenate(
        [concat_ranges(0, counts), np.zeros(has_duplicates.sum(), np.int64)]
    )
    order, lcp = _build_suffix_array(
        rows, string_ids, starts, lengths[string_ids] - starts
    )

    lcp[lcp < min_length] = 0
    window_ids = np.cumsum(lcp[:-1] == 0)
    window_freqs = np.empty(len(order), np.int64)
    window_freqs[order] = np.bincount(window_ids, order < counts.sum())[window_ids]
    repeated_idx = np.flatnonzero(lcp[:-1] | lcp[1:])
    order = order[repeated_idx]
    lcp = lcp[repeated_idx]
    string_ids = string_ids[order]
    starts = starts[order]
    intervals = np.array(list(lcp_intervals(lcp.tolist())), np.int64).reshape(-1, 3)

    preceding_bytes = np.where(
        starts > 0, rows[string_ids, starts - 1], -1 - np.arange(len(starts))
    )
    change_counts = lengths_to_offsets(preceding_bytes[1:] != preceding_bytes[:-1])
    is_left_diverse = (
        change_counts[intervals[:, 2] - 1] > change_counts[intervals[:, 1]]
    )
    repeat_lengths, interval_starts, interval_ends = intervals[is_left_diverse].T

    is_original = order < counts.sum()
    original_offsets = lengths_to_offsets(is_original)
    occurrence_counts = (
        original_offsets[interval_ends] - original_offsets[interval_starts]
    )
    occurrence_idx = np.flatnonzero(is_original)[
        concat_ranges(original_offsets[interval_starts], occurrence_counts)
    ]
    offsets = lengths_to_offsets(occurrence_counts)
    window_counts = repeat_lengths - min_length + 1
    repeat_window_freqs = window_freqs[
        concat_ranges(order[occurrence_idx[offsets[:-1]]], window_counts)
    ]
    owns_window = (
        np.minimum.reduceat(repeat_window_freqs, lengths_to_offsets(window_counts)[:-1])
        == occurrence_counts
    )
    return Repeats(
        repeat_lengths,
        offsets,
        string_ids[occurrence_idx],
        starts[occurrence_idx],
        owns_window,
    )


def lcp_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the LCP interval tree's internal nodes in post-order, as (prefix length, start, end).

    ``lcp[i]`` is the length of the longest common prefix of suffixes ``i - 1`` and ``i``.
    """
    stack = [(0, 0)]
    for end, current_lcp in enumerate([*lcp[1:], 0], 1):
        start = end - 1
        while current_lcp < stack[-1][0]:
            length, start = stack.pop()
            yield length, start, end
        if current_lcp > stack[-1][0]:
            stack.append((current_lcp, start))


def _build_suffix_array(
    rows: np.ndarray, string_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its LCP array, which has a zero at both ends."""
    width = rows.shape[1] + 1
    padded = np.pad(rows, ((0, 0), (0, width)), constant_values=PADDING)
    suffixes = sliding_window_view(padded, width, axis=1)[string_ids, starts]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes = suffixes[order]
    lengths = lengths[order]
    is_mismatch = suffixes[1:] != suffixes[:-1]
    is_mismatch[:, -1] = True
    lcp = np.zeros(len(order) + 1, np.int64)
    lcp[1:-1] = np.minimum(
        is_mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return order, lcp
