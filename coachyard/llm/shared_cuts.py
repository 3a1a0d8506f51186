"""Split two tokenizations of the same bytes into aligned groups by divide and conquer.

An interval is a run of A tokens and a run of B tokens that cover the same bytes. The A token
boundaries nearest its midpoint are looked up among the B boundaries by binary search. The first
shared boundary splits the interval in two, and both halves are processed recursively. An interval
with no shared interior boundary is a group. All intervals at the same depth are processed together,
so each level takes only a few array operations.
"""

from __future__ import annotations

import numpy as np

from coachyard.llm.arrays import lengths_to_offsets, offsets_to_run_ids, concat_ranges


def mark_group_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, a_offsets: np.ndarray, b_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for A and B that mark the last token of each group.

    The ends are cumulative byte offsets across all texts. The offsets delimit each text's tokens.
    """
    a_is_group_end = np.zeros(len(a_ends), bool)
    b_is_group_end = np.zeros(len(b_ends), bool)
    nonempty_idx = np.flatnonzero(np.diff(a_offsets))
    # First and last token index of each interval, for A and then for B.
    intervals = np.stack(
        [
            a_offsets[nonempty_idx],
            a_offsets[nonempty_idx + 1] - 1,
            b_offsets[nonempty_idx],
            b_offsets[nonempty_idx + 1] - 1,
        ]
    )
    a_is_group_end[intervals[1]] = b_is_group_end[intervals[3]] = True
    while intervals.size:
        is_splittable = (intervals[0] < intervals[1]) & (intervals[2] < intervals[3])
        intervals = intervals.compress(is_splittable, axis=1)
        a_boundary, b_boundary = _find_nearest_shared_boundaries(
            a_ends, b_ends, intervals[0], intervals[1]
        )
        split_idx = np.flatnonzero(a_boundary >= 0)
        a_boundary = a_boundary[split_idx]
        b_boundary = b_boundary[split_idx]
        a_is_group_end[a_boundary] = b_is_group_end[b_boundary] = True
        intervals = intervals.take(split_idx.repeat(2), axis=1)
        intervals[1, ::2], intervals[0, 1::2] = a_boundary, a_boundary + 1
        intervals[3, ::2], intervals[2, 1::2] = b_boundary, b_boundary + 1
    return a_is_group_end, b_is_group_end


def find_overlapping_tokens(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B indices of all token pairs with overlapping byte ranges, in order."""
    last = np.searchsorted(b_ends, a_ends)
    first = np.concatenate([[0], last + (b_ends[last] == a_ends)])[:-1]
    counts = last - first + 1
    return offsets_to_run_ids(lengths_to_offsets(counts)), concat_ranges(first, counts)


def _find_nearest_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B tokens that end at the shared boundary nearest each interval's midpoint.

    The A index is -1 if there is none. The search radius doubles on each iteration, so long
    intervals without a shared boundary finish quickly.
    """
    middle = (first + last - 1) // 2
    b_boundary = np.searchsorted(b_ends, a_ends[middle])
    found = b_ends[b_boundary] == a_ends[middle]
    a_boundary = np.where(found, middle, -1)
    pending = np.flatnonzero(~found)
    radius = 1
    while len(pending := pending[middle[pending] + radius < last[pending]]):
        steps = np.outer(np.arange(radius, 2 * radius), [1, -1]).ravel()
        a_candidates = np.clip(
            middle[pending, None] + steps, first[pending, None], last[pending, None] - 1
        )
        b_candidates = np.searchsorted(b_ends, a_ends[a_candidates])
        is_shared = b_ends[b_candidates] == a_ends[a_candidates]
        nearest = np.arange(len(pending)), is_shared.argmax(axis=1)
        a_boundary[pending] = np.where(is_shared[nearest], a_candidates[nearest], -1)
        b_boundary[pending] = b_candidates[nearest]
        pending = pending[~is_shared[nearest]]
        radius = 2 * radius
    return a_boundary, b_boundary
