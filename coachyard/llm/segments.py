"""Split texts into short overlapping segments so that identical windows get the same key.

A window is a fixed-length byte substring of one text. Its key is its minimizer: the minimum hash
of the shorter n-grams it contains. Adjacent windows usually share a minimizer, and a run of them
forms a segment. Segments with different keys share no window, so they can be indexed independently.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from coachyard.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges
from coachyard.llm.suffix_array import PADDING

_WINDOWS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class Segments:
    """Segments of ``data`` in start order. Segment ``i`` is ``counts[i]`` windows from ``starts[i]``."""

    data: np.ndarray
    window: int
    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray, window: int) -> Segments:
        num_windows = max(0, len(data) - window + 1)
        data = np.pad(data, (0, window + 8))
        is_start = np.zeros(len(data), bool)
        is_start[text_offsets] = True
        keys = [np.zeros(0, np.uint64)]
        for offset in range(0, num_windows, _WINDOWS_PER_STEP):
            batch_size = min(_WINDOWS_PER_STEP, num_windows - offset)
            minimizers = _compute_minimizers(data[offset:], batch_size + 1, window)
            is_start[offset + 1 : offset + batch_size + 1] |= (
                minimizers[1:] != minimizers[:-1]
            )
            keys.append(
                minimizers[np.flatnonzero(is_start[offset : offset + batch_size])]
            )
        starts = np.flatnonzero(is_start[:num_windows])
        text_ends = np.repeat(
            text_offsets[1:], np.diff(np.searchsorted(starts, text_offsets))
        )
        counts = np.minimum(
            np.diff(starts, append=num_windows), text_ends - window + 1 - starts
        )
        runs = cls(data, window, starts, counts, mix64(np.concatenate(keys)))[
            counts > 0
        ]
        return runs._split(np.full(len(runs.starts), _grams_per_window(window)))

    def __getitem__(self, index: np.ndarray) -> Segments:
        return replace(
            self,
            starts=self.starts[index],
            counts=self.counts[index],
            keys=self.keys[index],
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.counts + self.window - 1

    def rows(self) -> np.ndarray:
        """Return the bytes of each segment as a padded row."""
        return build_padded_rows(self.data, self.starts, self.lengths, self.window)

    def scattered(self, mask: np.ndarray) -> Segments:
        """Split the selected segments into single windows, each keyed by a hash of all its bytes."""
        if not mask.any():
            return self
        segments = self._split(np.where(mask, 1, self.counts))
        is_scattered = np.repeat(mask, np.where(mask, self.counts, 1))
        keys = np.zeros(is_scattered.sum(), np.uint64)
        words = _view_as_uint64(self.data, len(self.data) - 7)
        for shift in _uint64_offsets(self.window):
            keys = mix64(
                keys
                + (
                    words[segments.starts[is_scattered] + shift]
                    & _uint64_mask(self.window)
                )
            )
        segments.keys[is_scattered] = keys
        return segments

    def _split(self, max_windows: np.ndarray) -> Segments:
        split_counts = -(-self.counts // max_windows)
        parent_idx = np.repeat(np.arange(len(split_counts)), split_counts)
        parents = self[parent_idx]
        window_offsets = concat_ranges(0, split_counts) * max_windows[parent_idx]
        counts = np.minimum(parents.counts - window_offsets, max_windows[parent_idx])
        return replace(parents, starts=parents.starts + window_offsets, counts=counts)


def build_padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return slices of ``data`` as rows padded to the maximum possible segment length."""
    width = window + _grams_per_window(window) - 1
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows[np.arange(width) >= lengths[:, None]] = PADDING
    return rows


def _grams_per_window(window: int) -> int:
    """Return the number of n-grams in a window.

    Longer n-grams match by chance less often, but produce more and shorter segments.
    """
    return window // 2 + 1


def _compute_minimizers(data: np.ndarray, num_windows: int, window: int) -> np.ndarray:
    grams_per_window = _grams_per_window(window)
    gram_length = window - grams_per_window + 1
    num_grams = num_windows + grams_per_window - 1
    words = _view_as_uint64(data, num_grams + gram_length) & _uint64_mask(gram_length)
    hashes = np.zeros(num_grams, np.uint64)
    for shift in _uint64_offsets(gram_length):
        hashes += words[shift : shift + num_grams]
        hashes *= GOLDEN_RATIO_64
    grams_covered = 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        grams_covered += step
    return hashes


def _view_as_uint64(data: np.ndarray, count: int) -> np.ndarray:
    """Return an overlapping view that reads the eight bytes at each offset as a uint64."""
    return np.ndarray(count, "<u8", data, strides=1)


def _uint64_offsets(length: int) -> list[int]:
    return [*range(0, length - 8, 8), max(0, length - 8)]


def _uint64_mask(length: int) -> np.uint64:
    return np.uint64(256 ** min(length, 8) - 1)
