"""Approximate multi-pattern string matching with a maximum edit distance per pattern.

A pattern that allows ``k`` edits is split into ``k + 1`` pieces, so by the pigeonhole principle any
match contains one piece unchanged. A single Aho-Corasick automaton finds all pieces. Each hit is
prefiltered against a run of adjacent pieces, to which the same principle applies (Navarro and
Baeza-Yates, "Very Fast and Simple Approximate String Matching", 1999), and the few remaining
candidates are verified against the full pattern. Both checks use Myers' bit-parallel edit distance,
and neither produces false negatives.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain, islice, pairwise
from typing import TypeVar

import ahocorasick
import numpy as np

from coachyard.llm.arrays import CodeIndex, lengths_to_offsets

Bits = TypeVar("Bits", int, np.ndarray)

_SPACE = 0x20
_WORD_BITS = 64
_PIECES_PER_RUN = 3
# The prefilter buckets characters into this many classes. Collisions can only lower a distance.
_CLASSES = 64
_HITS_PER_STEP = 1 << 14


@dataclass(frozen=True)
class NormalizedTexts:
    """Case-folded texts with each run of non-alphanumeric characters collapsed to one space."""

    codes: np.ndarray
    offsets: np.ndarray
    _source_offsets: np.ndarray
    _gaps: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> NormalizedTexts:
        offsets = lengths_to_offsets(np.array([len(text) for text in texts], np.int64))
        codes = _build_normalization_table().take(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        )
        follows_space = np.append(True, codes == _SPACE)
        follows_space[offsets] = True
        is_extra_space = follows_space[:-1] & (codes == _SPACE)
        dropped = np.flatnonzero(is_extra_space)
        normalized_offsets = offsets - np.searchsorted(dropped, offsets)
        return cls(
            codes[~is_extra_space],
            normalized_offsets,
            offsets,
            dropped - np.arange(len(dropped)),
        )

    def joined(self) -> str:
        return self.codes.tobytes().decode("utf-32-le")

    def source_position(self, text_idx: int, position: int) -> int:
        """Map ``position`` in :meth:`joined` back to an offset in the original text."""
        num_dropped = np.searchsorted(self._gaps, position, "right")
        return int(position + num_dropped - self._source_offsets[text_idx])


@cache
def _build_normalization_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.casefold()[0]) if c.isalnum() else _SPACE for c in characters), "<u4"
    )


def myers_distances(masks: Iterable[Bits], pattern_length: Bits) -> Iterator[Bits]:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    A character's mask has bit ``i`` set if it equals the pattern's character ``i``. Pass Python
    integers for one pattern of any length, or 64-bit integer arrays for many short ones at once.
    """
    high_bit = pattern_length - 1
    all_ones = ((1 << high_bit) - 1) * 2 + 1
    v_pos = all_ones
    v_neg = all_ones & 0
    distance = pattern_length
    for mask in masks:
        diag_zero = (((mask & v_pos) + v_pos) ^ v_pos) | mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = distance + (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
        h_pos = h_pos << 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & all_ones
        v_neg = h_pos & diag_zero & all_ones
        yield distance


class PatternSet:
    """An approximate search index over normalised, non-empty patterns.

    Each pattern allows ``error_rate`` edits per character, rounded down. Patterns shorter than
    ``exact_below`` must match exactly.
    """

    def __init__(
        self, patterns: Sequence[str], error_rate: float, exact_below: int = 0
    ):
        self._patterns = patterns
        self._lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self._budgets = (self._lengths * error_rate + 1e-9).astype(np.int64)
        self._budgets[self._lengths < exact_below] = 0
        piece_to_code: dict[str, int] = {}
        pieces, runs, run_texts = [], [], []
        for pattern_idx, pattern in enumerate(patterns):
            num_pieces = int(self._budgets[pattern_idx]) + 1
            offsets = _compute_split_offsets(len(pattern), num_pieces)
            for first, end in pairwise(
                _compute_split_offsets(
                    num_pieces, max(1, num_pieces // _PIECES_PER_RUN)
                )
            ):
                for start, stop in pairwise(offsets[first : end + 1]):
                    code = piece_to_code.setdefault(
                        pattern[start:stop], len(piece_to_code)
                    )
                    pieces.append((code, pattern_idx, stop, len(runs)))
                run_texts.append(pattern[offsets[first] : offsets[end]][:_WORD_BITS])
                runs.append((offsets[first], len(run_texts[-1]), end - first - 1))

        codes, self._piece_pattern, self._piece_end, self._piece_run = _rows_to_columns(
            pieces, 4
        )
        self._run_start, self._run_length, self._run_budget = _rows_to_columns(runs, 3)
        self._run_masks = np.zeros((len(runs), _CLASSES), np.uint64)
        for masks, text in zip(self._run_masks, run_texts, strict=True):
            for character, mask in _build_pattern_masks(text).items():
                masks[ord(character) % _CLASSES] |= np.uint64(mask)
        self._pieces = CodeIndex(codes, len(piece_to_code))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_text, code in piece_to_code.items():
            self._automaton.add_word(piece_text, code)
        self._automaton.make_automaton()

    def search(self, texts: NormalizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, pattern index, minimum distance, end offset) for each matching pair.

        The offset is the exclusive end, in the original text, of the first match at that distance.
        """
        joined_text = texts.joined()
        for (text_idx, pattern_idx), starts in sorted(
            self._candidates(texts, joined_text).items()
        ):
            pattern = self._patterns[pattern_idx]
            max_edits = int(self._budgets[pattern_idx])
            text_start, text_end = texts.offsets[text_idx : text_idx + 2].tolist()
            masks, best = _build_pattern_masks(pattern), (max_edits + 1, 0)
            for start, end in _merge_windows(
                sorted(starts), max_edits, len(pattern) + max_edits
            ):
                start, end = max(start, text_start), min(end, text_end)
                window = (
                    masks.get(character, 0) for character in joined_text[start:end]
                )
                distances = myers_distances(window, len(pattern))
                best = min(best, min(zip(distances, range(start, end), strict=True)))
            if best[0] <= max_edits:
                yield text_idx, pattern_idx, best[0], texts.source_position(
                    text_idx, best[1]
                ) + 1

    def _candidates(
        self, texts: NormalizedTexts, joined_text: str
    ) -> dict[tuple[int, int], set[int]]:
        """Return candidate start offsets by (text, pattern), assuming no edits before each hit."""
        candidates: dict[tuple[int, int], set[int]] = defaultdict(set)
        hits = self._automaton.iter(joined_text) if self._patterns else iter(())
        while len(
            batch := np.fromiter(
                chain.from_iterable(islice(hits, _HITS_PER_STEP)), np.int64
            )
        ):
            for hit_ids, piece_ids in self._pieces.find(batch[1::2], _HITS_PER_STEP):
                hit_ends = batch[::2][hit_ids]
                starts = hit_ends + 1 - self._piece_end[piece_ids]
                passed = self._run_matches(
                    texts.codes, starts, self._piece_run[piece_ids]
                )
                text_ids = np.searchsorted(texts.offsets, hit_ends[passed], "right") - 1
                rows = np.column_stack(
                    [text_ids, self._piece_pattern[piece_ids[passed]], starts[passed]]
                )
                for text_idx, pattern_idx, position in rows.tolist():
                    candidates[text_idx, pattern_idx].add(position)
        return candidates

    def _run_matches(
        self, codes: np.ndarray, starts: np.ndarray, run_ids: np.ndarray
    ) -> np.ndarray:
        lengths = self._run_length[run_ids]
        max_edits = self._run_budget[run_ids]
        window_starts = starts + self._run_start[run_ids] - max_edits
        mask_offsets = run_ids * _CLASSES
        masks = (
            self._run_masks.take(
                mask_offsets + codes.take(window_starts + i, mode="clip") % _CLASSES
            )
            for i in range((lengths + 2 * max_edits).max())
        )
        min_distances = lengths.astype(np.uint64)
        for distances in myers_distances(masks, min_distances):
            min_distances = np.minimum(min_distances, distances)
        return min_distances <= max_edits


def _compute_split_offsets(length: int, num_parts: int) -> list[int]:
    return [length * i // num_parts for i in range(num_parts + 1)]


def _rows_to_columns(rows: list[tuple[int, ...]], num_columns: int) -> np.ndarray:
    return np.array(rows, np.int64).reshape(-1, num_columns).T.copy()


def _build_pattern_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    return masks


def _merge_windows(
    starts: list[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Merge overlapping windows around ``starts``, which must be sorted in ascending order."""
    low, high = starts[0] - before, starts[0] + after
    for start in starts[1:]:
        if start - before > high:
            yield low, high
            low = start - before
        high = start + after
    yield low, high
