"""Compute per-line counts and shape features for a batch of texts, skipping lines with no words."""

from __future__ import annotations

import string
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from coachyard.llm.arrays import (
    Words,
    flatten_bytes,
    offsets_to_run_ids,
    factorize_rows,
    run_sums,
    substrings,
)

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"


class _ByteClass(IntEnum):
    """Byte categories. Whitespace and UTF-8 continuation bytes are not counted."""

    UNCOUNTED, LETTER, CAPITAL, DIGIT, SYMBOL, STOP, COMMA, OTHER_MARK = range(8)


def _build_byte_classes() -> np.ndarray:
    classes = np.full(256, _ByteClass.OTHER_MARK, np.uint8)
    classes[0x80:0xC0], classes[0xC0:] = _ByteClass.UNCOUNTED, _ByteClass.LETTER
    for byte_class, characters in {
        _ByteClass.UNCOUNTED: string.whitespace,
        _ByteClass.LETTER: string.ascii_lowercase,
        _ByteClass.CAPITAL: string.ascii_uppercase,
        _ByteClass.DIGIT: string.digits,
        _ByteClass.SYMBOL: SYMBOLS,
        _ByteClass.STOP: ".",
        _ByteClass.COMMA: ",",
    }.items():
        classes[list(characters.encode())] = byte_class
    return classes


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class Lines:
    """Line statistics for a batch of texts.

    Text ``i`` spans lines ``offsets[i]:offsets[i + 1]``. All other fields are indexed by line.
    """

    offsets: np.ndarray
    words: np.ndarray
    kinds: np.ndarray
    is_duplicate: np.ndarray
    repeat_words: np.ndarray
    echoes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        data, text_offsets = flatten_bytes(texts)
        words = Words.of(data, text_offsets)
        boundaries = np.union1d(text_offsets, np.flatnonzero(data == 0x0A) + 1)
        words_before = np.searchsorted(words.starts, boundaries)
        non_empty = np.flatnonzero(np.diff(words_before))
        word_offsets = np.append(words_before[non_empty], len(words.starts))
        starts = boundaries[non_empty]
        ends = boundaries[non_empty + 1]
        offsets = np.searchsorted(starts, text_offsets)

        bin_ids = (
            np.repeat(
                np.arange(len(boundaries) - 1) * len(_ByteClass), np.diff(boundaries)
            )
            + _BYTE_CLASSES[data]
        )
        class_counts = np.bincount(
            bin_ids, minlength=len(boundaries) * len(_ByteClass)
        ).reshape(-1, len(_ByteClass))

        encoded_lines = substrings(
            data, starts, ends - (data[ends - 1] == 0x0A)
        ).dictionary_encode()
        line_keys = offsets_to_run_ids(offsets) << 32 | encoded_lines.indices.to_numpy()
        is_duplicate = np.ones(len(starts), bool)
        is_duplicate[np.unique(line_keys, return_index=True)[1]] = False

        repeats_previous = np.append(False, words.codes[1:] == words.codes[:-1])
        repeats_previous[word_offsets[:-1]] = False
        return cls(
            offsets=offsets,
            words=np.diff(word_offsets),
            kinds=class_counts[non_empty],
            is_duplicate=is_duplicate,
            repeat_words=run_sums(_in_repeated_window(words), word_offsets),
            echoes=run_sums(repeats_previous, word_offsets),
        )

    @property
    def chars(self) -> np.ndarray:
        return self.kinds[:, 1:].sum(axis=1)

    @property
    def symbols(self) -> np.ndarray:
        return self.kinds[:, _ByteClass.SYMBOL]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return run_sums(values, self.offsets)

    def features(self) -> np.ndarray:
        """Return one row of scaled features per line, independent of vocabulary and script."""
        return np.column_stack(
            [
                np.ones(len(self.words)),
                1 / self.words,
                np.minimum(self.words, 50) / 50,
                np.minimum(self.chars / self.words, 12) / 12,
                np.log1p(
                    10 * self.kinds[:, _ByteClass.CAPITAL :] / (self.words[:, None] + 2)
                ),
                np.log1p(10 * self.echoes / self.words),
                self.repeat_words / self.words,
                self.is_duplicate,
            ]
        )


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in their text."""
    covered = np.zeros(len(words.codes), bool)
    if len(covered) < REPEAT_WINDOW:
        return covered
    text_ids = offsets_to_run_ids(words.offsets).astype(np.int32)
    first_ids = text_ids[: 1 - REPEAT_WINDOW]
    last_ids = text_ids[REPEAT_WINDOW - 1 :]
    # Give each window that crosses a text boundary a unique id so that it never matches another.
    window_text_ids = np.where(
        first_ids == last_ids, first_ids, -1 - np.arange(len(first_ids), dtype=np.int32)
    )
    codes = factorize_rows(
        np.column_stack(
            [window_text_ids, sliding_window_view(words.codes, REPEAT_WINDOW)]
        )
    )
    repeat_starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    for shift in range(REPEAT_WINDOW):
        covered[repeat_starts + shift] = True
    return covered
