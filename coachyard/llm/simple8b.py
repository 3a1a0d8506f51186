"""Simple-8b word-aligned integer coding (Anh and Moffat, "Index Compression Using 64-bit Words").

The top four bits of a word are a selector giving the count and bit width of the values in its
60-bit payload, packed from the lowest bits up. Selectors 0 and 1 encode runs of 240 and 120 zeros.

A value that needs more than 60 bits takes two words: an escape word (selector 0 with the value's
top four bits as its payload), followed by a word with its low 60 bits. A real run of zeros has an
empty payload, so every word can be classified without reading adjacent words.

No word crosses a block boundary, so decoding can start at any block's offset.
"""

from __future__ import annotations

import numpy as np

from coachyard.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = 60
_PAYLOAD_MASK = np.uint64(2**_PAYLOAD_BITS - 1)
_NO_VALUE = 255


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers, returning the packed words and the index of each block's first word.

    Negative values are stored as their 64-bit two's complement.
    """
    values = values.astype(np.uint64)
    selectors = _choose_densest_selectors(_bit_lengths(values))
    starts = _find_word_starts(selectors)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors, minlength=16) * WIDTHS):
        word_idx = np.flatnonzero(selectors == selector)
        value_starts = starts[word_idx]
        payload = np.zeros(len(word_idx), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= values[slot:][value_starts] << int(slot * WIDTHS[selector])
        words[word_idx] |= payload & _PAYLOAD_MASK
    oversized_idx = np.flatnonzero(values > _PAYLOAD_MASK)
    escape_idx = np.searchsorted(starts, oversized_idx)
    block_offsets = np.searchsorted(starts, np.arange(0, len(values), BLOCK_VALUES))
    return (
        np.insert(words, escape_idx, values[oversized_idx] >> _PAYLOAD_BITS),
        block_offsets + np.searchsorted(escape_idx, block_offsets),
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode complete blocks, unpacking all words with the same selector together."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    escape_idx = np.flatnonzero((selectors == 0) & (words != 0))
    counts = COUNTS[selectors]
    counts[escape_idx] = 0
    starts = lengths_to_offsets(counts)
    values = np.zeros(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors, minlength=16) * WIDTHS):
        word_idx = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        value_starts = starts[word_idx]
        payload = words[word_idx]
        for slot in range(COUNTS[selector]):
            values[slot:][value_starts] = payload & np.uint64(2**width - 1)
            payload >>= width
    values[starts[escape_idx]] |= words[escape_idx] << _PAYLOAD_BITS
    return values


def decode_range(
    words: np.ndarray, block_offsets: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Decode the values in ``start:end``, unpacking only the blocks that contain them."""
    bounds = np.append(block_offsets, len(words)).astype(np.int64)
    start_block = start // BLOCK_VALUES
    end_block = -(-end // BLOCK_VALUES)
    value_offset = start_block * BLOCK_VALUES
    return decode(words[bounds[start_block] : bounds[end_block]])[
        start - value_offset : end - value_offset
    ]


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    smeared = values.astype(np.min_scalar_type(values.max(initial=0)))
    shift = 1
    while shift < 8 * smeared.itemsize:
        smeared |= smeared >> shift
        shift *= 2
    return np.bitwise_count(smeared)


def _choose_densest_selectors(bit_lengths: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position within its block.

    Values that fit one selector also fit all higher ones, so counting the selectors that fit is
    enough.
    """
    blocks = np.pad(
        bit_lengths, (0, -len(bit_lengths) % BLOCK_VALUES), constant_values=_NO_VALUE
    )
    blocks = blocks.reshape(-1, BLOCK_VALUES)
    max_widths = np.pad(blocks, ((0, 0), (0, COUNTS[0])), constant_values=_NO_VALUE)
    selectors = np.full(blocks.shape, 15, np.uint8)
    for selector in range(14, -1, -1):
        step = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:, :-step], max_widths[:, step:])
        fits = max_widths[:, :BLOCK_VALUES] <= int(WIDTHS[selector])
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()[: len(bit_lengths)]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, stepping through all blocks at once."""
    is_start = np.zeros(len(selectors), bool)
    cursor = np.arange(0, len(selectors), BLOCK_VALUES)
    while len(cursor):
        is_start[cursor] = True
        cursor += COUNTS[selectors[cursor]]
        cursor = cursor[(cursor % BLOCK_VALUES != 0) & (cursor < len(selectors))]
    return np.flatnonzero(is_start)
