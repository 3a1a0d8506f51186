"""Convert ragged data between Arrow and NumPy without creating a Python object per element."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    mixed = values + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers or booleans. An empty run sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def batch_runs(offsets: np.ndarray, batch_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) ranges of consecutive runs with at most ``batch_size`` elements in total.

    A run longer than ``batch_size`` gets its own batch.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + batch_size, "right")) - 1,
        )
        yield start, end
        start = end


class CodeIndex:
    """An inverted index from each code in ``range(size)`` to its positions in an array."""

    def __init__(self, codes: np.ndarray, size: int):
        self._places = np.argsort(codes, kind="stable")
        self._counts = np.bincount(codes, minlength=size)
        self._offsets = lengths_to_offsets(self._counts)

    def find(
        self, codes: np.ndarray, batch_size: int = 1 << 18
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``codes`` and matching positions, about ``batch_size`` at a time."""
        counts = self._counts[codes]
        for start, end in batch_runs(lengths_to_offsets(counts), batch_size):
            matches = concat_ranges(self._offsets[codes[start:end]], counts[start:end])
            yield np.repeat(np.arange(start, end), counts[start:end]), self._places[
                matches
            ]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the buffer of ``data`` in an Arrow binary array, split at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets. Null lists count as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges from ``data``. The ranges must be sorted and must not overlap."""
    offsets = np.full(2 * len(starts) + 1, len(data), np.int64)
    offsets[:-1:2], offsets[1::2] = starts, ends
    return binary_array(data, offsets).take(np.arange(0, 2 * len(starts), 2))


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode equal rows as the same integer, numbered from 0 in order of first appearance."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix).ravel())]
    rows = pa.Array.from_buffers(pa.binary(row_bytes), len(matrix), buffers)
    return rows.dictionary_encode().indices.to_numpy()


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, split on ASCII whitespace.

    Word ``i`` spans ``starts[i]:ends[i]`` and equals ``distinct[codes[i]]``. Text ``j`` contains
    the words ``offsets[j]:offsets[j + 1]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray) -> Words:
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[:-1] != in_word[1:]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        encoded = substrings(data, starts, ends).dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            starts, ends, encoded.indices.to_numpy(), encoded.dictionary, offsets
        )
