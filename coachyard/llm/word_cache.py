"""A fixed-size cache of token ids for recently seen words, with batched lookups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from coachyard.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)

_KEY_BYTES = 24
_IDS_PER_SLOT = 12
_NO_ID = 0xFFFF
# Row ``n`` is a bitmask that keeps the first ``n`` bytes of a key.
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)


class WordCache:
    """Direct-mapped cache: each word hashes to one slot and evicts any existing entry.

    A slot stores the word's bytes and length, so hash collisions cannot cause false hits. Words
    with too many bytes or ids for a slot, or with an id that does not fit in 16 bits, are not
    cached and are encoded once per batch.
    """

    def __init__(self, encode_word: Callable[[str], Sequence[int]], size_bytes: int):
        num_slots = max(1, size_bytes // (_KEY_BYTES + 2 * _IDS_PER_SLOT))
        self._encode_word = encode_word
        self._keys = np.zeros((num_slots, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((num_slots, _IDS_PER_SLOT), np.uint16)

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding any cache misses. Words must be non-empty."""
        data, offsets = flatten_bytes(words)
        keys = _build_cache_keys(data, offsets)
        slots = self._slots_of(keys)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        padded_ids = self._ids.take(slots[hits], axis=0)
        id_mask = padded_ids != _NO_ID
        cached_ids = list_array(
            padded_ids[id_mask].astype(np.int32),
            lengths_to_offsets(id_mask.sum(axis=1)),
        )
        encoded_ids = self._encode(words.take(misses))
        fits_key = np.diff(offsets)[misses] < _KEY_BYTES
        self._store(
            slots[misses[fits_key]],
            keys[misses[fits_key]],
            encoded_ids.filter(fits_key),
        )

        order = np.empty(len(words), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(words))
        return pa.concat_arrays([cached_ids, encoded_ids]).take(order)

    def _encode(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        distinct_words = [
            word.decode(errors="replace")
            for word in dict_encoded.dictionary.to_pylist()
        ]
        id_lists = pa.array(
            map(self._encode_word, distinct_words),
            pa.list_(pa.int32()),
            size=len(distinct_words),
        )
        return id_lists.take(dict_encoded.indices)

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for column in keys.T:
            hashes = mix64(hashes + column)
        return (hashes % np.uint64(len(self._keys))).view(np.int64)

    def _store(self, slots: np.ndarray, keys: np.ndarray, id_lists: pa.Array) -> None:
        ids, offsets = flatten_lists(id_lists)
        counts = np.diff(offsets)
        fits_uint16 = run_sums(ids >= _NO_ID, offsets) == 0
        cacheable = np.flatnonzero(fits_uint16 & (counts <= _IDS_PER_SLOT))
        to_insert = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        padded_ids = np.full((len(to_insert), _IDS_PER_SLOT), _NO_ID, np.uint16)
        id_mask = np.arange(_IDS_PER_SLOT) < counts[to_insert, None]
        padded_ids[id_mask] = ids[concat_ranges(offsets[to_insert], counts[to_insert])]
        self._keys[slots[to_insert]], self._ids[slots[to_insert]] = (
            keys[to_insert],
            padded_ids,
        )


def _build_cache_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a fixed-width key per word: its zero-padded bytes, with its length in the last byte.

    Oversized words get a length that no stored key has, so they always miss.
    """
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    prefixes = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[
        offsets[:-1]
    ]
    keys = prefixes.view(np.uint64) & _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys
