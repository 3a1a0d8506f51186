"""Build bags of word shingles and compare them by exact weighted Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from coachyard.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)
from coachyard.llm.dart_minhash import WeightedSets


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return each text's hashed shingles of ``shingle_size`` lowercased words, weighted by count.

    A shorter text with at least one word produces a single shingle.
    """
    words = Words.of(*flatten_bytes(pc.utf8_lower(texts)))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64
    )
    lengths = np.diff(words.offsets)
    pad_lengths = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], pad_lengths), 0
    )

    rolling_hashes = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded[shift : shift + len(rolling_hashes)]
        )
    counts = np.maximum(lengths + pad_lengths - shingle_size + 1, 0)
    shingles = rolling_hashes[
        concat_ranges(lengths_to_offsets(lengths + pad_lengths)[:-1], counts)
    ]

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_boundary = np.ones(len(shingles) + 1, bool)
    is_boundary[1:-1] = shingles[1:] != shingles[:-1]
    is_boundary[offsets] = True
    run_bounds = np.flatnonzero(is_boundary)
    return WeightedSets(
        shingles[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, offsets),
    )


def units(bags: WeightedSets) -> tuple[np.ndarray, np.ndarray]:
    """Expand bags into sets with one hash per shingle occurrence, returning hashes and bag offsets.

    The unweighted Jaccard similarity of these sets equals the weighted similarity of the bags.
    """
    occurrence_idx = concat_ranges(0, bags.weights).view(np.uint64)
    hashes = np.repeat(mix64(bags.elements), bags.weights) + occurrence_idx
    return hashes.view(np.int64), lengths_to_offsets(bags.weights)[bags.offsets]


def find_spanning_edges(
    bags: WeightedSets, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield pairs of similar bags that form a spanning forest of the similarity graph.

    A bag stops being a candidate once it is linked, so a cluster of near-duplicates takes about one
    pass. Bags that overlap too little with all other bags combined are pruned up front.
    """
    hashes, offsets = units(bags)
    sizes = np.diff(offsets)
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    doc_frequency = np.bincount(codes)
    is_shared = doc_frequency[codes] > 1
    shared_codes = codes[is_shared]
    shared_counts = run_sums(is_shared, offsets)
    shared_offsets = lengths_to_offsets(shared_counts)

    is_candidate = shared_counts / np.maximum(sizes, 1) >= threshold
    candidates, candidate_codes = (
        np.flatnonzero(is_candidate),
        shared_codes[np.repeat(is_candidate, shared_counts)],
    )
    in_bag = np.zeros(len(doc_frequency), bool)
    frontier: list[int] = []
    while len(candidates):
        bag = frontier.pop() if frontier else int(candidates[0])
        bag_codes = shared_codes[shared_offsets[bag] : shared_offsets[bag + 1]]
        in_bag[bag_codes] = True
        overlap = np.add.reduceat(
            in_bag[candidate_codes],
            lengths_to_offsets(shared_counts[candidates])[:-1],
            dtype=np.int64,
        )
        in_bag[bag_codes] = False
        is_similar = (
            overlap / (sizes[bag] + sizes[candidates] - overlap) >= threshold
        ) | (candidates == bag)
        if is_similar.any():
            neighbors = [
                other for other in candidates[is_similar].tolist() if other != bag
            ]
            yield from ((bag, other) for other in neighbors)
            frontier += neighbors
            candidates, candidate_codes = (
                candidates[~is_similar],
                candidate_codes[np.repeat(~is_similar, shared_counts[candidates])],
            )
