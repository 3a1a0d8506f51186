"""DartMinHash: signatures whose collision probability equals the weighted Jaccard similarity.

Each element seeds a Poisson process of points ("darts") over the unbounded (weight, rank) plane,
averaging one per unit area. A dart hits a weighted set if it falls below its element's weight. Each
signature coordinate holds the lowest-ranked hit among the darts hashed to that coordinate. Sets
with a larger total weight are hit at lower ranks, so the cost is the number of elements plus about
``k log k`` darts, whereas plain MinHash costs the number of elements times ``k``. See Christiani,
"DartMinHash: Fast Sketching for Weighted Sets" (2020).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from coachyard.llm.arrays import (
    batch_runs,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)

# Inverse CDF lookup table: maps 16 bits of a unit area's hash to its Poisson(1) dart count.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)
_DARTS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class WeightedSets:
    """A batch of weighted sets stored as flat arrays.

    Set ``i`` holds the distinct ``elements[offsets[i]:offsets[i + 1]]``. Weights are at least 1.
    """

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        return np.bincount(
            offsets_to_run_ids(self.offsets), self.weights, len(self.offsets) - 1
        )


def dart_minhash(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return a signature of ``num_hashes`` dart ids for each set, or zeros for an empty set."""
    total_weights = sets.totals
    signatures = np.zeros((len(total_weights), num_hashes), np.uint64)
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    pending = np.flatnonzero(total_weights)
    while len(pending):
        cost_offsets = lengths_to_offsets(
            np.diff(sets.offsets)[pending] + int(num_darts)
        )
        for start, end in batch_runs(cost_offsets, _DARTS_PER_STEP):
            batch = pending[start:end]
            signatures[batch] = _select_min_rank_darts(
                sets, batch, num_darts / total_weights[batch], num_hashes
            )
        pending = pending[(signatures[pending] == 0).any(axis=1)]
        num_darts *= 2
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band, hashed from the band's index and coordinates."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for coordinates in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = mix64(keys + coordinates)
    return keys.view(np.int64)


def _select_min_rank_darts(
    sets: WeightedSets, set_ids: np.ndarray, rank_limits: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Build signatures from the darts below each set's rank limit; coordinates with no hit are 0.

    Region ``n`` is the weight interval of width ``2**n`` starting at ``2**n - 1``, split into unit
    areas along the rank axis. An element therefore needs only one region per bit of its weight.
    """
    set_sizes = np.diff(sets.offsets)[set_ids]
    element_idx = concat_ranges(sets.offsets[set_ids], set_sizes)
    region_counts = np.ceil(np.log2(sets.weights[element_idx] + 1)).astype(np.int64)
    set_idx = np.repeat(np.repeat(np.arange(len(set_ids)), set_sizes), region_counts)
    element_idx = np.repeat(element_idx, region_counts)
    level = concat_ranges(0, region_counts)
    width = (1 << level).astype(float)
    limit = rank_limits[set_idx]
    coverage = (sets.weights[element_idx] + 1) / width - 1
    region_hash = mix64(mix64(sets.elements[element_idx]) + level.view(np.uint64))

    area_counts = np.ceil(limit * width).astype(np.int64)
    region = np.repeat(np.arange(len(area_counts)), area_counts)
    rank_offset = concat_ranges(0, area_counts)
    area_hash = mix64(region_hash[region] + rank_offset.view(np.uint64))

    dart_counts = _POISSON_DART_COUNTS[(area_hash >> 48).view(np.int64)]
    area = np.repeat(np.arange(len(dart_counts)), dart_counts)
    dart_idx = np.arange(len(area)) - lengths_to_offsets(dart_counts)[area]
    dart_hash = mix64(area_hash[area] + dart_idx.view(np.uint64))
    region = region[area]

    # A dart's hash encodes its rank (32 bits), weight (16 bits) and coordinate (16 bits).
    bits = dart_hash.view(np.int64)
    rank = (rank_offset[area] + (bits & 0xFFFFFFFF) / 2**32) / width[region]
    hits = np.flatnonzero(
        (rank < limit[region]) & ((bits >> 32 & 0xFFFF) / 2**16 < coverage[region])
    )
    rank = rank[hits]
    bucket = set_idx[region[hits]] * num_hashes + (
        (bits[hits] >> 48 & 0xFFFF) * num_hashes >> 16
    )

    min_ranks = np.full(len(set_ids) * num_hashes, np.inf)
    np.minimum.at(min_ranks, bucket, rank)
    min_idx = np.flatnonzero(rank == min_ranks[bucket])
    signatures = np.zeros(len(min_ranks), np.uint64)
    np.maximum.at(signatures, bucket[min_idx], dart_hash[hits[min_idx]] | 1)
    return signatures.reshape(-1, num_hashes)
