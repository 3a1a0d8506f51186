"""Shuffle rows uniformly into shards of exact sizes, with one exchange and no global sort.

In a uniformly random permutation, the row counts sent from each input partition to each output
partition form a multivariate hypergeometric matrix (Gustedt, "Randomized Permutations in a Coarse
Grained Parallel Environment", 2003). Sampling that matrix first leaves only local work: permute
each input partition, distribute it according to its matrix row, and permute each output partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    rand,
    row_number,
    shiftright,
    xxhash64,
)

from coachyard.llm.arrays import lengths_to_offsets, struct_array
from coachyard.llm.tables import unwrap_row, wrap_row
from coachyard.llm.workers import ship_package
from coachyard.operators.sizing import shuffle_partitions
from coachyard.scratch import materialize_bulk

# monotonically_increasing_id() uses this many low bits for the row number, below the partition id.
_RANK_BITS = 33
_CELLS_PER_TASK = 4


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (consecutive from 0 per shard) using a uniform random permutation.

    Shard sizes differ by at most one row, with the larger shards first. Every row is assigned,
    including nulls and duplicates, and empty input produces an empty result. The result is
    deterministic for a given seed, input partitioning and number of shuffle partitions.

    Each shard is split into cells of exact sizes, so no task holds a whole shard. The first
    permutation is materialized before counting, so a task retry cannot change the counts.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    spark = df.sparkSession
    ship_package(spark)
    permuted = materialize_bulk(
        df.select(wrap_row(), rand(seed).alias("draw"))
        .sortWithinPartitions("draw")
        .select("row", monotonically_increasing_id().alias("ticket"))
    )
    counts = dict(permuted.groupBy(shiftright("ticket", _RANK_BITS)).count().collect())
    source_sizes = np.array(
        [counts.get(source, 0) for source in range(max(counts, default=0) + 1)]
    )
    cells_per_shard = -(-_CELLS_PER_TASK * shuffle_partitions(df) // num_shards)
    target_sizes = [
        compute_partition_sizes(size, cells_per_shard)
        for size in compute_partition_sizes(source_sizes.sum(), num_shards)
    ]
    matrix = spark.sparkContext.broadcast(
        CommunicationMatrix(source_sizes, np.concatenate(target_sizes), seed)
    )

    @arrow_udf("cell int, first_slot long")
    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cell_sizes = matrix.value.targets.reshape(num_shards, cells_per_shard)
        first_slots = (cell_sizes.cumsum(axis=1) - cell_sizes).ravel()
        get_cell_bounds = lru_cache(4)(lambda source: matrix.value.row(source).cumsum())
        for row_ids in batches:
            partition_ids, ranks = np.divmod(row_ids.to_numpy(), 1 << _RANK_BITS)
            cell_ids = np.zeros(len(ranks), np.int32)
            for partition_id in np.unique(partition_ids).tolist():
                in_partition = partition_ids == partition_id
                cell_ids[in_partition] = np.searchsorted(
                    get_cell_bounds(partition_id), ranks[in_partition], "right"
                )
            yield struct_array(cell=cell_ids, first_slot=first_slots[cell_ids])

    assigned = permuted.withColumn("to", assign_cells("ticket")).select(
        "row", "ticket", "to.*"
    )
    cell_window = Window.partitionBy("cell").orderBy(
        xxhash64("ticket", lit(seed)), "ticket"
    )
    return unwrap_row(
        assigned,
        shard=floor(col("cell") / cells_per_shard).cast("int"),
        slot=col("first_slot") + row_number().over(cell_window) - 1,
    )


def compute_partition_sizes(total: int, num_partitions: int) -> np.ndarray:
    return total // num_partitions + (
        np.arange(num_partitions) < total % num_partitions
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random matrix with row sums ``sources`` and column sums ``targets``.

    The full matrix is never materialized. Sources are bisected recursively and each split is
    sampled with its own seed, so tasks can compute rows independently and get consistent results.
    """

    sources: np.ndarray
    targets: np.ndarray
    seed: int

    def row(self, source: int) -> np.ndarray:
        source_offsets = lengths_to_offsets(self.sources)
        low = 0
        high = len(self.sources)
        capacity = self.targets
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed % 2**64, low, high])
            left_counts = draw_without_replacement(
                rng, capacity, source_offsets[middle] - source_offsets[low]
            )
            if source < middle:
                high, capacity = middle, left_counts
            else:
                low, capacity = middle, capacity - left_counts
        return capacity


def draw_without_replacement(
    rng: np.random.Generator, population_counts: np.ndarray, size: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, without NumPy's limit of a billion items.

    Items are added or removed by independent Bernoulli trials until the sample has exactly ``size``
    items. Every step treats items symmetrically, so all subsets of that size are equally likely.
    """
    sample_counts = np.zeros_like(population_counts)
    while deficit := size - sample_counts.sum():
        eligible_counts = (
            population_counts - sample_counts if deficit > 0 else sample_counts
        )
        sample_counts = sample_counts + np.sign(deficit) * rng.binomial(
            eligible_counts, abs(deficit) / eligible_counts.sum()
        )
    return sample_counts
