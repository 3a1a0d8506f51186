"""Product quantization to one byte per subvector, with codebooks fitted by exact integer k-means.

Each block of vectors is indexed once with metric trees (see ``anchor_tree``), which are persisted.
Each k-means iteration traverses those trees and shuffles only one partial sum per centroid and
task. All arithmetic that affects the result uses integers, so it is independent of partitioning.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    desc,
    greatest,
    lit,
    size,
    when,
)

from coachyard.llm.anchor_tree import Forest
from coachyard.llm.arrays import binary_array, flatten_lists, struct_array
from coachyard.llm.tables import unwrap_row, wrap_row
from coachyard.llm.workers import iter_slices, ship_package, sliced_udf
from coachyard.scratch import new_scratch_path

# Vector components per block, e.g. 4,096 vectors of dimension 64.
_BLOCK_COMPONENTS = 1 << 18
# A serialized block is about 2 MB, so keep read and write batches small.
_BLOCKS_PER_BATCH = 8


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` with shape (subvector, centroid, dimension).

    A component x is quantized as floor(scale * x).
    """

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct an approximate vector from its code."""
        centroids = self.entries[np.arange(len(self.entries)), list(code)]
        return (centroids.ravel() + 0.5) / self.scale


def is_finite_vector(column: str = "embedding") -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    # Spark orders NaN above infinity, and array_contains reports a null only if there is no match.
    max_abs = greatest(F.abs(array_min(column)), F.abs(array_max(column)), lit(0.0))
    has_no_null = array_contains(column, float("inf")).isNotNull()
    return has_no_null & (max_abs < float("inf"))


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    num_centroids: int = 16,
    max_iter: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Split ``embedding`` into ``parts`` equal contiguous subvectors and fit a codebook for each.

    Centroids are initialized from the ``num_centroids`` vectors with the lowest ``vec_id`` (nulls
    last, ties broken by the lower vector); fewer vectors give fewer centroids. Each iteration
    assigns every subvector to its nearest centroid and updates each centroid to the floored mean of
    its cluster. Empty clusters keep their centroid. Rows are neither sampled nor deduplicated, but
    vectors that :func:`encode_vectors` cannot encode are excluded.
    """
    if not 0 < num_centroids <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    vectors = vectors.select("vec_id", "embedding").where(is_finite_vector())
    length_counts = vectors.groupBy(size("embedding").alias("length")).count()
    valid_lengths = length_counts.where(f"length > 0 AND length % {parts} = 0")
    most_common = valid_lengths.orderBy(desc("count"), "length").first()
    books = Codebooks(
        np.zeros(
            (parts, 0, most_common.length // parts if most_common else 0), np.int64
        ),
        scale,
    )
    vectors = vectors.where(_is_encodable(books))
    seed_vectors = (
        vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(num_centroids)
        .toArrow()
    )
    if not seed_vectors.num_rows:
        return books

    books = replace(
        books,
        entries=_quantize_subvectors(
            books, seed_vectors["embedding"].combine_chunks()
        ).astype(np.int64),
    )
    forests = _materialize_forests(vectors, books)
    for _ in range(max_iter):
        new_centroids = _update_centroids(forests, books.entries)
        if np.array_equal(new_centroids, books.entries):
            break
        books = replace(books, entries=new_centroids)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Add ``code`` (each subvector's nearest centroid index as a byte) and the squared ``error``.

    Ties go to the lower index. Both columns are null if the vector is null, has a null or
    non-finite component, does not match the codebook dimension (the most common length divisible by
    the number of subvectors), or is large enough that its error could overflow 64 bits. No rows are
    dropped or shuffled.
    """
    return_type = "struct<code: binary, error: long>"
    encode_udf = sliced_udf(
        vectors.sparkSession, partial(_encode, books), return_type, _BLOCK_COMPONENTS
    )
    valid_embedding = when(is_finite_vector() & _is_encodable(books), col("embedding"))
    encoded_df = vectors.select(wrap_row(), encode_udf(valid_embedding).alias("coded"))
    return unwrap_row(encoded_df, code=col("coded.code"), error=col("coded.error"))


def _is_encodable(books: Codebooks) -> Column:
    if not books.dimensions:
        return lit(False)
    max_magnitude = 2**30 / books.dimensions**0.5 / books.scale
    in_range = (array_min("embedding") > -max_magnitude) & (
        array_max("embedding") < max_magnitude
    )
    return (size("embedding") == books.dimensions) & in_range


def _quantize_subvectors(books: Codebooks, vectors: pa.Array) -> np.ndarray:
    """Quantize vectors to an integer array of shape (subvector, vector, dimension)."""
    scaled = np.floor(flatten_lists(vectors)[0].astype(float) * books.scale).astype(
        np.int32
    )
    return np.ascontiguousarray(
        scaled.reshape(len(vectors), len(books.entries), -1).swapaxes(0, 1)
    )


def _materialize_forests(vectors: DataFrame, books: Codebooks) -> DataFrame:
    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["embedding"], _BLOCK_COMPONENTS):
                buffer = io.BytesIO()
                np.savez(
                    buffer,
                    **vars(
                        Forest.over(
                            _quantize_subvectors(books, batch["embedding"][row_slice])
                        )
                    ),
                )
                yield pa.record_batch({"forest": [buffer.getvalue()]})

    spark = vectors.sparkSession
    ship_package(spark)
    scratch_path = new_scratch_path(spark, "forests")
    forests = vectors.select("embedding").mapInArrow(build_forests, "forest binary")
    forests.write.option("parquet.page.size.row.check.min", _BLOCKS_PER_BATCH).parquet(
        scratch_path
    )
    # The Parquet reader batch size is a row count and can only be set per session.
    reader_session = spark.newSession()
    reader_session.conf.set(
        "spark.sql.parquet.columnarReaderBatchSize", _BLOCKS_PER_BATCH
    )
    return reader_session.read.schema(forests.schema).parquet(scratch_path)


def _update_centroids(forests: DataFrame, centroids: np.ndarray) -> np.ndarray:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(centroids.shape[:2], np.int64)
        sums = np.zeros_like(centroids)
        for batch in batches:
            for serialized in batch["forest"]:
                block_counts, block_sums = Forest(
                    **np.load(io.BytesIO(serialized.as_py()))
                ).totals(centroids)
                counts = counts + block_counts
                sums = sums + block_sums
        point_counts = counts.repeat(centroids.shape[2])
        non_empty = np.flatnonzero(point_counts)
        yield pa.record_batch(
            {
                "place": non_empty,
                "points": point_counts[non_empty],
                "total": sums.ravel()[non_empty],
            }
        )

    totals = (
        forests.mapInArrow(aggregate_partition, "place long, points long, total long")
        .groupBy("place")
        .agg(F.sum("points"), F.sum(col("total").cast("decimal(28,0)")))
    )
    new_centroids = centroids.copy()
    # Safe to collect: at most one row per centroid component.
    for flat_index, count, total in totals.collect():
        new_centroids.flat[flat_index] = int(total) // count
    return new_centroids


def _encode(books: Codebooks, vectors: pa.Array) -> pa.Array:
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    if not (is_valid.any() and books.entries.size):
        nulls = pa.nulls(len(vectors))
        return struct_array(code=nulls.cast(pa.binary()), error=nulls.cast(pa.int64()))
    subvectors = _quantize_subvectors(books, vectors.drop_null())
    assignments = Forest.over(subvectors).nearest(books.entries)
    residuals = subvectors - np.take_along_axis(
        books.entries, assignments[..., None], axis=1
    )
    code_bytes = np.ascontiguousarray(assignments.T, np.uint8)
    codes = binary_array(
        code_bytes.ravel(), np.arange(len(code_bytes) + 1) * len(subvectors)
    )
    take_indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
    errors = pa.array((residuals * residuals).sum(axis=(0, 2)))
    return struct_array(
        code=codes.cast(pa.binary()).take(take_indices), error=errors.take(take_indices)
    )
