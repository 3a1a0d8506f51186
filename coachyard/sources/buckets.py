"""Hash-partition rows by key so that key lookups can use partition pruning.

The bucket count is a power of two that scales with the row count. Small writes stay unpartitioned,
and a key's bucket ID for a smaller bucket count can be derived from its ID for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod
from pyspark.sql.types import StructField

from coachyard.operators.sizing import input_bytes, key_hash

# The partition column.
BUCKET_COLUMN = "key_bucket"
# Session config key for the approximate maximum number of rows per bucket.
BUCKET_ROWS_CONF = "spark.coachyard.bucketRows"
DEFAULT_BUCKET_ROWS = 4_000_000
MAX_BUCKETS = 1 << 14


def compute_bucket_count(df: DataFrame) -> int:
    """Return the number of buckets for ``df``, skipping the row count for small inputs."""
    rows_per_bucket = int(
        df.sparkSession.conf.get(BUCKET_ROWS_CONF, str(DEFAULT_BUCKET_ROWS))
    )
    if input_bytes(df) <= rows_per_bucket:
        return 1
    return min(
        MAX_BUCKETS, 1 << (max(df.count() - 1, 0) // rows_per_bucket).bit_length()
    )


def bucket_id_column(key_fields: Sequence[StructField], num_buckets: int) -> Column:
    return pmod(key_hash(key_fields), lit(num_buckets)).cast("int").alias(BUCKET_COLUMN)


def get_buckets_for_keys(
    keys_df: DataFrame, key_fields: Sequence[StructField], num_buckets: int
) -> list[int]:
    """Collect the distinct bucket IDs for ``keys_df`` (at most ``num_buckets`` values)."""
    return [
        bucket
        for (bucket,) in keys_df.select(bucket_id_column(key_fields, num_buckets))
        .distinct()
        .collect()
    ]


def bucket_partition_filter(buckets: Sequence[int], num_buckets: int) -> Column:
    """Build the partition filter for a directory with ``num_buckets`` buckets.

    ``buckets`` must have been computed with the same or a larger bucket count.
    """
    bucket_ids = sorted({bucket % num_buckets for bucket in buckets})
    return expr(
        f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids))})"
        if bucket_ids
        else "FALSE"
    )
