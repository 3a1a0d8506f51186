"""Size estimation for broadcast decisions, partition sizing and hot key detection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    desc,
    isnull,
    lit,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from coachyard.scratch import materialize

# Session config: keys with roughly this many rows or more are spread across several tasks.
HOT_KEY_ROWS = "spark.coachyard.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# Session config: target partition size in bytes for data that expands in memory.
TASK_BYTES = "spark.coachyard.taskBytes"
DEFAULT_TASK_BYTES = 64 * 2**20

_BYTES_PER_COLUMN = 8
# Up to this many partitions, Spark by default writes a shuffle without buffering rows in memory.
_UNBUFFERED_PARTITIONS = 200
_BYTES_PER_NARROW_ROW = 8
# Approximate size of a narrow row in a hash table, relative to its raw size.
_HASH_EXPANSION_FACTOR = 8
_SAMPLES_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 1000


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark's estimate of the rows is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(rows) <= threshold


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the estimated row count is within the hot key threshold."""
    return estimate_row_count(rows) <= hot_key_rows(rows.sparkSession)


def estimate_row_count(rows: DataFrame) -> int:
    """Estimate the row count from Spark's size estimate, assuming narrow rows."""
    return _estimated_bytes(rows) // _BYTES_PER_NARROW_ROW


def input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the source tables. Spark's own estimate multiplies them at a join."""
    leaves = optimized_plan(rows).collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(i)) for i in range(leaves.size()))


def measured(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to get accurate size statistics, unless already broadcastable.

    Spark overestimates the output of filters and joins. Materializing the result lets it be
    broadcast if it turns out to be small, which avoids shuffling the other side of a join.
    """
    return rows if is_broadcastable(rows) else materialize(rows)


def repartition_by_size(
    rows: DataFrame, row_count: int, *key: str, width: int | None = None
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``key``; see :func:`estimate_task_partitions`."""
    num_partitions = estimate_task_partitions(rows, row_count, width)
    return rows.repartition(num_partitions, *key) if num_partitions > 1 else rows


def estimate_task_partitions(
    rows: DataFrame, row_count: int, width: int | None = None
) -> int:
    """Estimate the number of partitions needed to sort or group about ``row_count`` rows.

    Spark sizes tasks by compressed bytes, which is a poor guide for rows of mostly nulls or zeros.
    This estimate assumes ``width`` columns per row, defaulting to the actual column count. Very
    large jobs are capped at the larger of the shuffle partition count and ``_UNBUFFERED_PARTITIONS``.
    """
    spark = rows.sparkSession
    num_partitions = -(
        -row_count
        * (width or len(rows.columns))
        * _BYTES_PER_COLUMN
        // task_bytes(spark)
    )
    if num_partitions <= 1:
        return 1
    max_partitions = max(shuffle_partitions(rows), _UNBUFFERED_PARTITIONS)
    return min(
        max(num_partitions, spark.sparkContext.defaultParallelism), max_partitions
    )


def estimate_hash_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for :func:`measured` rows so each hash table fits in a task."""
    return max(
        1,
        -(
            -_estimated_bytes(rows)
            * _HASH_EXPANSION_FACTOR
            // task_bytes(rows.sparkSession)
        ),
    )


def distinct_ids(rows: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null IDs of a high-cardinality column, bounding per-task memory."""
    ids_df = measured(rows.select(column).dropna())
    return repartition_by_size(
        ids_df, estimate_row_count(ids_df), column, width=_HASH_EXPANSION_FACTOR
    ).distinct()


def repartition_with_salt(rows: DataFrame, key: Sequence[str], width: int) -> DataFrame:
    """Prepare ``rows`` for grouping by a high-cardinality ``key`` and a new ``salt`` column.

    Map-side aggregation on such a key would hold a task's entire input in memory, so large inputs
    are first sampled and passed to :func:`repartition_by_size`. The salt is null except for hot
    keys, which are split into several groups that the caller must merge.
    """
    unsalted_df = rows.withColumn("salt", lit(None).cast("int"))
    if input_bytes(rows) <= task_bytes(rows.sparkSession):
        return unsalted_df
    hot_key_threshold = hot_key_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold)
    hot_key_counts = dict(
        rows.sample(fraction=fraction, seed=0)
        .select(xxhash64(*key).alias("hash"))
        .rollup("hash")
        .count()
        .where(isnull("hash") | (col("count") >= hot_key_threshold * fraction))
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS + 1)
    )
    row_count = round(hot_key_counts.pop(None, 0) / fraction)
    if not hot_key_counts:
        # Omit the constant salt, or Spark would not reuse this partitioning and would shuffle again.
        return repartition_by_size(unsalted_df, row_count, *key, width=width)
    salt = when(xxhash64(*key).isin(list(hot_key_counts)), spark_partition_id())
    return repartition_by_size(
        rows.withColumn("salt", salt), row_count, *key, "salt", width=width
    )


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, e.g. table or job names."""
    return sorted(value for (value,) in rows.select(column).distinct().collect())


def hot_keys(rows: DataFrame, keys: Sequence[Sequence[str]]) -> list[list[int]]:
    """Return the ``xxhash64`` hashes of the hot keys in ``rows`` for each list of key columns.

    All lists share one sampling pass over the key columns. The result only affects partitioning,
    never a job's output. Each list is limited to its 1,000 most frequent keys; any other key has
    under 0.1% of the rows and is left for adaptive query execution to split.
    """
    hot_hashes: list[list[int]] = [[] for _ in keys]
    if not keys or fits_one_task(rows):
        return hot_hashes
    hot_key_threshold = hot_key_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold)
    hot_key_counts = (
        rows.select(array(*[xxhash64(*columns) for columns in keys]).alias("hashes"))
        .sample(fraction=fraction, seed=0)
        .select(posexplode("hashes").alias("position", "hash"))
        .groupBy("position", "hash")
        .count()
        .where(col("count") >= hot_key_threshold * fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS * len(keys))
    )
    for position, hash_value, _ in hot_key_counts:
        hot_hashes[position].append(hash_value)
    return [hashes[:_MAX_HOT_KEYS] for hashes in hot_hashes]


def key_hash(key_fields: Iterable[StructField]) -> Column:
    """Hash the key columns, including nulls, after casting them to the given field types."""
    return xxhash64(
        *[
            col(field.name).try_cast(field.dataType.simpleString())
            for field in key_fields
        ]
    )


def hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


def task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES, str(DEFAULT_TASK_BYTES)))


def optimized_plan(rows: DataFrame) -> JavaObject:
    return rows._jdf.queryExecution().optimizedPlan()


def _estimated_bytes(rows: DataFrame) -> int:
    return _plan_size_bytes(optimized_plan(rows))


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
