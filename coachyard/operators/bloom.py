"""Predicates based on Spark's built-in Bloom filter, for key sets too large to broadcast.

Spark injects a runtime Bloom filter into a join only if the keys come from a small, filtered scan.
Change keys are materialized and can be numerous, so this module calls the same two internal
expressions directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from coachyard.operators.sizing import estimate_row_count, key_hash

_BLOOM_CONF_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"
# The false positive rate is about 1 in 2,000 at 16 bits per key, and 1 in 7 at 4 bits per key.
_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 4
# Minimum filter capacity. Key sets estimated to fit within it do not need an exact count.
_SMALL_KEY_COUNT = 100_000
# Limit build parallelism because each task emits a full-size partial filter.
_NUM_BUILD_TASKS = 16


def build_bloom_predicate(keys: DataFrame) -> Column | None:
    """Build a predicate matching every row whose key is in ``keys``, with a few false positives.

    Matching is null-safe. The filter size is capped by Spark's ``maxNumBits`` and ``maxNumItems``
    settings. Returns None if there are too many keys for those limits.
    """
    spark = keys.sparkSession
    num_items = (
        _SMALL_KEY_COUNT
        if estimate_row_count(keys) <= _SMALL_KEY_COUNT
        else max(keys.count(), _SMALL_KEY_COUNT)
    )
    num_bits = min(
        num_items * _BITS_PER_KEY,
        int(spark.conf.get(f"{_BLOOM_CONF_PREFIX}.maxNumBits")),
    )
    if num_bits < num_items * _MIN_BITS_PER_KEY or num_items > int(
        spark.conf.get(f"{_BLOOM_CONF_PREFIX}.maxNumItems")
    ):
        return None
    jvm_sql = spark._jvm.org.apache.spark.sql
    hashed_key = key_hash(keys.schema)
    agg_args = [hashed_key, lit(num_items).cast("long"), lit(num_bits).cast("long")]
    bloom_agg = jvm_sql.api.python.PythonSQLUtils.internalFn(
        "bloom_filter_agg",
        spark._jvm.PythonUtils.toSeq([column._jc for column in agg_args]),
    )
    bloom_filter = (
        keys.coalesce(_NUM_BUILD_TASKS).agg(Column(bloom_agg).alias("bloom")).scalar()
    )
    expression_utils = jvm_sql.classic.ExpressionUtils
    might_contain = jvm_sql.catalyst.expressions.BloomFilterMightContain(
        expression_utils.expression(bloom_filter._jc),
        expression_utils.expression(hashed_key._jc),
    )
    return Column(expression_utils.column(might_contain))
