"""Range predicates built from a set of IDs, so that Parquet can skip row groups and pages.

A join or Bloom filter drops a row only after reading it. Range predicates are pushed down to the
scan, so most of a table is never read if it is roughly sorted by ID, as when IDs are assigned on
arrival. Like Bloom filters, they allow false positives and must be followed by an exact join.
"""

from __future__ import annotations

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from coachyard.operators.sizing import input_bytes

# Session config: scans up to this size are not pruned, as computing the ranges would cost more.
SKIP_SCAN_BYTES = "spark.coachyard.skipScanBytes"
DEFAULT_SKIP_SCAN_BYTES = 128 << 20
MAX_RANGES = 64

_MAX_CELLS = 4096
_ID_TYPES = ("int", "bigint")


def should_prune_scan(df: DataFrame) -> bool:
    threshold = df.sparkSession.conf.get(SKIP_SCAN_BYTES, str(DEFAULT_SKIP_SCAN_BYTES))
    return input_bytes(df) > int(threshold)


def build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a range predicate covering all keys, including nulls. Only integer columns are used."""
    predicates = [
        f"({_ranges_sql(keys_df, name)})"
        for name, dtype in keys_df.dtypes
        if dtype in _ID_TYPES
    ]
    return expr(" AND ".join(predicates) or "TRUE")


def covering_ranges(
    intervals: list[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge disjoint intervals into at most ``max_ranges`` ranges, splitting at the widest gaps."""
    intervals = sorted(intervals)
    splits = nlargest(
        max_ranges - 1,
        range(1, len(intervals)),
        lambda i: intervals[i][0] - intervals[i - 1][1],
    )
    bounds = sorted({0, *splits, len(intervals)})
    return [
        (intervals[start][0], intervals[end - 1][1]) for start, end in pairwise(bounds)
    ]


def _ranges_sql(keys_df: DataFrame, column: str) -> str:
    buckets = _get_bucket_bounds(keys_df, column)
    intervals = [bucket for bucket in buckets if bucket[0] is not None]
    ranges = covering_ranges(intervals, MAX_RANGES)
    predicates = [f"{column} >= {low}L AND {column} <= {high}L" for low, high in ranges]
    if len(intervals) < len(buckets):
        predicates.append(f"{column} IS NULL")
    return " OR ".join(predicates) or "FALSE"


def _get_bucket_bounds(keys_df: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return each bucket's min and max ID, widening buckets until at most ``_MAX_CELLS`` remain."""
    for bits in range(0, 64, 8):
        grouped = keys_df.groupBy(shiftright(col(column).cast("bigint"), bits))
        buckets = grouped.agg(F.min(column), F.max(column)).take(_MAX_CELLS + 1)
        if len(buckets) <= _MAX_CELLS:
            break
    return [(low, high) for _, low, high in buckets]
