"""Skew-resistant joins that prefilter their inputs to reduce shuffle volume."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from coachyard.operators.bloom import build_bloom_predicate
from coachyard.operators.key_ranges import build_key_range_filter, should_prune_scan
from coachyard.operators.sizing import (
    estimate_hash_partitions,
    is_broadcastable,
    measured,
    shuffle_partitions,
)
from coachyard.operators.statistics import LOOKUP_KEY_PREFIX, find_hot_join_keys
from coachyard.scratch import materialize


@dataclass(frozen=True)
class Lookup:
    """Join specification for a lookup table with one or a few rows per join key.

    The ``on`` columns must exist on both sides. ``how`` is ``left``, ``inner``, ``left_semi`` or
    ``left_anti``. Set ``multiplies`` if the table may have many rows per key.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    nulls_match: bool = False
    multiplies: bool = False


class KeySet:
    """A set of key values used to filter large tables, with null-safe matching.

    Sets within the broadcast threshold are broadcast. Larger sets use a Bloom filter, which drops
    nearly all non-matching rows at scan time, so shuffle volume scales with the keys rather than
    the table. The whole table is shuffled only if the keys exceed the Bloom filter's size limit.

    In all cases, scans of large tables skip pages outside the key ranges.
    """

    def __init__(self, df: DataFrame):
        self.keys = df if is_broadcastable(df) else materialize(df.distinct())

    @cached_property
    def _bloom(self) -> Column | None:
        return build_bloom_predicate(self.keys)

    @cached_property
    def _ranges(self) -> Column:
        return build_key_range_filter(self.keys)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` by these keys without a shuffle. May return false positives."""
        if should_prune_scan(df):
            df = df.where(self._ranges)
        if is_broadcastable(self.keys):
            return self._semi_join(df)
        return df if self._bloom is None else df.where(self._bloom)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows of ``df`` that match these keys."""
        candidates_df = self.candidates(df)
        return (
            candidates_df
            if is_broadcastable(self.keys)
            else self._semi_join(candidates_df)
        )

    def _semi_join(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.keys, self.keys.columns, "left_semi", nulls_match=True)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` with a single lookup table; see :func:`lookup_all`."""
    return lookup_all(df, [Lookup(lookup_df, _as_column_list(on), how, nulls_match)])


def lookup_all(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Join ``df`` with each lookup table in order. All join keys must be columns of ``df``.

    Tables within the broadcast threshold are left for Spark to broadcast. For larger tables, rows
    with a hot key (including null) are salted across all shuffle partitions, and only the lookup
    rows for those keys are replicated.
    """
    shuffle_indices = [
        index for index, spec in enumerate(lookups) if not is_broadcastable(spec.table)
    ]
    hot_hashes = find_hot_join_keys(
        df, [lookups[index].on for index in shuffle_indices]
    )
    hot_hashes_by_index = dict(zip(shuffle_indices, hot_hashes, strict=True))
    for index, spec in enumerate(lookups):
        df = _join_lookup(df, spec, hot_hashes_by_index.get(index, []))
    return df


def lookup_unsorted(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Like :func:`lookup`, but use a hash join to bound per-task memory.

    By default, Spark sorts both sides in tasks sized by compressed bytes. Here ``df`` is streamed
    and ``lookup_df`` is the build side, either broadcast or partitioned according to its own size.
    """
    spec = Lookup(measured(lookup_df), _as_column_list(on), how)
    if is_broadcastable(spec.table):
        return _join_lookup(df, replace(spec, table=spec.table.hint("broadcast")), [])
    num_partitions = max(
        estimate_hash_partitions(spec.table),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return _join_lookup(df, spec, find_hot_join_keys(df, [spec.on])[0], num_partitions)


def lookup_selective(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Like :func:`lookup_all`, but keep only rows that match at least one lookup table.

    Intended for joins where few rows match. Each table's last column must be non-null. Large scans
    are pruned by key range. If any join needs a shuffle, Bloom filters first drop nearly all
    remaining unmatched rows.
    """
    if should_prune_scan(df):
        range_filters = [
            build_key_range_filter(spec.table.select(*spec.on)) for spec in lookups
        ]
        df = df.where(reduce(operator.or_, range_filters))
    if not all(is_broadcastable(spec.table) for spec in lookups):
        bloom_predicates = [
            build_bloom_predicate(spec.table.select(*spec.on)) for spec in lookups
        ]
        if all(predicate is not None for predicate in bloom_predicates):
            df = df.where(reduce(operator.or_, bloom_predicates))
    match_condition = " OR ".join(
        f"{spec.table.columns[-1]} IS NOT NULL" for spec in lookups
    )
    return lookup_all(df, lookups).where(match_condition)


def skew_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner join two DataFrames, either of which may be skewed on the join key.

    For keys that are hot on the right, the sides are swapped so that the right side is salted.
    """

    def as_lookup(df: DataFrame) -> Lookup:
        return Lookup(df, [on], "inner", multiplies=True)

    hot_hashes = [] if is_broadcastable(right) else find_hot_join_keys(right, [[on]])[0]
    if not hot_hashes:
        return lookup_all(left, [as_lookup(right)])
    is_hot = xxhash64(col(on).cast(right.schema[on].dataType)).isin(hot_hashes)
    non_hot_df = lookup_all(left.where(~is_hot), [as_lookup(right.where(~is_hot))])
    return non_hot_df.unionByName(
        _join_lookup(right.where(is_hot), as_lookup(left.where(is_hot)), hot_hashes)
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` by the keys in ``keys_df``, allowing false positives; see :class:`KeySet`.

    Spark cannot broadcast the preserved side of an outer or anti join. Without prefiltering,
    joining a few new rows would shuffle the entire stored table.
    """
    if is_broadcastable(df):
        return df
    return KeySet(keys_df.select(*_as_column_list(key)).dropna()).candidates(df)


def filter_new_keys(
    df: DataFrame, existing_df: DataFrame | None, key: str | Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``existing_df``, which may be much larger or ``None``."""
    if existing_df is None:
        return df
    keys_df = prefilter_by_keys(existing_df.select(*_as_column_list(key)), df, key)
    return lookup(
        df,
        keys_df if is_broadcastable(keys_df) else keys_df.distinct(),
        key,
        "left_anti",
    )


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _join_lookup(
    df: DataFrame,
    spec: Lookup,
    hot_hashes: Sequence[int],
    hash_partitions: int | None = None,
) -> DataFrame:
    key_aliases = {
        name: f"{'_other_' if spec.multiplies else LOOKUP_KEY_PREFIX}{name}"
        for name in spec.on
    }
    lookup_df = spec.table.withColumnsRenamed(key_aliases)
    equality_op = "<=>" if spec.nulls_match else "="
    conditions = [f"{name} {equality_op} {key_aliases[name]}" for name in spec.on]
    if hot_hashes:
        num_salts = shuffle_partitions(df)
        hashes_sql = ", ".join(f"{value}L" for value in hot_hashes)
        dtypes = dict(df.dtypes)
        left_key_sql = ", ".join(spec.on)
        right_key_sql = ", ".join(
            f"CAST({key_aliases[name]} AS {dtypes[name]})" for name in spec.on
        )
        bucket_sql = f"pmod({_row_hash_sql(df, spec.on)}, {num_salts})"
        salt_sql = f"IF(xxhash64({left_key_sql}) IN ({hashes_sql}), {bucket_sql}, 0)"
        max_salt_sql = (
            f"IF(xxhash64({right_key_sql}) IN ({hashes_sql}), {num_salts - 1}, 0)"
        )
        df = df.withColumn("_salt", expr(salt_sql))
        lookup_df = lookup_df.withColumn(
            "_table_salt", expr(f"explode(sequence(0, {max_salt_sql}))")
        )
        conditions.append("_salt = _table_salt")
    if hash_partitions:
        left_salt, right_salt = (["_salt"], ["_table_salt"]) if hot_hashes else ([], [])
        df = df.repartition(hash_partitions, *spec.on, *left_salt)
        lookup_df = lookup_df.repartition(
            hash_partitions, *key_aliases.values(), *right_salt
        ).hint("shuffle_hash")
    joined_df = df.join(lookup_df, expr(" AND ".join(conditions)), spec.how)
    return joined_df.drop(*key_aliases.values(), "_salt", "_table_salt")


def _row_hash_sql(df: DataFrame, key: Sequence[str]) -> str:
    """Build a SQL hash for salting from the first two non-key ID columns, avoiding wide columns.

    The partition ID is included to spread rows that have no ID. A retried task has the same
    partition ID and the same rows, so it produces the same salts.
    """
    id_columns = [
        name for name, dtype in df.dtypes if dtype == "bigint" and name not in key
    ]
    return f"hash({', '.join(['spark_partition_id()', *id_columns[:2]])})"
