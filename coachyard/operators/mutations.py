"""Inserts, updates and deletes expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, rank, struct, when

from coachyard.operators.ranking import top_per_group

# Tombstone column of a patch: true if the row's key should be deleted.
REMOVED = "_removed"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Spark reanalyses both sides of each union, so a balanced tree is much cheaper than a chain.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where ``condition`` is true. Rows where it is null are unchanged."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def get_updated_rows(
    df: DataFrame,
    updates_df: DataFrame,
    key: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Return rows that match an update by key, with the update's values applied, including nulls.

    ``condition`` optionally filters the matches and can read the update as the struct ``sent``.
    """
    update_columns = [name for name in updates_df.columns if name not in key]
    matched_df = df.join(
        updates_df.select(*key, struct(*update_columns).alias("sent")), list(key)
    )
    if condition is not None:
        matched_df = matched_df.where(condition)
    return matched_df.selectExpr(
        *[f"sent.{c}" if c in update_columns else c for c in df.columns]
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where ``condition`` is true. Rows where it is null are kept."""
    return df.where(~condition.eqNullSafe(True))


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, preserving nulls. Ties must be duplicates."""
    return top_per_group(df, list(key), 1, *map(desc, order_by))


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key. On wide rows this is twice as fast as ``dropDuplicates``."""
    return top_per_group(df, key, 1, key)


def filter_newer_rows(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return rows whose key is absent from ``existing_df`` or that are newer by ``order_by``."""
    version_sql = f"struct({', '.join(order_by)})"
    versions_df = existing_df.selectExpr(
        *[f"{name} AS _held_{name}" for name in key], f"{version_sql} AS _held"
    )
    key_condition = " AND ".join(f"{name} = _held_{name}" for name in key)
    return df.join(
        versions_df, expr(f"{key_condition} AND _held >= {version_sql}"), "left_anti"
    )


def apply_patch(df: DataFrame, patch_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply a patch's upserts and deletes, replacing all rows that match its keys (null-safe)."""
    patch_keys_df = patch_df.selectExpr(*[f"{name} AS _patched_{name}" for name in key])
    key_condition = expr(" AND ".join(f"{name} <=> _patched_{name}" for name in key))
    unchanged_df = df.join(patch_keys_df, key_condition, "left_anti")
    return unchanged_df.unionByName(patch_df.where(~col(REMOVED)).drop(REMOVED))


def combine_patches(patches: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge a sequence of patches, keeping the rows from the latest patch for each key."""
    if len(patches) == 1:
        return patches[0]
    combined_df = union_all(
        patch_df.withColumn("_turn", lit(i)) for i, patch_df in enumerate(patches)
    )
    recency_rank = rank().over(Window.partitionBy(*key).orderBy(desc("_turn")))
    return (
        combined_df.withColumn("_age", recency_rank)
        .where("_age = 1")
        .drop("_turn", "_age")
    )
