"""Replay of a CDC feed (inserts, updates and deletes) against a table, for all keys in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from coachyard.catalog.table import Table
from coachyard.operators.joins import KeySet
from coachyard.operators.mutations import REMOVED, get_latest_rows
from coachyard.operators.ordered import OrderedGroups

CHANGE_ORDER = ("changed_at", "change_id")
CHANGE_METADATA_COLUMNS = ("change_id", "statement_id", "op", "changed_at", "username")


def build_change_images(
    existing_df: DataFrame,
    changes_df: DataFrame,
    table: Table,
    immutable_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the changes that take effect, with their ``before`` and ``after`` row images.

    Changes must be deduplicated and are applied in ``CHANGE_ORDER``. ``I`` inserts a missing key,
    ``U`` replaces an existing row and ``D`` deletes one; anything else is a no-op. Updates preserve
    ``immutable_columns``, so ``after`` can differ from the payload in ``sent``.

    Changes need not be processed sequentially. A key exists after any insert and is absent after
    any delete, even if that change was a no-op. One running window can therefore determine which
    changes apply, and a second finds the rows they replace.
    """
    key = table.id_column
    row_sql = f"struct({', '.join(table.columns)})"
    events_df = changes_df.where(
        f"{key} IS NOT NULL AND op IN ('I', 'U', 'D')"
    ).selectExpr(
        *CHANGE_METADATA_COLUMNS, key, f"IF(op = 'D', NULL, {row_sql}) AS sent"
    )
    # Treat existing rows as inserts with a null timestamp, so they sort before all real changes.
    affected_df = KeySet(events_df.select(key)).matching(existing_df)
    initial_df = affected_df.selectExpr(key, "'I' AS op", f"{row_sql} AS sent")
    previous_exprs = {"before": col("sent")}
    if immutable_columns:
        previous_exprs["_original"] = expr(
            f"IF(op = 'I', struct({', '.join(f'sent.{name}' for name in immutable_columns)}), NULL)"
        )
    timeline_df = events_df.unionByName(initial_df, allowMissingColumns=True)
    applied_df = (
        OrderedGroups.of(timeline_df, [key], CHANGE_ORDER, gauge=events_df)
        .with_previous(_present=expr("IF(op = 'U', NULL, op = 'I')"))
        .where(expr("(op = 'I') <> coalesce(_present, FALSE)"))
        .with_previous(**previous_exprs)
        .rows.where("change_id IS NOT NULL")
    )
    before, after = col("before"), col("sent")
    for name in immutable_columns:
        before = before.withField(name, col(f"_original.{name}"))
        after = after.withField(
            name, expr(f"IF(op = 'I', sent.{name}, _original.{name})")
        )
    return applied_df.select(
        *CHANGE_METADATA_COLUMNS,
        key,
        "sent",
        when(col("op") != "I", before).alias("before"),
        after.alias("after"),
    )


def build_net_patch(images_df: DataFrame, table: Table) -> DataFrame:
    """Collapse change images into a patch with the latest row or a tombstone per changed key."""
    key = table.id_column
    latest_df = get_latest_rows(
        images_df.select(key, *CHANGE_ORDER, "after"), [key], CHANGE_ORDER
    )
    columns = [name if name == key else f"after.{name}" for name in table.columns]
    return latest_df.selectExpr(*columns, f"after IS NULL AS {REMOVED}")


def build_row_versions(
    existing_df: DataFrame, images_df: DataFrame, table: Table
) -> DataFrame:
    """Build SCD Type 2 history: every row version, numbered from 1, with its validity period.

    ``valid_from`` is null for pre-existing rows, and ``valid_to`` is null for current rows.
    Unchanged rows pass through without being sorted.
    """
    key = table.id_column
    changed_keys_df = images_df.select(key).distinct()
    initial_df = existing_df.selectExpr(
        key, f"struct({', '.join(table.columns)}) AS after"
    )
    timeline_df = images_df.select(key, *CHANGE_ORDER, "after").unionByName(
        initial_df.join(changed_keys_df, key, "left_semi"), allowMissingColumns=True
    )
    changed_df = (
        OrderedGroups.of(timeline_df, [key], CHANGE_ORDER, gauge=images_df)
        .with_next(valid_to=col("changed_at"))
        .where(isnotnull("after"))
        .with_position("version_no")
        .rows
    )
    unchanged_df = initial_df.join(changed_keys_df, key, "left_anti").withColumn(
        "version_no", lit(1)
    )
    return changed_df.unionByName(unchanged_df, allowMissingColumns=True).selectExpr(
        key,
        "CAST(version_no AS int) AS version_no",
        "changed_at AS valid_from",
        "valid_to",
        *[f"after.{name}" for name in table.columns if name != key],
    )
