"""Column-level audit entries built from the before and after images of applied changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnotnull, lit, when

from coachyard.catalog.reporting import AUDIT_LOG
from coachyard.catalog.table import Table
from coachyard.operators.identity import last_issued, with_identity
from coachyard.operators.mutations import get_latest_rows
from coachyard.operators.replay import CHANGE_METADATA_COLUMNS
from coachyard.operators.validation import any_sql

AUDIT_TYPES = "IUD"


def has_audited_change(table: Table) -> Column:
    """Return a predicate matching updates with an auditable change in at least one column.

    String comparison is null-safe and ignores case and trailing spaces. Other types count as
    changed only if both values are non-null and differ.
    """
    change_conditions = [
        (
            f"NOT lower(rtrim(before.{field.name})) <=> lower(rtrim(after.{field.name}))"
            if field.type == "string"
            else f"before.{field.name} <> after.{field.name}"
        )
        for field in table.fields
    ]
    return expr(f"op = 'U' AND {any_sql(change_conditions)}")


def explode_by_column(images: DataFrame, table: Table) -> DataFrame:
    """Unpivot each image into ``column_no``, ``column_name`` and old and new values as strings."""
    column_structs = [
        f"struct({column_no} AS column_no, '{name}' AS column_name,"
        f" CAST(before.{name} AS string) AS old_value, CAST(after.{name} AS string) AS new_value)"
        for column_no, name in enumerate(table.columns, start=1)
    ]
    return images.selectExpr("*", f"inline(array({', '.join(column_structs)}))").drop(
        "before", "after"
    )


def build_audit_entries(
    images: DataFrame, table: Table, audit_types: str = AUDIT_TYPES
) -> DataFrame:
    """Build audit entries of the requested ``audit_types`` from change images.

    ``I`` records the after image and ``D`` the before image, so an update produces both. ``U``
    records the two images together, but only if the update has an auditable change.
    """
    conditions = {
        "I": isnotnull("after"),
        "U": has_audited_change(table),
        "D": isnotnull("before"),
    }
    return (
        images.withColumn(
            "audit_type", explode(array(*[when(conditions[t], t) for t in audit_types]))
        )
        .where(isnotnull("audit_type"))
        .withColumn("before", expr("IF(audit_type = 'I', NULL, before)"))
        .withColumn("after", expr("IF(audit_type = 'D', NULL, after)"))
    )


def audit_history(
    images: DataFrame, table: Table, audit_types: str = AUDIT_TYPES
) -> DataFrame:
    """Return one row per audit entry, with change metadata and full before and after images."""
    entries = build_audit_entries(images, table, audit_types)
    return entries.select(
        *CHANGE_METADATA_COLUMNS, table.id_column, "audit_type", "before", "after"
    )


def get_active_entries(history: DataFrame) -> DataFrame:
    """Return the latest ``revision`` of each audit entry, unless that revision is a retraction."""
    latest = get_latest_rows(
        history, ["change_id", "audit_type"], ["revision", "stands"]
    )
    return latest.where("stands").drop("revision", "stands")


def build_audit_rows(
    entries: DataFrame, table: Table, existing_log: DataFrame | None = None
) -> DataFrame:
    """Convert entries to audit log rows, with gapless IDs continuing from ``existing_log``.

    Entries are numbered before being exploded to one row per column, so far fewer rows are sorted.
    """
    entries = entries.withColumn("type_no", expr(f"instr('{AUDIT_TYPES}', audit_type)"))
    order_by = ["changed_at", "statement_id", "type_no", "change_id"]
    offset = expr(f"(entry_no - 1) * {len(table.columns)} + column_no")
    audit_rows = explode_by_column(
        with_identity(entries, "entry_no", order_by), table
    ).withColumns(
        {
            "audit_id": last_issued(existing_log, "audit_id") + offset,
            "table_name": lit(table.name),
            "key_value": col(table.id_column),
            "audit_date": col("changed_at"),
        }
    )
    return audit_rows.select(
        *[col(field.name).cast(field.type) for field in AUDIT_LOG.fields]
    )
