"""Statement-level validation of a change feed against table guards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, min_by, when

from coachyard.catalog.guards import Guard
from coachyard.operators.joins import lookup
from coachyard.operators.mutations import deduplicate
from coachyard.operators.replay import build_change_images
from coachyard.operators.sizing import measured
from coachyard.operators.validation import any_sql

STATEMENT_KEY = ("statement_id", "target_table")
# Rejection reason for a row that passes all guards but violates a constraint.
CONSTRAINT = "constraint"


def offence(guards: Sequence[Guard]) -> Column:
    """Return the reason of the first guard that a change row violates, or null if it passes all."""
    violation_reasons = [
        when(
            expr(f"target_table = '{guard.table.name}' AND {guard.offence}"),
            guard.reason,
        )
        for guard in guards
        if guard.offence
    ]
    return coalesce(*violation_reasons, lit(None).cast("string"))


def message(guards: Sequence[Guard]) -> Column:
    """Return the guard's message for a statement that it rejected or that has ``prices_kept``."""
    guard_triggered = expr(f"reason <> '{CONSTRAINT}' OR prices_kept > 0")
    messages = [
        when(guard_triggered & (col("target_table") == guard.table.name), guard.message)
        for guard in guards
        if guard.message
    ]
    return coalesce(*messages, lit(None).cast("string"))


def add_rejection_reasons(changes: DataFrame) -> DataFrame:
    """Add each statement's rejection ``reason`` to its rows, giving guard violations precedence."""
    rejected_statements = (
        changes.where(isnotnull("offence"))
        .groupBy(*STATEMENT_KEY)
        .agg(min_by("offence", col("offence") == CONSTRAINT).alias("reason"))
    )
    return lookup(changes, measured(rejected_statements), STATEMENT_KEY)


def validate_statements(changes: DataFrame, guards: Sequence[Guard]) -> DataFrame:
    """Return deduplicated changes with their statement's rejection ``reason``, null if accepted."""
    validated_changes = add_rejection_reasons(
        changes.withColumn("offence", offence(guards))
    )
    return deduplicate(validated_changes, "change_id")


def build_accepted_images(
    target_df: DataFrame, validated_changes: DataFrame, guard: Guard
) -> DataFrame:
    """Build before and after images for the accepted changes to the guard's table.

    ``overruled`` flags updates that tried to modify a frozen column. Nulls are compared as -1.
    """
    accepted_changes = validated_changes.where(
        f"target_table = '{guard.table.name}' AND reason IS NULL"
    )
    modifies_frozen_sql = any_sql(
        f"coalesce(sent.{name}, -1) <> coalesce(after.{name}, -1)"
        for name in guard.frozen
    )
    images = build_change_images(target_df, accepted_changes, guard.table, guard.frozen)
    return images.withColumn("overruled", expr(modifies_frozen_sql)).drop("sent")
