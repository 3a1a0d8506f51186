"""Change journal that makes job results independent of a feed's batching and arrival order.

``change_log`` stores every change a guard has validated, along with its before-image. A new batch
is validated together with the logged rows of the same statements. If it contains a late-arriving
change, or causes an applied statement to be rejected, the affected keys are rolled back to that
point and replayed. No other part of the log is shuffled. The log is bucketed by statement key and
sorted by row key, so a lookup on either scans only part of it.

``statement_verdicts`` aggregates the log, and ``rejected_changes`` stores the full rows of rejected
statements. All three have a ``guard`` column, so one guard's rejections do not affect another.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, size, when

from coachyard.catalog.feeds import MUTABLE_TABLES, ROW_CHANGES
from coachyard.catalog.guards import Guard
from coachyard.catalog.table import Table
from coachyard.operators.guarding import (
    CONSTRAINT,
    STATEMENT_KEY,
    build_accepted_images,
    message,
    offence,
    add_rejection_reasons,
)
from coachyard.operators.joins import lookup, filter_new_keys
from coachyard.operators.mutations import apply_patch, union_all, deduplicate
from coachyard.operators.replay import CHANGE_ORDER, build_net_patch
from coachyard.scratch import materialize, materialize_bulk
from coachyard.session import map_concurrently
from coachyard.sources.tables import Tables
from coachyard.sources.warehouse import (
    PROGRESS_METADATA,
    Replace,
    Upsert,
    Warehouse,
    Write,
)

CHANGE_LOG = "change_log"
STATEMENT_VERDICTS = "statement_verdicts"
REJECTED_CHANGES = "rejected_changes"

CHANGED_ROW_KEY = ("row_id", "target_table")

_VALIDATED_COLUMNS = [
    "guard",
    *ROW_CHANGES.columns,
    "row_id",
    "broken_rules",
    "offence",
    "reason",
]
# change_id determines the statement and row keys. Including them allows log lookups by either one.
_LOG_KEY = ["guard", "change_id", *STATEMENT_KEY, "row_id"]
_REPLACED_TABLE_NAMES = {
    table.name: f"replaced_{table.name}" for table in MUTABLE_TABLES
}
_CHANGE_ORDER_SQL = f"struct({', '.join(CHANGE_ORDER)})"
_VERDICT_AGGREGATES = (
    "bool_and(reason IS NULL) AS accepted",
    "min(reason) AS reason",
    "count(*) AS rows_sent",
    "count(offence) AS bad_rows",
    "sort_array(array_distinct(flatten(collect_set(broken_rules)))) AS broken_rules",
    "count_if(op = 'I') AS inserts",
    "count_if(op = 'U') AS updates",
    "count_if(op = 'D') AS deletes",
    "count_if(applied) AS rows_applied",
    "count_if(overruled) AS prices_kept",
)


class FeedConflict(RuntimeError):
    """Two jobs would apply the same changes to one stored table under different rules."""


@dataclass(frozen=True)
class ChangeLog:
    """Reader for the changes already validated by the given guards."""

    warehouse: Warehouse
    guards: Sequence[Guard]

    def sharing(self, key_columns: Sequence[str], df: DataFrame) -> DataFrame:
        """Return logged changes that match ``df`` on ``STATEMENT_KEY`` or ``CHANGED_ROW_KEY``."""
        return read_journal_for_guards(
            self.warehouse, CHANGE_LOG, self.guards, df.select(*key_columns)
        )


# Adds `broken_rules` to new changes, and to logged changes that violate more rules because of them.
# Also returns the writes that persist the validator's state.
ConstraintValidator = Callable[
    [DataFrame, ChangeLog | None], tuple[DataFrame, Mapping[str, Write]]
]


@dataclass
class StagedChanges:
    """The uncommitted result of a batch. A job can add its own writes before committing.

    ``judged`` holds the new and replayed changes. Its ``applied`` flag and before-images still have
    their logged values, and are null for new changes. For each mutable table, ``images`` holds the
    changes that now apply, ``patches`` the changed rows and ``results`` the updated table.
    """

    warehouse: Warehouse
    judged: DataFrame
    marks: dict[str, str]
    images: dict[str, DataFrame] = field(default_factory=dict)
    patches: dict[str, DataFrame] = field(default_factory=dict)
    results: dict[str, DataFrame] = field(default_factory=dict)
    writes: dict[str, Write] = field(default_factory=dict)

    def commit(self, **writes: Write) -> None:
        self.warehouse.commit(self.writes | writes, self.marks)


def feed_mark(table: str) -> str:
    """Return the key of the warehouse mark that records a table's change feed rules."""
    return f"feed_rules/{table}"


def claim_feed(warehouse: Warehouse, table: str, rules: str) -> dict[str, str]:
    """Return the mark to commit with changes to ``table``. Raise if it already uses other rules."""
    if (current_rules := warehouse.marks.get(feed_mark(table))) not in (None, rules):
        raise FeedConflict(
            f"{table} in {warehouse.folder} takes its changes under '{current_rules}', so '{rules}'"
            " cannot apply them too; use another warehouse, or load the tables again"
        )
    return {feed_mark(table): rules}


def read_journal_for_guards(
    warehouse: Warehouse,
    table_name: str,
    guards: Sequence[Guard],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Read a journal table, filtered to the given guards."""
    return warehouse.read(table_name, keys).where(col("guard") == _guard_name(guards))


def _skip_constraints(
    new: DataFrame, log: ChangeLog | None
) -> tuple[DataFrame, Mapping[str, Write]]:
    return new.withColumn("broken_rules", array().cast("array<int>")), {}


def stage_changes(
    tables: Tables,
    warehouse: Warehouse,
    guards: Sequence[Guard],
    changes: DataFrame | None = None,
    validate_constraints: ConstraintValidator = _skip_constraints,
) -> StagedChanges:
    """Validate and apply ``changes`` (default: the whole feed) without committing them.

    If a table exists in the warehouse, changes apply to that version and only changed rows are
    written. Otherwise they apply to the source table, which is written in full.
    ``validate_constraints`` checks the same changes as the guards do.
    """
    writable_guards = [guard for guard in guards if not guard.read_only]
    marks = {}
    for guard in writable_guards:
        marks |= claim_feed(warehouse, guard.table.name, guard.name)
    if changes is None:
        changes = tables.changes_to(*[guard.table for guard in guards])
    changes = changes.withColumn("guard", _guard_name(guards))
    log = ChangeLog(warehouse, guards) if CHANGE_LOG in warehouse else None
    checked, state_writes = validate_constraints(
        changes if log is None else _filter_unlogged_changes(changes, log), log
    )
    constraint_violation = when(size("broken_rules") > 0, CONSTRAINT)
    checked = checked.withColumn(
        "offence", coalesce(offence(guards), constraint_violation)
    )
    if log is None:
        validated = deduplicate(add_rejection_reasons(checked), "change_id")
    else:
        validated = _with_later_changes(_revise_verdicts(checked, log), log)
    staged = StagedChanges(
        warehouse, materialize_bulk(validated), marks, writes=dict(state_writes)
    )
    current_tables = tables.updated_by(warehouse)

    def stage_table(guard: Guard) -> None:
        table = guard.table
        existing = current_tables[guard.table.name]
        if log is None:
            images = materialize(build_accepted_images(existing, staged.judged, guard))
            patch = build_net_patch(images, table)
        else:
            keys = staged.judged.where(col("target_table") == table.name).select(
                *table.key
            )
            images, patch = _replay_changes(
                materialize(current_tables.among(table.name, keys)), staged, guard
            )
        result = apply_patch(existing, patch, table.key)
        staged.images[table.name], staged.patches[table.name] = images, patch
        staged.results[table.name] = result
        staged.writes[table.name] = (
            Upsert(patch, table.key) if table.name in warehouse else Replace(result)
        )

    map_concurrently(tables.spark, stage_table, writable_guards)
    staged.writes |= _build_journal_writes(staged, log, guards)
    return staged


def _guard_name(guards: Sequence[Guard]) -> Column:
    when_clauses = " ".join(
        f"WHEN '{guard.table.name}' THEN '{guard.name}'" for guard in guards
    )
    return expr(f"CASE target_table {when_clauses} END")


def _filter_unlogged_changes(changes: DataFrame, log: ChangeLog) -> DataFrame:
    logged_ids = materialize(log.sharing(STATEMENT_KEY, changes).select("change_id"))
    new_changes = lookup(changes, logged_ids, "change_id", "left_anti")
    return materialize_bulk(deduplicate(new_changes, "change_id"))


def _revise_verdicts(checked: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the checked changes and any logged changes whose rejection reason they alter.

    Existing violations are never cleared.
    """
    checked = materialize_bulk(
        checked.drop("reason").withColumn("is_tested", lit(True))
    )
    logged_changes = log.sharing(STATEMENT_KEY, checked).join(
        checked, "change_id", "left_anti"
    )
    previous = logged_changes.withColumnRenamed("reason", "logged_reason")
    statements = materialize_bulk(
        checked.unionByName(previous, allowMissingColumns=True)
    )
    revised = add_rejection_reasons(statements).where(
        "is_tested OR NOT reason <=> logged_reason"
    )
    return revised.select(*logged_changes.columns)


def _with_later_changes(revised: DataFrame, log: ChangeLog) -> DataFrame:
    """Add later accepted changes from the log for keys where a change may be applied or reverted."""
    replay_start = materialize(
        revised.where("row_id IS NOT NULL AND (reason IS NULL OR applied)")
        .groupBy(*CHANGED_ROW_KEY)
        .agg(expr(f"min({_CHANGE_ORDER_SQL}) AS since"))
    )
    accepted = log.sharing(CHANGED_ROW_KEY, replay_start).where("reason IS NULL")
    later_changes = lookup(accepted, replay_start, CHANGED_ROW_KEY, "inner").where(
        f"{_CHANGE_ORDER_SQL} > since"
    )
    return revised.unionByName(
        later_changes.join(revised, "change_id", "left_anti").drop("since")
    )


def _replay_changes(
    existing: DataFrame, staged: StagedChanges, guard: Guard
) -> tuple[DataFrame, DataFrame]:
    """Replay staged changes, rolling back any already applied, and return the row images and patch.

    A row that another job has deleted since its last change stays deleted.
    """
    table = guard.table
    key = guard.table.id_column
    validated = staged.judged
    rollback_images = materialize(
        validated.where(f"target_table = '{table.name}' AND applied")
        .groupBy(key)
        .agg(
            expr(
                f"min_by({_REPLACED_TABLE_NAMES[table.name]}, {_CHANGE_ORDER_SQL}) AS after"
            ),
            expr(f"max_by(op, {_CHANGE_ORDER_SQL}) <> 'D' AS left_present"),
        )
        .selectExpr("*", "CAST(NULL AS timestamp_ntz) AS changed_at", "0L AS change_id")
    )
    deleted_keys = filter_new_keys(
        rollback_images.where("left_present").select(key), existing, key
    )
    rolled_back = apply_patch(
        existing, build_net_patch(rollback_images, table), table.key
    )
    images = materialize(build_accepted_images(rolled_back, validated, guard))
    patch = build_net_patch(
        images.unionByName(rollback_images, allowMissingColumns=True), table
    )
    return images, materialize(patch.join(deleted_keys, key, "left_anti"))


def _build_journal_writes(
    staged: StagedChanges, log: ChangeLog | None, guards: Sequence[Guard]
) -> dict[str, Write]:
    validated = staged.judged.select(*_VALIDATED_COLUMNS)
    entries = statement_entries = _build_log_entries(validated, staged.images)
    if log is not None:
        logged_changes = log.sharing(STATEMENT_KEY, validated)
        statement_entries = entries.unionByName(
            logged_changes.join(validated, "change_id", "left_anti")
        )
    verdict_key = ["guard", *STATEMENT_KEY]
    change_key = ["guard", "change_id"]
    verdicts = statement_entries.groupBy(*verdict_key).agg(
        *map(expr, _VERDICT_AGGREGATES)
    )
    return {
        CHANGE_LOG: Upsert(
            entries,
            _LOG_KEY,
            properties=PROGRESS_METADATA,
            bucket_by=STATEMENT_KEY,
            sort_by=CHANGED_ROW_KEY,
        ),
        STATEMENT_VERDICTS: Upsert(
            verdicts.withColumn("message", message(guards)),
            verdict_key,
            properties=PROGRESS_METADATA,
        ),
        REJECTED_CHANGES: Upsert(
            validated.where("reason IS NOT NULL"),
            change_key,
            properties=PROGRESS_METADATA,
        ),
    }


def _build_log_entries(validated: DataFrame, images: dict[str, DataFrame]) -> DataFrame:
    def build_before_columns(table_name: str | None) -> list[str]:
        def build_before_sql(table: Table) -> str:
            return (
                "before"
                if table.name == table_name
                else f"CAST(NULL AS struct<{table.ddl}>)"
            )

        return [
            f"{build_before_sql(table)} AS {_REPLACED_TABLE_NAMES[table.name]}"
            for table in MUTABLE_TABLES
        ]

    if not images:
        return validated.selectExpr(
            "*", "FALSE AS applied", "FALSE AS overruled", *build_before_columns(None)
        )
    applied = union_all(
        df.selectExpr(
            "change_id",
            "TRUE AS applied",
            "overruled",
            *build_before_columns(table_name),
        )
        for table_name, df in images.items()
    )
    return validated.join(applied, "change_id", "left").fillna(
        False, ["applied", "overruled"]
    )
