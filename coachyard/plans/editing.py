"""Insert, update and delete rows in any stored operational table, enforcing its constraints.

Statements are atomic: if any row violates a rule, the statement raises and nothing is written.
Inside ``warehouse.as_one_commit()``, statements see each other's writes and commit atomically.

Only the rows a statement writes are validated, so existing violations in a table do not block it.
Stored tables are filtered to those rows' key values on read, so shuffle size scales with the
statement rather than the database. A statement that matches no rows commits nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

from coachyard.catalog.operational import OPERATIONAL
from coachyard.catalog.rules import Unique
from coachyard.catalog.table import Table
from coachyard.operators.census import count_violations
from coachyard.operators.conform import RunContext, apply_column_defaults
from coachyard.operators.identity import with_identity
from coachyard.operators.joins import KeySet
from coachyard.operators.literals import create_literal_df
from coachyard.operators.mutations import REMOVED, union_all
from coachyard.operators.validation import normalized_key_sql
from coachyard.plans.delete_ledger import DeleteLedger
from coachyard.plans.deletes import operational_ledger
from coachyard.plans.export import issued_keys
from coachyard.plans.row_facts import ORIGIN, with_origin
from coachyard.scratch import materialize
from coachyard.sources.warehouse import Append, Upsert, Warehouse

# A row filter: either a predicate or a DataFrame of column values to match.
Selection = Column | DataFrame

# The warehouse mark that counts deletes made by this module. Each delete is a separate job in the
# ledger, so it sees the effects of earlier deletes.
_DELETES_TABLE = "edited_deletes"


class StatementRejected(ValueError):
    """A statement failed validation. ``violations`` maps ``table.rule`` to its failed row count."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            ", ".join(f"{rule}: {count} rows" for rule, count in violations.items())
        )
        self.violations = dict(violations)


def insert_rows(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    order_by: Sequence[str] = (),
    context: RunContext | None = None,
) -> None:
    """Append rows, filling omitted columns with defaults and evaluating computed columns.

    If the identity column is omitted, IDs are assigned in ``order_by`` order (default: all columns).
    """
    table = OPERATIONAL[table_name]
    context = context or RunContext()
    _require_writable(
        table, [column for column in df.columns if column not in order_by]
    )
    if table.fields[0].identity and table.id_column not in df.columns:
        issued_ids = issued_keys(warehouse, [table_name]).withColumnRenamed(
            "key", table.id_column
        )
        df = with_identity(
            df, table.id_column, order_by or df.columns, issued=issued_ids
        )
    new_rows = materialize(apply_column_defaults(df, table, context))
    if new_rows.isEmpty():
        return
    _raise_on_violations(_count_new_row_violations(warehouse, table, new_rows, context))
    warehouse.commit({table_name: Append(new_rows)})


def update_rows(
    warehouse: Warehouse,
    table_name: str,
    where: Selection,
    values: Mapping[str, Column],
    context: RunContext | None = None,
) -> None:
    """Update columns in the selected rows. A key referenced by other rows cannot be changed."""
    table = OPERATIONAL[table_name]
    context = context or RunContext()
    _require_writable(table, list(values))
    old_rows = materialize(with_origin(_select_rows(warehouse, table_name, where)))
    if old_rows.isEmpty():
        return
    new_rows = materialize(
        apply_column_defaults(
            old_rows.withColumns(dict(values)), table, context, keep=[ORIGIN]
        )
    )
    removed_rows = old_rows.join(new_rows, list(table.key), "left_anti")
    violations = _count_new_row_violations(
        warehouse, table, new_rows, context, replaced=old_rows
    )
    if set(values) & set(table.key):
        violations += _count_orphaned_children(warehouse, table, removed_rows)
    _raise_on_violations(violations)
    patch = new_rows.selectExpr("*", f"FALSE AS {REMOVED}").unionByName(
        removed_rows.selectExpr("*", f"TRUE AS {REMOVED}")
    )
    warehouse.commit({table_name: Upsert(patch, table.key)})


def delete_rows(
    warehouse: Warehouse,
    table_name: str,
    where: Selection,
    context: RunContext | None = None,
) -> int | None:
    """Delete the selected rows, applying cascades and setting optional foreign keys to null.

    Child rows that restrict the delete reject the statement and are counted as ``table.blocks``.
    Returns the delete ID to pass to :func:`restore_rows`, or None if no rows matched.
    """
    keys = materialize(
        _select_rows(warehouse, table_name, where).select(*OPERATIONAL[table_name].key)
    )
    if keys.isEmpty():
        return None
    ledger = _get_delete_ledger(warehouse, context)
    delete_id = warehouse.marks.get(_DELETES_TABLE, 0) + 1
    with warehouse.as_one_commit():
        ledger.delete(
            _job_name(delete_id),
            {table_name: keys.withColumn("statement_id", expr(f"{delete_id}L"))},
        )
        effects = warehouse.read(ledger.log, _build_statement_df(warehouse, delete_id))
        blockers = effects.selectExpr(
            "table_name", "'blocks' AS rule", "blockers AS violations"
        )
        _raise_on_violations([blockers])
        warehouse.commit({}, marks={_DELETES_TABLE: delete_id})
    return delete_id


def restore_rows(
    warehouse: Warehouse, delete_id: int, context: RunContext | None = None
) -> None:
    """Undo one :func:`delete_rows` call without reverting later statements. This is idempotent.

    The restore is rejected as ``table.stays_deleted`` as long as any restored row would violate a
    unique constraint or reference a missing parent.
    """
    ledger = _get_delete_ledger(warehouse, context)
    statement = _build_statement_df(warehouse, delete_id)
    requests = warehouse.read_if_stored(ledger.requests, statement)
    if requests is None or requests.isEmpty():
        raise ValueError(
            f"{warehouse.folder} has no delete number {delete_id} since its last load"
        )
    ledger.withdraw(_job_name(delete_id), statement.drop("job"))
    active_requests = warehouse.read(ledger.requests, statement).where(
        "refusal IS NULL"
    )
    _raise_on_violations(
        [active_requests.selectExpr("*", "'stays_deleted' AS rule", "1 AS violations")]
    )


def _select_rows(warehouse: Warehouse, table_name: str, where: Selection) -> DataFrame:
    if isinstance(where, DataFrame):
        return warehouse.read(table_name, where, hidden=True)
    return warehouse.read(table_name, hidden=True).where(where)


def _get_delete_ledger(
    warehouse: Warehouse, context: RunContext | None
) -> DeleteLedger:
    return replace(
        operational_ledger(warehouse, (context or RunContext()).today), enforced=True
    )


def _job_name(delete_id: int) -> str:
    return f"edit/{delete_id}"


def _build_statement_df(warehouse: Warehouse, delete_id: int) -> DataFrame:
    return create_literal_df(
        warehouse.spark,
        "statement_id long, job string",
        [(delete_id, _job_name(delete_id))],
    )


def _require_writable(table: Table, columns: Sequence[str]) -> None:
    writable = {field.name for field in table.fields if not field.computed}
    if invalid_columns := [column for column in columns if column not in writable]:
        raise ValueError(
            f"{table.name} has no writable column {', '.join(invalid_columns)}"
        )


def _count_new_row_violations(
    warehouse: Warehouse,
    table: Table,
    new_rows: DataFrame,
    context: RunContext,
    replaced: DataFrame | None = None,
) -> list[DataFrame]:
    """Count rule violations within the new rows and unique key conflicts with existing rows."""

    def read_referenced_rows(parent: str) -> DataFrame:
        fk_columns = [fk.column for fk in table.foreign_keys if fk.parent == parent]
        parent_ids = new_rows.select(
            explode(array(*fk_columns)).alias(OPERATIONAL[parent].id_column)
        )
        return warehouse.read(parent, parent_ids.dropna())

    def select_keys(df: DataFrame, rule: Unique) -> DataFrame:
        return df.selectExpr(*normalized_key_sql(table, rule.columns)).toDF(
            *rule.columns
        )

    parents = {
        name: read_referenced_rows(name)
        for name in {fk.parent for fk in table.foreign_keys}
    }
    rules = [(table, rule) for rule in table.all_rules]
    counts = [
        count_violations(
            parents | {table.name: new_rows}, OPERATIONAL, rules, context.today
        )
    ]
    for unique in (rule for rule in table.all_rules if isinstance(rule, Unique)):
        conflicts = KeySet(select_keys(new_rows, unique)).matching(
            select_keys(warehouse.read(table.name), unique)
        )
        if replaced is not None:
            conflicts = conflicts.exceptAll(select_keys(replaced, unique))
        counts.append(_count_as_violations(conflicts, table, unique.name))
    return counts


def _count_orphaned_children(
    warehouse: Warehouse, table: Table, removed_rows: DataFrame
) -> list[DataFrame]:
    counts = []
    for child in OPERATIONAL.values():
        for fk in (fk for fk in child.foreign_keys if fk.parent == table.name):
            keys = removed_rows.selectExpr(f"{table.id_column} AS {fk.column}").dropna()
            counts.append(
                _count_as_violations(warehouse.read(child.name, keys), child, fk.name)
            )
    return counts


def _count_as_violations(df: DataFrame, table: Table, rule: str) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name", f"'{rule}' AS rule", "count(*) AS violations"
    )


def _raise_on_violations(counts: Sequence[DataFrame]) -> None:
    rule_counts = union_all(
        df.selectExpr("table_name || '.' || rule AS rule", "violations")
        for df in counts
    )
    # Safe to collect: there is at most one row per catalog rule.
    violations = (
        rule_counts.where("violations > 0").groupBy("rule").sum("violations").collect()
    )
    if violations:
        raise StatementRejected(dict(sorted(violations)))
