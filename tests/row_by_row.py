"""Row-by-row reference implementation of loading the operational export and applying changes."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import duckdb

from coachyard.catalog.fields import RuntimeDefault
from coachyard.catalog.operational import OPERATIONAL
from coachyard.catalog.rules import Check, Unique
from coachyard.policy import BUSINESS_DATE
from tests.support import make_arrow_table, run_sql

FIXED_CLOCK = {
    RuntimeDefault.DATE: BUSINESS_DATE,
    RuntimeDefault.TIME: datetime(2018, 2, 28),
}


def read_exported_rows(source):
    rows_by_table = defaultdict(list)
    for row in run_sql(source, "FROM operational_rows ORDER BY row_id").to_pylist():
        rows_by_table[row["table_name"]].append(row)
    return rows_by_table


def read_write_changes(source):
    query = "SELECT DISTINCT * FROM operational_changes WHERE op IN ('I', 'U') ORDER BY change_id"
    return [
        row
        for row in run_sql(source, query).to_pylist()
        if row["target_table"] in OPERATIONAL
    ]


def read_delete_statements(source):
    """Return the (table name, primary key) pairs targeted by each delete statement."""
    statements = defaultdict(set)
    for row in run_sql(source, "FROM operational_changes WHERE op = 'D'").to_pylist():
        if table := OPERATIONAL.get(row["target_table"]):
            statements[row["statement_id"]].add(
                (table.name, tuple(row[c] for c in table.key))
            )
    return statements


def to_typed_table(table, rows):
    projected_rows = [{name: row[name] for name in table.columns} for row in rows]
    for row in projected_rows if table.name == "Fuel_Gas" else ():
        factors = row["fuel_used"], row["cost_per_gallon"]
        row["total_cost"] = (
            None if None in factors else Decimal(factors[0]) * Decimal(factors[1])
        )
    return make_arrow_table(table, projected_rows)


def find_first_violations(table, rows, parent_keys):
    """Yield each row's first constraint violation, or None, given each parent table's keys."""
    predicate = (
        " AND ".join(f"({check.condition}) IS NOT FALSE" for check in table.checks)
        or "TRUE"
    )
    predicate = predicate.replace(":today", f"DATE '{BUSINESS_DATE}'")
    check_results = (
        duckdb.from_arrow(to_typed_table(table, rows)).project(predicate).fetchall()
    )
    for row, (passes_checks,) in zip(rows, check_results, strict=True):
        required_fields = [
            f
            for f in table.fields
            if not (f.optional or f.identity and row.get("op") == "I")
        ]
        if any(row[field.name] is None for field in required_fields):
            yield "not_null"
        elif any(
            len((row[f.name] or "").rstrip(" ")) > f.max_length
            for f in table.fields
            if f.max_length
        ):
            yield "length"
        elif not passes_checks:
            yield "check"
        elif any(
            row[fk.column] is not None and row[fk.column] not in parent_keys[fk.parent]
            for fk in table.foreign_keys
        ):
            yield "reference"
        else:
            yield None


def get_unique_key_values(table, row, with_key):
    def normalize(value):
        return value.rstrip(" ").lower() if isinstance(value, str) else value

    unique_keys = [rule.columns for rule in table.unique_keys] + [table.key] * with_key
    return {
        (columns, *(normalize(row[name]) for name in columns))
        for columns in unique_keys
    }


def load_reference(exported):
    """Return the load outcome for each ``row_id`` and the loaded rows by table."""
    outcomes, loaded, parent_keys = {}, {}, {}
    for name, table in OPERATIONAL.items():
        rows, seen_keys = exported[name], set()
        for row, violation in zip(
            rows, find_first_violations(table, rows, parent_keys), strict=True
        ):
            key_values = (
                set() if violation else get_unique_key_values(table, row, with_key=True)
            )
            outcomes[row["row_id"]] = violation or (
                "duplicate" if key_values & seen_keys else "loaded"
            )
            seen_keys |= key_values
        loaded[name] = [row for row in rows if outcomes[row["row_id"]] == "loaded"]
        parent_keys[name] = {row[table.key[0]] for row in loaded[name]}
    return outcomes, loaded


def validate_changes_reference(snapshot, changes):
    """Set each change's ``outcome`` and apply column defaults to inserts, in place."""
    existing_rows = {
        (row["table_name"], row["row_id"]): row
        for rows in snapshot.values()
        for row in rows
    }
    changes_by_table = defaultdict(list)
    for row in changes:
        table = OPERATIONAL[row["target_table"]]
        if row["op"] == "I":
            omitted = [
                field for field in table.fields if field.name in (row["omitted"] or ())
            ]
            row |= {
                field.name: FIXED_CLOCK.get(field.default, field.default)
                for field in omitted
            }
            row["row_id"] = ("insert", row["change_id"])
        row["outcome"] = "absent"
        if row["op"] == "I" or (table.name, row["row_id"]) in existing_rows:
            changes_by_table[table.name].append(row)
    parent_keys = {
        name: {row[table.key[0]] for row in snapshot[name]}
        for name, table in OPERATIONAL.items()
    }
    referenced_keys = {
        (fk.parent, row[fk.column])
        for name, table in OPERATIONAL.items()
        for row in snapshot[name] + changes_by_table[name]
        for fk in table.foreign_keys
        if row[fk.column] is not None
    }
    for name, rows in changes_by_table.items():
        table, row_ids_by_key = OPERATIONAL[name], defaultdict(set)
        key_column = table.key[0]
        has_identity = table.fields[0].identity
        for row in snapshot[name]:
            for value in get_unique_key_values(table, row, not has_identity):
                row_ids_by_key[value].add(row["row_id"])
        for row, violation in zip(
            rows, find_first_violations(table, rows, parent_keys), strict=True
        ):
            old_key, key_values = existing_rows.get((name, row["row_id"]), {}).get(
                key_column
            ), get_unique_key_values(table, row, not has_identity)
            if row[key_column] != old_key and (name, old_key) in referenced_keys:
                violation = "referenced"
            elif row[key_column] != old_key and has_identity:
                violation = "identity"
            is_duplicate = any(
                row_ids_by_key[value] - {row["row_id"]} for value in key_values
            )
            row["outcome"] = violation or ("duplicate" if is_duplicate else "ok")
            for value in key_values:
                row_ids_by_key[value].add(row["row_id"])


def apply_changes_reference(snapshot, changes, exported):
    """Return the updated tables, setting ``outcome``, ``accepted`` and ``new_id`` on each change."""
    validate_changes_reference(snapshot, changes)
    rejected_statements = {
        row["statement_id"] for row in changes if row["outcome"] not in ("ok", "absent")
    }
    updated_tables = {}
    for name, table in OPERATIONAL.items():
        rows_by_id, key_column = {
            row["row_id"]: row for row in snapshot[name]
        }, table.key[0]
        max_id = max(
            (row[key_column] for row in exported[name] if row[key_column] is not None),
            default=0,
        )
        for row in (row for row in changes if row["target_table"] == name):
            row |= {
                "accepted": row["statement_id"] not in rejected_statements,
                "new_id": None,
            }
            if row["accepted"] and row["outcome"] == "ok":
                if row["op"] == "I" and table.fields[0].identity:
                    row[key_column] = row["new_id"] = max_id = max_id + 1
                rows_by_id[row["row_id"]] = row
        updated_tables[name] = list(rows_by_id.values())
    return updated_tables


def count_violations_reference(database, table, rule):
    rows = database[table.name]
    if isinstance(rule, Check):
        condition = rule.condition.replace(":today", f"DATE '{BUSINESS_DATE}'")
        check_results = (
            duckdb.from_arrow(to_typed_table(table, rows)).project(condition).fetchall()
        )
        return check_results.count((False,))
    if isinstance(rule, Unique):
        keys = [[row[column] for column in rule.columns] for row in rows]
        key_counts = Counter(
            tuple(str(value).rstrip(" ").lower() for value in key) for key in keys
        )
        return sum(count for count in key_counts.values() if count > 1)
    parent_keys = {
        row[OPERATIONAL[rule.parent].id_column] for row in database[rule.parent]
    }
    return sum(row[rule.column] not in parent_keys | {None} for row in rows)
