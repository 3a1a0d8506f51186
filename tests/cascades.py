"""Row-by-row reference implementation of cascading deletes across the operational catalog."""

from collections import Counter

from coachyard.catalog.operational import OPERATIONAL
from coachyard.catalog.rules import CheckCategory, OnDelete


def cascade_delete_reference(database, delete_targets):
    """Delete the given (table, key) pairs; return the resulting tables and counts by outcome."""
    deleted_keys = set()
    remaining = {}
    counts = Counter()
    for table in (
        table for generation in OPERATIONAL.generations() for table in generation
    ):
        tables_with_deletes = {name for name, _ in deleted_keys}
        foreign_keys = [
            fk for fk in table.foreign_keys if fk.parent in tables_with_deletes
        ]
        if not foreign_keys and all(name != table.name for name, _ in delete_targets):
            remaining[table.name] = database[table.name]
            continue
        remaining[table.name] = []
        for row in database[table.name]:
            row_key = (table.name, tuple(map(row.get, table.key)))
            dangling_fks = [
                fk
                for fk in foreign_keys
                if (fk.parent, (row[fk.column],)) in deleted_keys
            ]
            if not dangling_fks and row_key not in delete_targets:
                remaining[table.name].append(row)
                continue
            actions = [fk.on_delete for fk in dangling_fks]
            if row_key in delete_targets or OnDelete.CASCADE in actions:
                deleted_keys.add(row_key)
                counts[table.name, "removed"] += 1
                continue
            nulled_columns = {
                fk.column: None
                for fk in dangling_fks
                if fk.on_delete is OnDelete.SET_NULL
            }
            row = row | nulled_columns
            fails_presence_check = any(
                check.family is CheckCategory.PRESENCE
                and set(check.columns) & set(nulled_columns)
                and all(row[column] is None for column in check.columns)
                for check in table.checks
            )
            counts[table.name, "cleared"] += len(nulled_columns)
            counts[table.name, "blockers"] += (
                OnDelete.NO_ACTION in actions or fails_presence_check
            )
            remaining[table.name].append(row)
    return remaining, +counts
