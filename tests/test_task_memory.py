"""Test that peak task memory stays bounded for tables much larger in memory than on disk."""

import pytest
from coachyard.catalog.feeds import OPERATIONAL_ROWS
from coachyard.plans import deriving, settlement
from tests.meter import metered
from tests.support import deliver

ROWS = 30_000
HALF_WIDE_TABLE_BYTES = ROWS * len(OPERATIONAL_ROWS.columns) * 8 // 2
SMALL_TASK_SETTINGS = {
    "spark.coachyard.taskBytes": "100000",
    "spark.coachyard.hotKeyRows": "1000",
}


def role(role_id, name):
    return {"row_id": role_id, "role_id": role_id, "role_name": name}


@pytest.fixture(scope="module")
def roles(tmp_path_factory):
    """Write synthetic roles (10% share a name) and a change feed that renames all and deletes one."""
    rows = [
        {
            "table_name": "Roles",
            "city": "stray",
            **role(n, f"role {n}" if n % 10 else "same"),
        }
        for n in range(ROWS)
    ]
    operations = [{"op": "U", **role(n, f"new {n}")} for n in range(ROWS)] + [
        {"op": "D", "role_id": 1}
    ]
    changes = [
        {"change_id": n, "statement_id": n, "target_table": "Roles", **row}
        for n, row in enumerate(operations)
    ]
    source_dir = tmp_path_factory.mktemp("roles")
    return deliver(source_dir, operational_rows=rows, operational_changes=changes)


def test_settlement_does_not_load_full_export_in_one_task(spark, roles, tmp_path):
    with metered(spark, tmp_path) as metrics:
        assert settlement.settle_cancelled_trips(spark, roles).isEmpty()
    assert metrics.peak_task_bytes < HALF_WIDE_TABLE_BYTES


def test_derivation_does_not_load_full_export_in_one_task(spark, tmp_path):
    rows = [{"row_id": n, "table_name": "Tickets", "ticket_id": n} for n in range(ROWS)]
    source = deliver(tmp_path / "extract", operational_rows=rows)
    with metered(spark, tmp_path) as metrics:
        assert deriving.derive_reporting_tables(spark, source).isEmpty()
    assert metrics.peak_task_bytes < HALF_WIDE_TABLE_BYTES
