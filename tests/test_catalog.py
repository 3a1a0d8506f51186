import json
from collections import Counter
from datetime import datetime

import pytest

from coachyard.catalog.fields import key
from coachyard.catalog.operational import OPERATIONAL
from coachyard.catalog.reporting import AUDIT_LOG, CONSTRAINTS, REPORTING
from coachyard.catalog.rules import ForeignKey, OnDelete, sql_literal
from coachyard.catalog.table import Catalog, Table
from coachyard.operators.conform import RunContext, apply_column_defaults

TABLES = list(OPERATIONAL.values())
FIELDS = [field for table in TABLES for field in table.fields]


def test_operational_schema_is_complete():
    assert len(TABLES) == 42
    assert sum(field.identity for field in FIELDS) == 37
    assert sum(field.default is not None for field in FIELDS) == 38
    assert sum(field.computed is not None for field in FIELDS) == 1
    assert sum(len(table.unique_keys) for table in TABLES) == 17
    assert sum(len(table.checks) for table in TABLES) == 67
    assert Counter(fk.on_delete for table in TABLES for fk in table.foreign_keys) == {
        OnDelete.CASCADE: 34,
        OnDelete.SET_NULL: 5,
        OnDelete.NO_ACTION: 14,
    }


def test_reporting_schema_is_complete():
    assert (len(REPORTING), len(CONSTRAINTS)) == (12, 23)


def test_generations_are_in_topological_order():
    seen = set()
    for generation in OPERATIONAL.generations():
        assert {fk.parent for table in generation for fk in table.foreign_keys} <= seen
        seen |= {table.name for table in generation}
    assert seen == set(OPERATIONAL)


def test_dependants_are_resolved_transitively():
    expected = ["Suppliers", "PartSuppliers", "PartInventory", "PartsUsed"]
    assert OPERATIONAL.with_dependants("Suppliers") == expected


def test_foreign_key_to_unknown_table_raises():
    with pytest.raises(ValueError, match="unknown nowhere"):
        Catalog(Table("child", key("id"), ForeignKey("id", "nowhere")))


def test_table_definitions_round_trip_through_json():
    for table in TABLES:
        assert json.loads(json.dumps(table.describe())) == table.describe()


def test_literals_are_escaped(spark):
    unescaped = "it's a \\ backslash"
    assert spark.sql(f"SELECT {sql_literal(unescaped)}").first()[0] == unescaped


def test_run_context_defaults_fill_omitted_columns_but_preserve_nulls(spark):
    def get_audit_values(df, run_context=None):
        return (
            apply_column_defaults(df, AUDIT_LOG, run_context)
            .select("audit_date", "username")
            .first()
        )

    audit_df = spark.sql("SELECT 1 AS audit_id")
    noon = datetime(2018, 2, 28, 12)
    assert get_audit_values(audit_df, RunContext(now=noon, user="desk")) == (
        noon,
        "desk",
    )
    assert None not in list(get_audit_values(audit_df))
    assert get_audit_values(
        audit_df.selectExpr("*", "NULL AS username"), RunContext(now=noon)
    ) == (noon, None)
