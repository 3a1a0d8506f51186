"""A task's memory follows ``spark.coachyard.taskBytes``, and not the size of the tables."""

import pytest
from coachyard.catalog.operational import OPERATIONAL
from coachyard.operators.census import count_violations
from coachyard.operators.literals import create_empty_df
from coachyard.plans.deriving import derive_reporting_tables
from coachyard.scratch import materialize_bulk
from coachyard.sources.tables import Tables
from tests.meter import metered
from tests.support import to_multiset, new_session_with_settings

ROWS = 300_000
TASK_BYTES_LIMIT = 12_000_000
# Simulate large tables: disable broadcast joins and let AQE coalesce partitions by compressed size.
SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.coachyard.taskBytes": "1000000",
}


@pytest.fixture(scope="module")
def crowded(spark):
    return new_session_with_settings(spark, SKEW_SETTINGS)


def numbered(session, *exprs):
    return session.range(ROWS, numPartitions=4).selectExpr(*exprs)


def stored(session, table, *exprs):
    """Materialize rows generated from ``exprs``, filling the table's other columns with nulls."""
    df = materialize_bulk(numbered(session, *exprs))
    return df.unionByName(create_empty_df(session, table), allowMissingColumns=True)


def test_counting_unskewed_keys_uses_bounded_memory_and_one_shuffle(crowded, tmp_path):
    table = OPERATIONAL["Refunds"]
    database = {table.name: stored(crowded, table, "greatest(id, 1) AS refund_id")}
    with metered(crowded, tmp_path) as metrics:
        counts_df = count_violations(
            database, OPERATIONAL, [(table, table.all_rules[0])]
        )
        assert to_multiset(counts_df.select("violations")) == {(2,): 1}
    assert metrics.peak_task_bytes < TASK_BYTES_LIMIT
    assert metrics.rows_shuffled < ROWS * 1.1


def test_deriving_and_sorting_tickets_uses_bounded_memory(crowded, tmp_path):
    exprs_by_table = {
        "Tickets": (
            "id AS ticket_id",
            "id AS trip_id",
            "id AS cabin_id",
            "'Used' AS status",
        ),
        "TicketDiscounts": ("id DIV 2 AS ticket_id", "id % 2 AS discount_id"),
        "Trips": ("id AS trip_id", "60 AS departure_time"),
        "Cabins": ("id AS cabin_id", "'VIP' AS cabin_type"),
    }
    database = {
        name: create_empty_df(crowded, table) for name, table in OPERATIONAL.items()
    }
    database |= {
        name: stored(crowded, OPERATIONAL[name], *exprs)
        for name, exprs in exprs_by_table.items()
    }
    with metered(crowded, tmp_path) as metrics:
        tickets_df = derive_reporting_tables(crowded, Tables(crowded, frames=database))
        counts = to_multiset(
            tickets_df.groupBy("boarding_time", "cabin_type_id", "discount_id").count()
        )
    assert counts == {(60, 3, 0, ROWS // 2): 1, (60, 3, None, ROWS // 2): 1}
    assert metrics.peak_task_bytes < TASK_BYTES_LIMIT
