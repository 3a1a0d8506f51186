"""Test that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from coachyard import Warehouse
from coachyard.statements import sql_statement
from coachyard.streaming import changes, sales
from tests.support import (
    Stopped,
    assert_same_rows,
    to_multiset,
    change,
    deliver,
    run_sql,
    to_tuples,
)

STREAMED_TABLES = {
    sales.stream_daily_revenue: ["tickets"],
    sales.stream_trip_load: ["tickets"],
    sales.stream_unpaid_tickets: ["tickets", "payments"],
    changes.stream_guarded_ticket_changes: ["row_changes"],
    changes.stream_statement_verdicts: ["row_changes"],
    changes.stream_bus_audit: ["row_changes"],
}


@pytest.mark.parametrize(
    "job", [sales.stream_daily_revenue, changes.stream_statement_verdicts]
)
def test_restart_skips_batch_committed_but_not_checkpointed(spark, messy, output, job):
    original_commit = Warehouse.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise Stopped

    with (
        mock.patch.object(Warehouse, "commit", commit_then_fail),
        pytest.raises(StreamingQueryException),
    ):
        job(spark, messy, output)
    assert_same_rows(job(spark, messy, output), run_sql(messy, sql_statement(job)))
    assert Warehouse(spark, output).version == 1


def test_late_change_updates_and_retracts_subsequent_audit_entries(
    spark, tmp_path, output
):
    def run_capacity_audit(*new_changes):
        audit_df = changes.stream_bus_audit(
            spark, deliver(tmp_path, row_changes=new_changes), output
        )
        audit_df = audit_df.where("column_name = 'capacity'").orderBy("change_id")
        return to_tuples(audit_df.select("change_id", "old_value", "new_value"))

    def make_update(change_id, capacity):
        return change(change_id, "buses", "U", bus_id=1, capacity=capacity)

    deliver(tmp_path, buses=[{"bus_id": 1, "capacity": 10}])
    assert run_capacity_audit(make_update(5, 30)) == [(5, "10", "30")]
    assert run_capacity_audit(make_update(3, 20)) == [(3, "10", "20"), (5, "20", "30")]
    assert run_capacity_audit(make_update(4, 30), make_update(5, 30)) == [
        (3, "10", "20"),
        (4, "20", "30"),
    ]


def test_payment_matches_ticket_regardless_of_arrival_order(spark, tmp_path, output):
    def stream_unpaid_ids(**tables):
        unpaid_df = sales.stream_unpaid_tickets(
            spark, deliver(tmp_path, **tables), output
        )
        return {
            ticket_id for (ticket_id,) in to_multiset(unpaid_df.select("ticket_id"))
        }

    def make_payment(ticket_id, updated_at):
        ids = {"payment_id": ticket_id, "ticket_id": ticket_id}
        return ids | {"status": "completed ", "updated_at": updated_at}

    ticket_fields = {
        "customer_id": 1,
        "purchase_date": "2017-01-01",
        "purchase_time": 60,
    }
    assert stream_unpaid_ids(payments=[make_payment(1, "2017-01-01 00:01")]) == set()
    assert stream_unpaid_ids(
        tickets=[ticket_fields | {"ticket_id": n} for n in (1, 2, 3)]
    ) == {2, 3}
    assert Warehouse(spark, output).read(sales.EARLY_PAYMENTS).isEmpty()
    assert stream_unpaid_ids(
        payments=[
            make_payment(2, "2017-01-02 00:01"),
            make_payment(3, "2017-01-02 00:01:01"),
        ]
    ) == {3}


def test_small_batch_materializes_only_affected_backlog_rows(spark, tmp_path, output):
    ticket_fields = {
        "customer_id": 1,
        "purchase_date": "2017-01-01",
        "purchase_time": 0,
    }
    payment_fields = {"status": "Completed", "updated_at": "2017-01-01 01:00"}

    def make_payments(ticket_ids):
        return [payment_fields | {"payment_id": n, "ticket_id": n} for n in ticket_ids]

    backlog = [ticket_fields | {"ticket_id": n} for n in range(5000)]
    source = deliver(
        tmp_path, tickets=backlog, payments=make_payments(range(5000, 10_000))
    )
    sales.stream_unpaid_tickets(spark, source, output)
    deliver(tmp_path, payments=make_payments(range(10)))
    with mock.patch.object(
        sales, "materialize", wraps=sales.materialize
    ) as materialize_spy:
        assert sales.stream_unpaid_tickets(spark, source, output).count() == 4990
    assert {call.args[0].count() for call in materialize_spy.call_args_list} == {10}
