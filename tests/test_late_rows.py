"""Tests for incremental, out-of-order change feeds and for jobs that share a warehouse."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from coachyard import Warehouse, open_tables
from coachyard.catalog.feeds import ROW_CHANGES
from coachyard.plans import changes, cleaning, constraints, journal, loading
from coachyard.statements import sql_statement
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    to_multiset,
    change,
    deliver,
    run_sql,
    to_tuples,
)

TABLES = ("tickets", "trips", "customers")


def run_in_three_batches(job, spark, source, output):
    """Run a job on three hash-split feed batches, ignoring statement boundaries and time order."""
    tables = open_tables(spark, source)
    for batch_index in range(3):
        batch_df = tables["row_changes"].where(
            f"pmod(hash(change_id), 3) = {batch_index}"
        )
        result_df = job(spark, tables.replacing(row_changes=batch_df), output)
    return result_df


def test_incremental_audit_log_matches_single_batch_and_history_is_append_only(
    spark, messy, output
):
    audit_log_df = run_in_three_batches(changes.bus_audit_log, spark, messy, output)
    expected = run_sql(messy, sql_statement(changes.bus_audit_log))
    assert_same_rows(audit_log_df, expected)
    assert_same_rows(changes.bus_audit_log(spark, messy, output), expected)
    assert_same_rows(Warehouse(spark, output).read("audit_log"), expected)
    first, second, third, restarted = (
        to_multiset(Warehouse(spark, output, version).read(changes.AUDIT_HISTORY))
        for version in (1, 2, 3, 4)
    )
    assert first < second < third == restarted
    assert (
        not Warehouse(spark, output)
        .read(changes.AUDIT_HISTORY)
        .where("NOT stands")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (changes.guard_read_only_buses, changes.bus_audit_log),
        (changes.bus_audit_log, changes.guard_read_only_buses),
        (changes.guard_frozen_price, changes.apply_guarded_changes),
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_consume_change_feed_independently(spark, messy, output, first, second):
    first(spark, messy, output)
    # Exclude the fleet size, which is expected to reflect the first job's changes.
    result_df = second(spark, messy, output).drop("buses_after")
    assert_same_rows(
        result_df, run_sql(messy, sql_statement(second)).select(result_df.columns)
    )


def test_different_rule_set_raises_feed_conflict_until_table_is_reloaded(
    spark, tmp_path, output
):
    source = deliver(tmp_path, row_changes=[change(1, "trips", "I", trip_id=1)])
    changes.guard_trip_dates(spark, source, output)
    with pytest.raises(journal.FeedConflict, match="trip_dates"):
        constraints.enforce_reporting_constraints(spark, source, output)
    loading.load_reporting_tables(spark, source, output)
    assert journal.claim_feed(Warehouse(spark, output), "trips", "constraints")
    assert changes.guard_trip_dates(spark, source, output).count() == 1


def test_late_update_does_not_restore_row_deleted_by_another_job(
    spark, tmp_path, output
):
    tickets = [{"ticket_id": 1, "final_price": "-5"}]
    source = deliver(
        tmp_path, tickets=tickets, row_changes=[change(2, "tickets", "U", ticket_id=1)]
    )
    changes.guard_frozen_price(spark, source, output)
    assert (
        "price"
        in Warehouse(spark, output).read(journal.STATEMENT_VERDICTS).first().message
    )
    cleaning.delete_invalid_tickets(spark, source, output)
    deliver(tmp_path, row_changes=[change(1, "tickets", "U", ticket_id=1)])
    assert changes.guard_frozen_price(spark, source, output).isEmpty()


def test_default_applies_only_to_inserts_missing_the_column(spark, tmp_path, output):
    source = deliver(
        tmp_path,
        tickets=[{"ticket_id": 3}],
        row_changes=[change(1, "tickets", "I", ticket_id=1)],
    )
    batch = [
        change(2, "tickets", "I", ticket_id=2),
        change(3, "tickets", "U", ticket_id=3),
    ]
    batch_without_date = make_arrow_table(ROW_CHANGES, batch).drop_columns(
        "purchase_date"
    )
    pq.write_table(
        batch_without_date, tmp_path / "row_changes.parquet" / "narrow.parquet"
    )
    constraints.enforce_reporting_constraints(spark, source, output)
    dates_df = (
        Warehouse(spark, output).read("tickets").select("ticket_id", "purchase_date")
    )
    assert dict(to_tuples(dates_df)) == {1: None, 2: date(2018, 2, 28), 3: None}
