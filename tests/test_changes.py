"""Tests for change validation, audit logs and history, including restarts and incremental feeds."""

from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coachyard import Warehouse
from coachyard.catalog.feeds import ROW_CHANGES
from coachyard.catalog.reporting import BUSES
from coachyard.operators.mutations import apply_patch
from coachyard.operators.replay import build_change_images, build_net_patch
from coachyard.plans import changes, journal
from tests.support import (
    assert_same_rows,
    to_multiset,
    change,
    deliver,
    make_df,
    records,
    stopping_before_commit,
    to_tuples,
)

KEYS = st.sampled_from([None, 1, 1, 1, 2, 3])


@given(feed=st.lists(st.tuples(st.sampled_from("IUD"), KEYS), min_size=25, max_size=60))
def test_replay_matches_applying_changes_sequentially(either, feed):
    initial_rows = [
        {"bus_id": key, "model": "stored", "capacity": -key} for key in (1, 2, 4)
    ]
    change_rows = [
        change(n, "buses", op, bus_id=key, model=str(n), capacity=n)
        for n, (op, key) in enumerate(feed)
    ]
    state = {row["bus_id"]: (row["model"], row["capacity"]) for row in initial_rows}
    expected_images = []
    for change_id, (op, key) in enumerate(feed):
        if key is not None and (op == "I") != (key in state):
            before = state.pop(key, (None, None))
            if op != "D":
                state[key] = (str(change_id), change_id if op == "I" else before[1])
            expected_images.append((change_id, *before, *state.get(key, (None, None))))

    buses_df = make_df(either, BUSES, initial_rows)
    images_df = build_change_images(
        buses_df, make_df(either, ROW_CHANGES, change_rows[::-1]), BUSES, ["capacity"]
    )
    image_columns = [
        f"{image}.{name}"
        for image in ("before", "after")
        for name in ("model", "capacity")
    ]
    assert (
        sorted(images_df.select("change_id", *image_columns).collect())
        == expected_images
    )
    result_df = apply_patch(buses_df, build_net_patch(images_df, BUSES), BUSES.key)
    assert to_multiset(result_df.select("bus_id", "model", "capacity")) == {
        (key, *row): 1 for key, row in state.items()
    }


def test_invalid_trip_date_rejects_entire_statement(spark, tmp_path, output):
    source = deliver(
        tmp_path,
        trips=[{"trip_id": 1, "trip_date": "1999-01-01"}],
        row_changes=[
            change(1, "trips", "I", statement=7, trip_id=2, trip_date="2016-01-01"),
            change(
                2, "trips", "I", statement=7, trip_id=999_999, trip_date="2020-01-01"
            ),
            change(3, "trips", "I", statement=8, trip_id=3),
        ],
    )
    trips_df = changes.guard_trip_dates(spark, source, output)
    assert to_multiset(trips_df.select("trip_id")) == {(1,): 1, (3,): 1}
    warehouse = Warehouse(spark, output)
    rejected_df = warehouse.read(journal.REJECTED_CHANGES).select("trip_id", "reason")
    assert to_multiset(rejected_df) == {(2, "trip_date"): 1, (999_999, "trip_date"): 1}
    outcomes_df = warehouse.read(journal.STATEMENT_VERDICTS).select(
        "statement_id", "accepted"
    )
    assert dict(to_tuples(outcomes_df)) == {7: False, 8: True}


def test_update_preserves_price_and_applies_other_columns(spark, tmp_path):
    source = deliver(
        tmp_path,
        tickets=[
            {"ticket_id": 100, "final_price": "9.50", "trip_id": 1},
            {"ticket_id": 101},
        ],
        row_changes=[
            change(
                1, "tickets", "U", ticket_id=100, final_price="1400", cabin_type_id=2
            ),
            change(2, "tickets", "U", ticket_id=101, final_price="-1"),
            change(3, "tickets", "D", ticket_id=101),
        ],
    )
    result_df = changes.guard_frozen_price(spark, source).orderBy("ticket_id")
    assert to_tuples(
        result_df.select("final_price", "cabin_type_id", "trip_id", "prices_kept")
    ) == [
        (Decimal("9.50"), 2, None, 1),
        (None, None, None, 0),
    ]


def test_name_length_ignores_trailing_spaces_and_updates_do_not_upsert(spark, tmp_path):
    padded_name = "x" * 20 + "   "
    source = deliver(
        tmp_path,
        customers=[{"customer_id": 3}],
        row_changes=[
            change(1, "customers", "U", customer_id=3, first_name=padded_name),
            change(2, "customers", "U", customer_id=3, first_name="x" * 21),
            change(3, "customers", "U", customer_id=4, first_name="Ana"),
        ],
    )
    result_df = changes.guard_name_length(spark, source)
    assert to_tuples(result_df.select("customer_id", "first_name")) == [
        (3, padded_name)
    ]


BUS_LIFECYCLE_CHANGES = [
    change(1, "buses", "I", bus_id=9),
    change(2, "buses", "U", bus_id=9, brand="", license_plate=""),
    change(3, "buses", "U", bus_id=9, brand=" ", license_plate="", capacity=40),
    change(4, "buses", "D", bus_id=9),
]


def test_update_logs_all_three_audit_types_only_when_values_change(spark, tmp_path):
    source = deliver(tmp_path, row_changes=BUS_LIFECYCLE_CHANGES)
    audit_rows = records(changes.bus_audit_log(spark, source), "audit_id")
    assert [row["audit_id"] for row in audit_rows] == list(range(1, 36))
    assert (
        "".join(row["audit_type"] for row in audit_rows[::5])
        == "I" + "IUD" + "ID" + "D"
    )
    assert [row["new_value"] for row in audit_rows[:5]] == ["9", None, None, None, None]
    update_rows = records(changes.bus_audit_log(spark, source, types="U"), "audit_id")
    assert [(row["old_value"], row["new_value"]) for row in update_rows] == [
        ("9", "9"),
        (None, ""),
        (None, None),
        (None, ""),
        (None, None),
    ]


def test_audit_log_is_append_only_across_incremental_runs(spark, tmp_path, output):
    first_df = changes.bus_audit_log(
        spark, deliver(tmp_path, row_changes=BUS_LIFECYCLE_CHANGES[:2]), output
    )
    source = deliver(tmp_path, row_changes=BUS_LIFECYCLE_CHANGES[1:])
    second_df = changes.bus_audit_log(spark, source, output)
    assert set(first_df.inputFiles()) < set(second_df.inputFiles())
    assert_same_rows(second_df, changes.bus_audit_log(spark, source))
    assert Warehouse(spark, output).read("buses").isEmpty()


def test_late_arriving_row_of_rejected_statement_is_rejected(spark, tmp_path, output):
    invalid_change = change(
        1, "trips", "I", statement=7, trip_id=1, trip_date="2020-01-01"
    )
    changes.apply_guarded_changes(
        spark, deliver(tmp_path / "monday", row_changes=[invalid_change]), output
    )
    late_source = deliver(
        tmp_path / "friday", row_changes=[change(2, "trips", "I", 7, trip_id=2)]
    )
    outcomes_df = changes.apply_guarded_changes(spark, late_source, output)
    assert to_tuples(outcomes_df) == [(7, "trips", False, 2, 0, 0)]


def test_crash_commits_nothing_and_restart_is_idempotent(spark, messy, output):
    with stopping_before_commit():
        changes.apply_guarded_changes(spark, messy, output)
    assert Warehouse(spark, output).names() == []

    def run_and_snapshot():
        changes.apply_guarded_changes(spark, messy, output)
        warehouse = Warehouse(spark, output)
        return {name: to_multiset(warehouse.read(name)) for name in warehouse.names()}

    first_snapshot = run_and_snapshot()
    assert run_and_snapshot() == first_snapshot and "buses" not in first_snapshot
    assert first_snapshot["trips"] == to_multiset(
        changes.guard_trip_dates(spark, messy)
    )


@pytest.mark.parametrize("job", [changes.customer_history, changes.guard_frozen_price])
def test_rerun_returns_same_rows(spark, messy, output, job):
    assert_same_rows(job(spark, messy, output), job(spark, messy, output))


def test_current_history_versions_match_validated_table(spark, messy):
    history_df = changes.customer_history(spark, messy)
    current_df = history_df.where("valid_to IS NULL").drop(
        "version_no", "valid_from", "valid_to"
    )
    assert_same_rows(current_df, changes.guard_name_length(spark, messy))
    assert max(Counter(row[0] for row in to_tuples(history_df)).values()) > 2
