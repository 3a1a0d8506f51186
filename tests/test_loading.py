"""Tests for the output and idempotency of the loading and cleaning jobs."""

import json
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coachyard import Warehouse, open_tables
from coachyard.catalog.feeds import PAYMENTS
from coachyard.catalog.operational import OPERATIONAL
from coachyard.catalog.reporting import CONSTRAINTS, REPORTING
from coachyard.catalog.rules import ForeignKey
from coachyard.operators.census import count_violations
from coachyard.plans import cleaning, constraints, depot, loading
from coachyard.reports.views import top_routes_by_weekday
from coachyard.sources.extract import SchemaMismatch
from tests.support import (
    assert_same_rows,
    to_multiset,
    change,
    deliver,
    make_df,
    stopping_before_commit,
    to_tuples,
)


def broken_rules(spark, source, output, loaded_tables):
    """Return the rules violated by the loaded tables, using parent tables from the extract."""
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, output)
    dfs = {
        name.title(): tables[name]
        for name in ("tickets", "trips", "customers", "buses")
    }
    dfs["PaymentMethods"] = tables["payment_methods"]
    dfs |= {table.name: warehouse.read(table.name) for table in loaded_tables}
    rules = [
        (table, rule)
        for table in loaded_tables
        for rule in table.all_rules
        if not isinstance(rule, ForeignKey) or rule.parent in dfs
    ]
    return to_tuples(count_violations(dfs, OPERATIONAL, rules).where("violations > 0"))


def test_loaded_tables_and_reports_match_extract(spark, sample, messy, output):
    loading.load_reporting_tables(spark, sample, output)
    loading.load_reporting_tables(spark, messy, output)
    with stopping_before_commit():
        loading.load_reporting_tables(spark, sample, output)
    for name in REPORTING:
        assert_same_rows(
            open_tables(spark, output)[name], open_tables(spark, messy)[name]
        )
    assert_same_rows(
        top_routes_by_weekday(spark, output), top_routes_by_weekday(spark, messy)
    )


def test_load_fails_on_schema_mismatch(spark, tmp_path, output):
    invalid_table = pa.table({"location_id": ["1"], "name": ["Kiosk"]})
    pq.write_table(invalid_table, tmp_path / "locations.parquet")
    with pytest.raises(
        SchemaMismatch, match="location_id .* string; location_type_id .* missing"
    ):
        loading.load_reporting_tables(spark, deliver(tmp_path), output)
    assert Warehouse(spark, output).names() == []


@pytest.fixture
def half_affordable(spark, messy):
    """Return the messy tables, filtered so that costs overflow only for odd-numbered buses."""
    tables = open_tables(spark, messy)
    records_df = tables["depot_records"].where(
        "bus_id % 2 = 0 OR payload NOT LIKE '%99999999%'"
    )
    return tables.replacing(depot_records=records_df)


def test_incremental_load_continues_id_sequence_and_rejects_existing_keys(
    spark, tmp_path, output
):
    def make_record(record_id, driver_id, payload="{}"):
        ids = {"record_id": record_id, "driver_id": driver_id, "trip_id": 1}
        return ids | {"kind": "assignment", "sent_at": "2017-01-01", "payload": payload}

    source = deliver(
        tmp_path, trips=[{"trip_id": 1}], depot_records=[make_record(50, 1)]
    )
    depot.load_depot_records(spark, source, output)
    deliver(
        tmp_path,
        depot_records=[
            make_record(50, 1),
            make_record(10, 1),
            make_record(20, 2),
            make_record(30, 3, "{"),
        ],
    )
    outcomes_df = depot.load_depot_records(spark, source, output).drop("kind")
    assert dict(to_tuples(outcomes_df)) == {
        50: "loaded",
        10: "duplicate",
        20: "loaded",
        30: "malformed",
    }
    warehouse = Warehouse(spark, output)
    assignments_df = warehouse.read("DriverAssignments").select(
        "assignment_id", "driver_id"
    )
    assert to_multiset(assignments_df) == {(1, 1): 1, (2, 2): 1}
    assert to_multiset(warehouse.read(depot.DEPOT_QUARANTINE).select("payload")) == {
        ("{}",): 1,
        ("{",): 1,
    }


def test_assign_identity_is_idempotent(spark, messy, output):
    first_run_df = depot.assign_identity(spark, messy, output)
    assert_same_rows(depot.assign_identity(spark, messy, output, cuts=[]), first_run_df)


def test_payment_upsert_ignores_stale_versions(spark, output):
    warehouse = Warehouse(spark, output)
    old = {
        "payment_id": 1,
        "updated_at": "2017-01-01",
        "amount": "5",
        "status": "Pending",
    }
    new = old | {"updated_at": "2017-01-02", "amount": None, "status": "Failed"}
    for batch in ([old], [new], [old, old | {"payment_id": 2}], [new, new]):
        loading.merge_payment_load(warehouse, make_df(spark, PAYMENTS, batch))
    stored_df = warehouse.read(loading.CURRENT_PAYMENTS).select(
        "payment_id", "amount", "status"
    )
    assert to_multiset(stored_df) == {
        (1, None, "Failed"): 1,
        (2, Decimal(5), "Pending"): 1,
    }


def test_lifetime_costs_are_upserted_and_timestamped(spark, half_affordable, output):
    for now in (datetime(2018, 2, 27), datetime(2018, 2, 28, 6)):
        costs_df = depot.lifetime_bus_cost(spark, half_affordable, output, now)
    expected = {
        (row[0], row[-1], now): 1 for row in to_tuples(costs_df) if row[-1] is not None
    }
    overflowed = {row[:-1]: 1 for row in to_tuples(costs_df) if row[-1] is None}
    assert len(expected) == len(overflowed) == 7 and all(
        total > 0 for _, total, _ in expected
    )
    assert to_multiset(Warehouse(spark, output).read("LifetimeBusCost")) == expected
    assert (
        to_multiset(Warehouse(spark, output).read(depot.LIFETIME_COST_QUARANTINE))
        == overflowed
    )


def test_decimal_overflow_is_quarantined_until_corrected(spark, tmp_path, output):
    def run_job(folder, *record_specs):
        records = [
            {
                "record_id": record_id,
                "bus_id": bus_id,
                "kind": kind,
                "payload": json.dumps(fields),
            }
            for record_id, (bus_id, kind, fields) in enumerate(record_specs)
        ]
        buses = [{"bus_id": 1}, {"bus_id": 2}]
        source = deliver(tmp_path / folder, buses=buses, depot_records=records)
        costs_df = depot.lifetime_bus_cost(spark, source, output)
        stored_df = Warehouse(spark, output).read("LifetimeBusCost")
        for df in (costs_df, stored_df):
            assert dict(df.dtypes)["total_cost"] == "decimal(10,2)"
        return (
            dict(to_tuples(costs_df.select("bus_id", "total_cost"))),
            dict(to_tuples(stored_df.select("bus_id", "total_cost"))),
            to_tuples(Warehouse(spark, output).read(depot.LIFETIME_COST_QUARANTINE)),
        )

    max_cost = Decimal("99999999.99")
    damage_costs = [(bus_id, "damage", {"cost": str(max_cost)}) for bus_id in (1, 2)]
    rounds_down = (1, "fuel", {"fuel_used": "0.49", "cost_per_gallon": "0.01"})
    rounds_up = (2, "fuel", {"fuel_used": "0.50", "cost_per_gallon": "0.01"})
    assert run_job("first", *damage_costs, rounds_down, rounds_up) == (
        {1: max_cost, 2: None},
        {1: max_cost},
        [(2, Decimal("0.005"), max_cost, 0)],
    )
    assert run_job("corrected", *damage_costs) == (
        {1: max_cost, 2: max_cost},
        {1: max_cost, 2: max_cost},
        [],
    )


def test_repair_trip_dates_is_idempotent(spark, messy, output):
    first_run_df = cleaning.repair_trip_dates(spark, messy, output)
    assert_same_rows(cleaning.repair_trip_dates(spark, messy, output), first_run_df)
    rerun_df = cleaning.repair_trip_dates(spark, output)
    assert_same_rows(
        rerun_df.where("NOT repaired").drop("repaired"), first_run_df.drop("repaired")
    )


def test_constraints_are_enforced_only_on_tables_without_violations(
    spark, tmp_path, output
):
    def get_unenforced_tables():
        cleaning.add_reporting_constraints(spark, str(tmp_path), output)
        status_df = Warehouse(spark, output).read(cleaning.CONSTRAINT_STATUS)
        assert status_df.count() == 23
        return to_multiset(status_df.where("NOT in_force").select("table_name"))

    deliver(
        tmp_path,
        trips=[{"trip_id": 1, "trip_date": "1999-01-01", "bus_id": 1, "route_id": 1}],
    )
    assert get_unenforced_tables() == {}
    deliver(tmp_path, buses=[{"bus_id": 1, "capacity": 0}])
    assert get_unenforced_tables() == {("buses",): 2}


def test_every_ticket_is_either_clean_or_quarantined(spark, messy, output):
    cleaning.quarantine_tickets(spark, messy, output)
    warehouse = Warehouse(spark, output)
    quarantined_df = warehouse.read(cleaning.TICKET_QUARANTINE).drop("failed_rules")
    combined_df = warehouse.read(cleaning.CLEAN_TICKETS).unionByName(quarantined_df)
    assert_same_rows(combined_df, open_tables(spark, messy)["tickets"])


def test_inserts_are_atomic_and_idempotent(spark, tmp_path, output):
    source = deliver(
        tmp_path,
        tickets=[{"ticket_id": 1}],
        row_changes=[
            change(1, "tickets", "I", statement=7, ticket_id=2),
            change(2, "tickets", "I", statement=7, ticket_id=1, final_price="-1"),
            change(3, "tickets", "I", statement=8, ticket_id=3),
        ],
    )
    for _ in range(2):
        outcomes_df = constraints.insert_tickets_checked(spark, source, output)
        assert to_multiset(outcomes_df) == {(7, 2, 1, False): 1, (8, 1, 0, True): 1}
    warehouse = Warehouse(spark, output)
    assert to_multiset(warehouse.read("tickets").select("ticket_id")) == {
        (1,): 1,
        (3,): 1,
    }
    quarantined_df = warehouse.read(constraints.INSERT_QUARANTINE).select(
        "change_id", "failed_rules"
    )
    assert to_multiset(quarantined_df) == {(1, ()): 1, (2, ("key", "price")): 1}


def test_account_merge_deduplicates_emails_and_preserves_tickets(spark, messy, output):
    merges_df = cleaning.merge_customer_accounts(spark, messy, output)
    assert_same_rows(cleaning.merge_customer_accounts(spark, messy, output), merges_df)
    before = open_tables(spark, messy)
    after = open_tables(spark, output)
    emails_df = (
        after["customers"]
        .selectExpr("lower(rtrim(email)) AS email")
        .where("email <> ''")
    )
    assert set(to_multiset(emails_df).values()) == {1}
    survivor_ids = dict(to_tuples(merges_df.drop("tickets_moved")))
    old, new = (
        to_tuples(t["tickets"].select("ticket_id", "customer_id"))
        for t in (before, after)
    )
    assert {
        ticket_id: survivor_ids.get(customer_id, customer_id)
        for ticket_id, customer_id in old
    } == dict(new)
    old, new = (
        to_tuples(t["adjustments"].select("adjustment_id", "customer_id"))
        for t in (before, after)
    )
    assert (
        {
            row_id: survivor_ids.get(customer_id, customer_id)
            for row_id, customer_id in old
        }
        == dict(new)
        != dict(old)
    )
    violations_df = count_violations(
        {"customers": after["customers"]}, REPORTING, [CONSTRAINTS[5]]
    )
    assert (
        violations_df.first().violations
        == after[cleaning.UNMERGED_ACCOUNTS].count()
        > 0
    )
