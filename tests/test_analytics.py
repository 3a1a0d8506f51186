"""Tests for fleet, financial and ticketing analytics on inputs small enough to verify by hand."""

import json
from datetime import date
from decimal import Decimal

from coachyard.analytics import costs, fleet, networks, payments
from coachyard.quality import ticketing
from tests.support import to_multiset, deliver, to_tuples


def forms(*specs):
    """Build sequentially numbered depot records for bus 1 from (kind, IDs, payload) tuples."""
    return [
        {
            "record_id": record_id,
            "kind": kind,
            "sent_at": "2017-01-01",
            "bus_id": 1,
            **ids,
        }
        | {"payload": json.dumps(payload)}
        for record_id, (kind, ids, payload) in enumerate(specs)
    ]


def make_trips_on_days(*days):
    return [
        {"trip_id": day, "bus_id": 1, "trip_date": date(2017, 1, day)} for day in days
    ]


def test_nested_policy_does_not_end_insurance_coverage(spark, tmp_path):
    policies = [
        (
            "insurance",
            {},
            {"start_date": f"2017-01-{start}", "expiration_date": f"2017-01-{end}"},
        )
        for start, end in [(10, 20), (12, 13), (25, 25)]
    ]
    source = deliver(
        tmp_path,
        trips=make_trips_on_days(9, 10, 15, 20, 25),
        depot_records=forms(*policies),
    )
    uninsured_df = fleet.uninsured_trips(spark, source).select(
        "trip_id", "last_covered"
    )
    assert dict(to_tuples(uninsured_df)) == {9: None, 25: date(2017, 1, 20)}


def test_only_latest_service_sets_due_date(spark, tmp_path):
    services = [
        (
            "maintenance",
            {},
            {"maintenance_date": service_date, "next_maintenance_date": due_date},
        )
        for service_date, due_date in [
            ("2017-01-01", "2017-01-02"),
            ("2017-01-01", "2017-01-10"),
            ("2017-01-20", "soon"),
        ]
    ]
    source = deliver(
        tmp_path, trips=make_trips_on_days(10, 13, 20), depot_records=forms(*services)
    )
    overdue_df = fleet.trips_past_maintenance(spark, source).select(
        "trip_id", "days_overdue"
    )
    assert to_tuples(overdue_df) == [(13, 3)]


def test_detects_double_booking_with_overnight_trip(spark, tmp_path):
    route_hours = {1: (22, 6), 2: (5, 9), 3: (6, 7)}
    source = deliver(
        tmp_path,
        routes=[
            {
                "route_id": n,
                "scheduled_start_time": start * 3600,
                "scheduled_end_time": end * 3600,
            }
            for n, (start, end) in route_hours.items()
        ],
        trips=[
            trip | {"route_id": trip["trip_id"]}
            for trip in make_trips_on_days(*route_hours)
        ],
    )
    assert to_tuples(fleet.double_booked_trips(spark, source)) == [
        ("bus_id", 1, 2, 1, 3600)
    ]


def test_allocates_bus_costs_to_trips_by_mileage(spark, tmp_path):
    source = deliver(
        tmp_path,
        buses=[{"bus_id": 1}],
        trips=make_trips_on_days(1),
        tickets=[{"ticket_id": 1, "trip_id": 1, "final_price": "50"}],
        depot_records=forms(
            ("cleaning", {}, {"cost": "100"}),
            ("mileage", {"trip_id": 1}, {"miles_traveled": "20"}),
            ("mileage", {}, {"miles_traveled": "10"}),
        ),
    )
    assert to_tuples(costs.trip_margins(spark, source)) == [
        (1, 20, Decimal("66.66"), 50, Decimal("-16.66"))
    ]


def test_flags_double_refund_but_ignores_redelivered_record(spark, tmp_path):
    def make_transaction(ticket_id, status):
        return {
            "ticket_id": ticket_id,
            "payment_id": ticket_id,
            "amount": "10",
            "status": status,
        }

    source = deliver(
        tmp_path,
        tickets=[
            {"ticket_id": n, "customer_id": 1, "final_price": "10"} for n in (1, 2)
        ],
        payments=[
            make_transaction(n, "Refunded") | {"updated_at": "2017-01-01"}
            for n in (1, 2)
        ],
        adjustments=[
            make_transaction(ticket_id, "Processed")
            | {"adjustment_id": adjustment_id, "kind": "refund"}
            for adjustment_id, ticket_id in [(1, 1), (1, 1), (2, 2), (3, 2)]
        ],
    )
    reconciled_df = payments.reconcile_ticket_payments(spark, source)
    assert to_tuples(reconciled_df) == [(2, 10, 10, 20, "over_refunded")]
    suspect_refunds_df = payments.suspect_refunds(spark, source)
    assert to_multiset(suspect_refunds_df) == {
        (n, 2, ("exceeds_payment",)): 1 for n in (2, 3)
    }


def test_duplicate_customers_match_on_either_phone_but_not_email_to_phone(
    spark, tmp_path
):
    # The email addresses and phone numbers are synthetic.
    contacts = [
        {"email": "ana@example.test", "phone1": "555"},
        {"email": "ANA@example.test ", "phone2": "5550100001"},
        {"phone1": "5550100001"},
        {"email": "5550100001", "phone1": "555"},
    ]
    source = deliver(
        tmp_path, customers=[c | {"customer_id": n} for n, c in enumerate(contacts)]
    )
    groups_df = networks.duplicate_customer_groups(spark, source)
    assert to_multiset(groups_df) == {(n, 0, 3): 1 for n in range(3)}


def test_flags_latest_sale_as_oversold_and_higher_id_as_duplicate(spark, tmp_path):
    purchase_dates = {1: "2017-01-01", 2: None, 3: None}
    source = deliver(
        tmp_path,
        buses=[{"bus_id": 1, "capacity": 2}],
        trips=make_trips_on_days(1),
        tickets=[
            {"ticket_id": n, "trip_id": 1, "purchase_date": d}
            for n, d in purchase_dates.items()
        ],
    )
    assert to_tuples(ticketing.check_overselling(spark, source)) == [(1, 1, 2, 3)]
    assert to_tuples(ticketing.check_duplicate_sales(spark, source)) == [(3, 2)]
