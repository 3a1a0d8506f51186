"""Results worked out by hand on a few made-up rows: ties, null groups, namesakes and boundaries."""

import json
from datetime import date
from decimal import Decimal

import pytest

from coachyard.analytics import networks, parts
from coachyard.plans import changes, depot, loading
from coachyard.quality import keys, rows
from coachyard.reports import (
    estimates,
    occupancy,
    passengers,
    reliability,
    revenue,
    sales,
    views,
)
from tests.support import to_multiset, change, deliver

SECONDS_PER_HOUR = 3600
DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def table(columns, *values):
    return [dict(zip(columns.split(), row, strict=False)) for row in values]


def codes(list_name, *names):
    return [
        {"list_name": list_name, "code_id": n, "name": name}
        for n, name in enumerate(names, 1)
    ]


def sold(*groups):
    """Tickets from pairs of how many, and what they hold."""
    tickets = [values for count, values in groups for _ in range(count)]
    return [values | {"ticket_id": number} for number, values in enumerate(tickets)]


def forms(kind, *payloads):
    return [
        {
            "record_id": number,
            "kind": kind,
            "sent_at": "2017-01-01",
            "payload": json.dumps(payload),
        }
        for number, payload in enumerate(payloads)
    ]


@pytest.fixture
def result_of(spark, tmp_path):
    """The distinct rows of a query on the given tables, which always include the weekdays."""

    def run(query, *columns, code_lists=(), **tables):
        source = deliver(
            tmp_path / query.__name__,
            code_lists=[*codes("weekdays", *DAYS), *code_lists],
            **tables,
        )
        found = to_multiset(query(spark, source).select(*columns or ["*"]))
        assert set(found.values()) <= {1}
        return set(found)

    return run


def test_the_afternoon_includes_its_bounds_and_a_tie_goes_to_the_lower_route(result_of):
    day = "2016-07-04"
    assert result_of(
        occupancy.busiest_route_per_weekday,
        routes=table("route_id weekday_id", (1, 1), (2, 1), (3, 1), (4, 6), (5, 2)),
        trips=table(
            "trip_id route_id trip_date start_time_actual",
            (1, 1, day, 20 * SECONDS_PER_HOUR + 1),
            (2, 2, day, 20 * SECONDS_PER_HOUR),
            (3, 3, day, 15 * SECONDS_PER_HOUR),
            (4, 4, day, 15 * SECONDS_PER_HOUR),
            (5, 5, day, 14 * SECONDS_PER_HOUR),
        ),
        tickets=sold(
            *[
                (count, {"trip_id": trip})
                for trip, count in enumerate([9, 2, 2, 9, 1], 1)
            ]
        ),
    ) == {(2, "Monday", 2), (5, "Tuesday", 1)}


def test_the_scorecard_counts_seats_and_delay_once_per_trip(result_of):
    boarded = {"boarding_date": "2017-03-06", "boarding_time": 0}
    assert result_of(
        occupancy.route_month_scorecard,
        routes=table("route_id scheduled_start_time", (1, 659)),
        buses=table("bus_id capacity", (1, 20)),
        trips=table(
            "trip_id route_id trip_date bus_id start_time_actual",
            (1, 1, "2017-03-06", 1, 660),
            (2, 1, "2017-03-31", 1, 0),
            (3, 1, "2017-04-01"),
        ),
        tickets=sold(
            (1, {"trip_id": 1, "final_price": "7", **boarded}), (1, {"trip_id": 1})
        ),
    ) == {
        (1, date(2017, 3, 1), 2, 2, 1, 7, 40, 1, 1, 0.05),
        (1, date(2017, 4, 1), 1, 0, 0, 0, 0, 0, 0, None),
    }


def test_a_majority_is_strict_and_a_dangling_customer_is_registered(result_of):
    assert result_of(
        passengers.registered_majority_trips,
        trips=table(
            "trip_id trip_date", (1, "2017-07-01"), (2, "2017-12-31"), (3, "2017-06-30")
        ),
        tickets=sold(
            *[(1, {"trip_id": n, "customer_id": 9}) for n in (1, 2, 3)],
            (1, {"trip_id": 2}),
        ),
    ) == {(1, 1, 0)}


def test_eleven_sharp_is_too_early_and_a_tie_goes_to_the_earlier_hour(result_of):
    starts = enumerate(
        [11 * SECONDS_PER_HOUR, 11 * SECONDS_PER_HOUR + 1, 13 * SECONDS_PER_HOUR]
    )
    assert result_of(
        passengers.peak_unregistered_hour,
        routes=table("route_id weekday_id", (1, 5)),
        trips=table(
            "trip_id start_time_actual route_id trip_date",
            *[(*s, 1, "2017-01-06") for s in starts],
        ),
        tickets=sold((5, {"trip_id": 0}), (2, {"trip_id": 1}), (2, {"trip_id": 2})),
    ) == {("Friday", 11, 2)}


def test_no_shows_keep_a_null_hour_and_hour_24(result_of):
    assert result_of(
        reliability.no_shows_by_purchase_hour,
        tickets=sold(
            (2, {}),
            (1, {"purchase_time": 86_400, "boarding_time": 5}),
            (1, {"purchase_time": 3599, "boarding_date": "2017-01-01"}),
            (1, {"purchase_time": 0, "customer_id": 1}),
            (
                1,
                {"purchase_time": 0, "boarding_date": "2017-01-01", "boarding_time": 0},
            ),
        ),
    ) == {(None, 2), (24, 1), (0, 1)}


def test_delay_counts_minute_boundaries_and_ignores_early_starts(result_of):
    runs = enumerate([(1, 60), (1, 0), (2, None), (3, 999)])
    assert result_of(
        reliability.most_delayed_routes,
        routes=table(
            "route_id weekday_id scheduled_start_time", (1, 6, 59), (2, 7, 0), (3, 1, 0)
        ),
        trips=table(
            "trip_id route_id start_time_actual trip_date",
            *[(n, *run, "2017-01-02") for n, run in runs],
        ),
    ) == {(1, 1), (2, 0)}


def test_trips_off_the_timetable_name_both_days(result_of):
    assert result_of(
        reliability.trips_off_timetable,
        routes=table("route_id weekday_id", (1, 7), (2, 8)),
        trips=table(
            "trip_id route_id trip_date",
            (1, 1, "2018-02-28"),
            (2, 1, "2018-02-25"),
            (3, 2, "2018-02-28"),
        ),
        tickets=sold((2, {"trip_id": 1})),
    ) == {(1, 1, date(2018, 2, 28), "Sunday", "Wednesday", 2, 0)}


def test_routes_that_leave_together_pool_their_revenue(result_of):
    assert result_of(
        revenue.peak_departure_revenue,
        routes=table(
            "route_id weekday_id scheduled_start_time city_state_id_origin",
            *[
                (1, 1, 600, 1),
                (2, 1, 600, 1),
                (3, 1, 601, 1),
                (4, 1, 5, 2),
                (5, 2, None, 1),
            ],
        ),
        trips=table("trip_id route_id", *[(n, n) for n in range(1, 6)]),
        tickets=table(
            "ticket_id trip_id final_price",
            (1, 1, 4),
            (2, 2, 4),
            (3, 3, 8),
            (4, 4, 99),
            (5, 5),
        ),
    ) == {("Monday", 600, 8), ("Tuesday", None, None)}


def test_sellers_are_cut_at_five_by_id_and_must_be_on_record(result_of):
    sale = {"purchase_date": "2017-10-01", "trip_id": 1, "final_price": "3"}
    tables = {
        "employees": table("employee_id", *[(n,) for n in range(1, 8)]),
        "routes": table("route_id weekday_id", (1, 5), (2, 6)),
        "trips": table("trip_id route_id", (1, 1), (2, 2)),
        "tickets": sold(
            *[(1, sale | {"employee_id": n}) for n in range(1, 8)],
            (9, sale | {"employee_id": 99}),
            (9, sale | {"employee_id": 7, "purchase_date": "2017-09-30"}),
            (2, sale | {"employee_id": 6, "discount_id": 42}),
            (9, sale | {"employee_id": 7, "discount_id": 42, "trip_id": 2}),
        ),
    }
    assert result_of(sales.top_full_fare_sellers, **tables) == {
        (n, None, None, 1) for n in range(1, 6)
    }
    assert result_of(sales.top_discount_revenue_sellers, **tables) == {
        (6, None, None, 6)
    }


def test_points_of_sale_with_one_name_count_as_one(result_of):
    sale = {"purchase_date": "2016-06-30", "trip_id": 1}
    assert result_of(
        sales.top_location_per_weekday,
        locations=table("location_id name", (1, "kiosk "), (2, "Kiosk"), (3, "Depot")),
        routes=table("route_id weekday_id", (1, 3)),
        trips=table("trip_id route_id", (1, 1)),
        tickets=sold(
            *[
                (count, sale | {"purchase_location_id": n})
                for n, count in enumerate([2, 2, 3], 1)
            ]
        ),
    ) == {(3, "Wednesday", "Kiosk", 4)}


def test_a_leap_day_birthday_falls_on_the_28th(result_of):
    assert result_of(
        views.customer_ticket_summary,
        *("customer_id", "age", "tickets_bought"),
        customers=table(
            "customer_id birth_date", (1, "2000-02-29"), (2, "2000-03-01"), (3,)
        ),
        tickets=sold((2, {"customer_id": 2}), (5, {"customer_id": 9})),
    ) == {(1, 18, 0), (2, 17, 2), (3, None, 0)}


def test_65_is_in_the_middle_band_and_an_unknown_age_in_the_oldest(result_of):
    tables = {
        "code_lists": codes("cities_states", "Aville", "aville ", None),
        "customers": table(
            "customer_id city_state_id birth_date",
            *[(1, 1, "1951-01-01"), (2, 1, "1950-12-31"), (3, 2), (4, 3, "1996-01-01")],
        ),
        "trips": table("trip_id trip_date", (1, "2016-01-01")),
        "tickets": sold(*[(n, {"trip_id": 1, "customer_id": n}) for n in range(1, 5)]),
    }
    assert result_of(views.top_cities_by_age_group, **tables) == {
        ("Aville", 1, 1, "36 to 65"),
        ("Aville", 2, 5, "65 or older"),
    }
    travellers = result_of(estimates.approx_travellers_by_city_age, **tables)
    assert {row[2:] for row in travellers if row[1] == "65 or older"} == {
        (1, 2, 1),
        (2, 3, 1),
        (None, 5, 2),
    }


def test_key_checks_count_repeats_once_and_nulls_as_equal(result_of):
    inserts = [
        change(n, "trips", "I", trip_id=key) for n, key in enumerate([1, 2, None])
    ]
    assert result_of(
        keys.check_primary_keys, trips=[{"trip_id": 1}], row_changes=inserts * 2
    ) == {
        ("trips", 1, 1, 1),
        ("trips", None, 0, 1),
    }
    plates = table(
        "bus_id license_plate", (1, "AÉ"), (2, "aé "), (3, " aé"), (4,), (5,)
    )
    assert result_of(
        keys.check_unique_keys, "row_id", "folded_value", buses=plates
    ) == {(1, "aé"), (2, "aé"), (4, None), (5, None)}
    pairs = table(
        "record_id kind driver_id", *[(n, "assignment", n // 2) for n in (1, 1, 2, 3)]
    )
    assert result_of(keys.check_driver_trip_unique, depot_records=pairs) == {
        (1, None, 2, 2)
    }


def test_row_checks_pass_unknowns_and_fail_on_the_bound(result_of):
    tables = {
        "trips": table("trip_id route_id", (1, 1)),
        "customers": table(
            "customer_id gender birth_date registration_date",
            *[(1, "f ", "2000-01-01", "2000-01-01"), (2, " F", "2000-01-01"), (3,)],
        ),
        "depot_records": table(
            "record_id kind luggage_id", (1, "damage"), (2, "damage", 5), (3, "fuel")
        ),
    }
    assert result_of(rows.check_not_null, **tables) == {("trips", 1, "bus_id")}
    assert result_of(rows.check_domains, **tables) == {("customers", 2, "gender", " F")}
    assert result_of(rows.check_column_pairs, **tables) == {
        ("customers", 1, "birth_date", "registration_date")
    }
    assert result_of(rows.check_conditional_presence, **tables) == {
        ("depot_records", 1, "damage")
    }


def test_every_bus_statement_is_refused_even_for_absent_keys(result_of):
    sent = [
        change(n, "buses", op, statement=7, bus_id=n or None)
        for n, op in enumerate("IDD")
    ]
    refused = result_of(
        changes.guard_read_only_buses, buses=[{"bus_id": 1}], row_changes=sent * 2
    )
    assert refused == {
        (7, 1, 0, 2, False, "Input, modification or deletion of rows not allowed", 1)
    }


def test_only_changes_that_apply_have_images(result_of):
    assert result_of(
        changes.trip_change_images,
        *("change_id", "op", "old_bus_id", "new_bus_id"),
        trips=[{"trip_id": 1, "bus_id": 50}],
        row_changes=[
            change(n, "trips", op, trip_id=1, bus_id=n) for n, op in enumerate("IUDUI")
        ],
    ) == {(1, "U", 50, 1), (2, "D", 1, None), (4, "I", None, 4)}


def test_forms_round_half_away_and_default_only_what_is_omitted(result_of):
    bad = {"cost": "99999999.995", "maintenance_date": "2017-02-30"}
    assert result_of(
        depot.conform_maintenance_records,
        *("record_id", "cost", "bad_fields"),
        depot_records=forms("maintenance", {"cost": " -1.005 "}, bad, {"cost": 1}),
    ) == {
        (0, Decimal("-1.01"), ()),
        (1, None, ("cost", "maintenance_date")),
        (2, None, ("payload",)),
    }
    assert result_of(
        depot.apply_cleaning_defaults,
        *("cleaning_date", "cleaning_type", "cost", "defaults_used"),
        depot_records=forms(
            "cleaning", {}, {"cleaning_type": None, "cost": "12,50"}, []
        ),
    ) == {(date(2018, 2, 28), "Regular", 0, 3), (date(2018, 2, 28), None, None, 1)}
    assert result_of(
        depot.derive_fuel_cost,
        "total_cost",
        depot_records=forms(
            "fuel",
            {"fuel_used": "1.115", "cost_per_gallon": "-2.01"},
            {"fuel_used": "1"},
        ),
    ) == {(Decimal("-2.2512"),), (None,)}


def test_an_older_version_never_fills_a_newer_ones_null(result_of):
    versions = table(
        "payment_id updated_at status", (1, "2017-01-01"), (1, "2016-12-31", "Pending")
    )
    assert result_of(
        loading.merge_payment_versions, "payment_id", "status", payments=versions * 2
    ) == {(1, None)}


def test_a_chain_takes_its_first_fork_and_a_loop_has_no_end(result_of):
    links = enumerate(
        [
            (1, 2, "1.5"),
            (2, 3, None),
            (2, 9, "9"),
            (3, 3, "9"),
            (5, 6, "1"),
            (6, 5, "1"),
        ]
    )
    exchanges = table(
        "adjustment_id ticket_id new_ticket_id amount kind",
        *[(n, *link, "exchange") for n, link in links],
    )
    assert result_of(networks.resolve_exchange_chains, adjustments=exchanges) == {
        (1, 3, 2, Decimal("1.5"), False),
        (2, 3, 1, 0, False),
        (5, None, None, None, True),
        (6, None, None, None, True),
    }


def test_legs_lead_one_way_and_only_over_routes_that_ran(result_of):
    assert result_of(
        networks.city_connections,
        routes=table(
            "route_id city_state_id_origin city_state_id_destination",
            (1, 1, 2),
            (2, 2, 3),
            (3, 1, 3),
        ),
        trips=table(
            "trip_id route_id trip_date",
            (1, 1, "2016-01-01"),
            (2, 2, "2017-12-31"),
            (3, 3, "2018-01-01"),
        ),
    ) == {(1, 2, 1), (2, 3, 1), (1, 3, 2)}


def test_a_part_right_at_its_level_is_reordered_from_the_first_supplier_row(result_of):
    export = [
        *table(
            "row_id table_name part_id quantity reorder_level part_supplier_id",
            (1, "PartInventory", 1, 5, 5, 7),
            (2, "PartInventory", 2, 6, 5, 7),
        ),
        *table(
            "row_id table_name part_supplier_id lead_time",
            (4, "PartSuppliers", 7, 30),
            (3, "PartSuppliers", 7, 10),
        ),
        *table(
            "row_id table_name part_id quantity",
            (5, "PartsUsed", 1, 4),
            (6, "PartsUsed", 1, -1),
        ),
    ]
    columns = ("row_id", "lead_time", "supplier_name", "quantity_used")
    assert result_of(parts.parts_to_reorder, *columns, operational_rows=export) == {
        (1, 10, None, 3)
    }
