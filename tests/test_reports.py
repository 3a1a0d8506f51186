"""Tests for reports on hand-checkable datasets, with default and custom parameters."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from coachyard.reports import (
    estimates,
    occupancy,
    passengers,
    reliability,
    revenue,
    sales,
    views,
)
from tests.support import (
    to_multiset,
    deliver,
    run_sql,
    new_session_with_settings,
    to_tuples,
)


def tickets(*row_specs):
    """Build ticket rows with sequential IDs from (count, column values) pairs."""
    rows = [row for count, row in row_specs for _ in range(count)]
    return [{"ticket_id": ticket_id, **row} for ticket_id, row in enumerate(rows)]


def test_load_band_bounds_are_inclusive(spark, tmp_path):
    ticket_counts = (4, 5, 15, 16)
    source = deliver(
        tmp_path,
        buses=[{"bus_id": 1, "capacity": 20}],
        trips=[
            {"trip_id": n, "trip_date": "2017-12-31", "bus_id": 1}
            for n in ticket_counts
        ],
        tickets=tickets(*[(n, {"trip_id": n}) for n in ticket_counts]),
    )
    assert to_tuples(occupancy.trips_in_load_band(spark, source)) == [
        (15, 20, 15),
        (5, 20, 5),
    ]
    assert to_tuples(occupancy.trips_in_load_band(spark, source, band=(0.8, 1))) == [
        (16, 20, 16)
    ]
    assert occupancy.trips_in_load_band(spark, source, years=2016).isEmpty()


def test_empty_trip_is_underfilled_but_excluded_from_weekend_capacity(spark, tmp_path):
    source = deliver(
        tmp_path,
        buses=[{"bus_id": 1, "capacity": 30}],
        trips=[{"trip_id": n, "trip_date": "2016-01-03", "bus_id": 1} for n in (1, 2)],
        tickets=tickets((3, {"trip_id": 1})),
    )
    underfilled_df = occupancy.underfilled_trips(spark, source).drop("date")
    assert to_tuples(underfilled_df) == [(2, 1, 0, 30, 3)]
    assert to_tuples(occupancy.low_load_weekends(spark, source)) == [(2, 0.1)]


def test_single_route_is_in_bottom_decile(spark, tmp_path):
    source = deliver(
        tmp_path,
        routes=[{"route_id": 1}, {"route_id": 2}],
        trips=[{"trip_id": 1, "route_id": 1}],
        tickets=tickets(
            (2, {"trip_id": 1, "purchase_date": "2017-05-05", "final_price": "1.25"})
        ),
    )
    assert to_tuples(revenue.route_revenue_tails(spark, source)) == [
        (1, Decimal("2.5"), "Bottom 10%")
    ]
    assert to_tuples(revenue.age_discount_total(spark, source)) == [(None, 0)]


def test_weekend_ratio_time_cutoff_is_exclusive(spark, tmp_path):
    trip = {"trip_date": "2017-03-01", "route_id": 1}
    source = deliver(
        tmp_path,
        code_lists=[{"code_id": 6, "list_name": "weekdays", "name": "SATURDAY "}],
        routes=[{"route_id": 1, "weekday_id": 6}],
        trips=[
            trip | {"trip_id": time, "start_time_actual": time}
            for time in (39600, 39601)
        ],
        tickets=tickets(
            (2, {"trip_id": 39600}), (1, {"trip_id": 39601, "customer_id": 1})
        ),
    )
    report = passengers.weekend_registered_ratio
    assert to_tuples(report(spark, source)) == [("March", 3, None)]
    assert to_tuples(report(spark, source, after="10:59:59")) == [("March", 3, 0.5)]


def test_orphan_customer_id_counts_as_registered_but_not_as_existing_customer(
    spark, tmp_path
):
    sale = {"customer_id": 9, "purchase_date": "2017-02-01", "purchase_location_id": 1}
    source = deliver(
        tmp_path,
        code_lists=[
            {"code_id": 1, "list_name": "cabin_types", "name": "Saver"},
            {
                "code_id": 1,
                "list_name": "discounts",
                "name": "Third",
                "percentage": "33.33",
            },
        ],
        locations=[{"location_id": 1, "location_type_id": 1}],
        tickets=tickets(
            (1, sale | {"cabin_type_id": 1}),
            (1, sale | {"discount_id": 1, "final_price": "0.01"}),
        ),
    )
    assert to_tuples(sales.top_cabin_type(spark, source)) == [("Saver", 1)]
    assert sales.top_location_types(spark, source).isEmpty()
    discounts_df = revenue.top_unregistered_discounts(spark, source)
    assert to_tuples(discounts_df) == [(1, "Third", 1, Decimal("0.003333"))]


def test_fewest_no_show_routes_excludes_routes_without_no_shows(spark, tmp_path):
    base_ticket = {"customer_id": 1, "boarding_date": "2017-01-01"}
    source = deliver(
        tmp_path,
        routes=[{"route_id": n} for n in (1, 2)],
        trips=[
            {"trip_id": n, "route_id": n, "trip_date": "2017-01-01"} for n in (1, 2)
        ],
        tickets=tickets(
            (1, base_ticket | {"trip_id": 1, "boarding_time": 0}),
            (2, base_ticket | {"trip_id": 2}),
        ),
    )
    assert to_tuples(reliability.fewest_no_show_routes(spark, source)) == [(2, 2)]


def test_publishing_replaces_existing_views(spark, empty, messy):
    assert to_multiset(views.publish_views(spark, empty)) == {
        (view.name, 0, 0): 1 for view in views.VIEWS
    }
    published = to_multiset(views.publish_views(spark, messy))
    for view in views.VIEWS:
        expected = view.query(spark, messy).toArrow()
        assert to_multiset(spark.sql(f"SELECT * FROM {view.name}")) == to_multiset(
            expected
        )
        assert (
            view.name,
            expected.num_rows,
            sum(expected[view.measure].to_pylist()),
        ) in published


@pytest.mark.parametrize("trips_on_route", [1, 7, 60_000])
def test_delay_percentiles_are_observed_values_within_rank_tolerance(
    spark, tmp_path, trips_on_route
):
    starts = [n * n * 7919 % 86_400 for n in range(trips_on_route)]
    trips = [
        {"trip_id": n, "route_id": 1, "start_time_actual": s}
        for n, s in enumerate(starts)
    ]
    routes = [{"route_id": 1, "scheduled_start_time": 3659}, {"route_id": 2}]
    null_delay_trips = [
        {"trip_id": -1, "route_id": 1},
        trips[0] | {"trip_id": -2, "route_id": 2},
    ]
    deliver(tmp_path, routes=routes, trips=[*null_delay_trips, *trips[::2]])
    source = deliver(tmp_path, trips=trips[1::2])

    ((route_id, count, *percentiles),) = to_tuples(
        estimates.approx_delay_percentiles(spark, source)
    )
    delays = sorted(max(start // 60 - 60, 0) for start in starts)
    assert (route_id, count) == (1, len(delays)) and percentiles == sorted(percentiles)
    for quantile, delay in zip((0.5, 0.9, 0.99), percentiles, strict=True):
        assert delay in delays
        assert bisect_left(delays, delay) <= (quantile + 0.01) * count
        assert bisect_right(delays, delay) >= (quantile - 0.01) * count


def test_detects_frequent_customer_among_many_infrequent_customers(spark, tmp_path):
    for part in range(4):
        customer_ids = (
            [-1] * 101
            + [-2] * 100
            + [None] * 50
            + list(range(part * 799, (part + 1) * 799))
        )
        rows = [
            {"ticket_id": part * 2000 + n, "customer_id": c}
            for n, c in enumerate(customer_ids)
        ]
        source = deliver(tmp_path, tickets=rows)
    assert (
        run_sql(source, "SELECT count(customer_id) FROM tickets")[0][0].as_py() == 4000
    )
    assert to_tuples(estimates.approx_frequent_customers(spark, source, 10)) == [
        (-1, 404, 4000)
    ]


def test_merging_full_sketches_retains_frequent_customers(spark, tmp_path):
    """Every file overflows its sketch; one heavy hitter spans all files and one is in just one."""
    for part in range(12):
        frequent_ids = [-1] * 21 + [-2] * (241 if part == 7 else 0) + [-3] * 20
        customer_ids = frequent_ids + list(
            range(1000 * part, 1000 * (part + 1) - len(frequent_ids))
        )
        rows = [
            {"ticket_id": 1000 * part + n, "customer_id": c}
            for n, c in enumerate(customer_ids)
        ]
        source = deliver(tmp_path, tickets=rows)
    three_partition_session = new_session_with_settings(
        spark, {"spark.sql.shuffle.partitions": "3"}
    )
    result_df = estimates.approx_frequent_customers(three_partition_session, source, 50)
    assert sorted(to_tuples(result_df)) == [(-2, 241, 12_000), (-1, 252, 12_000)]
