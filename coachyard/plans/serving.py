"""Stored reports, facts and totals, and keeping them current as the tables change."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, trunc, year, zeroifnull

from coachyard.catalog.guards import IMMUTABLE_PRICE, GUARDS
from coachyard.catalog.reporting import REPORTING
from coachyard.catalog.rules import sql_literal
from coachyard.functions.dates import in_period, years_between
from coachyard.functions.terms import (
    discount_amount,
    is_no_show,
    is_registered,
    coalesce_zero,
)
from coachyard.operators.joins import Lookup, lookup, lookup_all
from coachyard.operators.mutations import REMOVED
from coachyard.operators.sizing import measured
from coachyard.plans.cleaning import with_repaired_dates
from coachyard.plans.journal import stage_changes
from coachyard.reports import occupancy, passengers, reliability, revenue, sales
from coachyard.reports.common import ROLLUPS
from coachyard.reports.views import city_trips_by_gender, register_views
from coachyard.scratch import materialize_bulk
from coachyard.session import map_concurrently
from coachyard.sources.tables import Source, Tables, open_tables
from coachyard.sources.warehouse import Replace, Upsert, Warehouse

TICKET_FACTS = "ticket_facts"
ROUTE_REVENUE = "route_revenue"

BUSINESS_REPORTS = (
    occupancy.trips_in_load_band,
    occupancy.underfilled_trips,
    occupancy.low_load_weekends,
    occupancy.busiest_route_per_weekday,
    revenue.top_trips_by_revenue,
    revenue.route_revenue_tails,
    revenue.peak_departure_revenue,
    revenue.age_discount_total,
    revenue.top_unregistered_discounts,
    sales.top_full_fare_sellers,
    sales.top_discount_revenue_sellers,
    sales.top_cabin_type,
    sales.top_location_per_weekday,
    sales.top_location_types,
    passengers.weekend_registered_ratio,
    passengers.registered_majority_trips,
    passengers.peak_unregistered_hour,
    passengers.top_customers_after_hour,
    reliability.no_shows_by_purchase_hour,
    reliability.most_delayed_routes,
    reliability.fewest_no_show_routes,
)

_REVENUE_KEY = ("route_id", "purchase_year")


def run_report_suite(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Store all 21 business reports, each in a folder of its own, and count their rows.

    Each report is published as soon as it is done, tagged with ``run``, by default a fingerprint of
    the source's files. A restart under the same tag computes only the missing ones; a new tag
    computes all again. Fifteen of the reports share three rollups of the tickets.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, output)
    run = run or tables.fingerprint(*REPORTING)
    missing = [
        r
        for r in BUSINESS_REPORTS
        if warehouse.properties(r.__name__).get("run") != run
    ]
    if missing:
        summed = map_concurrently(
            spark, materialize_bulk, [r.summed(tables) for r in ROLLUPS]
        )
        tables = tables.replacing(
            **{r.name: rows for r, rows in zip(ROLLUPS, summed, strict=True)}
        )

    def store(report: Callable[[SparkSession, Source], DataFrame]) -> None:
        warehouse.commit(
            {report.__name__: Replace(report(spark, tables), properties={"run": run})}
        )

    map_concurrently(spark, store, missing)
    stored = warehouse.describe(report.__name__ for report in BUSINESS_REPORTS)
    return stored.selectExpr("table_name AS report", "row_count")


def build_ticket_facts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Store one wide row per ticket with the facts that reports share, by ``purchase_month``.

    A null or dangling id leaves what lies behind it null, and never drops the ticket. Given any
    day of a ``month``, only that month is rebuilt.
    """
    tables = open_tables(spark, source)
    tickets, where = tables["tickets"], None
    if month:
        tickets = tickets.where(in_period("purchase_date", month.year, [month.month]))
        where = f"purchase_month = {sql_literal(month.replace(day=1))}"
    facts = lookup_all(tickets, _ticket_dimensions(tables)).select(
        "ticket_id",
        "purchase_date",
        "final_price",
        "trip_date",
        "route_id",
        "weekday_name",
        "capacity",
        "home_city",
        "location_name",
        years_between("birth_date", "purchase_date").alias("age_at_purchase"),
        discount_amount("final_price").cast("decimal(18,6)").alias("discount_amount"),
        is_registered().alias("registered"),
        is_no_show().alias("no_show"),
        trunc("purchase_date", "month").alias("purchase_month"),
    )
    warehouse = Warehouse(spark, output)
    warehouse.commit(
        {TICKET_FACTS: Replace(facts, where, partition_by=["purchase_month"])}
    )
    return warehouse.read(TICKET_FACTS).drop("purchase_month")


def _ticket_dimensions(tables: Tables) -> list[Lookup]:
    """Trips and customers are completed first, so tickets are shuffled at most once for each."""

    def names(table: str, alias: str) -> DataFrame:
        return tables[table].withColumnRenamed("name", alias)

    routes = tables["routes"].join(names("weekdays", "weekday_name"), "weekday_id")
    trips = lookup_all(
        tables["trips"],
        [Lookup(routes, ["route_id"]), Lookup(tables["buses"], ["bus_id"])],
    ).select("trip_id", "trip_date", "route_id", "weekday_name", "capacity")
    customers = lookup(
        tables["customers"], names("cities_states", "home_city"), "city_state_id"
    ).select("customer_id", "birth_date", "home_city")
    trips, customers = map_concurrently(tables.spark, measured, [trips, customers])
    locations = tables["locations"].selectExpr(
        "location_id AS purchase_location_id", "name AS location_name"
    )
    return [
        Lookup(trips, ["trip_id"]),
        Lookup(customers, ["customer_id"]),
        Lookup(locations, ["purchase_location_id"]),
        Lookup(tables["discounts"], ["discount_id"]),
    ]


def refresh_revenue_after_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Keep tickets and revenue per route and purchase year current under the frozen-price guard.

    The totals are summed from all tickets once, and again only if another job has since rewritten
    the tickets or trips. After that, each change takes its old row out and puts its new row in,
    in the same commit as the tickets. The ``_before`` columns keep the last full count.
    """
    warehouse = Warehouse(spark, output)
    tables = open_tables(spark, source).updated_by(warehouse)
    summed_at = warehouse.version_of(ROUTE_REVENUE)
    if not summed_at or summed_at < max(
        map(warehouse.version_of, ("tickets", "trips"))
    ):
        before = _aggregate_route_revenue(
            tables["tickets"], lit(1), tables["trips"]
        ).selectExpr(
            *_REVENUE_KEY,
            "tickets AS tickets_before",
            "revenue AS revenue_before",
            "tickets AS tickets_after",
            "revenue AS revenue_after",
        )
        warehouse.store(ROUTE_REVENUE, before)

    staged = stage_changes(tables, warehouse, [IMMUTABLE_PRICE])
    patch = staged.patches["tickets"]
    old = tables.among("tickets", patch.select("ticket_id"))
    new = patch.where(~col(REMOVED)).drop(REMOVED)
    moved = old.withColumn("sign", lit(-1)).unionByName(new.withColumn("sign", lit(1)))
    totals = (
        _aggregate_route_revenue(moved, col("sign"), tables["trips"])
        .where("tickets <> 0 OR revenue <> 0")
        .join(warehouse.read(ROUTE_REVENUE), list(_REVENUE_KEY), "left")
        .select(
            *_REVENUE_KEY,
            zeroifnull("tickets_before").alias("tickets_before"),
            coalesce_zero("revenue_before").alias("revenue_before"),
            (zeroifnull("tickets_after") + col("tickets")).alias("tickets_after"),
            coalesce_zero(coalesce_zero("revenue_after") + col("revenue")).alias(
                "revenue_after"
            ),
        )
    )
    staged.commit(**{ROUTE_REVENUE: Upsert(totals, _REVENUE_KEY)})
    return warehouse.read(ROUTE_REVENUE).where(
        "tickets_before > 0 OR tickets_after > 0"
    )


def _aggregate_route_revenue(
    tickets: DataFrame, sign: Column, trips: DataFrame
) -> DataFrame:
    return (
        tickets.where(isnotnull("purchase_date"))
        .groupBy("trip_id", year("purchase_date").alias("purchase_year"))
        .agg(
            F.sum(sign).alias("tickets"),
            F.sum(sign * col("final_price")).alias("revenue"),
        )
        .join(trips.where(isnotnull("route_id")), "trip_id")
        .groupBy(*_REVENUE_KEY)
        .agg(
            F.sum("tickets").alias("tickets"),
            coalesce_zero(F.sum("revenue")).alias("revenue"),
        )
    )


def refresh_views_after_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the guarded changes, repair trip dates, and then serve the views from the result.

    Returns the home-city view at two stages: ``before``, over the source, and ``after``.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, output)
    staged = stage_changes(tables, warehouse, GUARDS)
    trips = with_repaired_dates(staged.results["trips"]).drop("repaired")
    staged.commit(trips=Replace(trips))
    register_views(spark, tables.updated_by(warehouse))
    before = city_trips_by_gender(spark, tables).selectExpr("'before' AS stage", "*")
    return before.unionByName(
        spark.sql("SELECT 'after' AS stage, * FROM vw_city_trip_gender_2016")
    )
