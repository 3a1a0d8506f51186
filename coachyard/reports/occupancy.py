"""Occupancy and load factor reports for trips and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    trunc,
    try_divide,
    zeroifnull,
)

from coachyard.functions.dates import is_weekend, seconds_of, week_number
from coachyard.functions.terms import (
    delay_minutes,
    is_no_show,
    coalesce_zero,
    share_of_capacity,
)
from coachyard.functions.text import normalize_text, is_any_of
from coachyard.operators.joins import Lookup, lookup, lookup_all
from coachyard.operators.ranking import top_per_group
from coachyard.policy import SERVICE_YEARS, WORKING_DAYS
from coachyard.reports.common import (
    BY_TRIP,
    Months,
    Years,
    get_bus_capacities,
    count_tickets_per_trip,
    get_routes_with_weekday,
    totals,
    filter_trips_by_period,
)
from coachyard.sources.tables import Source, open_tables

MIN_LOAD_FACTOR = 0.10
TARGET_LOAD_FACTOR_RANGE = (0.25, 0.75)


def trips_in_load_band(
    spark: SparkSession,
    source: Source,
    years: Years = SERVICE_YEARS,
    band: tuple[float, float] = TARGET_LOAD_FACTOR_RANGE,
) -> DataFrame:
    """Return trips with a load factor within ``band``, ordered by tickets sold descending.

    Both bounds are inclusive. Trips without tickets are excluded.
    """
    tables = open_tables(spark, source)
    return (
        lookup(
            filter_trips_by_period(tables, years),
            get_bus_capacities(tables),
            "bus_id",
            "inner",
        )
        .join(count_tickets_per_trip(BY_TRIP.rows(tables)), "trip_id")
        .where(col("tickets_sold").between(*map(share_of_capacity, band)))
        .selectExpr("trip_id", "capacity", "tickets_sold AS quantity")
        .orderBy(desc("quantity"), "trip_id")
    )


def underfilled_trips(
    spark: SparkSession,
    source: Source,
    years: Years = SERVICE_YEARS,
    min_load: float = MIN_LOAD_FACTOR,
) -> DataFrame:
    """Return trips that sold fewer tickets than the required minimum, including empty trips.

    The minimum is ``min_load`` times the bus capacity, rounded up.
    """
    tables = open_tables(spark, source)
    return (
        lookup(
            filter_trips_by_period(tables, years),
            get_bus_capacities(tables),
            "bus_id",
            "inner",
        )
        .join(count_tickets_per_trip(BY_TRIP.rows(tables)), "trip_id", "left")
        .select(
            "trip_id",
            col("trip_date").alias("date"),
            "bus_id",
            zeroifnull("tickets_sold").alias("tickets_sold"),
            "capacity",
            ceil(share_of_capacity(min_load))
            .cast("int")
            .alias("minimum_required_passengers"),
        )
        .where("tickets_sold < minimum_required_passengers")
    )


def low_load_weekends(
    spark: SparkSession,
    source: Source,
    year: int = 2016,
    band: tuple[float, float] = (0.10, 0.30),
) -> DataFrame:
    """Return weeks whose combined Saturday and Sunday load factor is within ``band``.

    Capacity is counted once per trip, and only for trips that sold a ticket. Weeks start on Sunday.
    """
    tables = open_tables(spark, source)
    trips = filter_trips_by_period(tables, year).where(is_weekend("trip_date"))
    return (
        lookup(trips, get_bus_capacities(tables), "bus_id", "inner")
        .join(count_tickets_per_trip(BY_TRIP.rows(tables)), "trip_id")
        .groupBy(week_number("trip_date").alias("week_number"))
        .agg(try_divide(F.sum("tickets_sold"), F.sum("capacity")).alias("load_ratio"))
        .where(col("load_ratio").between(*band))
        .orderBy("week_number")
    )


def busiest_route_per_weekday(
    spark: SparkSession,
    source: Source,
    year: int = 2016,
    months: Months = (6, 7, 8),
    leaving: tuple[str, str] = ("14:00", "20:00"),
) -> DataFrame:
    """Return the route with the most tickets sold for each scheduled working day.

    Only trips whose actual departure is within the inclusive ``leaving`` range are counted.
    """
    tables = open_tables(spark, source)
    trips = filter_trips_by_period(tables, year, months).where(
        col("start_time_actual").between(*map(seconds_of, leaving))
    )
    trip_sales = trips.join(count_tickets_per_trip(BY_TRIP.rows(tables)), "trip_id")
    route_sales = totals(
        trip_sales, "route_id", tickets_sold=F.sum("tickets_sold")
    ).join(
        get_routes_with_weekday(tables).where(is_any_of("weekday_name", WORKING_DAYS)),
        "route_id",
    )
    return (
        top_per_group(
            route_sales,
            normalize_text("weekday_name"),
            1,
            desc("tickets_sold"),
            "route_id",
        )
        .select("route_id", "weekday_name", "tickets_sold")
        .orderBy(normalize_text("weekday_name"))
    )


def route_month_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return load factor, revenue, no-shows and delay for each route and month with trips.

    Capacity and delay are counted once per trip, including empty trips.
    """
    tables = open_tables(spark, source)
    trip_sales = totals(
        tables["tickets"],
        "trip_id",
        sold=count("*"),
        missed=count_if(is_no_show()),
        takings=F.sum("final_price"),
    )
    trips = lookup_all(
        tables["trips"].where(isnotnull("trip_date")),
        [
            Lookup(tables["routes"], ["route_id"], "inner"),
            Lookup(get_bus_capacities(tables), ["bus_id"]),
        ],
    )
    monthly_totals = totals(
        trips.join(trip_sales, "trip_id", "left").fillna(0, ["sold", "missed"]),
        "route_id",
        trunc("trip_date", "month").alias("trip_month"),
        trips=count("*"),
        tickets_sold=F.sum("sold"),
        no_shows=F.sum("missed"),
        revenue=coalesce_zero(F.sum("takings")),
        seats=zeroifnull(F.sum("capacity")),
        delay_minutes=F.sum(delay_minutes()),
        underfilled_trips=count_if(col("sold") < share_of_capacity(MIN_LOAD_FACTOR)),
    )
    return monthly_totals.withColumn(
        "load_ratio", expr("IF(seats > 0, tickets_sold / seats, NULL)")
    )
