"""Reliability reports: departure delays, off-timetable trips and passenger no-shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, desc, weekday, zeroifnull

from coachyard.functions.dates import weekday_name
from coachyard.functions.terms import delay_minutes, coalesce_zero
from coachyard.functions.text import is_any_of
from coachyard.operators.joins import lookup, prefilter_by_keys
from coachyard.policy import WEEKEND_DAYS
from coachyard.reports.common import (
    BY_SEGMENT,
    BY_TRIP,
    Months,
    filter_routes_by_weekday,
    sum_ticket_count,
    totals,
    filter_trips_by_period,
)
from coachyard.sources.tables import Source, open_tables


def no_shows_by_purchase_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count unregistered passengers' no-shows by purchase hour, highest count first."""
    no_shows = BY_SEGMENT.rows(open_tables(spark, source)).where(
        "NOT registered AND no_show"
    )
    hourly_counts = totals(
        no_shows, "purchase_hour", missed_tickets_count=sum_ticket_count(no_shows)
    )
    return hourly_counts.orderBy(desc("missed_tickets_count"), "purchase_hour")


def most_delayed_routes(
    spark: SparkSession, source: Source, year: int = 2017, k: int = 3
) -> DataFrame:
    """Return the top ``k`` weekend routes by total departure delay in minutes."""
    tables = open_tables(spark, source)
    routes = filter_routes_by_weekday(tables, is_any_of("name", WEEKEND_DAYS))
    trips = lookup(filter_trips_by_period(tables, year), routes, "route_id", "inner")
    return (
        totals(trips, "route_id", total_delayed_minutes=F.sum(delay_minutes()))
        .orderBy(desc("total_delayed_minutes"), "route_id")
        .limit(k)
    )


def fewest_no_show_routes(
    spark: SparkSession,
    source: Source,
    year: int = 2017,
    months: Months = (1, 2, 3, 4, 5, 6),
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` routes with the lowest nonzero count of registered-customer no-shows."""
    tables = open_tables(spark, source)
    tickets = BY_TRIP.rows(tables).where("registered AND no_show")
    trips = totals(tickets, "trip_id", missed=sum_ticket_count(tickets)).join(
        filter_trips_by_period(tables, year, months), "trip_id"
    )
    return (
        totals(trips, "route_id", missed_trips=F.sum("missed"))
        .join(tables["routes"].select("route_id"), "route_id")
        .orderBy("missed_trips", "route_id")
        .limit(k)
    )


def trips_off_timetable(spark: SparkSession, source: Source) -> DataFrame:
    """Return trips that ran on a different weekday than their route's, with their ticket sales.

    These tickets fall under different days in timetable-day and calendar-day reports.
    """
    tables = open_tables(spark, source)
    routes = (
        tables["routes"]
        .where("weekday_id BETWEEN 1 AND 7")
        .select("route_id", "weekday_id")
    )
    days_early = (col("weekday_id") - 1 - weekday("trip_date")).cast("int")
    trips = lookup(tables["trips"], routes, "route_id", "inner").where(days_early != 0)
    tickets = prefilter_by_keys(
        tables["tickets"].select("trip_id", "final_price"), trips, "trip_id"
    )
    sales = totals(tickets, "trip_id", sold=count("*"), takings=F.sum("final_price"))
    return trips.join(sales, "trip_id", "left").select(
        "trip_id",
        "route_id",
        "trip_date",
        weekday_name(date_add("trip_date", days_early)).alias("timetable_weekday"),
        weekday_name("trip_date").alias("calendar_weekday"),
        zeroifnull("sold").alias("tickets_sold"),
        coalesce_zero("takings").alias("revenue"),
    )
