"""Travel pattern reports for registered and unregistered passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, month, try_divide

from coachyard.functions.dates import hour_of, in_period, month_name
from coachyard.functions.terms import is_registered, money_sum
from coachyard.functions.text import normalize_text, is_any_of
from coachyard.operators.joins import lookup
from coachyard.operators.ranking import top_per_group
from coachyard.policy import WEEKEND_DAYS
from coachyard.reports.common import (
    BY_TRIP,
    Months,
    departed_after,
    filter_routes_by_weekday,
    sum_ticket_count,
    count_tickets_per_trip,
    get_routes_with_weekday,
    totals,
    filter_trips_by_period,
)
from coachyard.sources.tables import Source, Tables, open_tables


def weekend_registered_ratio(
    spark: SparkSession, source: Source, year: int = 2017, after: str = "11:00"
) -> DataFrame:
    """Return the monthly ratio of registered to unregistered tickets on weekend routes.

    Only trips that departed later than ``after`` are counted. The ratio is null for months with no
    unregistered tickets.
    """
    tables = open_tables(spark, source)
    routes = filter_routes_by_weekday(tables, is_any_of("name", WEEKEND_DAYS))
    trips = lookup(
        filter_trips_by_period(tables, year).where(departed_after(after)),
        routes,
        "route_id",
        "left_semi",
    )
    return totals(
        trips.join(_registration_counts(tables), "trip_id"),
        month_name("trip_date").alias("month"),
        month("trip_date").alias("month_number"),
        ratio_registered_to_nonregistered=try_divide(
            F.sum("registered_count"), F.sum("non_registered_count")
        ),
    ).orderBy("month_number")


def registered_majority_trips(
    spark: SparkSession,
    source: Source,
    year: int = 2017,
    months: Months = (7, 8, 9, 10, 11, 12),
) -> DataFrame:
    """Return trips with strictly more registered than unregistered tickets."""
    tables = open_tables(spark, source)
    return (
        _registration_counts(tables)
        .where("registered_count > non_registered_count")
        .join(filter_trips_by_period(tables, year, months).select("trip_id"), "trip_id")
    )


def peak_unregistered_hour(
    spark: SparkSession, source: Source, year: int = 2017, after: str = "11:00"
) -> DataFrame:
    """Return the hour with the most unregistered passengers for each scheduled non-weekend day.

    The hour comes from the actual departure time, which must be strictly later than ``after``.
    """
    tables = open_tables(spark, source)
    trips = filter_trips_by_period(tables, year).where(departed_after(after))
    route_hour_sales = totals(
        trips.join(
            count_tickets_per_trip(BY_TRIP.rows(tables).where("NOT registered")),
            "trip_id",
        ),
        "route_id",
        hour_of("start_time_actual").alias("departure_hour"),
        tickets=F.sum("tickets_sold"),
    )
    weekday_hour_sales = totals(
        route_hour_sales.join(
            get_routes_with_weekday(tables).where(
                ~is_any_of("weekday_name", WEEKEND_DAYS)
            ),
            "route_id",
        ),
        normalize_text("weekday_name").alias("day"),
        "departure_hour",
        weekday_name=F.min("weekday_name"),
        tickets_sold=F.sum("tickets"),
    )
    return (
        top_per_group(
            weekday_hour_sales, "day", 1, desc("tickets_sold"), "departure_hour"
        )
        .orderBy("day")
        .select("weekday_name", "departure_hour", "tickets_sold")
    )


def top_customers_after_hour(
    spark: SparkSession,
    source: Source,
    year: int = 2016,
    months: Months = (1, 2, 3, 4),
    after: str = "11:00",
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` customers by number of boardings in the period.

    Only trips that departed later than ``after`` are counted.
    """
    tables = open_tables(spark, source)
    tickets = tables["tickets"].where(
        in_period("boarding_date", year, months) & is_registered()
    )
    trips = tables["trips"].where(departed_after(after)).select("trip_id")
    customer_totals = totals(
        lookup(tickets, trips, "trip_id", "left_semi"),
        "customer_id",
        tickets_bought=count("*"),
        total_revenue=money_sum("final_price"),
    )
    return (
        customer_totals.join(tables["customers"], "customer_id")
        .select(
            "customer_id", "first_name", "last_name", "tickets_bought", "total_revenue"
        )
        .orderBy(desc("tickets_bought"), "customer_id")
        .limit(k)
    )


def _registration_counts(tables: Tables) -> DataFrame:
    tickets = BY_TRIP.rows(tables)
    return totals(
        tickets,
        "trip_id",
        registered_count=sum_ticket_count(tickets, "registered"),
        non_registered_count=sum_ticket_count(tickets, "NOT registered"),
    )
