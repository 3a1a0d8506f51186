"""Ticket sales reports by employee, location and cabin type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull

from coachyard.functions.dates import in_period
from coachyard.functions.terms import is_discounted, is_registered, money_sum
from coachyard.functions.text import normalize_text, is_any_of
from coachyard.operators.joins import lookup
from coachyard.operators.ranking import top_per_group
from coachyard.policy import SERVICE_YEARS, WEEKEND_DAYS, WORKING_DAY_IDS
from coachyard.reports.common import (
    BY_SEGMENT,
    Months,
    Years,
    filter_routes_by_weekday,
    sum_ticket_count,
    filter_tickets_by_purchase_period,
    get_routes_with_weekday,
    totals,
)
from coachyard.sources.tables import Source, Tables, open_tables


def top_full_fare_sellers(
    spark: SparkSession,
    source: Source,
    year: int = 2017,
    months: Months = (10, 11, 12),
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` employees by number of full-fare tickets sold."""
    tables = open_tables(spark, source)
    tickets = filter_tickets_by_purchase_period(tables, year, months).where(
        ~is_discounted()
    )
    employee_sales = totals(tickets, "employee_id", tickets_sold=count("*"))
    return _get_top_employees(tables, employee_sales, "tickets_sold", k)


def top_discount_revenue_sellers(
    spark: SparkSession, source: Source, year: int = 2017, k: int = 5
) -> DataFrame:
    """Return the top ``k`` employees by revenue from discounted tickets on non-weekend routes."""
    tables = open_tables(spark, source)
    routes = filter_routes_by_weekday(tables, ~is_any_of("name", WEEKEND_DAYS))
    trips = lookup(tables["trips"], routes, "route_id", "left_semi").select("trip_id")
    tickets = filter_tickets_by_purchase_period(tables, year).where(
        is_discounted() & isnotnull("employee_id")
    )
    employee_sales = totals(
        lookup(tickets, trips, "trip_id", "left_semi"),
        "employee_id",
        total_revenue=money_sum("final_price"),
    )
    return _get_top_employees(tables, employee_sales, "total_revenue", k)


def top_cabin_type(
    spark: SparkSession,
    source: Source,
    year: int = 2017,
    months: Months = (1, 2, 3),
    k: int = 1,
) -> DataFrame:
    """Return the top ``k`` cabin types by full-fare tickets sold to registered customers.

    Cabin types are grouped by normalized name.
    """
    tables = open_tables(spark, source)
    period_tickets = BY_SEGMENT.rows(tables).where(
        in_period("purchase_date", year, months)
    )
    tickets = period_tickets.where("registered AND NOT discounted")
    ticket_counts = totals(tickets, "cabin_type_id", tickets=sum_ticket_count(tickets))
    cabin_sales = totals(
        ticket_counts.join(tables["cabin_types"], "cabin_type_id"),
        normalize_text("name").alias("folded_name"),
        cabin_type=F.min("name"),
        tickets_sold=F.sum("tickets"),
    )
    return (
        cabin_sales.orderBy(desc("tickets_sold"), "folded_name")
        .limit(k)
        .drop("folded_name")
    )


def top_location_per_weekday(
    spark: SparkSession,
    source: Source,
    year: int = 2016,
    months: Months = (1, 2, 3, 4, 5, 6),
    weekday_ids: Sequence[int] = WORKING_DAY_IDS,
) -> DataFrame:
    """Return the top location per timetable weekday by tickets sold to unregistered passengers.

    Locations are grouped by normalized name.
    """
    tables = open_tables(spark, source)
    tickets = filter_tickets_by_purchase_period(tables, year, months).where(
        ~is_registered()
    )
    ticket_counts = totals(
        lookup(
            tickets, tables["trips"].select("trip_id", "route_id"), "trip_id", "inner"
        ),
        "route_id",
        col("purchase_location_id").alias("location_id"),
        tickets=count("*"),
    )
    routes = get_routes_with_weekday(tables).where(col("weekday_id").isin(*weekday_ids))
    location_sales = totals(
        ticket_counts.join(routes, "route_id").join(tables["locations"], "location_id"),
        "weekday_id",
        "weekday_name",
        normalize_text("name").alias("folded_name"),
        purchase_location=F.min("name"),
        total_tickets=F.sum("tickets"),
    )
    return (
        top_per_group(
            location_sales, "weekday_id", 1, desc("total_tickets"), "folded_name"
        )
        .drop("folded_name")
        .orderBy("weekday_id")
    )


def top_location_types(
    spark: SparkSession,
    source: Source,
    years: Years = SERVICE_YEARS,
    months: Months = (1, 2),
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` location types by tickets sold with a matching customer record."""
    tables = open_tables(spark, source)
    tickets = filter_tickets_by_purchase_period(tables, years, months).where(
        is_registered()
    )
    ticket_counts = totals(
        lookup(
            tickets,
            tables["customers"].select("customer_id"),
            "customer_id",
            "left_semi",
        ),
        col("purchase_location_id").alias("location_id"),
        tickets=count("*"),
    )
    location_type_sales = totals(
        ticket_counts.join(tables["locations"], "location_id"),
        "location_type_id",
        tickets_sold=F.sum("tickets"),
    )
    return location_type_sales.orderBy(desc("tickets_sold"), "location_type_id").limit(
        k
    )


def _get_top_employees(
    tables: Tables, employee_sales: DataFrame, measure: str, k: int
) -> DataFrame:
    return (
        employee_sales.join(tables["employees"], "employee_id")
        .select("employee_id", "first_name", "last_name", measure)
        .orderBy(desc(measure), "employee_id")
        .limit(k)
    )
