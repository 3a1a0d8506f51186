"""Define the four analytical views and register them for SQL queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, when, zeroifnull

from coachyard.functions.dates import exact_age
from coachyard.functions.terms import age_band, is_registered
from coachyard.functions.text import normalize_text, is_any_of
from coachyard.operators.joins import lookup
from coachyard.operators.ranking import top_per_group
from coachyard.policy import BUSINESS_DATE
from coachyard.reports.common import (
    get_routes_with_weekday,
    totals,
    filter_trips_by_period,
)
from coachyard.sources.tables import Source, Tables, open_tables


def customer_ticket_summary(
    spark: SparkSession, source: Source, today: date = BUSINESS_DATE, k: int = 50
) -> DataFrame:
    """Return the top ``k`` customers by lifetime ticket count, with exact age as of ``today``."""
    tables = open_tables(spark, source)
    return (
        tables["customers"]
        .join(
            totals(tables["tickets"], "customer_id", tickets=count("*")),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "birth_date",
            exact_age("birth_date", today).alias("age"),
            zeroifnull("tickets").alias("tickets_bought"),
        )
        .orderBy(desc("tickets_bought"), "customer_id")
        .limit(k)
    )


def top_routes_by_weekday(
    spark: SparkSession, source: Source, year: int = 2016, n: int = 5
) -> DataFrame:
    """Return the top ``n`` routes by trip count per timetable weekday, with their origin city."""
    tables = open_tables(spark, source)
    origins = tables["cities_states"].selectExpr(
        "city_state_id AS city_state_id_origin", "name AS origin_city"
    )
    routes = (
        totals(filter_trips_by_period(tables, year), "route_id", trip_count=count("*"))
        .join(get_routes_with_weekday(tables), "route_id")
        .join(origins, "city_state_id_origin")
        .select("route_id", "origin_city", "weekday_id", "weekday_name", "trip_count")
    )
    return top_per_group(routes, "weekday_id", n, desc("trip_count"), "route_id")


def city_trips_by_gender(
    spark: SparkSession, source: Source, year: int = 2016, k: int = 10
) -> DataFrame:
    """Return the top ``k`` customer home cities by tickets for the year's trips, split by gender.

    Cities are grouped by normalized name. Genders other than M and F count only toward the total.
    """
    tables = open_tables(spark, source)
    ticket_counts = totals(
        _get_distinct_travellers(tables, year),
        "city_state_id",
        everyone=F.sum("tickets"),
        men=F.sum(when(is_any_of("gender", ["M"]), col("tickets")).otherwise(0)),
        women=F.sum(when(is_any_of("gender", ["F"]), col("tickets")).otherwise(0)),
    )
    city_totals = totals(
        ticket_counts.join(tables["cities_states"], "city_state_id"),
        normalize_text("name").alias("city"),
        name=F.min("name"),
        trips_total=F.sum("everyone"),
        trips_male=F.sum("men"),
        trips_female=F.sum("women"),
    )
    return city_totals.orderBy(desc("trips_total"), "city").limit(k).drop("city")


def top_cities_by_age_group(
    spark: SparkSession, source: Source, year: int = 2016, n: int = 2
) -> DataFrame:
    """Return the top ``n`` home cities per age band by customers who travelled in ``year``."""
    tables = open_tables(spark, source)
    traveller_counts = totals(
        _get_distinct_travellers(tables, year),
        "city_state_id",
        age_band(year - F.year("birth_date")).alias("age_group"),
        customers=count("*"),
        tickets=F.sum("tickets"),
    )
    city_totals = totals(
        traveller_counts.join(
            tables["cities_states"].where(isnotnull("name")), "city_state_id"
        ),
        "age_group",
        normalize_text("name").alias("city"),
        name=F.min("name"),
        customers_cnt=F.sum("customers"),
        trip_cnt=F.sum("tickets"),
    )
    return top_per_group(
        city_totals, "age_group", n, desc("customers_cnt"), desc("trip_cnt"), "city"
    ).select("name", "customers_cnt", "trip_cnt", "age_group")


def _get_distinct_travellers(tables: Tables, year: int) -> DataFrame:
    """Return customers with tickets for the year's trips, with their count in ``tickets``.

    There is one row per customer, so a row count is a distinct customer count.
    """
    trips = filter_trips_by_period(tables, year).select("trip_id")
    tickets = lookup(
        tables["tickets"].where(is_registered()), trips, "trip_id", "left_semi"
    )
    ticket_counts = totals(tickets, "customer_id", tickets=count("*"))
    return ticket_counts.join(tables["customers"], "customer_id")


class View(NamedTuple):
    name: str
    query: Callable[[SparkSession, Source], DataFrame]
    measure: str


VIEWS = (
    View("vw_customer_ticket_summary", customer_ticket_summary, "tickets_bought"),
    View("vw_top_routes_by_weekday_2016", top_routes_by_weekday, "trip_count"),
    View("vw_city_trip_gender_2016", city_trips_by_gender, "trips_total"),
    View("vw_city_agegroup_2016", top_cities_by_age_group, "trip_cnt"),
)


def register_views(spark: SparkSession, source: Source) -> None:
    """Create or replace the four temporary views over ``source``, without materializing them."""
    tables = open_tables(spark, source)
    definitions = {view.name: view.query(spark, tables) for view in VIEWS}
    for name, definition in definitions.items():
        definition.createOrReplaceTempView(name)


def publish_views(spark: SparkSession, source: Source) -> DataFrame:
    """Register the four views and return their row counts and measure totals, queried via SQL."""
    register_views(spark, source)
    return summarize_views(spark)


def summarize_views(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return each view's row count and measure total, querying it as ``<prefix><name>``."""
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{view.name}' AS view_name, count(*) AS row_count,"
            f" coalesce(sum({view.measure}), 0) AS measure_total FROM {prefix}{view.name}"
            for view in VIEWS
        )
    )
