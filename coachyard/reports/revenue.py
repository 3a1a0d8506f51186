"""Revenue and discount reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, when, zeroifnull

from coachyard.functions.dates import in_period, is_weekend
from coachyard.functions.terms import discount_amount, money_sum
from coachyard.operators.joins import lookup
from coachyard.operators.ranking import top_per_group, with_percent_rank
from coachyard.policy import HUB_CITY_ID, WORKING_DAY_IDS
from coachyard.reports.common import (
    BY_DISCOUNT,
    BY_TRIP,
    Months,
    sum_ticket_count,
    get_routes_with_weekday,
    totals,
    filter_trips_by_period,
)
from coachyard.sources.tables import Source, Tables, open_tables

EVEN_MONTHS = (2, 4, 6, 8, 10, 12)


def top_trips_by_revenue(
    spark: SparkSession,
    source: Source,
    year: int = 2016,
    months: Months = (1, 2, 3),
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` trips by revenue among those with a Monday to Friday trip date."""
    tables = open_tables(spark, source)
    trips = filter_trips_by_period(tables, year, months).where(~is_weekend("trip_date"))
    return (
        totals(BY_TRIP.rows(tables), "trip_id", max_revenue=money_sum("final_price"))
        .join(trips, "trip_id")
        .select("max_revenue", "trip_id")
        .orderBy(desc("max_revenue"), "trip_id")
        .limit(k)
    )


def route_revenue_tails(
    spark: SparkSession, source: Source, year: int = 2017, percent: int = 10
) -> DataFrame:
    """Return the top and bottom ``percent`` of routes by revenue from tickets bought in ``year``.

    Ties share a rank. Routes with no sales are not ranked.
    """
    tables = open_tables(spark, source)
    route_revenue = _route_revenue(
        tables, BY_TRIP.rows(tables).where(in_period("purchase_date", year))
    )
    routes = tables.keys_of("routes")
    rank = col("percent_rank")
    category = when(rank >= (100 - percent) / 100, f"Top {percent}%").when(
        rank <= percent / 100, f"Bottom {percent}%"
    )
    return (
        with_percent_rank(
            route_revenue.join(routes, "route_id"), "revenue", gauge=routes
        )
        .withColumn("revenue_category", category)
        .where(isnotnull("revenue_category"))
        .selectExpr("route_id", "revenue AS total_revenue", "revenue_category")
    )


def peak_departure_revenue(
    spark: SparkSession,
    source: Source,
    origin: int = HUB_CITY_ID,
    weekday_ids: Sequence[int] = WORKING_DAY_IDS,
) -> DataFrame:
    """Return the highest-revenue scheduled start time per weekday for routes from ``origin``."""
    tables = open_tables(spark, source)
    routes = get_routes_with_weekday(tables).where(
        (col("city_state_id_origin") == origin) & col("weekday_id").isin(*weekday_ids)
    )
    revenue_by_start_time = totals(
        _route_revenue(tables, BY_TRIP.rows(tables)).join(routes, "route_id"),
        "weekday_id",
        "weekday_name",
        "scheduled_start_time",
        generated_revenue=money_sum("revenue"),
    )
    return (
        top_per_group(
            revenue_by_start_time,
            "weekday_id",
            1,
            desc("generated_revenue"),
            "scheduled_start_time",
        )
        .orderBy("weekday_id")
        .drop("weekday_id")
    )


def age_discount_total(
    spark: SparkSession,
    source: Source,
    year: int = 2017,
    under: int = 23,
    over: int = 65,
) -> DataFrame:
    """Return one row with the year's total discount amount and discounted ticket count.

    Only customers younger than ``under`` or older than ``over`` are included. Age is the purchase
    year minus the birth year.
    """
    tables = open_tables(spark, source)
    age = year - F.year("birth_date")
    return (
        _aggregate_discount_usage(tables, in_period("purchase_date", year))
        .join(tables["customers"].where((age < under) | (age > over)), "customer_id")
        .agg(
            _discount_sum().alias("total_discounted_amount"),
            zeroifnull(F.sum("tickets")).alias("tickets_with_discount"),
        )
    )


def top_unregistered_discounts(
    spark: SparkSession,
    source: Source,
    year: int = 2017,
    months: Months = EVEN_MONTHS,
    k: int = 2,
) -> DataFrame:
    """Return the ``k`` most used discounts on tickets with no matching customer record."""
    tables = open_tables(spark, source)
    discount_usage = _aggregate_discount_usage(
        tables, in_period("purchase_date", year, months)
    )
    unregistered_usage = totals(
        discount_usage.join(tables["customers"], "customer_id", "left_anti"),
        "discount_id",
        discount_count=F.sum("tickets"),
        total_discount=_discount_sum(),
    )
    return (
        unregistered_usage.join(tables["discounts"], "discount_id")
        .selectExpr(
            "discount_id", "name AS discount_name", "discount_count", "total_discount"
        )
        .orderBy(desc("discount_count"), "discount_id")
        .limit(k)
    )


def _route_revenue(tables: Tables, tickets: DataFrame) -> DataFrame:
    trip_revenue = totals(tickets, "trip_id", revenue=F.sum("final_price"))
    return totals(
        trip_revenue.join(tables["trips"], "trip_id"),
        "route_id",
        revenue=money_sum("revenue"),
    )


def _aggregate_discount_usage(tables: Tables, period_filter: Column) -> DataFrame:
    """Aggregate ticket count and spend by customer and discount, excluding unknown discounts."""
    tickets = BY_DISCOUNT.rows(tables).where(period_filter)
    rates = tables["discounts"].select("discount_id", "percentage")
    return totals(
        lookup(tickets, rates, "discount_id", "inner"),
        "customer_id",
        "discount_id",
        "percentage",
        tickets=sum_ticket_count(tickets),
        spent=F.sum("final_price"),
    )


def _discount_sum() -> Column:
    return F.sum(discount_amount("spent")).cast("decimal(30,6)")
