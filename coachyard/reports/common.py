"""Shared transformations and rollups for reports."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, trunc

from coachyard.functions.dates import ALL_MONTHS, hour_of, in_period, seconds_of
from coachyard.functions.terms import is_discounted, is_no_show, is_registered
from coachyard.sources.tables import Tables

Years = int | Iterable[int]
Months = Iterable[int]


@dataclass(frozen=True)
class Rollup:
    """Tickets aggregated by ``keys`` and by purchase year or month (the ``grain``).

    Several reports can share a materialized rollup. A standalone report gets ticket-level rows
    with the same column names and aggregates only what it needs. Use :func:`sum_ticket_count` to
    count tickets in either case.
    """

    name: str
    keys: tuple[str, ...]
    grain: str
    only: str = "TRUE"

    def rows(self, tables: Tables) -> DataFrame:
        if tables.is_stored(self.name):
            return tables[self.name]
        derived_columns = {
            "registered": is_registered(),
            "discounted": is_discounted(),
            "no_show": is_no_show(),
            "purchase_hour": hour_of("purchase_time"),
        }
        return tables["tickets"].withColumns(derived_columns).where(self.only)

    def summed(self, tables: Tables) -> DataFrame:
        df = self.rows(tables)
        period = trunc("purchase_date", self.grain).alias("purchase_date")
        return totals(
            df,
            *self.keys,
            period,
            tickets=sum_ticket_count(df),
            final_price=F.sum("final_price"),
        )


BY_TRIP = Rollup("sales_by_trip", ("trip_id", "registered", "no_show"), "year")
BY_DISCOUNT = Rollup(
    "sales_by_discount", ("discount_id", "customer_id"), "month", "discounted"
)
BY_SEGMENT = Rollup(
    "sales_by_sort",
    ("cabin_type_id", "purchase_hour", "registered", "discounted", "no_show"),
    "month",
)
ROLLUPS = (BY_TRIP, BY_DISCOUNT, BY_SEGMENT)


def sum_ticket_count(df: DataFrame, condition: str | None = None) -> Column:
    """Return an aggregate expression that counts tickets in ticket-level or rollup rows."""
    if "tickets" in df.columns:
        return expr(f"sum(IF({condition or 'TRUE'}, tickets, 0))")
    return count_if(expr(condition)) if condition else count("*")


def filter_trips_by_period(
    tables: Tables, years: Years, months: Months = ALL_MONTHS
) -> DataFrame:
    return tables["trips"].where(in_period("trip_date", years, months))


def filter_tickets_by_purchase_period(
    tables: Tables, years: Years, months: Months = ALL_MONTHS
) -> DataFrame:
    return tables["tickets"].where(in_period("purchase_date", years, months))


def departed_after(time_of_day: str) -> Column:
    """Return a predicate for trips whose actual departure is strictly after ``time_of_day``."""
    return col("start_time_actual") > seconds_of(time_of_day)


def totals(df: DataFrame, *keys: Column | str, **measures: Column) -> DataFrame:
    """Group by ``keys`` and aggregate ``measures``, aliasing each to its keyword name."""
    return df.groupBy(*keys).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )


def count_tickets_per_trip(tickets: DataFrame) -> DataFrame:
    """Return ``trip_id`` and ``tickets_sold`` for each trip with at least one ticket."""
    return totals(tickets, "trip_id", tickets_sold=sum_ticket_count(tickets))


def get_routes_with_weekday(tables: Tables) -> DataFrame:
    """Return routes that have a known weekday, adding ``weekday_name``.

    This is the route's scheduled weekday, which may differ from the weekday of a trip's date.
    """
    weekdays = tables["weekdays"].withColumnRenamed("name", "weekday_name")
    return tables["routes"].join(weekdays, "weekday_id")


def filter_routes_by_weekday(tables: Tables, condition: Column) -> DataFrame:
    """Return routes scheduled on a weekday whose ``name`` satisfies ``condition``."""
    return tables["routes"].join(
        tables["weekdays"].where(condition), "weekday_id", "left_semi"
    )


def get_bus_capacities(tables: Tables) -> DataFrame:
    return tables["buses"].select("bus_id", "capacity")
