"""Derive the reporting tables from the operational database so reports can run on its data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    expr,
    lit,
    nullifzero,
    when,
)

from coachyard.catalog.operational import CABIN_TYPES
from coachyard.catalog.reporting import REPORTING
from coachyard.functions.text import normalize_text, is_any_of
from coachyard.operators.conform import apply_column_defaults
from coachyard.operators.joins import Lookup, lookup, lookup_all, lookup_unsorted
from coachyard.operators.literals import create_literal_df, create_empty_df
from coachyard.operators.ranking import top_per_group
from coachyard.operators.sizing import repartition_by_size
from coachyard.plans.export import loaded_tables
from coachyard.plans.loading import store_reporting_tables
from coachyard.policy import (
    BUSINESS_DATE,
    LAST_SECOND_OF_DAY,
    WEEKEND_DAYS,
    WORKING_DAYS,
)
from coachyard.scratch import materialize_bulk
from coachyard.sources.tables import Source, open_tables
from coachyard.sources.warehouse import Warehouse

_SOURCE_TABLES = (
    *("Customers", "Employees", "Locations", "Routes", "Buses", "Cabins", "Trips"),
    *("Tickets", "Discounts", "TicketDiscounts"),
)
_WEEKDAYS = (*WORKING_DAYS, *WEEKEND_DAYS)


def derive_reporting_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Derive and write the twelve reporting tables, and return tickets joined to their trips.

    The source is either a stored operational database or an export. For an export, only rows that
    pass load validation are used. IDs and columns with matching names are copied, and unmapped
    columns are null. Only active and used tickets are kept, each with its largest discount; a used
    ticket's boarding time is its trip's departure time. A city's ID is the lowest ID among its
    locations. The output folder can then be used as the source of any report.
    """
    source_tables = loaded_tables(open_tables(spark, source), _SOURCE_TABLES, today)
    derived_tables = _build_reporting_tables(spark, source_tables)

    def conform_to_schema(name: str) -> DataFrame:
        # Add missing columns as nulls so that defaults are not substituted for missing source data.
        df = create_empty_df(spark, REPORTING[name]).unionByName(
            derived_tables[name], allowMissingColumns=True
        )
        return apply_column_defaults(df, REPORTING[name])

    warehouse = Warehouse(spark, output)
    tables = {name: conform_to_schema(name) for name in REPORTING}
    # Materialize tickets, or the sampling pass of range partitioning would run their joins twice.
    store_reporting_tables(
        warehouse, tables | {"tickets": materialize_bulk(tables["tickets"])}
    )
    routes = warehouse.read("routes")
    buses = warehouse.read("buses").select("bus_id", "capacity")
    trips = lookup_all(
        warehouse.read("trips"),
        [Lookup(buses, ["bus_id"]), Lookup(routes, ["route_id"])],
    )
    return lookup_unsorted(warehouse.read("tickets"), trips, "trip_id").select(
        *(
            "ticket_id",
            "customer_id",
            "purchase_date",
            "boarding_date",
            "boarding_time",
        ),
        *("cabin_type_id", "discount_id", "final_price", "trip_id", "trip_date"),
        *("start_time_actual", *buses.columns, *routes.columns),
    )


def _build_reporting_tables(
    spark: SparkSession, source_tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    def build_lookup_table(table_name: str, names: Sequence[str]) -> DataFrame:
        return create_literal_df(
            spark, REPORTING[table_name].ddl, enumerate(names, start=1)
        )

    locations = _with_cities(source_tables["Locations"])
    percentage = when(is_any_of("discount_type", ["Percentage"]), col("discount_value"))
    return {
        "employees": source_tables["Employees"],
        "customers": source_tables["Customers"].withColumnRenamed("phone", "phone1"),
        "tickets": _derive_tickets(source_tables),
        "locations": source_tables["Locations"].withColumnRenamed(
            "location_name", "name"
        ),
        "trips": source_tables["Trips"].withColumnRenamed(
            "departure_time", "start_time_actual"
        ),
        "routes": _derive_routes(source_tables["Routes"], locations),
        "buses": source_tables["Buses"],
        "weekdays": build_lookup_table("weekdays", _WEEKDAYS),
        "cabin_types": build_lookup_table("cabin_types", CABIN_TYPES),
        "cities_states": locations.where("location_id = city_state_id").selectExpr(
            "city_state_id", "rtrim(city) || ', ' || rtrim(state) AS name"
        ),
        "location_types": build_lookup_table("location_types", []),
        "discounts": source_tables["Discounts"].withColumns(
            {
                "name": col("description"),
                "percentage": percentage.try_cast("decimal(5,2)"),
            }
        ),
    }


def _with_cities(locations: DataFrame) -> DataFrame:
    keyed_locations = locations.withColumn(
        "place", array(normalize_text("city"), normalize_text("state"))
    )
    cities = keyed_locations.groupBy("place").agg(
        F.min("location_id").alias("city_state_id")
    )
    return lookup(keyed_locations, cities, "place")


def _derive_routes(routes: DataFrame, locations: DataFrame) -> DataFrame:
    cities = locations.select("location_id", "city_state_id")
    endpoint_lookups = [
        Lookup(
            cities.toDF(f"{endpoint}_id", f"city_state_id_{endpoint}"),
            [f"{endpoint}_id"],
        )
        for endpoint in ("origin", "destination")
    ]
    end_time_sql = (
        f"pmod(scheduled_time + 60L * estimated_duration, {LAST_SECOND_OF_DAY + 1})"
    )
    return lookup_all(routes, endpoint_lookups).withColumns(
        {
            "weekday_id": _name_to_ordinal("day_of_week", _WEEKDAYS),
            "scheduled_start_time": col("scheduled_time"),
            "scheduled_end_time": expr(end_time_sql),
        }
    )


def _derive_tickets(source_tables: Mapping[str, DataFrame]) -> DataFrame:
    departures = source_tables["Trips"].select("trip_id", "trip_date", "departure_time")
    cabin_type_id = _name_to_ordinal("cabin_type", CABIN_TYPES).alias("cabin_type_id")
    discount_order = (desc("applied_value"), "discount_id")
    ticket_discounts = source_tables["TicketDiscounts"]
    # A ticket has each discount at most once, so partitioning by ticket_id does not cause skew.
    ticket_discounts = repartition_by_size(
        ticket_discounts, ticket_discounts.count(), "ticket_id"
    )
    top_discounts = top_per_group(ticket_discounts, "ticket_id", 1, *discount_order)
    tickets = source_tables["Tickets"].where(is_any_of("status", ["Active", "Used"]))
    is_used = is_any_of("status", ["Used"])
    tickets = lookup_unsorted(
        tickets, source_tables["Cabins"].select("cabin_id", cabin_type_id), "cabin_id"
    )
    tickets = lookup_unsorted(tickets, departures, "trip_id")
    tickets = lookup_unsorted(
        tickets, top_discounts.select("ticket_id", "discount_id"), "ticket_id"
    )
    return tickets.withColumns(
        {
            "boarding_date": when(is_used, col("trip_date")),
            "boarding_time": when(is_used, col("departure_time")),
            "final_price": col("price"),
        }
    )


def _name_to_ordinal(column: str, names: Sequence[str]) -> Column:
    """Return the 1-based index of the column's normalized value in ``names``, or null if absent."""
    names_array = array(*[lit(name.lower()) for name in names])
    return nullifzero(array_position(names_array, normalize_text(column)))
