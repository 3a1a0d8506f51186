"""Fleet compliance checks for uninsured trips, overdue maintenance and double bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, isnotnull, struct

from coachyard.operators.asof import greatest_as_of
from coachyard.operators.joins import lookup
from coachyard.operators.mutations import union_all
from coachyard.operators.ordered import OrderedGroups
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, Tables, open_tables

_SECONDS_PER_DAY = 86_400


def uninsured_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Return trips whose bus was uninsured on the trip date, with the last covered date.

    Even with overlapping policies, a date is covered if and only if the latest expiration among
    policies started by then has not passed. An as-of lookup therefore avoids joining each trip to
    all of its bus's policies.
    """
    tables = open_tables(spark, source)
    policies = (
        tables.forms("insurance")
        .where("start_date < expiration_date")
        .selectExpr(
            "bus_id", "start_date AS trip_date", "expiration_date AS last_covered"
        )
    )
    return greatest_as_of(
        _select_bus_trips(tables), policies, "bus_id", "trip_date", "last_covered"
    ).where("last_covered IS NULL OR last_covered < trip_date")


def trips_past_maintenance(spark: SparkSession, source: Source) -> DataFrame:
    """Return trips past the due date in the bus's latest maintenance record as of the trip date."""
    tables = open_tables(spark, source)
    maintenance_records = tables.forms("maintenance").selectExpr(
        "bus_id",
        "maintenance_date AS trip_date",
        "struct(maintenance_date, record_id, next_maintenance_date) AS service",
    )
    return (
        greatest_as_of(
            _select_bus_trips(tables),
            maintenance_records,
            "bus_id",
            "trip_date",
            "service",
        )
        .select(
            "trip_id",
            "bus_id",
            "trip_date",
            "service.maintenance_date",
            "service.next_maintenance_date",
            datediff("trip_date", "service.next_maintenance_date").alias(
                "days_overdue"
            ),
        )
        .where("days_overdue > 0")
    )


def double_booked_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Return trips whose schedule overlaps an earlier trip with the same bus or assigned driver.

    ``clashes_with`` is the earlier trip with the latest end time. Each trip is compared only with
    that trip, found by a running maximum, which avoids a quadratic self-join when a bus has many
    trips on one day.
    """
    tables = open_tables(spark, source)
    midnight_seconds = f"unix_date(trip_date) * {_SECONDS_PER_DAY}L"
    overnight_offset = (
        f"IF(scheduled_end_time < scheduled_start_time, {_SECONDS_PER_DAY}, 0)"
    )
    intervals = (
        lookup(tables["trips"], tables["routes"], "route_id", "inner")
        .selectExpr(
            "trip_id",
            "bus_id",
            f"{midnight_seconds} + scheduled_start_time AS starts",
            f"{midnight_seconds} + scheduled_end_time + {overnight_offset} AS ends",
        )
        .where("starts IS NOT NULL AND ends IS NOT NULL")
    )
    assignments = (
        tables.of_kind("depot_records", "assignment")
        .select("driver_id", "trip_id")
        .distinct()
    )
    intervals_by_resource = {
        "bus_id": intervals,
        "driver_id": lookup(assignments, intervals, "trip_id", "inner"),
    }
    interval_columns = ["trip_id", "starts", "ends"]
    bookings = union_all(
        df.selectExpr(
            f"'{key}' AS resource", f"{key} AS resource_id", *interval_columns
        )
        for key, df in intervals_by_resource.items()
    )
    return (
        OrderedGroups.of(
            materialize(bookings.where(isnotnull("resource_id"))),
            ["resource", "resource_id"],
            ["starts", "trip_id"],
        )
        .with_greatest_before(busy=struct("ends", "trip_id"))
        .rows.where("starts < busy.ends")
        .selectExpr(
            "resource",
            "resource_id",
            "trip_id",
            "busy.trip_id AS clashes_with",
            "least(ends, busy.ends) - starts AS overlap_seconds",
        )
    )


def _select_bus_trips(tables: Tables) -> DataFrame:
    return tables["trips"].select("trip_id", "bus_id", "trip_date")
