"""Checks for invalid ticket sales that the declared constraints do not catch.

The reporting tables have no seat numbers, so no unique key prevents a seat from being sold twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from coachyard.catalog.reporting import TICKETS
from coachyard.operators.joins import lookup
from coachyard.operators.ordered import OrderedGroups
from coachyard.operators.sizing import measured
from coachyard.operators.validation import find_duplicate_rows
from coachyard.reports.common import get_bus_capacities, count_tickets_per_trip
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, open_tables


def check_duplicate_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate sales: tickets that match one with a lower id on every other column.

    Only a hash of each sale is shuffled. The few tickets with equal hashes are compared in full.
    """
    sale = struct(*TICKETS.columns[1:])
    hashed = open_tables(spark, source)["tickets"].select(
        "ticket_id", sale.alias("sale"), xxhash64(sale).alias("hash")
    )
    candidates = materialize(
        find_duplicate_rows(hashed, ["hash"]).select("ticket_id", "sale")
    )
    originals = candidates.groupBy("sale").agg(
        F.min("ticket_id").alias("original_ticket_id")
    )
    return (
        lookup(candidates, originals, "sale")
        .where("ticket_id <> original_ticket_id")
        .drop("sale")
    )


def check_overselling(spark: SparkSession, source: Source) -> DataFrame:
    """Return tickets sold beyond the bus's capacity, with their sale number within the trip.

    Tickets are ordered by purchase time, nulls first. Only tickets on oversold trips are sorted.
    """
    tables = open_tables(spark, source)
    oversold_trips = (
        lookup(
            tables["trips"],
            get_bus_capacities(tables).where("capacity > 0"),
            "bus_id",
            "inner",
        )
        .join(count_tickets_per_trip(tables["tickets"]), "trip_id")
        .where("tickets_sold > capacity")
        .select("trip_id", "capacity")
    )
    sort_columns = ["purchase_date", "purchase_time", "ticket_id"]
    tickets = tables["tickets"].select("trip_id", *sort_columns)
    candidates = lookup(tickets, measured(oversold_trips), "trip_id", "inner")
    return (
        OrderedGroups.of(candidates, ["trip_id"], sort_columns, gauge=tickets)
        .with_position("sale_no")
        .rows.where("sale_no > capacity")
        .select("ticket_id", "trip_id", "capacity", "sale_no")
    )
