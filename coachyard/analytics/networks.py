"""Graph analytics for ticket exchange chains, duplicate customers and city connectivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    length,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from coachyard.catalog.reporting import FULL_PHONE_LENGTH
from coachyard.functions.terms import MONEY_TOTAL_TYPE
from coachyard.functions.text import normalize_text
from coachyard.operators.graph import (
    connected_components,
    shortest_path_lengths,
    resolve_chains,
)
from coachyard.operators.joins import lookup
from coachyard.policy import SERVICE_YEARS
from coachyard.reports.common import Years, filter_trips_by_period
from coachyard.sources.tables import Source, open_tables


def resolve_exchange_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the final replacement ticket, hop count and total fee for each exchanged ticket.

    If a ticket was exchanged more than once, only its first exchange is used. A ticket whose chain
    reaches a cycle has ``loops`` set and a null ``final_ticket_id``.
    """
    edges = (
        open_tables(spark, source)
        .of_kind("adjustments", "exchange")
        .where("ticket_id <> new_ticket_id")
        .groupBy(col("ticket_id").alias("node"))
        .agg(
            min_by("new_ticket_id", "adjustment_id").alias("target"),
            zeroifnull(min_by("amount", "adjustment_id")).alias("cost"),
        )
    )
    return resolve_chains(edges).selectExpr(
        "node AS ticket_id",
        "IF(ends, target, NULL) AS final_ticket_id",
        "IF(ends, hops, NULL) AS hops",
        f"CAST(IF(ends, cost, NULL) AS {MONEY_TOTAL_TYPE}) AS total_fee",
        "NOT ends AS loops",
    )


def duplicate_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customer accounts linked transitively by a shared email or full phone number.

    Each account is linked only to the lowest ``customer_id`` with the same contact, so the edge
    count stays linear rather than quadratic when many accounts share a placeholder number.
    """
    min_lengths = {"email": 1, "phone1": FULL_PHONE_LENGTH, "phone2": FULL_PHONE_LENGTH}
    contact_exprs = [
        when(
            length(normalize_text(column)) >= min_length,
            struct(
                lit(column == "email").alias("is_email"),
                normalize_text(column).alias("contact"),
            ),
        )
        for column, min_length in min_lengths.items()
    ]
    contacts = (
        open_tables(spark, source)["customers"]
        .select("customer_id", inline(array(*contact_exprs)))
        .where(isnotnull("contact"))
    )
    shared_contacts = (
        contacts.groupBy("is_email", "contact")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .where("lowest < highest")
    )
    edges = lookup(contacts, shared_contacts, ["is_email", "contact"], "inner")
    members = connected_components(edges.selectExpr("customer_id AS a", "lowest AS b"))
    members = members.toDF("customer_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup(members, group_sizes, "group_id")


def city_connections(
    spark: SparkSession, source: Source, years: Years = SERVICE_YEARS
) -> DataFrame:
    """Compute shortest path lengths between cities, in legs, over routes operated in ``years``."""
    tables = open_tables(spark, source)
    operated_routes = (
        filter_trips_by_period(tables, years).select("route_id").distinct()
    )
    edges = (
        tables["routes"]
        .join(operated_routes, "route_id", "left_semi")
        .selectExpr(
            "city_state_id_origin AS origin", "city_state_id_destination AS destination"
        )
    )
    return shortest_path_lengths(edges).toDF("origin_id", "destination_id", "legs")
