"""Bus operating costs and trip margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from coachyard.catalog.fields import decimal, key
from coachyard.catalog.table import Table
from coachyard.functions.terms import MONEY_TOTAL_TYPE, money_sum, coalesce_zero
from coachyard.operators.conform import parse_form_payloads
from coachyard.operators.joins import lookup
from coachyard.reports.common import totals
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, Tables, open_tables

# Payload schema for the bus cost fields across all form kinds.
_SPENDING_TABLE = Table(
    "spending",
    key("record_id"),
    *map(decimal, ("fuel_used", "cost_per_gallon", "cost", "premium_amount")),
)


def aggregate_bus_costs(tables: Tables) -> DataFrame:
    """Return one row per bus with exact costs by category and a total rounded to cents."""
    upkeep_kinds = ("maintenance", "cleaning", "damage")
    costs_by_bus = (
        parse_form_payloads(
            tables.of_kind("depot_records", "fuel", "insurance", *upkeep_kinds),
            _SPENDING_TABLE,
        )
        .selectExpr(
            "record_id",
            "bus_id",
            "IF(kind = 'fuel' AND fuel_used > 0 AND cost_per_gallon > 0,"
            " fuel_used * cost_per_gallon, NULL) AS fuel",
            f"IF(kind IN {upkeep_kinds} AND cost > 0, cost, NULL) AS upkeep",
            "IF(kind = 'insurance' AND premium_amount > 0, premium_amount, NULL) AS insurance",
        )
        .distinct()
        .groupBy("bus_id")
        .agg(*[F.sum(name).alias(name) for name in ("fuel", "upkeep", "insurance")])
    )
    return (
        tables["buses"]
        .join(costs_by_bus, "bus_id", "left")
        .select(
            "bus_id",
            coalesce_zero("fuel", "decimal(31,4)").alias("fuel_cost"),
            coalesce_zero("upkeep").alias("upkeep_cost"),
            coalesce_zero("insurance").alias("insurance_cost"),
        )
        .selectExpr(
            "*",
            "CAST(fuel_cost + upkeep_cost + insurance_cost AS decimal(30,2)) AS total_cost",
        )
    )


def trip_margins(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue, cost and margin for every trip with recorded mileage.

    Each bus's lifetime cost is allocated to its trips in proportion to mileage, rounded down to
    cents. The share for mileage with no associated trip is not reallocated.
    """
    tables = open_tables(spark, source)
    mileage_logs = (
        tables.forms("mileage")
        .select("record_id", "bus_id", "trip_id", "miles_traveled")
        .dropDuplicates(["record_id"])
        .where("miles_traveled > 0")
    )
    trip_mileage = materialize(
        totals(mileage_logs, "bus_id", "trip_id", miles=F.sum("miles_traveled"))
    )
    bus_totals = totals(trip_mileage, "bus_id", bus_miles=F.sum("miles")).join(
        aggregate_bus_costs(tables), "bus_id"
    )
    # Scale to integer hundredths for exact arithmetic; high-precision decimals would be rounded.
    cost_cents, scaled_trip_miles, scaled_bus_miles = (
        f"CAST({name} * 100 AS decimal(38,0))"
        for name in ("total_cost", "miles", "bus_miles")
    )
    trip_costs = totals(
        lookup(trip_mileage, bus_totals, "bus_id", "inner"),
        "trip_id",
        miles=money_sum("miles"),
        cost=money_sum(
            expr(f"({cost_cents} * {scaled_trip_miles} DIV {scaled_bus_miles}) * 0.01")
        ),
    )
    return (
        trip_costs.join(tables.keys_of("trips"), "trip_id")
        .join(
            totals(tables["tickets"], "trip_id", revenue=F.sum("final_price")),
            "trip_id",
            "left",
        )
        .withColumn("revenue", coalesce_zero("revenue"))
        .withColumn("margin", (col("revenue") - col("cost")).cast(MONEY_TOTAL_TYPE))
    )
