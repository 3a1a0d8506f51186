"""Streaming jobs for ticket sales and payments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from coachyard.functions.terms import (
    is_discounted,
    is_registered,
    money_sum,
    share_of_capacity,
)
from coachyard.functions.text import is_any_of
from coachyard.operators.joins import lookup
from coachyard.operators.mutations import REMOVED
from coachyard.reports.common import get_bus_capacities, count_tickets_per_trip, totals
from coachyard.reports.occupancy import TARGET_LOAD_FACTOR_RANGE, MIN_LOAD_FACTOR
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, open_tables
from coachyard.sources.warehouse import Upsert, Warehouse, Write
from coachyard.streaming.runner import process_available_batches

DAILY_REVENUE = "daily_revenue"
TRIP_LOAD = "trip_load"
UNPAID_TICKETS = "unpaid_tickets"
EARLY_PAYMENTS = "early_payments"


def stream_daily_revenue(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ticket counts and revenue by purchase date and point of sale."""
    key = ["purchase_date", "purchase_location_id"]
    daily_totals_df = totals(
        open_tables(spark, source).stream("tickets", files_per_batch),
        *key,
        tickets_sold=count("*"),
        registered=count_if(is_registered()),
        discounted=count_if(is_discounted()),
        revenue=money_sum("final_price"),
    )
    warehouse = Warehouse(spark, output)
    return process_available_batches(
        daily_totals_df,
        warehouse,
        DAILY_REVENUE,
        lambda df: {DAILY_REVENUE: Upsert(df, key)},
    )


def stream_trip_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the ticket count and load state of each trip whose bus has a positive capacity.

    Trips and buses are snapshotted on the first call, with every ticket count starting at zero.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, output)
    buses_df = get_bus_capacities(tables).where("capacity > 0")
    capacity_df = lookup(tables["trips"], buses_df, "bus_id", "inner").select(
        "trip_id", "capacity"
    )
    initial_df = _with_load_state(capacity_df.selectExpr("*", "0L AS tickets_sold"))
    warehouse.ensure(TRIP_LOAD, initial_df, bucket_by=["trip_id"])

    def build_writes(counts_df: DataFrame) -> dict[str, Write]:
        trips_df = warehouse.read(TRIP_LOAD, counts_df.select("trip_id"))
        loads_df = trips_df.select(*capacity_df.columns).join(counts_df, "trip_id")
        return {TRIP_LOAD: Upsert(_with_load_state(loads_df), ["trip_id"])}

    ticket_counts_df = count_tickets_per_trip(tables.stream("tickets", files_per_batch))
    return process_available_batches(
        ticket_counts_df, warehouse, TRIP_LOAD, build_writes
    )


def _with_load_state(trips: DataFrame) -> DataFrame:
    tickets_sold = col("tickets_sold")
    return trips.withColumn(
        "load_state",
        when(tickets_sold < share_of_capacity(MIN_LOAD_FACTOR), "underfilled")
        .when(
            tickets_sold.between(*map(share_of_capacity, TARGET_LOAD_FACTOR_RANGE)),
            "in_band",
        )
        .when(tickets_sold > col("capacity"), "oversold")
        .otherwise("other"),
    )


def stream_unpaid_tickets(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    hours_to_pay: int = 24,
) -> DataFrame:
    """Track registered customers' tickets with no payment completed within ``hours_to_pay``.

    A ticket is inserted on arrival and deleted once an on-time payment arrives. A payment with no
    matching unpaid ticket is buffered in ``early_payments``, in case its ticket arrives later.
    """
    tables = open_tables(spark, source)
    tickets_df = (
        tables.stream("tickets", files_per_batch)
        .where(
            is_registered() & isnotnull("purchase_date") & isnotnull("purchase_time")
        )
        .selectExpr(
            "ticket_id",
            "customer_id",
            "CAST(purchase_date AS timestamp_ntz) + purchase_time * INTERVAL 1 SECOND"
            " AS purchased_at",
            "final_price",
        )
    )
    payments_df = (
        tables.stream("payments", files_per_batch)
        .where(is_any_of("status", ["Completed"]) & isnotnull("ticket_id"))
        .selectExpr("ticket_id", "updated_at AS paid_at")
    )
    events_df = tickets_df.unionByName(payments_df, allowMissingColumns=True)
    warehouse = Warehouse(spark, output)
    return process_available_batches(
        events_df,
        warehouse,
        UNPAID_TICKETS,
        partial(_match_payments, warehouse, hours_to_pay),
    )


def _match_payments(
    warehouse: Warehouse, hours_to_pay: int, batch: DataFrame
) -> dict[str, Write]:
    """Match tickets to payments across the current batch and the stored backlogs.

    New unmatched rows are inserted into their backlog, and stored rows that now match are deleted.
    Both backlogs are bucketed by ticket id, so a batch reads only the buckets for its own tickets.
    """
    ticket_key = ["ticket_id"]
    keys_df = materialize(batch.select(*ticket_key).distinct())

    def union_with_backlog(df: DataFrame, table_name: str) -> DataFrame:
        df = df.selectExpr("*", "TRUE AS is_new")
        if table_name not in warehouse:
            return df
        return df.unionByName(
            warehouse.read(table_name, keys_df).selectExpr("*", "FALSE AS is_new")
        )

    def build_patch(df: DataFrame, match_column: str) -> DataFrame:
        flagged_df = df.withColumn(REMOVED, isnotnull(match_column))
        return flagged_df.where(f"is_new <> {REMOVED}").drop("is_new", match_column)

    payment_key = ["ticket_id", "paid_at"]
    tickets_df = union_with_backlog(
        batch.where("paid_at IS NULL").drop("paid_at"), UNPAID_TICKETS
    )
    payments_df = union_with_backlog(
        batch.where("paid_at IS NOT NULL").select(*payment_key), EARLY_PAYMENTS
    )
    joined_df = materialize(
        lookup(payments_df, tickets_df.select("ticket_id", "purchased_at"), "ticket_id")
    )
    paid_df = (
        joined_df.where(
            f"paid_at BETWEEN purchased_at AND purchased_at + INTERVAL {hours_to_pay} HOURS"
        )
        .selectExpr("ticket_id", "TRUE AS paid")
        .distinct()
    )
    unpaid_patch_df = build_patch(tickets_df.join(paid_df, "ticket_id", "left"), "paid")
    return {
        UNPAID_TICKETS: Upsert(unpaid_patch_df, ticket_key, bucket_by=ticket_key),
        EARLY_PAYMENTS: Upsert(
            build_patch(joined_df, "purchased_at").distinct(),
            payment_key,
            bucket_by=ticket_key,
        ),
    }
