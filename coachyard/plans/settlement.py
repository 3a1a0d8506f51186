"""Settle cancelled trips in the operational database: refund passengers and unassign drivers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from coachyard.functions.terms import coalesce_zero
from coachyard.functions.text import is_any_of
from coachyard.operators.conform import RunContext
from coachyard.operators.joins import KeySet, lookup, filter_new_keys
from coachyard.plans.editing import delete_rows, insert_rows, update_rows
from coachyard.plans.maintenance import loaded_database
from coachyard.plans.operational import OF_THIS_LOAD
from coachyard.policy import BUSINESS_DATE
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, open_tables
from coachyard.sources.warehouse import Append, Warehouse

SETTLEMENTS = "trip_settlements"
CANCELLATION_REASON = "Trip cancelled"


def settle_cancelled_trips(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Cancel and refund tickets and release drivers for cancelled trips, in a single commit.

    The export is loaded first if the warehouse has no existing load. Each active ticket on a
    cancelled trip gets a company-initiated cancellation. Each completed payment for a
    company-cancelled ticket gets a pending refund for its balance after earlier non-rejected
    refunds. The trip's driver assignments are deleted. All writes enforce the database constraints.

    Reruns process only new items, such as a payment that was previously pending. Returns one row
    per cancelled trip with cumulative totals across all runs: ``tickets_cancelled``, ``refunds``,
    ``refund_amount`` and ``drivers_released``.
    """
    warehouse = loaded_database(
        open_tables(spark, source), Warehouse(spark, output), today
    )
    context = RunContext(today)
    trips = materialize(
        _filter_by_status(warehouse.read("Trips"), "Cancelled").select("trip_id")
    )
    with warehouse.as_one_commit():
        tickets = _cancel_tickets(warehouse, trips, context)
        refunds = _refund_payments(warehouse, trips, context)
        drivers = _release_drivers(warehouse, trips, context)
        settlements = materialize(
            tickets.select("trip_id", "ticket_id")
            .unionByName(refunds.select("trip_id", "amount"), allowMissingColumns=True)
            .unionByName(drivers, allowMissingColumns=True)
            .groupBy("trip_id")
            .agg(
                count("ticket_id").alias("tickets_cancelled"),
                count("amount").alias("refunds"),
                coalesce_zero(F.sum("amount")).alias("refund_amount"),
                count("assignment_id").alias("drivers_released"),
            )
            .withColumn("settled_on", lit(today))
        )
        if SETTLEMENTS not in warehouse or not settlements.isEmpty():
            warehouse.commit(
                {SETTLEMENTS: Append(settlements, properties=OF_THIS_LOAD)}
            )
    return (
        warehouse.read(SETTLEMENTS, trips)
        .unionByName(trips, allowMissingColumns=True)
        .groupBy("trip_id")
        .agg(
            zeroifnull(F.sum("tickets_cancelled")).alias("tickets_cancelled"),
            zeroifnull(F.sum("refunds")).alias("refunds"),
            coalesce_zero(F.sum("refund_amount")).alias("refund_amount"),
            zeroifnull(F.sum("drivers_released")).alias("drivers_released"),
        )
    )


def _cancel_tickets(
    warehouse: Warehouse, trips: DataFrame, context: RunContext
) -> DataFrame:
    active_tickets = _filter_by_status(warehouse.read("Tickets", trips), "Active")
    tickets = materialize(active_tickets.select("ticket_id", "trip_id", "customer_id"))
    cancellations = filter_new_keys(
        tickets, _get_company_cancelled_ticket_ids(warehouse), "ticket_id"
    ).withColumns({"reason": lit(CANCELLATION_REASON), "initiated_by": lit("Company")})
    insert_rows(warehouse, "Cancellations", cancellations, ["ticket_id"], context)
    status_update = {"status": lit("Cancelled")}
    update_rows(
        warehouse, "Tickets", tickets.select("ticket_id"), status_update, context
    )
    return tickets


def _refund_payments(
    warehouse: Warehouse, trips: DataFrame, context: RunContext
) -> DataFrame:
    cancelled_tickets = _filter_by_status(warehouse.read("Tickets", trips), "Cancelled")
    eligible_tickets = materialize(
        KeySet(_get_company_cancelled_ticket_ids(warehouse)).matching(
            cancelled_tickets.select("ticket_id", "trip_id")
        )
    )
    payments = _filter_by_status(
        warehouse.read("Payments", eligible_tickets.select("ticket_id")), "Completed"
    )
    payments = materialize(payments.select("payment_id", "ticket_id", "amount"))
    prior_refunds = (
        warehouse.read("Refunds", payments.select("payment_id"))
        .where(~is_any_of("status", ["Rejected"]))
        .groupBy("payment_id")
        .agg(F.sum("amount").alias("returned"))
    )
    balances_due = materialize(
        lookup(payments, eligible_tickets, "ticket_id", "inner")
        .join(prior_refunds, "payment_id", "left")
        .withColumn("amount", col("amount") - coalesce_zero("returned"))
        .where("amount > 0")
        .drop("returned")
    )
    refunds = balances_due.drop("trip_id").withColumn(
        "reason", lit(CANCELLATION_REASON)
    )
    insert_rows(warehouse, "Refunds", refunds, ["payment_id"], context)
    return balances_due


def _release_drivers(
    warehouse: Warehouse, trips: DataFrame, context: RunContext
) -> DataFrame:
    assignments = warehouse.read("DriverAssignments", trips).select(
        "trip_id", "assignment_id"
    )
    delete_rows(warehouse, "DriverAssignments", trips, context)
    return assignments


def _get_company_cancelled_ticket_ids(warehouse: Warehouse) -> DataFrame:
    cancellations = warehouse.read("Cancellations").where(
        is_any_of("initiated_by", ["Company"])
    )
    return cancellations.select("ticket_id").dropna()


def _filter_by_status(df: DataFrame, status: str) -> DataFrame:
    return df.where(is_any_of("status", [status]))
