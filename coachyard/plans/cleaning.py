"""Clean the reporting tables so that they satisfy their constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from coachyard.catalog.feeds import EXTRACT
from coachyard.catalog.reporting import (
    CONSTRAINTS,
    REPORTING,
    TICKETS,
    TRIP_DATE_RANGE_CHECK,
)
from coachyard.functions.text import normalize_text
from coachyard.operators.census import count_violations
from coachyard.operators.joins import lookup
from coachyard.operators.mutations import delete_where, update_where
from coachyard.operators.validation import find_duplicate_rows, with_failed_rules
from coachyard.policy import BUSINESS_DATE, FIRST_SERVICE_DAY
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, Tables, open_tables
from coachyard.sources.warehouse import (
    PROGRESS_METADATA,
    Append,
    Replace,
    Upsert,
    Warehouse,
)

REPAIRED_TRIPS = "repaired_trips"
CONSTRAINT_STATUS = "constraint_status"
ACCOUNT_MERGES = "account_merges"
UNMERGED_ACCOUNTS = "unmerged_accounts"
CLEAN_TICKETS = "clean_tickets"
TICKET_QUARANTINE = "ticket_quarantine"


def with_repaired_dates(trips: DataFrame) -> DataFrame:
    """Set trip dates outside the service years to the first service day and flag ``repaired``."""
    is_out_of_range = expr(f"{TRIP_DATE_RANGE_CHECK.broken_sql(BUSINESS_DATE)} IS TRUE")
    return update_where(
        trips.withColumn("repaired", is_out_of_range),
        col("repaired"),
        {"trip_date": lit(FIRST_SERVICE_DAY)},
    )


def repair_trip_dates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a new version of trips with out-of-range dates set to the first service day.

    The original dates are saved in ``repaired_trips``, so the repair can be audited and reverted.
    """
    warehouse = Warehouse(spark, output)
    trips = _store_repaired_trips(open_tables(spark, source), warehouse)["trips"]
    return trips.join(warehouse.read(REPAIRED_TRIPS), "trip_id", "left").selectExpr(
        *trips.columns, "old_trip_date IS NOT NULL AS repaired"
    )


def _store_repaired_trips(tables: Tables, warehouse: Warehouse) -> Tables:
    trips = tables.updated_by(warehouse)["trips"]
    updated_trips = with_repaired_dates(
        trips.withColumn("old_trip_date", col("trip_date"))
    )
    old_dates = updated_trips.where("repaired").select("trip_id", "old_trip_date")
    warehouse.commit(
        {
            "trips": Replace(updated_trips.select(*trips.columns)),
            REPAIRED_TRIPS: Upsert(
                old_dates, ["trip_id"], properties=PROGRESS_METADATA
            ),
        }
    )
    return tables.updated_by(warehouse)


def add_reporting_constraints(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Repair trip dates, then count the rows that violate each of the 23 reporting constraints.

    ``constraint_status`` records the counts, and marks a table's constraints ``in_force`` only if
    all of them are satisfied.
    """
    warehouse = Warehouse(spark, output)
    tables = _store_repaired_trips(open_tables(spark, source), warehouse)
    counts = count_violations(
        {name: tables[name] for name in REPORTING}, REPORTING, CONSTRAINTS
    )
    in_force = F.sum("violations").over(Window.partitionBy("table_name")) == 0
    status = warehouse.store(CONSTRAINT_STATUS, counts.withColumn("in_force", in_force))
    return status.select("rule_no", "table_name", "violations")


def merge_customer_accounts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate accounts by email, merging each group into its lowest customer ID.

    All foreign keys to a merged account are remapped in the same commit. Returns
    ``account_merges``, which lists every removed account. Blank and null emails do not identify a
    customer and are never merged, but they can still violate uniqueness: ``unmerged_accounts``
    lists the accounts that still need a unique email.
    """
    warehouse = Warehouse(spark, output)
    tables = open_tables(spark, source).updated_by(warehouse)
    customers = tables["customers"]
    tickets = tables["tickets"]
    emails = customers.select(
        "customer_id", normalize_text("email").alias("email")
    ).where("email <> ''")
    canonical_ids = emails.groupBy("email").agg(
        F.min("customer_id").alias("merged_into")
    )
    ticket_counts = tickets.groupBy("customer_id").agg(
        count("*").alias("tickets_moved")
    )
    merges = materialize(
        lookup(emails, canonical_ids, "email")
        .where("customer_id <> merged_into")
        .join(ticket_counts, "customer_id", "left")
        .fillna(0, ["tickets_moved"])
        .drop("email")
    )
    remaining = customers.join(merges, "customer_id", "left_anti")
    unmerged_duplicates = find_duplicate_rows(
        remaining.select("customer_id", normalize_text("email").alias("email")),
        ["email"],
    )
    writes = {
        "customers": Replace(remaining),
        ACCOUNT_MERGES: Append(merges, properties=PROGRESS_METADATA),
        UNMERGED_ACCOUNTS: Replace(unmerged_duplicates, properties=PROGRESS_METADATA),
    }
    for table in EXTRACT.values():
        for fk in (fk for fk in table.foreign_keys if fk.parent == "customers"):
            df = writes[table.name].rows if table.name in writes else tables[table.name]
            remapped = lookup(
                df, merges.withColumnRenamed("customer_id", fk.column), fk.column
            )
            remapped = remapped.withColumn(
                fk.column, coalesce("merged_into", fk.column)
            )
            writes[table.name] = Replace(remapped.select(*df.columns))
    warehouse.commit(writes)
    return warehouse.read(ACCOUNT_MERGES)


def delete_invalid_tickets(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete tickets with a negative price or a purchase date after the boarding date.

    Rows for which the condition evaluates to null are retained.
    """
    warehouse = Warehouse(spark, output)
    tickets = open_tables(spark, source).updated_by(warehouse)["tickets"]
    is_invalid = expr("final_price < 0 OR purchase_date > boarding_date")
    return warehouse.store("tickets", delete_where(tickets, is_invalid))


def quarantine_tickets(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split tickets into ``clean_tickets`` and ``ticket_quarantine``; return the violations."""
    tables = open_tables(spark, source)
    parents = {fk.parent: tables[fk.parent] for fk in TICKETS.foreign_keys}
    validated = with_failed_rules(tables["tickets"], TICKETS, parents)
    invalid = materialize(validated.where("size(failed_rules) > 0"))
    valid = tables["tickets"].join(
        invalid.select("ticket_id"), "ticket_id", "left_anti"
    )
    warehouse = Warehouse(spark, output)
    warehouse.commit(
        {CLEAN_TICKETS: Replace(valid), TICKET_QUARANTINE: Replace(invalid)}
    )
    return warehouse.read(TICKET_QUARANTINE).select("ticket_id", "failed_rules")
