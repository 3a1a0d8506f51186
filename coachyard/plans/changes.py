"""Apply the change feed to the reporting tables, enforcing their guards.

These jobs maintain a journal in their output (see ``journal``), so restarts are idempotent. A feed
produces the same tables and verdicts whether it arrives in one batch or in several batches with
late-arriving rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from coachyard.catalog.guards import (
    IMMUTABLE_PRICE,
    GUARDS,
    NAME_LENGTH,
    READ_ONLY_BUSES,
    TRIP_DATES,
    UNGUARDED_BUSES,
    Guard,
)
from coachyard.catalog.reporting import AUDIT_LOG, BUSES, CUSTOMERS, TRIPS
from coachyard.operators.audit import (
    AUDIT_TYPES,
    audit_history,
    build_audit_rows,
    get_active_entries,
)
from coachyard.operators.guarding import (
    STATEMENT_KEY,
    build_accepted_images,
    validate_statements,
)
from coachyard.operators.mutations import deduplicate
from coachyard.operators.replay import build_change_images, build_row_versions
from coachyard.plans.journal import (
    CHANGE_LOG,
    STATEMENT_VERDICTS,
    StagedChanges,
    read_journal_for_guards,
    stage_changes,
)
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, open_tables
from coachyard.sources.warehouse import Append, Replace, Warehouse

AUDIT_HISTORY = "audit_history"
CUSTOMER_HISTORY = "customer_history"


def _apply_guarded_changes(
    spark: SparkSession,
    source: Source,
    output: str | None,
    *guards: Guard,
    ops: str | None = None,
) -> Warehouse:
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, output)
    changes = tables.changes_to(*[guard.table for guard in guards], ops=ops)
    stage_changes(tables, warehouse, guards, changes).commit()
    return warehouse


def apply_guarded_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the full feed with all four guards in one commit; return each statement's verdict."""
    verdicts = read_journal_for_guards(
        _apply_guarded_changes(spark, source, output, *GUARDS),
        STATEMENT_VERDICTS,
        GUARDS,
    )
    return verdicts.select(
        *STATEMENT_KEY, "accepted", "rows_sent", "rows_applied", "prices_kept"
    )


def guard_trip_dates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update and return trips, rejecting statements with a trip date outside the service years."""
    return _apply_guarded_changes(spark, source, output, TRIP_DATES).read("trips")


def guard_name_length(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update and return customers, rejecting statements with a first name that is too long."""
    return _apply_guarded_changes(spark, source, output, NAME_LENGTH).read("customers")


def guard_read_only_buses(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Reject every statement on buses and report the operations each one attempted."""
    tables = open_tables(spark, source)
    warehouse = _apply_guarded_changes(spark, tables, output, READ_ONLY_BUSES)
    bus_count = tables.updated_by(warehouse)["buses"].agg(count("*")).scalar()
    return (
        read_journal_for_guards(warehouse, STATEMENT_VERDICTS, [READ_ONLY_BUSES])
        .select("statement_id", "inserts", "updates", "deletes", "accepted", "message")
        .withColumn("buses_after", bus_count)
    )


def guard_frozen_price(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply ticket updates, preserving prices, and count the ignored price changes per ticket."""
    warehouse = _apply_guarded_changes(spark, source, output, IMMUTABLE_PRICE, ops="U")
    attempts = (
        read_journal_for_guards(warehouse, CHANGE_LOG, [IMMUTABLE_PRICE])
        .where("overruled")
        .groupBy(col("row_id").alias("ticket_id"))
        .agg(count("*").alias("prices_kept"))
    )
    return (
        warehouse.read("tickets")
        .join(attempts, "ticket_id", "left")
        .fillna(0, ["prices_kept"])
    )


def bus_audit_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    types: str = AUDIT_TYPES,
) -> DataFrame:
    """Apply changes to buses with the guard disabled, auditing every column of each changed row.

    ``audit_history`` is append-only and is written in the same commit as the buses table. If a
    late-arriving change alters the effect of logged changes, retractions and corrected entries are
    appended. ``audit_log`` holds the active entries, numbered chronologically. It is rewritten from
    each batch's earliest entry onward, so the result does not depend on how the feed is batched.
    """
    warehouse = Warehouse(spark, output)
    staged = stage_changes(open_tables(spark, source), warehouse, [UNGUARDED_BUSES])
    new_entries = audit_history(staged.images["buses"], BUSES, types).withColumn(
        "stands", lit(True)
    )
    revision = lit(warehouse.version + 1)
    if AUDIT_HISTORY not in warehouse:
        new_entries = new_entries.withColumn("revision", revision)
        log_write = Replace(build_audit_rows(new_entries, BUSES))
    else:
        new_entries = materialize(
            _build_audit_corrections(staged, new_entries).withColumn(
                "revision", revision
            )
        )
        (since,) = new_entries.selectExpr("CAST(min(changed_at) AS string)").first()
        log_write = _renumber_audit_log(
            warehouse, new_entries, f"TIMESTAMP_NTZ '{since}'" if since else "NULL"
        )
    staged.commit(**{AUDIT_HISTORY: Append(new_entries), AUDIT_LOG.name: log_write})
    return warehouse.read(AUDIT_LOG.name)


def _build_audit_corrections(staged: StagedChanges, entries: DataFrame) -> DataFrame:
    """Return new audit entries and retractions of outdated ones for the replayed changes."""
    history = staged.warehouse.read(AUDIT_HISTORY, staged.judged.select("change_id"))
    logged = materialize(get_active_entries(history).withColumn("stands", lit(True)))
    retracted = logged.exceptAll(entries).withColumn("stands", lit(False))
    return entries.exceptAll(logged).union(retracted)


def _renumber_audit_log(
    warehouse: Warehouse, new_entries: DataFrame, since_sql: str
) -> Replace:
    """Build a write that replaces the audit log from the ``since_sql`` timestamp onward.

    Parquet predicate pushdown skips earlier entries, which keep their IDs.
    """
    history = (
        warehouse.read(AUDIT_HISTORY)
        .where(f"changed_at >= {since_sql}")
        .union(new_entries)
    )
    earlier_rows = warehouse.read(AUDIT_LOG.name).where(f"audit_date < {since_sql}")
    audit_rows = build_audit_rows(
        materialize(get_active_entries(history)), BUSES, earlier_rows
    )
    return Replace(audit_rows, where=f"audit_date >= {since_sql}")


def trip_change_images(spark: SparkSession, source: Source) -> DataFrame:
    """Return before and after images for each trip change that would apply without a guard."""
    tables = open_tables(spark, source)
    changes = deduplicate(tables.changes_to(TRIPS), "change_id")
    value_columns = TRIPS.columns[1:]
    return build_change_images(tables["trips"], changes, TRIPS).selectExpr(
        "change_id",
        "op",
        "trip_id",
        *[f"before.{name} AS old_{name}" for name in value_columns],
        *[f"after.{name} AS new_{name}" for name in value_columns],
    )


def customer_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write every customer version with its validity period (SCD Type 2), enforcing the name guard.

    The history is rebuilt from the source customers and the full feed, so late-arriving changes
    are ordered correctly.
    """
    tables = open_tables(spark, source)
    changes = validate_statements(tables.changes_to(CUSTOMERS), [NAME_LENGTH])
    images = build_accepted_images(tables["customers"], changes, NAME_LENGTH)
    versions = build_row_versions(
        tables["customers"], materialize(images.drop("before")), CUSTOMERS
    )
    return Warehouse(spark, output).store(CUSTOMER_HISTORY, versions)
