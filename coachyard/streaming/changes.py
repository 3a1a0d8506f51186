"""Streaming jobs over the change feed that handle duplicate, late and out-of-order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from coachyard.catalog.guards import IMMUTABLE_PRICE, GUARDS
from coachyard.catalog.reporting import BUSES, TICKETS
from coachyard.operators.audit import explode_by_column, has_audited_change
from coachyard.operators.guarding import STATEMENT_KEY, offence
from coachyard.operators.joins import lookup, filter_new_keys
from coachyard.operators.mutations import REMOVED, get_latest_rows, get_updated_rows
from coachyard.operators.replay import (
    CHANGE_METADATA_COLUMNS,
    CHANGE_ORDER,
    build_change_images,
)
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, open_tables
from coachyard.sources.warehouse import Append, Upsert, Warehouse, Write
from coachyard.streaming.runner import process_available_batches

STREAMED_TICKETS = "streamed_tickets"
STATEMENT_ALERTS = "statement_alerts"
SCREENED_CHANGES = "screened_changes"
BUS_TRAIL = "bus_trail"
BUS_CHANGES = "bus_changes"

_CHANGE_ORDER_EXPR = f"struct({', '.join(CHANGE_ORDER)})"


def stream_guarded_ticket_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge updates into a stored copy of tickets, preserving prices; return the updated tickets.

    Each stored ticket records its last applied change and accepts only newer ones. This handles
    duplicate and late updates safely without any streaming state.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, output)
    null_change = lit(None).cast("struct<changed_at: timestamp_ntz, change_id: bigint>")
    initial_df = tables["tickets"].withColumn("last_change", null_change)
    warehouse.ensure(STREAMED_TICKETS, initial_df, bucket_by=TICKETS.key)
    updates_df = (
        tables.stream("row_changes", files_per_batch)
        .where("target_table = 'tickets' AND op = 'U'")
        .selectExpr(*TICKETS.columns, f"{_CHANGE_ORDER_EXPR} AS last_change")
        .drop(*IMMUTABLE_PRICE.frozen)
    )
    is_newer = expr("last_change IS NULL OR last_change < sent.last_change")

    def build_writes(batch: DataFrame) -> dict[str, Write]:
        latest_df = get_latest_rows(batch, TICKETS.key, ["last_change"])
        existing_df = warehouse.read(STREAMED_TICKETS, batch.select(*TICKETS.key))
        updated_df = get_updated_rows(existing_df, latest_df, TICKETS.key, is_newer)
        return {STREAMED_TICKETS: Upsert(updated_df, TICKETS.key)}

    return (
        process_available_batches(updates_df, warehouse, STREAMED_TICKETS, build_writes)
        .selectExpr(*TICKETS.columns, "last_change.change_id AS last_change_id")
        .where(isnotnull("last_change_id"))
    )


def stream_statement_verdicts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one alert per statement that violates a guard, even if its rows span batches.

    A narrow projection of all rows seen is stored in ``screened_changes``, and each batch
    re-aggregates the statements it affects. Rows are deduplicated against that table rather than
    in streaming state, which would shuffle all duplicates of a row to one task.
    """
    warehouse = Warehouse(spark, output)
    screened_df = (
        open_tables(spark, source)
        .stream("row_changes", files_per_batch)
        .where(
            col("target_table").isin(
                [guard.table.name for guard in GUARDS if guard.offence]
            )
        )
        .select("change_id", *STATEMENT_KEY, offence(GUARDS).alias("offence"))
    )

    def build_writes(batch: DataFrame) -> dict[str, Write]:
        new_df = history_df = batch.distinct()
        if SCREENED_CHANGES in warehouse:
            existing_df = materialize(
                warehouse.read(SCREENED_CHANGES, batch.select(*STATEMENT_KEY))
            )
            new_df = lookup(
                new_df, existing_df.select("change_id"), "change_id", "left_anti"
            )
            history_df = new_df.unionByName(existing_df)
        alerts_df = history_df.groupBy(*STATEMENT_KEY).agg(
            F.min("offence").alias("reason"),
            count("*").alias("rows_sent"),
            count("offence").alias("bad_rows"),
            expr("min(IF(offence IS NULL, NULL, change_id)) AS first_bad_change_id"),
        )
        return {
            SCREENED_CHANGES: Append(new_df, bucket_by=STATEMENT_KEY),
            STATEMENT_ALERTS: Upsert(alerts_df.where("bad_rows > 0"), STATEMENT_KEY),
        }

    return process_available_batches(
        screened_df, warehouse, STATEMENT_ALERTS, build_writes
    )


def stream_bus_audit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a column-level audit trail for buses in event order, ignoring no-op updates.

    All changes are stored in ``bus_changes``. Each batch replays the history of the affected buses
    and recomputes their audit entries from the earliest new change onwards, because a late change
    can update, add or remove subsequent entries.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, output)
    audit_key = ["change_id", "column_name", "bus_id"]
    changes_df = (
        tables.stream("row_changes", files_per_batch)
        .where("target_table = 'buses' AND bus_id IS NOT NULL")
        .select(*CHANGE_METADATA_COLUMNS, *BUSES.columns)
    )

    def build_audit_entries(history_df: DataFrame) -> DataFrame:
        images_df = build_change_images(tables["buses"], history_df, BUSES)
        audited_df = images_df.where((col("op") != "U") | has_audited_change(BUSES))
        return explode_by_column(audited_df, BUSES).selectExpr(
            "change_id",
            "column_name",
            "op AS audit_type",
            "bus_id",
            "old_value",
            "new_value",
            "changed_at AS audit_date",
            "username",
        )

    def build_writes(batch: DataFrame) -> dict[str, Write]:
        if BUS_CHANGES not in warehouse:
            new_df = batch.distinct()
            return {
                BUS_CHANGES: Append(new_df, bucket_by=BUSES.key),
                BUS_TRAIL: Upsert(
                    build_audit_entries(new_df), audit_key, bucket_by=BUSES.key
                ),
            }

        existing_df = materialize(warehouse.read(BUS_CHANGES, batch.select("bus_id")))
        new_df = materialize(
            filter_new_keys(batch.distinct(), existing_df, "change_id")
        )
        changed_buses_df = new_df.groupBy("bus_id").agg(
            F.min("changed_at").alias("since")
        )

        def filter_affected_entries(audit_df: DataFrame) -> DataFrame:
            joined_df = lookup(audit_df, changed_buses_df, "bus_id", "inner")
            return joined_df.where("audit_date >= since").drop("since")

        history_df = new_df.unionByName(
            lookup(existing_df, changed_buses_df, "bus_id", "left_semi")
        )
        recomputed_df = materialize(
            filter_affected_entries(build_audit_entries(history_df))
        )
        audit_df = warehouse.read(BUS_TRAIL, new_df.select("bus_id"))
        stale_df = filter_affected_entries(audit_df).join(
            recomputed_df, audit_key, "left_anti"
        )
        patch_df = recomputed_df.withColumn(REMOVED, lit(False)).unionByName(
            stale_df.withColumn(REMOVED, lit(True))
        )
        return {BUS_CHANGES: Append(new_df), BUS_TRAIL: Upsert(patch_df, audit_key)}

    return process_available_batches(changes_df, warehouse, BUS_TRAIL, build_writes)
