"""Load the reporting tables and the payment feeds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coachyard.catalog.reporting import REPORTING
from coachyard.catalog.rules import sql_literal
from coachyard.catalog.table import Table
from coachyard.operators.conform import apply_column_defaults
from coachyard.operators.joins import prefilter_by_keys
from coachyard.operators.mutations import get_latest_rows, filter_newer_rows, union_all
from coachyard.operators.sizing import estimate_task_partitions
from coachyard.operators.validation import LOADED, screen
from coachyard.plans.journal import feed_mark
from coachyard.plans.operational import MONEY_TABLES, money_rows
from coachyard.session import map_concurrently
from coachyard.sources.tables import Source, open_tables
from coachyard.sources.warehouse import PROGRESS_METADATA, Replace, Upsert, Warehouse

# Default cutoff timestamps for splitting a feed into incremental loads.
LOAD_CUTOFFS = (datetime(2017, 1, 1),)

PAYMENT_QUARANTINE = "payment_quarantine"
CURRENT_PAYMENTS = "current_payments"


def load_reporting_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the twelve reporting tables as is, and return row and null counts for each column.

    A missing column or type mismatch fails the job before anything is written. The output folder
    can then be used as the source of any report. Tickets are sorted by purchase date to enable
    data skipping in date range reports. Job state for the replaced tables is cleared, so the
    change feed applies to the new tables from the beginning.
    """
    tables = open_tables(spark, source)
    tables.verify(*REPORTING)
    warehouse = Warehouse(spark, output)
    store_reporting_tables(warehouse, {name: tables[name] for name in REPORTING})
    return union_all(
        _count_nulls(warehouse.read(name), table) for name, table in REPORTING.items()
    )


def store_reporting_tables(warehouse: Warehouse, tables: dict[str, DataFrame]) -> None:
    """Overwrite the twelve reporting tables in one commit and clear their job state."""
    tickets = tables["tickets"]
    range_columns = ("purchase_date", "ticket_id")
    if (num_partitions := estimate_task_partitions(tickets, tickets.count())) > 1:
        partitioned = tickets.repartitionByRange(num_partitions, *range_columns)
    else:
        partitioned = tickets.repartitionByRange(*range_columns)
    tables = tables | {"tickets": partitioned.sortWithinPartitions("purchase_date")}
    warehouse.commit(
        {
            name: Replace(tables[name], properties=table.describe())
            for name, table in REPORTING.items()
        },
        marks=dict.fromkeys(map(feed_mark, REPORTING)),
        forget=[
            name
            for name in warehouse.names()
            if warehouse.properties(name) == PROGRESS_METADATA
        ],
    )


def _count_nulls(df: DataFrame, table: Table) -> DataFrame:
    null_counts_sql = ", ".join(
        f"'{column}', count(*) - count({column})" for column in table.columns
    )
    return (
        df.selectExpr("count(*) AS row_count", f"map({null_counts_sql}) AS nulls")
        .selectExpr("row_count", "explode(nulls) AS (column_name, null_count)")
        .selectExpr(
            f"'{table.name}' AS table_name", "column_name", "row_count", "null_count"
        )
    )


def load_payments_and_adjustments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate and load payments, refunds, exchanges and cancellations; return each row's outcome.

    Payments are validated first, so a refund of a rejected payment is also rejected. Invalid rows
    are stored in full, as JSON, in ``payment_quarantine``. A new version can change a payment's
    outcome, so every run validates the whole feed and atomically overwrites all five tables.
    """
    tables = open_tables(spark, source)
    tables.verify("payments", "adjustments")
    parents = {
        "Tickets": tables["tickets"],
        "Trips": tables["trips"],
        "Customers": tables["customers"],
        "PaymentMethods": tables["payment_methods"],
    }
    is_valid = col("outcome") == LOADED
    validated: dict[str, DataFrame] = {}

    def validate(*kinds: str) -> None:
        for kind in kinds:
            table = MONEY_TABLES[kind]
            validated[kind] = screen(
                money_rows(tables, kind), table, parents, table.id_column
            )
            parents[table.name] = validated[kind].where(is_valid)

    dependency_chains = [("payment", "refund"), ("exchange",), ("cancellation",)]
    map_concurrently(spark, lambda kinds: validate(*kinds), dependency_chains)

    invalid_rows = union_all(
        validated[kind]
        .where(~is_valid)
        .selectExpr(
            f"'{kind}' AS kind",
            f"{table.id_column} AS row_id",
            "outcome",
            f"to_json(struct({', '.join(table.columns)})) AS row",
        )
        for kind, table in MONEY_TABLES.items()
    )
    writes = {
        table.name: Replace(
            apply_column_defaults(validated[kind].where(is_valid), table),
            properties=table.describe(),
        )
        for kind, table in MONEY_TABLES.items()
    }
    warehouse = Warehouse(spark, output)
    warehouse.commit({**writes, PAYMENT_QUARANTINE: Replace(invalid_rows)})
    loaded_outcomes = [
        warehouse.read(table.name).selectExpr(
            f"'{kind}' AS kind",
            f"{table.id_column} AS row_id",
            f"'{LOADED}' AS outcome",
        )
        for kind, table in MONEY_TABLES.items()
    ]
    return union_all([*loaded_outcomes, warehouse.read(PAYMENT_QUARANTINE).drop("row")])


def merge_payment_versions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Merge the feed of payment versions in batches and return each payment's current state."""
    warehouse = Warehouse(spark, output)
    for batch in split_into_loads(
        open_tables(spark, source)["payments"], "updated_at", cuts
    ):
        merge_payment_load(warehouse, batch)
    return warehouse.read(CURRENT_PAYMENTS)


def merge_payment_load(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert only versions newer than the stored ones, so batches can arrive in any order."""
    key, order_by = ["payment_id"], ["updated_at"]
    versions = get_latest_rows(batch, key, order_by)
    if CURRENT_PAYMENTS in warehouse:
        existing = prefilter_by_keys(
            warehouse.read(CURRENT_PAYMENTS), batch, "payment_id"
        )
        versions = filter_newer_rows(versions, existing, key, order_by)
    warehouse.commit({CURRENT_PAYMENTS: Upsert(versions, key)})


def split_into_loads(
    feed: DataFrame, time_column: str, cuts: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Split the feed at ``cuts`` into ``[start, end)`` batches; the first and last are open-ended."""
    for start, end in pairwise([None, *sorted(cuts), None]):
        batch = (
            feed
            if start is None
            else feed.where(f"{time_column} >= {sql_literal(start)}")
        )
        yield (
            batch if end is None else batch.where(f"{time_column} < {sql_literal(end)}")
        )
