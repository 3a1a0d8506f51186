"""Parse raw JSON depot forms into typed operational rows with surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from coachyard.analytics.costs import aggregate_bus_costs
from coachyard.catalog.feeds import DEPOT_RECORDS
from coachyard.catalog.operational import DEPOT_TABLES, OPERATIONAL
from coachyard.operators.conform import (
    RunContext,
    apply_column_defaults,
    parse_form_payloads,
)
from coachyard.operators.identity import with_identity
from coachyard.operators.joins import filter_new_keys
from coachyard.operators.mutations import REMOVED, union_all
from coachyard.operators.validation import LOADED, screen
from coachyard.plans.loading import LOAD_CUTOFFS, split_into_loads
from coachyard.policy import BUSINESS_DATE
from coachyard.scratch import materialize, materialize_bulk
from coachyard.session import map_concurrently
from coachyard.sources.tables import Source, open_tables
from coachyard.sources.warehouse import Append, Upsert, Warehouse

DEPOT_LOAD_LOG = "depot_load_log"
DEPOT_QUARANTINE = "depot_quarantine"
FUEL_COSTS = "fuel_costs"
RECORD_IDENTITIES = "record_identities"
LIFETIME_COST = OPERATIONAL["LifetimeBusCost"]
LIFETIME_COST_QUARANTINE = "lifetime_cost_quarantine"

_OUTCOME_COLUMNS = ("record_id", "kind", "outcome")
_PARSE_FAILURE_SQL = "CASE WHEN malformed THEN 'malformed' WHEN size(bad_fields) > 0 THEN 'unreadable' END"


def conform_maintenance_records(spark: SparkSession, source: Source) -> DataFrame:
    """Cast maintenance forms to their declared types and list the fields that fail conversion.

    A malformed payload has ``payload`` as the only entry in ``bad_fields``.
    """
    return (
        open_tables(spark, source)
        .forms("maintenance")
        .selectExpr(
            "record_id",
            "bus_id",
            "maintenance_date",
            "cost",
            "performed_by",
            "next_maintenance_date",
            "IF(malformed, array('payload'), bad_fields) AS bad_fields",
        )
        .distinct()
    )


def apply_cleaning_defaults(
    spark: SparkSession, source: Source, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return parseable cleaning forms, defaulting omitted fields and preserving explicit nulls."""
    records = open_tables(spark, source).of_kind("depot_records", "cleaning")
    return (
        parse_form_payloads(
            records, DEPOT_TABLES["cleaning"], RunContext(today), keep_long_text=True
        )
        .where("NOT malformed")
        .selectExpr(
            "record_id",
            "bus_id",
            "cleaning_date",
            "cleaner_name",
            "cleaning_type",
            "cost",
            "size(defaulted_fields) AS defaults_used",
        )
        .distinct()
    )


def derive_fuel_cost(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write every fuel form with its exact total cost, ``fuel_used * cost_per_gallon``."""
    forms = open_tables(spark, source).forms("fuel")
    costs = forms.select(
        "record_id", "bus_id", "fuel_used", "cost_per_gallon", "total_cost"
    )
    return Warehouse(spark, output).store(FUEL_COSTS, costs.distinct())


def assign_identity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Assign consecutive IDs per kind to depot records, batch by batch, in ``sent_at`` order."""
    warehouse = Warehouse(spark, output)
    for batch in split_into_loads(
        open_tables(spark, source)["depot_records"], "sent_at", cuts
    ):
        issue_identities(warehouse, batch)
    return warehouse.read(RECORD_IDENTITIES)


def issue_identities(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append surrogate keys for a batch's new records, continuing the existing sequence."""
    existing_ids = warehouse.read_if_stored(RECORD_IDENTITIES)
    records = filter_new_keys(
        batch.select("record_id", "kind", "sent_at").distinct(),
        existing_ids,
        "record_id",
    )
    numbered = with_identity(
        records, "identity_id", ["sent_at", "record_id"], ["kind"], existing_ids
    )
    warehouse.commit({RECORD_IDENTITIES: Append(numbered.drop("sent_at"))})


def load_depot_records(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Load new depot forms into their seven operational tables, and report each form's outcome.

    Loaded rows get consecutive IDs. Rejected rows go to ``depot_quarantine`` with their payload and
    outcome. ``depot_load_log`` maps each record to its outcome and row ID; logged records are not
    reprocessed, so IDs stay stable as the feed grows.
    """
    tables = open_tables(spark, source)
    tables.verify("depot_records")
    warehouse = Warehouse(spark, output)
    parents = {"Buses": tables["buses"], "Trips": tables["trips"]}
    records = tables.of_kind("depot_records", *DEPOT_TABLES).distinct()
    records = filter_new_keys(
        records, warehouse.read_if_stored(DEPOT_LOAD_LOG), "record_id"
    )
    # Materialize partitioned by kind so the feed is read and shuffled once, not once per table.
    records = materialize_bulk(records, partition_by=["kind"])

    def validate_forms(kind: str) -> DataFrame:
        table = DEPOT_TABLES[kind]
        forms = parse_form_payloads(
            records.where(col("kind") == kind), table, RunContext(today)
        )
        forms = forms.withColumn("outcome", expr(_PARSE_FAILURE_SQL))
        existing = warehouse.read_if_stored(table.name)
        return screen(forms, table, parents, "record_id", existing, today)

    validated_by_kind = dict(
        zip(
            DEPOT_TABLES,
            map_concurrently(spark, validate_forms, DEPOT_TABLES),
            strict=True,
        )
    )
    outcomes = union_all(
        forms.select(*DEPOT_RECORDS.columns, "outcome")
        for forms in validated_by_kind.values()
    )
    is_loaded = col("outcome") == LOADED
    numbered = _with_row_ids(
        warehouse, outcomes.where(is_loaded).select(*_OUTCOME_COLUMNS)
    )
    failed = outcomes.where(~is_loaded)
    log = numbered.unionByName(
        failed.select(*_OUTCOME_COLUMNS), allowMissingColumns=True
    )

    writes = {DEPOT_QUARANTINE: Append(failed), DEPOT_LOAD_LOG: Append(log)}
    for kind, table in DEPOT_TABLES.items():
        ids = numbered.where(col("kind") == kind).withColumnRenamed(
            "row_id", table.id_column
        )
        new_rows = validated_by_kind[kind].join(ids, "record_id").select(*table.columns)
        writes[table.name] = Append(new_rows, properties=table.describe())
    warehouse.commit(writes)
    return warehouse.read(DEPOT_LOAD_LOG).select(*_OUTCOME_COLUMNS)


def _with_row_ids(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Assign row IDs for all kinds in a single sort, continuing from each table's maximum ID."""
    id_dfs = [
        warehouse.read(table.name).selectExpr(
            f"'{kind}' AS kind", f"{table.id_column} AS row_id"
        )
        for kind, table in DEPOT_TABLES.items()
        if table.name in warehouse
    ]
    existing_ids = union_all(id_dfs) if id_dfs else None
    return materialize(
        with_identity(records, "row_id", ["record_id"], ["kind"], existing_ids)
    )


def lifetime_bus_cost(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Sum fuel, maintenance and insurance costs per bus, counting only positive amounts.

    The totals are upserted into ``LifetimeBusCost``, timestamped with ``now`` or the run time.
    A total that overflows the column type becomes null. That bus's existing row is left unchanged,
    and its three cost components stay in ``lifetime_cost_quarantine`` until the total fits in a
    later run.
    """
    total = col("total_cost").try_cast(LIFETIME_COST.field("total_cost").type)
    costs = materialize(
        aggregate_bus_costs(open_tables(spark, source)).withColumn("total_cost", total)
    )
    is_in_range = isnotnull("total_cost")
    totals_write = Upsert(
        apply_column_defaults(
            costs.where(is_in_range), LIFETIME_COST, RunContext(now=now)
        ),
        LIFETIME_COST.key,
        properties=LIFETIME_COST.describe(),
    )
    quarantine_write = Upsert(
        costs.withColumn(REMOVED, is_in_range).drop("total_cost"), LIFETIME_COST.key
    )
    Warehouse(spark, output).commit(
        {LIFETIME_COST.name: totals_write, LIFETIME_COST_QUARANTINE: quarantine_write}
    )
    return costs
