"""Enforce the reporting constraints and column defaults on writes from the change feed.

Unique constraint state is stored in ``unique_claims``, bucketed by value. A claim is a row's use of
a unique value; the state holds each value's first claim and first conflicting claim. It is built
from the tables once. Each batch then reads and writes only the state for its own values, which
avoids reshuffling the tables or earlier changes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnotnull, lit

from coachyard.catalog.feeds import MUTABLE_TABLES
from coachyard.catalog.guards import (
    IMMUTABLE_PRICE,
    NAME_LENGTH,
    READ_ONLY_BUSES,
    Guard,
)
from coachyard.catalog.reporting import CONSTRAINTS, TICKETS, TRIPS
from coachyard.catalog.rules import Check, Unique
from coachyard.operators.claims import beaten_by, leading_claims
from coachyard.operators.conform import RunContext
from coachyard.operators.guarding import CONSTRAINT, STATEMENT_KEY
from coachyard.operators.joins import lookup, prefilter_by_keys, filter_new_keys
from coachyard.operators.mutations import REMOVED, get_latest_rows, union_all
from coachyard.operators.validation import (
    normalized_key_sql,
    matching_condition_names,
    with_failed_rules,
)
from coachyard.plans.journal import (
    CHANGED_ROW_KEY,
    STATEMENT_VERDICTS,
    ChangeLog,
    claim_feed,
    read_journal_for_guards,
    stage_changes,
)
from coachyard.policy import BUSINESS_DATE
from coachyard.scratch import materialize
from coachyard.sources.tables import Source, Tables, open_tables
from coachyard.sources.warehouse import (
    PROGRESS_METADATA,
    Append,
    Upsert,
    Warehouse,
    Write,
)

INSERT_LOG = "ticket_insert_log"
INSERT_QUARANTINE = "ticket_insert_quarantine"
UNIQUE_CLAIMS = "unique_claims"

_CONSTRAINT_ONLY_GUARDS = [Guard("constraints", table) for table in MUTABLE_TABLES]
# The trip date constraint is checked before the trip date guard and rejects the same statements.
_COMBINED_GUARDS = [
    replace(guard, name="guards_and_constraints")
    for guard in (
        IMMUTABLE_PRICE,
        Guard("trip_dates", TRIPS),
        READ_ONLY_BUSES,
        NAME_LENGTH,
    )
]
_RULES = {
    rule_no: (table, rule)
    for rule_no, (table, rule) in enumerate(CONSTRAINTS, start=1)
    if table in MUTABLE_TABLES
}


def enforce_reporting_constraints(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Apply the feed with guards disabled, rejecting entire statements that violate a constraint.

    Every inserted or updated row is validated, whether or not it would apply; existing rows are
    not. A unique value conflicts if the source table or any earlier insert or update has it under a
    different key. Columns omitted from an insert get their defaults. ``broken_rules`` lists the
    rule numbers from :func:`~coachyard.plans.cleaning.add_reporting_constraints`, per statement in
    the result and per row in ``rejected_changes``.
    """
    return _apply_constrained_changes(
        spark, source, output, _CONSTRAINT_ONLY_GUARDS, today
    ).selectExpr(
        *STATEMENT_KEY,
        "rows_sent",
        "bad_rows",
        "array_join(broken_rules, ',') AS broken_rules",
        "accepted",
        "rows_applied",
    )


def apply_guards_and_constraints(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Apply the feed, enforcing both guards and constraints.

    A statement's ``verdict`` is the first that applies: ``read_only`` (it modifies buses),
    ``first_name`` (a first name is too long), ``constraint`` (see
    :func:`enforce_reporting_constraints`; includes trip dates), otherwise ``accepted``. Updates
    preserve the ticket's price, so the incoming price cannot violate a constraint. Rejected rows
    are written to ``rejected_changes``.
    """
    return _apply_constrained_changes(
        spark, source, output, _COMBINED_GUARDS, today
    ).selectExpr(
        *STATEMENT_KEY,
        "coalesce(reason, 'accepted') AS verdict",
        f"IF(reason = '{CONSTRAINT}', array_join(broken_rules, ','), '') AS broken_rules",
        "rows_sent",
        "rows_applied",
        "prices_kept",
    )


def contested_unique_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return emails and licence plates held or requested by multiple keys, with the first two keys.

    This shows support staff which row owns a ``value`` when a write is rejected as a duplicate.
    A key's change ID is null if the value was in the initial table; such keys are ordered lowest
    first. If the source already stores ``unique_claims``, only that state is read.
    """
    tables = open_tables(spark, source)
    if tables.is_stored(UNIQUE_CLAIMS):
        earliest_claims = tables[UNIQUE_CLAIMS]
    else:
        earliest_claims = leading_claims(
            _claims(tables.changes_to(*MUTABLE_TABLES)).union(
                _existing_unique_claims(tables)
            )
        )
    return (
        earliest_claims.groupBy("value")
        .agg(expr("sort_array(collect_list(struct(turn, owner))) AS leaders"))
        .where("size(leaders) = 2")
        .selectExpr(
            "value.target_table AS table_name",
            "value.rule AS rule_no",
            "value.parts[0] AS value",
            "leaders[0].owner AS first_id",
            "leaders[0].turn.change_id AS first_change_id",
            "leaders[1].owner AS rival_id",
            "leaders[1].turn.change_id AS rival_change_id",
        )
    )


def _apply_constrained_changes(
    spark: SparkSession,
    source: Source,
    output: str | None,
    guards: Sequence[Guard],
    today: date,
) -> DataFrame:
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, output)
    changes = tables.changes_to(*MUTABLE_TABLES, defaults=RunContext(today))
    validator = partial(_validate_constraints, tables, warehouse, guards, today)
    stage_changes(tables, warehouse, guards, changes, validator).commit()
    return read_journal_for_guards(warehouse, STATEMENT_VERDICTS, guards)


def _validate_constraints(
    tables: Tables,
    warehouse: Warehouse,
    guards: Sequence[Guard],
    today: date,
    new: DataFrame,
    log: ChangeLog | None,
) -> tuple[DataFrame, Mapping[str, Write]]:
    """Add ``broken_rules`` to new changes and to logged changes that now violate uniqueness."""
    claims = materialize(_claims(new))
    changes = new.withColumn("broken_rules", lit(None).cast("array<int>"))
    if UNIQUE_CLAIMS in warehouse:
        stored_claims = materialize(
            warehouse.read(UNIQUE_CLAIMS, claims.select("value"))
        )
        earliest_claims = materialize(leading_claims(stored_claims.union(claims)))
        # A logged claim can only gain a conflict if the earliest claims for its value have changed.
        affected_claims = lookup(
            stored_claims,
            earliest_claims.exceptAll(stored_claims).select("value"),
            "value",
            "left_semi",
        )
        affected_keys = affected_claims.selectExpr(
            "owner AS row_id", "value.target_table"
        )
        affected_changes = materialize(log.sharing(CHANGED_ROW_KEY, affected_keys))
        changes = changes.unionByName(affected_changes, allowMissingColumns=True)
        claims = claims.union(_claims(affected_changes))
    else:
        earliest_claims = materialize(
            leading_claims(claims.union(_existing_unique_claims(tables)))
        )
    unique_violations = (
        beaten_by(claims, prefilter_by_keys(earliest_claims, claims, "value"))
        .groupBy("turn.change_id")
        .agg(collect_set("value.rule").alias("taken"))
    )
    validated = (
        lookup(changes, materialize(unique_violations), "change_id")
        .withColumn("found", _violated_rules(guards, today))
        .where("broken_rules IS NULL OR found <> broken_rules")
        .withColumn("broken_rules", col("found"))
    )
    state_write = Upsert(
        earliest_claims, ["value"], properties=PROGRESS_METADATA, bucket_by=["value"]
    )
    return validated.drop("taken", "found"), {UNIQUE_CLAIMS: state_write}


def _violated_rules(guards: Sequence[Guard], today: date) -> Column:
    """Return the rule numbers of a change's failed checks and current or past unique violations."""
    immutable_columns = {guard.table: set(guard.frozen) for guard in guards}
    violation_conditions = {}
    for rule_no, (table, rule) in _RULES.items():
        if isinstance(rule, Check):
            ops = (
                "'I'"
                if immutable_columns[table].issuperset(rule.columns)
                else "'I', 'U'"
            )
            condition = f"op IN ({ops}) AND target_table = '{table.name}'"
            violation_conditions[str(rule_no)] = (
                f"{condition} AND {rule.broken_sql(today)}"
            )
        else:
            was_violated = f"array_contains(broken_rules, {rule_no})"
            violation_conditions[str(rule_no)] = (
                f"array_contains(taken, {rule_no}) OR {was_violated}"
            )
    return matching_condition_names(violation_conditions).cast("array<int>")


def _claims(changes: DataFrame) -> DataFrame:
    upserts = changes.where(col("op").isin("I", "U"))
    return _build_unique_claims(
        lambda name: upserts.where(col("target_table") == name),
        "struct(changed_at, change_id)",
    )


def _existing_unique_claims(tables: Tables) -> DataFrame:
    null_order_sql = (
        "CAST(NULL AS struct<changed_at: timestamp_ntz, change_id: bigint>)"
    )
    return _build_unique_claims(lambda name: tables[name], null_order_sql)


def _build_unique_claims(
    get_rows: Callable[[str], DataFrame], order_sql: str
) -> DataFrame:
    return union_all(
        get_rows(table.name).selectExpr(
            f"struct('{table.name}' AS target_table, {rule_no} AS rule,"
            f" array({', '.join(normalized_key_sql(table, rule.columns))}) AS parts) AS value",
            f"{table.id_column} AS owner",
            f"{order_sql} AS turn",
        )
        for rule_no, (table, rule) in _RULES.items()
        if isinstance(rule, Unique)
    )


def insert_tickets_checked(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append the feed's ticket inserts, accepting or rejecting each statement atomically.

    A row is invalid if it violates a check, references an unknown trip or customer, or has a key
    that is null, already stored or used by an earlier insert. All rows of a rejected statement go
    to ``ticket_insert_quarantine``. ``ticket_insert_log`` prevents rows from being processed twice,
    and allows a statement's tickets to be rolled back if a late-arriving row invalidates it.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, output)
    feed_markers = claim_feed(warehouse, "tickets", "checked_inserts")
    warehouse.ensure("tickets", tables["tickets"])
    log = warehouse.read_if_stored(INSERT_LOG)
    inserts = _validate_inserts(tables.updated_by(warehouse), log)
    if log is not None:
        affected_statements = inserts.select("statement_id").distinct()
        logged_inserts = lookup(log, affected_statements, "statement_id", "left_semi")
        inserts = materialize(
            inserts.unionByName(logged_inserts.join(inserts, "change_id", "left_anti"))
        )

    rejected = inserts.where("size(failed_rules) > 0").selectExpr(
        "statement_id", "TRUE AS rejected"
    )
    validated = lookup(inserts, rejected.distinct(), "statement_id").selectExpr(
        "* EXCEPT (accepted, rejected)",
        "accepted IS TRUE AS stored",
        "rejected IS NULL AS accepted",
    )
    status_changes = validated.where("accepted <> stored")
    tickets_write: Write = Append(status_changes.select(*TICKETS.columns))
    if log is not None:
        net_changes = get_latest_rows(status_changes, TICKETS.key, ["accepted"])
        tickets_write = Upsert(
            net_changes.selectExpr(*TICKETS.columns, f"stored AS {REMOVED}"),
            TICKETS.key,
        )
    quarantined = validated.where("NOT accepted").drop("stored", "accepted")
    writes = {
        "tickets": tickets_write,
        INSERT_QUARANTINE: Upsert(
            quarantined, ["change_id"], properties=PROGRESS_METADATA
        ),
        INSERT_LOG: Upsert(
            validated.drop("stored"), ["change_id"], properties=PROGRESS_METADATA
        ),
    }
    warehouse.commit(writes, feed_markers)
    return (
        warehouse.read(INSERT_LOG)
        .groupBy("statement_id")
        .agg(
            expr("count(*) AS rows_sent"),
            expr("count_if(size(failed_rules) > 0) AS bad_rows"),
        )
        .withColumn("accepted", col("bad_rows") == 0)
    )


def _validate_inserts(tables: Tables, log: DataFrame | None) -> DataFrame:
    """Return new inserts, and logged inserts that now have a duplicate key, with ``failed_rules``.

    ``accepted`` retains its logged value and is null for new rows.
    """
    inserts = tables.changes_to(TICKETS, ops="I").select(
        "change_id", "statement_id", *TICKETS.columns
    )
    parents = {name: tables[name] for name in ("trips", "customers")}
    existing_keys = prefilter_by_keys(
        tables["tickets"].select("ticket_id"), inserts, "ticket_id"
    )
    claims = inserts.select("ticket_id", "change_id")
    validated = with_failed_rules(
        filter_new_keys(inserts.distinct(), log, "change_id"), TICKETS, parents
    )
    validated = validated.withColumn("accepted", lit(None).cast("boolean"))
    if log is not None:
        existing_keys = existing_keys.join(
            log.where("accepted"), "ticket_id", "left_anti"
        )
        claims = claims.unionByName(log.select(*claims.columns))
        validated = validated.unionByName(log)
    first_claims = (
        claims.where(isnotnull("ticket_id"))
        .groupBy("ticket_id")
        .agg(F.min("change_id").alias("change_id"))
        .join(existing_keys, "ticket_id", "left_anti")
        .selectExpr("change_id", "TRUE AS has_key")
    )
    return materialize(
        validated.join(first_claims, "change_id", "left")
        .where(
            "accepted IS NULL OR has_key IS NULL AND NOT array_contains(failed_rules, 'key')"
        )
        .withColumn(
            "failed_rules", expr("IF(has_key, array(), array('key')) || failed_rules")
        )
        .drop("has_key")
    )
