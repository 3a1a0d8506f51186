"""Validate rows against a table's check, foreign key and unique constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, expr, isnotnull, lit, when

from coachyard.catalog.rules import Check, sql_literal
from coachyard.catalog.table import Table
from coachyard.operators.joins import Lookup, lookup, lookup_all
from coachyard.operators.sizing import is_broadcastable, measured
from coachyard.policy import BUSINESS_DATE
from coachyard.scratch import materialize, materialize_bulk
from coachyard.session import map_concurrently

LOADED = "loaded"


def any_sql(conditions: Iterable[str]) -> str:
    """Build a SQL predicate that is true if any condition is true, otherwise false (never null)."""
    return f"coalesce({' OR '.join(conditions) or 'FALSE'}, FALSE)"


def any_violation_sql(checks: Iterable[Check], today: date = BUSINESS_DATE) -> str:
    return any_sql(check.broken_sql(today) for check in checks)


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array column of the names whose SQL condition is true, in input order."""
    arrays = [
        f"IF({sql}, array({sql_literal(name)}), array())"
        for name, sql in conditions.items()
    ]
    return expr(f"concat({', '.join([*arrays, 'CAST(array() AS array<string>)'])})")


def normalized_key_sql(table: Table, columns: Sequence[str]) -> list[str]:
    """Build SQL expressions for comparing key columns, lowercasing and right-trimming strings."""
    return [
        f"lower(rtrim({c}))" if table.field(c).type == "string" else c for c in columns
    ]


def check_violations(
    df: DataFrame, table: Table, checks: Sequence[Check], today: date = BUSINESS_DATE
) -> DataFrame:
    """Return one row per input row and violated check, using a single scan and no shuffle.

    The result contains ``table_name``, ``row_id``, the check's ``subject``, ``columns`` and
    ``kind``, and ``value``, which is the check's first column cast to a string.
    """
    violation_exprs = [
        f"IF({check.broken_sql(today)}, named_struct("
        f"'subject', {sql_literal(check.subject)}, "
        f"'columns', array({', '.join(map(sql_literal, check.columns))}), "
        f"'kind', {sql_literal(check.kind) if check.kind else 'CAST(NULL AS string)'}, "
        f"'value', CAST({check.columns[0]} AS string)), NULL)"
        for check in checks
    ]
    return (
        df.where(" OR ".join(check.broken_sql(today) for check in checks))
        .selectExpr(
            f"{sql_literal(table.name)} AS table_name",
            f"{table.id_column} AS row_id",
            f"inline(array({', '.join(violation_exprs)}))",
        )
        .where("subject IS NOT NULL")
    )


def find_duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows with a duplicate ``key`` and their ``group_size``. Nulls compare equal."""
    duplicate_keys = (
        df.groupBy(*key).agg(count("*").alias("group_size")).where("group_size > 1")
    )
    return lookup(df, measured(duplicate_keys), key, "inner", nulls_match=True)


def orphan_flag_name(column: str) -> str:
    """Return the name of the flag column that :func:`flag_orphans` adds for a foreign key."""
    return f"_orphan_{column}"


def flag_orphans(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Flag foreign keys with no matching parent row. Null foreign keys are not flagged.

    ``parents`` maps each foreign key column to its parent table, whose first column is the
    referenced key. Small parents are broadcast. For large parents, only the distinct foreign key
    values are anti-joined and the few orphans joined back, which usually avoids shuffling ``df``.
    """

    def build_orphan_check(column: str) -> tuple[Lookup, Column]:
        flag = orphan_flag_name(column)
        keys = parents[column].selectExpr(f"{parents[column].columns[0]} AS {column}")
        if is_broadcastable(keys):
            orphan_sql = f"{column} IS NOT NULL AND {flag} IS NULL"
        else:
            fk_values = df.select(column).where(isnotnull(column)).distinct()
            keys = measured(fk_values.join(keys, column, "left_anti"))
            orphan_sql = f"{flag} IS NOT NULL"
        return Lookup(keys.withColumn(flag, lit(True)), [column]), expr(orphan_sql)

    orphan_checks = map_concurrently(df.sparkSession, build_orphan_check, parents)
    flags = {
        orphan_flag_name(join.on[0]): is_orphan for join, is_orphan in orphan_checks
    }
    return lookup_all(df, [join for join, _ in orphan_checks]).withColumns(flags)


def with_failed_rules(
    df: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Add ``failed_rules``: the subjects of the checks and foreign keys that each row violates.

    Only foreign keys to the tables in ``parents`` are validated.
    """
    foreign_keys = [fk for fk in table.foreign_keys if fk.parent in parents]
    flags = {fk.subject: orphan_flag_name(fk.column) for fk in foreign_keys}
    violation_conditions = {
        check.subject: check.broken_sql(today) for check in table.checks
    }
    return (
        flag_orphans(df, {fk.column: parents[fk.parent] for fk in foreign_keys})
        .withColumn(
            "failed_rules", matching_condition_names(violation_conditions | flags)
        )
        .drop(*flags.values())
    )


def screen(
    df: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    order_by: str,
    existing: DataFrame | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Validate each row for loading into ``table`` and record the result in ``outcome``.

    Outcomes in order of precedence: the row's current outcome, ``missing`` (a mandatory column),
    ``check``, ``reference``, ``duplicate``, then ``loaded``. Only foreign keys to the tables in
    ``parents`` are validated. Among otherwise valid rows that share a unique key, the one with the
    lowest ``order_by`` value is loaded, unless the key is already in ``existing``.
    """
    fk_parents = {
        fk.column: parents[fk.parent]
        for fk in table.foreign_keys
        if fk.parent in parents
    }
    flags = [orphan_flag_name(column) for column in fk_parents]
    input_columns = set(df.columns)
    mandatory_checks = [
        check for check in table.mandatory if check.columns[0] in input_columns
    ]
    failure_reason = expr(
        f"CASE WHEN {any_violation_sql(mandatory_checks)} THEN 'missing'"
        f" WHEN {any_violation_sql(table.checks, today)} THEN 'check'"
        f" WHEN {any_sql(flags)} THEN 'reference' END"
    )
    outcome = (
        coalesce("outcome", failure_reason)
        if "outcome" in input_columns
        else failure_reason
    )
    flagged = flag_orphans(df, fk_parents)
    validated = materialize_bulk(flagged.withColumn("outcome", outcome).drop(*flags))
    for unique in table.unique_keys:
        validated = _mark_duplicates(
            validated, normalized_key_sql(table, unique.columns), order_by, existing
        )
    return validated.fillna(LOADED, ["outcome"])


def _mark_duplicates(
    df: DataFrame, key_sql: Sequence[str], order_by: str, existing: DataFrame | None
) -> DataFrame:
    key = {f"_key_{index}": expr(sql) for index, sql in enumerate(key_sql)}
    keyed = df.withColumns(key)
    candidates = keyed.where("outcome IS NULL").selectExpr(
        *key, f"{order_by} AS _claim"
    )
    if existing is not None:
        candidates = candidates.unionByName(
            existing.withColumns(key).select(*key), allowMissingColumns=True
        )
    duplicate_keys = (
        candidates.groupBy(*key)
        .agg(
            count("*").alias("_claims"),
            expr("IF(count(_claim) = count(*), min(_claim), NULL) AS _winner"),
        )
        .where("_claims > 1")
    )
    is_duplicate = expr(f"_claims IS NOT NULL AND NOT {order_by} <=> _winner")
    return (
        lookup(keyed, materialize(duplicate_keys), list(key), nulls_match=True)
        .withColumn("outcome", coalesce("outcome", when(is_duplicate, "duplicate")))
        .drop(*key, "_claims", "_winner")
    )
