"""Row-level checks. Only the latest version of each payment is validated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coachyard.catalog.feeds import EXTRACT, FEEDS, PAYMENTS
from coachyard.catalog.rules import Check, CheckCategory
from coachyard.catalog.table import Table
from coachyard.operators.joins import prefilter_by_keys
from coachyard.operators.mutations import union_all
from coachyard.operators.validation import any_violation_sql, check_violations
from coachyard.sources.tables import Source, get_latest_payments, open_tables

_COLUMN_NAME = "columns[0] AS column_name"


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return one violation per null value in a required column. Blank strings are not null."""
    return _find_violations(spark, source, CheckCategory.NOT_NULL, _COLUMN_NAME)


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return genders, statuses and initiators outside their allowed values, with the raw value."""
    return _find_violations(
        spark, source, CheckCategory.DOMAIN, _COLUMN_NAME, "value AS bad_value"
    )


def check_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Find out-of-range prices, amounts, capacities, times and dates."""
    return _find_violations(spark, source, CheckCategory.RANGE, _COLUMN_NAME)


def check_column_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find out-of-order date and time pairs, and foreign key pairs that must differ but match."""
    return _find_violations(
        spark,
        source,
        CheckCategory.PAIR,
        "columns[0] AS left_column",
        "columns[1] AS right_column",
    )


def check_conditional_presence(spark: SparkSession, source: Source) -> DataFrame:
    """Find cancellations with no trip or ticket, and damage reports with no bus or luggage."""
    return _find_violations(spark, source, CheckCategory.PRESENCE, "kind")


def check_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Find blank customer and location names, and employees with both phone numbers too short."""
    return _find_violations(spark, source, CheckCategory.LENGTH, "subject AS rule_name")


def _find_violations(
    spark: SparkSession, source: Source, category: CheckCategory, *detail_exprs: str
) -> DataFrame:
    tables = open_tables(spark, source)
    violations = [
        _find_table_violations(tables[table.name], table, checks)
        for table in EXTRACT.values()
        if (checks := [check for check in table.checks if check.family is category])
    ]
    return union_all(violations).selectExpr("table_name", "row_id", *detail_exprs)


def _find_table_violations(
    df: DataFrame, table: Table, checks: Sequence[Check]
) -> DataFrame:
    """Return a table's violations, filtering feeds before deduplication to avoid a full shuffle."""
    if table is PAYMENTS:
        candidates = prefilter_by_keys(
            df, df.where(any_violation_sql(checks)), table.id_column
        )
        return check_violations(get_latest_payments(candidates), table, checks)
    violations = check_violations(df, table, checks)
    return violations.distinct() if table in FEEDS else violations
