"""Cross-row checks for primary key, unique key and foreign key constraints."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, lit

from coachyard.catalog.feeds import MUTABLE_TABLES, EXTRACT, FEEDS, PAYMENTS
from coachyard.catalog.table import Table
from coachyard.operators.mutations import union_all
from coachyard.operators.sizing import is_broadcastable
from coachyard.operators.validation import (
    normalized_key_sql,
    flag_orphans,
    orphan_flag_name,
    find_duplicate_rows,
)
from coachyard.session import map_concurrently
from coachyard.sources.tables import Source, open_tables


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return primary keys that would be null or duplicated if all pending inserts were appended."""
    tables = open_tables(spark, source)
    existing_keys = [
        tables[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id_column} AS key_value",
            "TRUE AS stored",
        )
        for table in MUTABLE_TABLES
    ]
    inserted_keys = (
        tables.changes_to(*MUTABLE_TABLES, ops="I")
        .selectExpr("change_id", "target_table AS table_name", "row_id AS key_value")
        .distinct()
        .selectExpr("table_name", "key_value", "FALSE AS stored")
    )
    return (
        union_all([*existing_keys, inserted_keys])
        .groupBy("table_name", "key_value")
        .agg(
            expr("count_if(stored) AS stored_rows"),
            expr("count_if(NOT stored) AS inserted_rows"),
        )
        .where("key_value IS NULL OR stored_rows + inserted_rows > 1")
    )


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return rows with a duplicate email, location name, licence plate or transaction id.

    The comparison ignores case and trailing spaces, and treats nulls as equal.
    """
    tables = open_tables(spark, source)
    normalized_keys = union_all(
        tables.settled(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id_column} AS row_id",
            f"{normalized_key_sql(table, unique_key.columns)[0]} AS folded_value",
        )
        for table in EXTRACT.values()
        for unique_key in table.unique_keys
    )
    return find_duplicate_rows(normalized_keys, ["table_name", "folded_value"])


def check_driver_trip_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``(driver_id, trip_id)`` pairs in multiple assignment records. Nulls compare equal."""
    return (
        open_tables(spark, source)
        .of_kind("depot_records", "assignment")
        .select("record_id", "driver_id", "trip_id")
        .distinct()
        .groupBy("driver_id", "trip_id")
        .agg(count("*").alias("records"), F.min("record_id").alias("first_record_id"))
        .where("records > 1")
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return foreign key values with no matching parent row, across all tables and feeds.

    Each table is scanned once as a child and once as a parent. Foreign keys to small parents are
    checked during the child scan. The rest are checked in a single anti-join against the keys of
    all large parents, where adaptive query execution handles skew.
    """
    tables = open_tables(spark, source)
    children = [table for table in EXTRACT.values() if table.foreign_keys]
    parents = sorted({fk.parent for table in children for fk in table.foreign_keys})
    parent_keys = {
        name: tables[name].select(EXTRACT[name].id_column) for name in parents
    }
    large_parents = [
        name
        for name in parents
        if EXTRACT[name] in FEEDS or not is_broadcastable(parent_keys[name])
    ]

    def find_orphan_candidates(table: Table) -> DataFrame:
        df = tables.settled(table.name) if table is PAYMENTS else tables[table.name]
        small_parent_keys = {
            fk.column: parent_keys[fk.parent]
            for fk in table.foreign_keys
            if fk.parent not in large_parents
        }
        candidates_sql = ", ".join(
            f"struct('{fk.column}' AS column_name, {parents.index(fk.parent)} AS parent,"
            f" IF({orphan_flag_name(fk.column) if fk.column in small_parent_keys else 'TRUE'},"
            f" {fk.column}, NULL) AS missing_id)"
            for fk in table.foreign_keys
        )
        return flag_orphans(df, small_parent_keys).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id_column} AS row_id",
            f"inline(array({candidates_sql}))",
        )

    large_parent_keys = union_all(
        parent_keys[name]
        .toDF("missing_id")
        .withColumn("parent", lit(parents.index(name)))
        for name in large_parents
    )
    return (
        union_all(map_concurrently(spark, find_orphan_candidates, children))
        .where(isnotnull("missing_id"))
        # Prevent the optimizer from pushing the join below the union and repeating it per child.
        .observe(f"references-{uuid4().hex}", count("*"))
        .join(large_parent_keys, ["parent", "missing_id"], "left_anti")
        .select("table_name", "row_id", "column_name", "missing_id")
        .distinct()
    )
