"""Read an extract: a folder with one ``<table>.parquet`` file or folder per table and feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coachyard.catalog.feeds import CODE_LISTS, EXTRACT, PAYMENT_METHODS
from coachyard.catalog.reporting import LOOKUPS
from coachyard.catalog.table import Table

_LOOKUP_TABLE_NAMES = {table.name for table in (*LOOKUPS, PAYMENT_METHODS)}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source table or has a different type."""


def delivered_as(name: str) -> Table:
    """Return the source table for ``name``: itself, or ``code_lists`` for small lookup tables."""
    return CODE_LISTS if name in _LOOKUP_TABLE_NAMES else EXTRACT[name]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an extract table with its declared schema."""
    source_table = delivered_as(name)
    df = spark.read.schema(source_table.ddl).parquet(
        f"{folder}/{source_table.name}.parquet"
    )
    if name not in _LOOKUP_TABLE_NAMES:
        return df
    id_column, *other_columns = EXTRACT[name].columns
    return df.where(f"list_name = '{name}'").selectExpr(
        f"code_id AS {id_column}", *other_columns
    )


def read_with_defaults(
    spark: SparkSession, folder: str, table: Table, column_defaults: Mapping[str, str]
) -> DataFrame:
    """Read a source table, using SQL literals as defaults for columns missing from a file.

    Spark's Parquet reader applies defaults per file, so nulls in the other files are preserved.
    """
    schema = StructType.fromDDL(table.ddl)
    for name, default_sql in column_defaults.items():
        schema[name].metadata = {"EXISTS_DEFAULT": default_sql}
    return spark.read.schema(schema).parquet(f"{folder}/{table.name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an extract table as a streaming file source."""
    reader = spark.readStream.schema(EXTRACT[name].ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single-file path, but accepts a glob that matches one file.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def verify_schema(spark: SparkSession, folder: str, table: Table) -> None:
    """Raise unless the source file has every declared column with its declared type.

    Reading with a declared schema is not enough: Spark fills a missing column with nulls.
    """
    actual_types = dict(spark.read.parquet(f"{folder}/{table.name}.parquet").dtypes)
    mismatches = [
        f"{field.name} should be {field.type} but is {actual_types.get(field.name, 'missing')}"
        for field in table.fields
        if actual_types.get(field.name) != field.type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table.name}: {'; '.join(mismatches)}")
