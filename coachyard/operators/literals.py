"""DataFrames built from literal values, such as default rows and rule lists."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coachyard.catalog.table import Table


def create_literal_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small typed DataFrame via Arrow, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's declared schema."""
    return _create_empty(spark, [(field.name, field.type) for field in table.fields])


def create_empty_like(df: DataFrame) -> DataFrame:
    """Create an empty batch DataFrame with the schema of ``df``, which may be streaming."""
    return _create_empty(df.sparkSession, df.dtypes)


def _create_empty(spark: SparkSession, columns: Iterable[tuple[str, str]]) -> DataFrame:
    select_list = ", ".join(
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in columns
    )
    return spark.sql(f"SELECT {select_list} LIMIT 0")
