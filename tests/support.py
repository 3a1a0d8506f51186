"""Helpers for building small tables and for comparing results with SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from coachyard.catalog.feeds import EXTRACT
from coachyard.catalog.table import Table
from coachyard.operators.key_ranges import SKIP_SCAN_BYTES
from coachyard.operators.sizing import HOT_KEY_ROWS
from coachyard.sources.extract import delivered_as
from coachyard.sources.files import publish_text

Record = Mapping[str, Any]

EXTRACT_TABLES_BY_NAME = {table.name: table for table in map(delivered_as, EXTRACT)}

# Disable small-table optimizations and treat nearly every repeated key as hot, so that small test
# inputs exercise the same salting and slicing code paths as the largest tables.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS: "3",
    SKIP_SCAN_BYTES: "0",
}

_PLAIN_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def new_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_arrow_table(table: Table, rows: Iterable[Record]) -> pa.Table:
    """Build a typed Arrow table. Omitted columns are null; dates and decimals may be strings."""
    rows = list(rows)
    unknown_columns = {name for record in rows for name in record} - set(table.columns)
    assert not unknown_columns, f"{table.name} has no {unknown_columns}"
    columns = {}
    for field in table.fields:
        base_type, _, type_args = field.type.rstrip(")").partition("(")
        arrow_type = _PLAIN_TYPES.get(base_type) or pa.decimal128(
            *map(int, type_args.split(","))
        )
        values = [record.get(field.name) for record in rows]
        if parse := _PARSERS.get(base_type):
            values = [None if value is None else parse(str(value)) for value in values]
        columns[field.name] = pa.array(values, arrow_type)
    return pa.table(columns)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def deliver(folder: Path, **tables: Iterable[Record]) -> str:
    """Append a Parquet file to each given extract table and create any missing tables as empty."""
    for name, table in EXTRACT_TABLES_BY_NAME.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(table, tables.pop(name, [])), part_file)
    assert not tables, f"an extract has no {list(tables)}"
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in EXTRACT_TABLES_BY_NAME:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in order as hashable tuples, rounding floats to 12 significant digits."""

    def normalize(value: Any) -> Any:
        if isinstance(value, list | dict):
            return tuple(
                map(normalize, value.values() if isinstance(value, dict) else value)
            )
        return float(f"{value:.12g}") if isinstance(value, float) else value

    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(
            *[map(normalize, column.to_pylist()) for column in table.columns],
            strict=True,
        )
    )


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    return Counter(to_tuples(data))


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, _type_name(f.type)) for f in actual_table.schema] == [
        (f.name, _type_name(f.type)) for f in expected_table.schema
    ]
    extra = to_multiset(actual_table) - to_multiset(expected_table)
    missing = to_multiset(expected_table) - to_multiset(actual_table)
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"


def _type_name(arrow_type: pa.DataType) -> str:
    return (
        f"{arrow_type.value_type}[]"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def records(df: DataFrame, *sort_columns: str) -> list[dict[str, Any]]:
    return (df.orderBy(*sort_columns) if sort_columns else df).toArrow().to_pylist()


def change(
    number: int, table: str, op: str, statement: int | None = None, **row: Any
) -> Record:
    """Build a change feed row at ``number`` minutes past midnight, by default in its own statement."""
    return {
        "change_id": number,
        "statement_id": number if statement is None else statement,
        "target_table": table,
        "op": op,
        "changed_at": datetime(2018, 2, 1) + timedelta(minutes=number),
        "username": "desk",
        **row,
    }


class Stopped(Exception):
    """Raised to simulate a driver crash."""


@contextmanager
def stopping_before_commit(number: int = 1) -> Iterator[None]:
    """Inject and expect a crash after the n-th commit is written but before it is published."""
    call_counter = count(1)

    def publish_or_fail(*args: Any) -> None:
        if next(call_counter) >= number:
            raise Stopped("Stopped")
        publish_text(*args)

    with (
        mock.patch("coachyard.sources.warehouse.publish_text", publish_or_fail),
        pytest.raises((Stopped, StreamingQueryException), match="Stopped"),
    ):
        yield
