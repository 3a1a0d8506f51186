"""Schema conformance: type casting, column defaults and computed columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coachyard.catalog.fields import RuntimeDefault, Field
from coachyard.catalog.rules import sql_literal
from coachyard.catalog.table import Table
from coachyard.functions.parsing import parse_flat_json, cast_to_field_type
from coachyard.operators.validation import matching_condition_names
from coachyard.policy import BUSINESS_DATE


@dataclass(frozen=True)
class RunContext:
    """Values for runtime column defaults. Spark supplies ``now`` and ``user`` if unset."""

    today: date = BUSINESS_DATE
    now: datetime | None = None
    user: str | None = None

    def default_sql(self, field: Field) -> str:
        """Return SQL for the field's default value, or a typed null if it has none."""
        match field.default:
            case None:
                value = "NULL"
            case RuntimeDefault.DATE:
                value = sql_literal(self.today)
            case RuntimeDefault.TIME:
                value = sql_literal(self.now) if self.now else "localtimestamp()"
            case RuntimeDefault.USER:
                value = sql_literal(self.user) if self.user else "current_user()"
            case constant:
                value = sql_literal(constant)
        return f"CAST({value} AS {field.type})"


def apply_column_defaults(
    df: DataFrame,
    table: Table,
    run_context: RunContext | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Conform ``df`` to the table schema as an insert would, passing through the ``keep`` columns.

    Columns missing from ``df`` get their defaults. Nulls in existing columns are preserved.
    """
    run_context = run_context or RunContext()
    input_columns = set(df.columns)
    column_exprs = [
        (
            f"CAST({field.name} AS {field.type})"
            if field.name in input_columns
            else run_context.default_sql(field)
        )
        for field in table.fields
    ]
    return _add_computed_columns(
        df.selectExpr(*column_exprs, *keep).toDF(*table.columns, *keep), table
    )


def conform_types(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast string columns to their declared types without raising on invalid values.

    Values that cannot be parsed, overflow or exceed the maximum length become null, and their
    columns are listed in the sorted ``bad_fields`` array. Null inputs are not flagged.
    """
    raw_columns = {field.name: f"_sent_{field.name}" for field in fields}
    typed_df = df.withColumnsRenamed(raw_columns).withColumns(
        {
            field.name: cast_to_field_type(raw_columns[field.name], field)
            for field in fields
        }
    )
    cast_failures = {
        name: f"{raw_columns[name]} IS NOT NULL AND {name} IS NULL"
        for name in sorted(raw_columns)
    }
    return typed_df.withColumn(
        "bad_fields", matching_condition_names(cast_failures)
    ).drop(*raw_columns.values())


def parse_form_payloads(
    records: DataFrame,
    table: Table,
    run_context: RunContext | None = None,
    keep_long_text: bool = False,
) -> DataFrame:
    """Parse each record's JSON ``payload`` and add the corresponding columns of ``table``.

    Omitted fields get their defaults; explicit nulls and unparseable values do not. Also adds
    three diagnostic columns: ``malformed`` (the payload could not be parsed into fields),
    ``bad_fields`` and ``defaulted_fields``.
    """
    run_context = run_context or RunContext()
    input_columns = set(records.columns)
    fields = [
        f
        for f in table.fields
        if not (f.identity or f.computed or f.name in input_columns)
    ]
    if keep_long_text:
        fields = [replace(field, max_length=None) for field in fields]
    fields_with_defaults = [field for field in fields if field.default is not None]
    is_omitted_sql = {
        field.name: f"NOT map_contains_key(_form, '{field.name}')"
        for field in fields_with_defaults
    }

    raw_forms = records.withColumn("_form", parse_flat_json("payload")).selectExpr(
        "*",
        "_form IS NULL AS malformed",
        *[f"_form['{f.name}'] AS {f.name}" for f in fields],
    )
    defaults = {
        field.name: expr(
            f"IF({is_omitted_sql[field.name]}, {run_context.default_sql(field)}, {field.name})"
        )
        for field in fields_with_defaults
    }
    forms = conform_types(raw_forms, fields).withColumns(
        {**defaults, "defaulted_fields": matching_condition_names(is_omitted_sql)}
    )
    return _add_computed_columns(forms.drop("_form"), table)


def _add_computed_columns(df: DataFrame, table: Table) -> DataFrame:
    computed_fields = [field for field in table.fields if field.computed]
    return df.withColumns(
        {f.name: expr(f.computed).cast(f.type) for f in computed_fields}
    )
