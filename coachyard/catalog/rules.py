"""Table constraints: checks, unique keys and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from enum import Enum

Value = str | int | bool | date | datetime


class CheckCategory(Enum):
    """Type of validation that a check constraint performs."""

    NOT_NULL = "not_null"
    DOMAIN = "domain"
    RANGE = "range"
    PAIR = "pair"
    PRESENCE = "presence"
    LENGTH = "length"


class OnDelete(Enum):
    """Referential action applied to a child row when its parent row is deleted."""

    CASCADE = "cascade"
    SET_NULL = "set_null"
    NO_ACTION = "no_action"


@dataclass(frozen=True)
class Check:
    """A row-level Spark SQL check constraint. It fails only when false; a null result passes.

    ``:today`` in the condition is a placeholder for the business date. In a feed with multiple
    record types, ``kind`` restricts the check to one type.
    """

    family: CheckCategory
    columns: tuple[str, ...]
    condition: str
    kind: str | None = None
    label: str | None = None

    @property
    def subject(self) -> str:
        return self.label or ", ".join(self.columns)

    @property
    def name(self) -> str:
        scope = f" of {self.kind}" if self.kind else ""
        return f"{self.family.value}({self.subject}){scope}"

    def broken_sql(self, today: date) -> str:
        """Return a SQL predicate that is true for violating rows and false or null otherwise."""
        violated = f"NOT ({self.condition.replace(':today', sql_literal(today))})"
        return (
            f"(kind = {sql_literal(self.kind)} AND {violated})"
            if self.kind
            else f"({violated})"
        )


@dataclass(frozen=True)
class Unique:
    """A unique constraint on ``columns``. Strings are normalized first, and nulls compare equal."""

    columns: tuple[str, ...]
    primary: bool = False

    @property
    def name(self) -> str:
        return (
            f"{'primary_key' if self.primary else 'unique'}({', '.join(self.columns)})"
        )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: ``column`` must be null or match a primary key in ``parent``.

    In a feed with multiple record types, ``on_delete`` maps each type to its referential action;
    unmapped types are not affected by deletes.
    """

    column: str
    parent: str
    on_delete: OnDelete | Mapping[str, OnDelete] = field(
        default=OnDelete.NO_ACTION, hash=False
    )
    label: str | None = None

    @property
    def subject(self) -> str:
        return self.label or self.column

    @property
    def name(self) -> str:
        return f"foreign_key({self.column} -> {self.parent})"

    def rows_with_sql(self, action: OnDelete) -> str | None:
        """Return a SQL predicate for the rows subject to ``action``, or None if it never applies."""
        if isinstance(self.on_delete, OnDelete):
            return "TRUE" if self.on_delete is action else None
        kinds = [
            sql_literal(kind)
            for kind, kind_action in self.on_delete.items()
            if kind_action is action
        ]
        return f"kind IN ({', '.join(kinds)})" if kinds else None


Rule = Check | Unique | ForeignKey


def sql_literal(value: Value) -> str:
    """Format a Python value as a Spark SQL literal."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None)}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def not_null(column: str) -> Check:
    return Check(CheckCategory.NOT_NULL, (column,), f"{column} IS NOT NULL")


def one_of(column: str, *values: str) -> Check:
    """Require the column to match one of ``values``, ignoring case and trailing spaces."""
    values_sql = ", ".join(sql_literal(value.lower()) for value in values)
    return Check(
        CheckCategory.DOMAIN, (column,), f"lower(rtrim({column})) IN ({values_sql})"
    )


def positive(column: str) -> Check:
    return Check(CheckCategory.RANGE, (column,), f"{column} > 0")


def non_negative(column: str) -> Check:
    return Check(CheckCategory.RANGE, (column,), f"{column} >= 0")


def at_most(column: str, max_value: Value) -> Check:
    return Check(
        CheckCategory.RANGE, (column,), f"{column} <= {sql_literal(max_value)}"
    )


def between(column: str, min_value: Value, max_value: Value) -> Check:
    condition = (
        f"{column} >= {sql_literal(min_value)} AND {column} <= {sql_literal(max_value)}"
    )
    return Check(CheckCategory.RANGE, (column,), condition)


def in_future(column: str) -> Check:
    return Check(CheckCategory.RANGE, (column,), f"{column} > :today")


def before(left_col: str, right_col: str) -> Check:
    return Check(CheckCategory.PAIR, (left_col, right_col), f"{left_col} < {right_col}")


def not_after(left_col: str, right_col: str) -> Check:
    return Check(
        CheckCategory.PAIR, (left_col, right_col), f"{left_col} <= {right_col}"
    )


def not_equal(left_col: str, right_col: str) -> Check:
    return Check(
        CheckCategory.PAIR, (left_col, right_col), f"{left_col} <> {right_col}"
    )


def any_not_null(*columns: str) -> Check:
    return Check(
        CheckCategory.PRESENCE,
        columns,
        " OR ".join(f"{name} IS NOT NULL" for name in columns),
    )


def min_length(length: int, *columns: str) -> Check:
    """Require ``length`` or more characters in at least one column, ignoring trailing spaces."""
    condition = " OR ".join(f"length(rtrim({name})) >= {length}" for name in columns)
    return Check(CheckCategory.LENGTH, columns, condition)


def max_length(length: int, column: str) -> Check:
    """Limit the column to ``length`` characters, ignoring trailing spaces."""
    return Check(
        CheckCategory.LENGTH, (column,), f"length(rtrim({column})) <= {length}"
    )


def with_label(label: str, rule: Check | ForeignKey) -> Check | ForeignKey:
    """Return a copy of the rule that reports violations under ``label`` instead of its columns."""
    return replace(rule, label=label)


def of_kind(kind: str, *checks: Check) -> list[Check]:
    """Return copies of the checks restricted to one record type in a mixed feed."""
    return [replace(check, kind=kind) for check in checks]
