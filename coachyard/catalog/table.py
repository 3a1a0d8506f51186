"""Table definitions and catalogs of tables related by foreign keys."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, replace
from enum import Enum
from graphlib import TopologicalSorter
from typing import Any

from coachyard.catalog.fields import Field
from coachyard.catalog.rules import (
    Check,
    ForeignKey,
    Rule,
    Unique,
    max_length,
    not_null,
)


class Table:
    """A table's columns and constraints. The primary key ``key`` defaults to the first column."""

    def __init__(self, name: str, *parts: Field | Rule, key: Sequence[str] = ()):
        self.name = name
        self.fields = tuple(part for part in parts if isinstance(part, Field))
        self.key = tuple(key) or (self.fields[0].name,)
        self.rules: tuple[Rule, ...] = (
            *(Unique((field.name,)) for field in self.fields if field.unique),
            *(part for part in parts if not isinstance(part, Field)),
        )

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        """The primary key column name. Raises ValueError if the key is composite."""
        if len(self.key) != 1:
            raise ValueError(f"{self.name} has the composite key {self.key}")
        return self.key[0]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def checks(self) -> list[Check]:
        return [rule for rule in self.rules if isinstance(rule, Check)]

    @property
    def unique_keys(self) -> list[Unique]:
        return [rule for rule in self.rules if isinstance(rule, Unique)]

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [rule for rule in self.rules if isinstance(rule, ForeignKey)]

    @property
    def mandatory(self) -> list[Check]:
        """Not-null checks for all required columns."""
        return [not_null(field.name) for field in self.fields if not field.optional]

    @property
    def length_limits(self) -> list[Check]:
        return [max_length(f.max_length, f.name) for f in self.fields if f.max_length]

    @property
    def all_rules(self) -> list[Rule]:
        """Implicit primary key, not-null and length constraints, followed by the declared ones."""
        return [
            Unique(self.key, primary=True),
            *self.mandatory,
            *self.length_limits,
            *self.rules,
        ]

    def describe(self) -> dict[str, Any]:
        """Return the table definition as JSON-serializable metadata to store alongside the data."""
        return {
            "primary_key": list(self.key),
            "columns": [_tuple_to_list(asdict(field)) for field in self.fields],
            "rules": [
                {"name": rule.name, **_tuple_to_list(asdict(rule))}
                for rule in self.rules
            ],
        }


def _tuple_to_list(value: Any) -> Any:
    if isinstance(value, Enum):
        return f"{type(value).__name__}.{value.name}"
    if isinstance(value, Mapping):
        return {
            name: _tuple_to_list(item)
            for name, item in value.items()
            if item is not None
        }
    return list(value) if isinstance(value, tuple) else value


def all_optional(*fields: Field) -> list[Field]:
    """Return nullable copies of the fields."""
    return [replace(field, optional=True) for field in fields]


class Catalog(Mapping[str, Table]):
    """Mapping of table names to definitions, in declaration order."""

    def __init__(self, *tables: Table):
        self._tables = {table.name: table for table in tables}
        for table in tables:
            for foreign_key in table.foreign_keys:
                if foreign_key.parent not in self._tables:
                    raise ValueError(
                        f"{table.name} refers to the unknown {foreign_key.parent}"
                    )

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def with_dependants(self, name: str) -> list[str]:
        """Return ``name`` and the names of all tables that reference it, even transitively."""
        table_names = [name]
        for level in self.generations():
            table_names += [
                table.name
                for table in level
                if any(fk.parent in table_names for fk in table.foreign_keys)
            ]
        return table_names

    def generations(self) -> Iterator[list[Table]]:
        """Yield groups of tables in topological order; each references only earlier groups."""
        sorter = TopologicalSorter(
            {
                name: [fk.parent for fk in table.foreign_keys]
                for name, table in self.items()
            }
        )
        sorter.prepare()
        while names := sorter.get_ready():
            yield [self[name] for name in names]
            sorter.done(*names)
