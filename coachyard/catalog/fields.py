"""Column definitions."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum
from typing import Any


class RuntimeDefault(Enum):
    """Default values resolved at job runtime."""

    DATE = "today"
    TIME = "now"
    USER = "user"


@dataclass(frozen=True)
class Field:
    """A column definition. ``type`` is a Spark SQL type; ``computed`` is a Spark SQL expression."""

    name: str
    type: str
    optional: bool = False
    unique: bool = False
    identity: bool = False
    max_length: int | None = None
    default: str | int | bool | RuntimeDefault | None = None
    computed: str | None = None


def identity(name: str) -> Field:
    """Define an auto-incrementing surrogate key that starts at 1."""
    return Field(name, "bigint", identity=True)


def key(name: str, **options: Any) -> Field:
    return Field(name, "bigint", **options)


def integer(name: str, **options: Any) -> Field:
    return Field(name, "int", **options)


def decimal(name: str, digits: int = 10, **options: Any) -> Field:
    """Define a decimal column with precision ``digits`` and scale 2."""
    return Field(name, f"decimal({digits},2)", **options)


def text(name: str, max_length: int | None = None, **options: Any) -> Field:
    return Field(name, "string", max_length=max_length, **options)


def boolean(name: str, **options: Any) -> Field:
    return Field(name, "boolean", **options)


def day(name: str, **options: Any) -> Field:
    return Field(name, "date", **options)


def time_of_day(name: str, **options: Any) -> Field:
    """Define a time-of-day column stored as seconds since midnight."""
    return Field(name, "int", **options)


def timestamp(name: str, **options: Any) -> Field:
    return Field(name, "timestamp_ntz", **options)
