"""Comparison of user-entered text, ignoring case and trailing spaces."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lower, rtrim


def normalize_text(column: Column | str) -> Column:
    """Lowercase and right-trim text for comparison. Leading spaces and accents are preserved."""
    return lower(rtrim(column))


def is_any_of(column: Column | str, values: Iterable[str]) -> Column:
    """Return whether the column matches one of ``values`` after normalization; nulls propagate."""
    return normalize_text(column).isin([value.rstrip(" ").lower() for value in values])
