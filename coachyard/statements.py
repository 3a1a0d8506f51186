"""Reference SQL for the queries, stored in a ``sql`` directory next to their code.

The statements target DuckDB over the tables of an extract and favour clarity over scalability.
Tests validate every query against its reference SQL; no job runs these statements.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame


def sql_statement(query: Callable[..., DataFrame]) -> str | None:
    """Return a query's reference SQL for default parameters, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
