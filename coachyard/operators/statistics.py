"""Hot key statistics for stored tables, sampled once per table version and shared by all joins.

Filters, aggregations and many-to-one lookups never increase a key's frequency. If a join column
passes through only these operators, its hot keys are a subset of the source column's and can be
found without executing the plan. As with sampling, the result only affects partitioning.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from coachyard.operators.sizing import (
    fits_one_task,
    hot_key_rows,
    hot_keys,
    optimized_plan,
)

# Prefix given during a join to the key columns of a lookup table (one or a few rows per key).
LOOKUP_KEY_PREFIX = "_partner_"

_NON_EXPANDING_NODES = {
    "Filter",
    "Sort",
    "Window",
    "WindowGroupLimit",
    "RepartitionByExpression",
}
_profile_cache_lock = Lock()


@dataclass(frozen=True)
class _TableVersion:
    """Identifies a Parquet table version. Deliveries change the size; other writes use a new path."""

    paths: tuple[str, ...]
    size: int
    ddl: str = field(compare=False)


@dataclass
class _TableProfile:
    hot: dict[str, list[int]] = field(default_factory=dict)
    sampling: Lock = field(default_factory=Lock)


def find_hot_join_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> list[list[int]]:
    """Like :func:`~coachyard.operators.sizing.hot_keys`, but use table statistics where possible.

    May report a key that is hot in the source table even if a filter removed most of its rows.
    """
    if not keys or fits_one_task(df):
        return [[] for _ in keys]
    known_hashes = [_hot_keys_from_statistics(df, key) for key in keys]
    keys_to_sample = [
        key for key, hashes in zip(keys, known_hashes, strict=True) if hashes is None
    ]
    sampled_hashes = iter(hot_keys(df, keys_to_sample))
    return [
        next(sampled_hashes) if hashes is None else hashes for hashes in known_hashes
    ]


def compute_key_statistics(parquet_df: DataFrame) -> dict[str, list[int]]:
    """Return the hot key hashes for each ID column of a table read from Parquet."""
    return dict(
        _sample_table_statistics(
            parquet_df.sparkSession, _get_table_version(optimized_plan(parquet_df))
        )
    )


def register_key_statistics(
    parquet_df: DataFrame, hot_hashes: Mapping[str, list[int]]
) -> None:
    """Cache a :func:`compute_key_statistics` result for these files, possibly from another job."""
    _get_profile(
        parquet_df.sparkSession, _get_table_version(optimized_plan(parquet_df))
    ).hot.update(hot_hashes)


def _hot_keys_from_statistics(df: DataFrame, key: Sequence[str]) -> list[int] | None:
    """Return hot key hashes from table statistics, or ``None`` if they are inconclusive.

    A composite key has no hot values if any of its columns has none.
    """
    for column in key:
        sources = _trace_column_lineage(optimized_plan(df), df.columns.index(column))
        if sources is None:
            continue
        spark = df.sparkSession
        hashes = {
            value
            for table, name in sources
            for value in _sample_table_statistics(spark, table, name)[name]
        }
        if len(key) == 1 or not hashes:
            return sorted(hashes)
    return None


def _sample_table_statistics(
    spark: SparkSession, table: _TableVersion, *wanted: str
) -> dict[str, list[int]]:
    """Return table statistics. On a cache miss, sample ``wanted`` and the ID columns in one pass."""
    profile = _get_profile(spark, table)
    with profile.sampling:
        if not profile.hot or not profile.hot.keys() >= set(wanted):
            df = spark.read.schema(table.ddl).parquet(*table.paths)
            id_columns = {name for name, dtype in df.dtypes if dtype == "bigint"}
            columns = sorted(id_columns.union(wanted) - profile.hot.keys())
            hot_hashes = hot_keys(df, [[name] for name in columns])
            profile.hot.update(zip(columns, hot_hashes, strict=True))
    return profile.hot


def _get_profile(spark: SparkSession, table: _TableVersion) -> _TableProfile:
    with _profile_cache_lock:
        return _get_cached_profile(table, hot_key_rows(spark))


@lru_cache(maxsize=4096)
def _get_cached_profile(table: _TableVersion, hot_rows: int) -> _TableProfile:
    return _TableProfile()


def _get_table_version(scan: JavaObject) -> _TableVersion | None:
    relation = scan.relation()
    if relation.toString().lower() != "parquet":
        return None
    paths = relation.location().rootPaths().mkString("\n").splitlines()
    return _TableVersion(
        tuple(paths), relation.sizeInBytes(), relation.schema().toDDL()
    )


def _trace_column_lineage(
    step: JavaObject, position: int
) -> list[tuple[_TableVersion, str]] | None:
    """Return an output column's source columns, or ``None`` if it is derived or rows may fan out."""
    node_name = step.nodeName()
    if node_name == "Union":
        children = step.children()
        lineages = [
            _trace_column_lineage(children.apply(i), position)
            for i in range(children.size())
        ]
        return (
            None
            if None in lineages
            else [source for sources in lineages for source in sources]
        )
    column = step.output().apply(position)
    if node_name == "LogicalRelation":
        table = _get_table_version(step)
        return table and [(table, column.name())]
    if node_name in ("Project", "Aggregate"):
        output_exprs = (
            step.projectList()
            if node_name == "Project"
            else step.aggregateExpressions()
        )
        column = output_exprs.apply(position)
        column = column.child() if column.nodeName() == "Alias" else column
        if column.nodeName() != "AttributeReference":
            return None
        if node_name == "Aggregate" and step.groupingExpressions().size() == 1:
            return []
    elif node_name not in _NON_EXPANDING_NODES and not (
        node_name == "Join" and _is_lookup(step)
    ):
        return None
    child = step.children().apply(0)
    child_expr_ids = re.findall(
        r"#(\d+)L?$", child.output().mkString("\n"), re.MULTILINE
    )
    expr_id = str(column.exprId().id())
    return (
        _trace_column_lineage(child, child_expr_ids.index(expr_id))
        if expr_id in child_expr_ids
        else None
    )


def _is_lookup(join: JavaObject) -> bool:
    is_filtering_join = join.joinType().toString() in ("LeftSemi", "LeftAnti")
    return is_filtering_join or LOOKUP_KEY_PREFIX in join.right().output().mkString(",")
