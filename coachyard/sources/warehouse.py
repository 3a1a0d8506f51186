"""A job's output directory: Parquet tables and a manifest that tracks their current versions.

Every write goes to a new directory, ``<table>/<version>-<id>``, and becomes visible when the next
manifest, ``_manifests/<version>.json``, is published. A job that fails midway therefore leaves all
tables unchanged, and no file is ever overwritten or deleted. Only one job may write at a time.

Columns prefixed with an underscore are hidden: they are returned only on request, and default to
null in rows written without them.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import groupby
from threading import Lock
from typing import Any, NotRequired, TypedDict
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructField, StructType

from coachyard.operators.joins import KeySet
from coachyard.operators.mutations import (
    REMOVED,
    apply_patch,
    combine_patches,
    delete_where,
    union_all,
)
from coachyard.operators.sizing import fits_one_task, is_broadcastable
from coachyard.operators.statistics import (
    register_key_statistics,
    compute_key_statistics,
)
from coachyard.scratch import new_scratch_path
from coachyard.session import map_concurrently
from coachyard.sources.buckets import (
    BUCKET_COLUMN,
    compute_bucket_count,
    bucket_id_column,
    get_buckets_for_keys,
    bucket_partition_filter,
)
from coachyard.sources.files import publish_text, read_last_match

# Once a table has this many directories, its next write compacts them into one.
MAX_FOLDERS = 32
# Properties of a table that tracks operations applied to the reporting tables since their load.
PROGRESS_METADATA = {"progress": True}


@dataclass(frozen=True)
class Write:
    """Rows to write to one table, with settings that apply if the write creates or recreates it.

    The settings are the table ``properties``, the ``bucket_by`` columns used for key lookups, and
    the ``sort_by`` order within each file, which lets filters on those columns skip most pages.
    """

    rows: DataFrame
    properties: Mapping[str, Any] = field(default_factory=dict, kw_only=True)
    bucket_by: Sequence[str] = field(default=(), kw_only=True)
    sort_by: Sequence[str] = field(default=(), kw_only=True)


@dataclass(frozen=True)
class Replace(Write):
    """Overwrite the whole table, or only the rows matching the SQL predicate ``where``."""

    where: str | None = None
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class Append(Write):
    """Append the rows to the table."""


@dataclass(frozen=True)
class Upsert(Write):
    """Insert or replace all rows for each ``key``; rows with ``REMOVED`` true are tombstones.

    Only these rows are written, regardless of table size. They are merged on read.
    """

    key: Sequence[str]


class _TablePart(TypedDict):
    """Metadata for one write to a table: a patch if it has a ``key``, otherwise rows to append.

    Large parts also record the ``hot_keys`` of their id columns, so later jobs need not resample.
    """

    folder: str
    key: list[str]
    replaces_where: str | None
    buckets: NotRequired[int]
    hot_keys: NotRequired[dict[str, list[int]]]


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's manifest entry, with its parts in write order."""

    schema: dict[str, Any]
    partition_by: Sequence[str]
    properties: dict[str, Any]
    parts: Sequence[_TablePart] = ()
    version: int = 0
    bucket_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    @property
    def fields(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def bucket_key(self) -> list[StructField]:
        return [self.fields[name] for name in self.bucket_by]


class Warehouse:
    """Versioned tables stored under ``folder``, which defaults to a new scratch directory.

    Passing a ``version`` opens a read-only snapshot as of that commit.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )
        pattern = "*.json" if version is None else f"{version:010d}.json"
        manifest = json.loads(
            read_last_match(spark, f"{self.folder}/_manifests/{pattern}") or "{}"
        )
        self.version: int = manifest.get("version", 0)
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._tables = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self._publishing = Lock()
        self._holding_back = False

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return list(self._tables)

    def read(
        self, name: str, keys_df: DataFrame | None = None, hidden: bool = False
    ) -> DataFrame:
        """Return the table's current snapshot, which is unaffected by later commits.

        ``keys_df`` restricts the result to rows with matching key values, compared null-safely.
        Other rows are filtered out before any shuffle, and other buckets are pruned.
        """
        df = self._contents(
            self._tables[name], None if keys_df is None else KeySet(keys_df)
        )
        columns_to_drop = [] if hidden else _hidden_columns(df.columns)
        return df.drop(*columns_to_drop) if columns_to_drop else df

    def read_if_stored(
        self, name: str, keys_df: DataFrame | None = None, hidden: bool = False
    ) -> DataFrame | None:
        return self.read(name, keys_df, hidden) if name in self else None

    def describe(self, names: Iterable[str]) -> DataFrame:
        """Return each table's ``table_name``, ``column_count`` and ``row_count`` from its files."""

        def describe_table(name: str) -> DataFrame:
            df = self.read(name)
            return df.selectExpr(
                f"'{name}' AS table_name",
                f"{len(df.columns)} AS column_count",
                "count(*) AS row_count",
            )

        return union_all(map_concurrently(self.spark, describe_table, names))

    def properties(self, name: str) -> dict[str, Any]:
        """Return the table's properties, or an empty dict if the table does not exist."""
        return self._tables[name].properties if name in self else {}

    def version_of(self, *names: str) -> int:
        """Return the latest commit version that wrote any of these tables, or 0 if none did."""
        return max(
            (self._tables[name].version for name in names if name in self), default=0
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of one table and read it back."""
        self.commit({name: Replace(df)})
        return self.read(name)

    def ensure(self, name: str, df: DataFrame, bucket_by: Sequence[str] = ()) -> None:
        """Create the table from ``df`` if it does not exist."""
        if name not in self:
            self.commit({name: Replace(df, bucket_by=bucket_by)})

    def commit(
        self,
        writes: Mapping[str, Write],
        marks: Mapping[str, Any] | None = None,
        forget: Sequence[str] = (),
    ) -> None:
        """Execute the writes, then publish them atomically with the progress markers in ``marks``.

        Every write type creates its table if it does not exist. Tables in ``forget`` are dropped
        from the manifest, but their files are retained.
        """
        entries = map_concurrently(
            self.spark, lambda item: self._write(*item), writes.items()
        )
        self._publish(dict(zip(writes, entries, strict=True)), marks or {}, forget)

    def revert(self, names: Sequence[str], version: int) -> None:
        """Restore these tables to an earlier version without writing any data files."""
        snapshot = Warehouse(self.spark, self.folder, version)._tables
        self._publish(
            {name: snapshot[name] for name in names if name in snapshot}, {}, names
        )

    @contextmanager
    def as_one_commit(self) -> Iterator[None]:
        """Publish the block's commits atomically on exit; until then only this instance sees them."""
        saved_state = (self.marks, self._tables)
        is_nested = self._holding_back
        self._holding_back = True
        try:
            yield
            self._holding_back = is_nested
            if self._tables is not saved_state[1]:
                self._publish({}, {}, ())
        except BaseException:
            (self.marks, self._tables), self._holding_back = saved_state, is_nested
            raise

    def _publish(
        self,
        entries: Mapping[str, _ManifestEntry],
        marks: Mapping[str, Any],
        forget: Sequence[str],
    ) -> None:
        with self._publishing:
            version = self.version + 1
            marks = {**self.marks, **marks}
            tables = {
                name: entry
                for name, entry in self._tables.items()
                if name not in forget
            }
            tables |= {
                name: replace(entry, version=version) for name, entry in entries.items()
            }
            if not self._holding_back:
                manifest = {
                    "version": version,
                    "marks": marks,
                    "tables": {name: asdict(entry) for name, entry in tables.items()},
                }
                path = f"{self.folder}/_manifests/{version:010d}.json"
                publish_text(self.spark, path, json.dumps(manifest))
                self.version = version
            self.marks, self._tables = marks, tables

    def _write(self, name: str, write: Write) -> _ManifestEntry:
        if name not in self or (isinstance(write, Replace) and write.where is None):
            return self._created(name, write)
        entry, df = _reconcile_schemas(name, self._tables[name], write.rows)
        if len(entry.parts) >= MAX_FOLDERS:
            entry = self._with_part(
                name, replace(entry, parts=()), self._contents(entry)
            )
        if isinstance(write, Replace):
            return self._with_part(
                name, entry, df.where(write.where), where=write.where
            )
        if isinstance(write, Upsert):
            patch_df = (
                df if REMOVED in df.columns else df.withColumn(REMOVED, lit(False))
            )
            return self._with_part(name, entry, patch_df, key=write.key)
        return self._with_part(name, entry, df)

    def _created(self, name: str, write: Write) -> _ManifestEntry:
        df = write.rows
        if REMOVED in df.columns:
            df = df.where(~col(REMOVED)).drop(REMOVED)
        entry = _ManifestEntry(
            df.schema.jsonValue(),
            partition_by=write.partition_by if isinstance(write, Replace) else (),
            properties={**self.properties(name), **write.properties},
            bucket_by=write.bucket_by,
            sort_by=write.sort_by,
        )
        return self._with_part(name, entry, df)

    def _with_part(
        self,
        name: str,
        entry: _ManifestEntry,
        df: DataFrame,
        key: Sequence[str] = (),
        where: str | None = None,
    ) -> _ManifestEntry:
        folder = f"{name}/{self.version + 1:06d}-{uuid4().hex[:12]}"
        part = _TablePart(folder=folder, key=list(key), replaces_where=where)
        partition_columns = list(entry.partition_by)
        if entry.bucket_by and (num_buckets := compute_bucket_count(df)) > 1:
            part["buckets"] = num_buckets
            df = df.select("*", bucket_id_column(entry.bucket_key, num_buckets))
            partition_columns.append(BUCKET_COLUMN)
        if partition_columns:
            # Coalesce small partitions into fewer files and split large ones across tasks.
            df = df.hint("rebalance", *partition_columns)
        if entry.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *entry.sort_by)
        df.write.partitionBy(*partition_columns).parquet(f"{self.folder}/{folder}")
        part_df = self._files(entry, part)
        if not (is_broadcastable(part_df) or fits_one_task(part_df)):
            part["hot_keys"] = compute_key_statistics(part_df)
        return replace(entry, parts=[*entry.parts, part])

    def _files(self, entry: _ManifestEntry, part: _TablePart) -> DataFrame:
        schema = entry.fields
        if part["key"]:
            schema.add(REMOVED, "boolean")
        if "buckets" in part:
            schema.add(BUCKET_COLUMN, "integer")
        part_df = self.spark.read.schema(schema).parquet(
            f"{self.folder}/{part['folder']}"
        )
        if "hot_keys" in part:
            register_key_statistics(part_df, part["hot_keys"])
        return part_df

    def _contents(
        self, entry: _ManifestEntry, key_filter: KeySet | None = None
    ) -> DataFrame:
        filter_columns = set(key_filter.keys.columns) if key_filter else set()
        max_buckets, bucket_ids = (
            max(part.get("buckets", 1) for part in entry.parts),
            None,
        )
        if max_buckets > 1 and filter_columns >= set(entry.bucket_by):
            bucket_ids = get_buckets_for_keys(
                key_filter.keys, entry.bucket_key, max_buckets
            )

        def can_push_down_filter(part: _TablePart) -> bool:
            """Return True if the part cannot change the filter columns of an existing row."""
            return not part["key"] or filter_columns <= set(part["key"])

        def read_part(part: _TablePart) -> DataFrame:
            df = self._files(entry, part)
            if key_filter and can_push_down_filter(part):
                if bucket_ids is not None and "buckets" in part:
                    df = df.where(bucket_partition_filter(bucket_ids, part["buckets"]))
                df = key_filter.matching(df)
            return df.drop(BUCKET_COLUMN) if "buckets" in part else df

        base_part, *delta_parts = entry.parts
        df = read_part(base_part)
        for key, parts in groupby(delta_parts, lambda part: part["key"]):
            if key:
                df = apply_patch(
                    df, combine_patches([read_part(part) for part in parts], key), key
                )
                continue
            for part in parts:
                if part["replaces_where"]:
                    df = delete_where(df, expr(part["replaces_where"]))
                df = df.unionByName(read_part(part))
        if not all(map(can_push_down_filter, delta_parts)):
            df = key_filter.matching(df)
        # Restore the column order, since Spark puts partition columns last.
        return df.select(*entry.fields.names) if entry.partition_by else df


def _hidden_columns(columns: Iterable[str]) -> list[str]:
    return [name for name in columns if name.startswith("_") and name != REMOVED]


def _reconcile_schemas(
    name: str, entry: _ManifestEntry, df: DataFrame
) -> tuple[_ManifestEntry, DataFrame]:
    """Add missing hidden columns to the table schema and ``df``; raise on any other mismatch."""
    schema = entry.fields
    for column in sorted(
        set(_hidden_columns(schema.names)) ^ set(_hidden_columns(df.columns))
    ):
        if column in schema.names:
            df = df.withColumn(column, lit(None).cast(schema[column].dataType))
        else:
            schema.add(df.schema[column])
    stored_types = {f.name: f.dataType.simpleString() for f in schema}
    if (incoming_types := dict(df.drop(REMOVED).dtypes)) != stored_types:
        raise ValueError(
            f"{name} is stored as {stored_types}, but the new rows are {incoming_types}"
        )
    return replace(entry, schema=schema.jsonValue()), df
