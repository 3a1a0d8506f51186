"""Resolve a job's input tables from DataFrame overrides, warehouses and extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from os import PathLike
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from coachyard.catalog.feeds import EXTRACT, FEEDS, ROW_CHANGES
from coachyard.catalog.fields import RuntimeDefault
from coachyard.catalog.operational import DEPOT_TABLES
from coachyard.catalog.table import Table
from coachyard.operators.conform import RunContext, parse_form_payloads
from coachyard.operators.joins import KeySet
from coachyard.operators.mutations import get_latest_rows, deduplicate
from coachyard.session import map_concurrently
from coachyard.sources.extract import (
    delivered_as,
    read_with_defaults,
    read_table,
    stream_table,
    verify_schema,
)
from coachyard.sources.warehouse import Warehouse

# Marks a date column missing from the source. The value is too large to occur in real data.
_MISSING_DATE_SENTINEL = "DATE '+999999-12-31'"


class Tables:
    """Resolves tables by name, checking ``frames``, then each warehouse, then the extract."""

    def __init__(
        self,
        spark: SparkSession,
        extract: str | None = None,
        warehouses: tuple[Warehouse, ...] = (),
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.extract = extract
        self._warehouses = warehouses
        self._frames = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        for warehouse in self._warehouses:
            if name in warehouse:
                return warehouse.read(name)
        if self.extract is None or name not in EXTRACT:
            raise KeyError(f"no table named {name}")
        return read_table(self.spark, self.extract, name)

    def among(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the table's rows that match ``keys_df``; see :meth:`Warehouse.read`."""
        for warehouse in self._warehouses:
            if name in warehouse and name not in self._frames:
                return warehouse.read(name, keys_df)
        return KeySet(keys_df).matching(self[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an extract table as a streaming file source."""
        if self.extract is None:
            raise ValueError("only the tables of an extract can be read as streams")
        return stream_table(self.spark, self.extract, name, files_per_batch)

    def is_stored(self, name: str) -> bool:
        """Return whether the table comes from ``frames`` or a warehouse instead of the extract."""
        return name in self._frames or any(
            name in warehouse for warehouse in self._warehouses
        )

    def verify(self, *names: str) -> None:
        """Raise if any named table read from the extract has a missing or mistyped column."""
        source_tables = {
            delivered_as(name) for name in names if not self.is_stored(name)
        }
        map_concurrently(
            self.spark, partial(verify_schema, self.spark, self.extract), source_tables
        )

    def replacing(self, **frames: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(self.spark, self.extract, self._warehouses, self._frames | frames)

    def updated_by(self, warehouse: Warehouse) -> Tables:
        """Return a copy in which the tables in ``warehouse`` take precedence."""
        frames = {
            name: df for name, df in self._frames.items() if name not in warehouse
        }
        return Tables(self.spark, self.extract, (warehouse, *self._warehouses), frames)

    def of_kind(self, feed: str, *kinds: str) -> DataFrame:
        """Filter a mixed feed to the given record kinds, without deduplicating."""
        return self[feed].where(col("kind").isin(*kinds))

    def forms(self, kind: str, run_context: RunContext | None = None) -> DataFrame:
        """Return depot forms of one kind with parsed payloads, without deduplicating."""
        return parse_form_payloads(
            self.of_kind("depot_records", kind), DEPOT_TABLES[kind], run_context
        )

    def changes_to(
        self,
        *targets: Table,
        ops: str | None = None,
        defaults: RunContext | None = None,
    ) -> DataFrame:
        """Return change feed rows for ``targets`` with their key as ``row_id``, keeping duplicates.

        ``ops`` filters by operation code, e.g. ``"IU"``. If ``defaults`` is given, inserts get the
        default value for columns missing from the source.
        """
        changes = (
            self._completed_changes(targets, defaults)
            if defaults
            else self["row_changes"]
        )
        changes = changes.where(col("target_table").isin([t.name for t in targets]))
        if ops:
            changes = changes.where(col("op").isin(*ops))
        when_clauses = " ".join(
            f"WHEN '{table.name}' THEN {table.id_column}" for table in targets
        )
        return changes.withColumn(
            "row_id", expr(f"CASE target_table {when_clauses} END")
        )

    def _completed_changes(
        self, targets: Sequence[Table], run_context: RunContext
    ) -> DataFrame:
        default_date_fields = {
            f.name: (t, f)
            for t in targets
            for f in t.fields
            if f.default is RuntimeDefault.DATE
        }
        sentinels = dict.fromkeys(default_date_fields, _MISSING_DATE_SENTINEL)
        if self.is_stored(ROW_CHANGES.name):
            feed = self[ROW_CHANGES.name]
            feed = feed.selectExpr(
                "*",
                *[f"{sentinels[c]} AS {c}" for c in sentinels.keys() - feed.columns],
            )
        else:
            feed = read_with_defaults(self.spark, self.extract, ROW_CHANGES, sentinels)
        for name, (table, field) in default_date_fields.items():
            default_sql = f"IF(op = 'I' AND target_table = '{table.name}', {run_context.default_sql(field)}, NULL)"
            feed = feed.withColumn(
                name,
                expr(f"IF({name} = {_MISSING_DATE_SENTINEL}, {default_sql}, {name})"),
            )
        return feed

    def fingerprint(self, *names: str) -> str:
        """Return a string that changes when these tables' files are added, removed or rewritten."""
        files = sorted({file for name in names for file in self[name].inputFiles()})
        plan_hashes = [
            self[name].semanticHash() for name in names if name in self._frames
        ]
        listing_hash = 0
        if files:
            listing = self.spark.read.format("binaryFile").load(
                [unquote(file) for file in files]
            )
            (listing_hash,) = listing.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()
        return "/".join(map(str, [listing_hash, *plan_hashes]))

    def keys_of(self, name: str) -> DataFrame:
        """Return the distinct keys of a table or feed."""
        keys_df = self[name].select(*EXTRACT[name].key)
        return keys_df.distinct() if EXTRACT[name] in FEEDS else keys_df

    def settled(self, name: str) -> DataFrame:
        """Return a table deduplicated by key. For payments, keep the latest version."""
        if name == "payments":
            return get_latest_payments(self[name])
        if EXTRACT.get(name) in FEEDS:
            return deduplicate(self[name], EXTRACT[name].id_column)
        return self[name]


Folder = str | PathLike[str]
Source = Folder | Sequence[Folder] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the tables in an extract or a warehouse.

    With multiple folders, the first that contains a table takes precedence, and only the last can
    be an extract.
    """
    if isinstance(source, Tables):
        return source
    source_paths = [source] if isinstance(source, str | PathLike) else source
    folders = [str(folder).rstrip("/") for folder in source_paths]
    return Tables(
        spark, folders[-1], tuple(Warehouse(spark, folder) for folder in folders)
    )


def get_latest_payments(versions: DataFrame) -> DataFrame:
    """Return the latest version of each payment."""
    return get_latest_rows(versions, ["payment_id"], ["updated_at"])
