"""Spare parts inventory reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coachyard.operators.joins import lookup
from coachyard.operators.ranking import top_per_group
from coachyard.reports.common import totals
from coachyard.scratch import materialize_bulk
from coachyard.sources.tables import Source, open_tables

_COLUMNS = {
    "PartInventory": (
        "part_id",
        "part_name",
        "quantity",
        "reorder_level",
        "part_supplier_id",
    ),
    "PartSuppliers": ("part_supplier_id", "supplier_id", "lead_time"),
    "Suppliers": ("supplier_id", "name", "active"),
    "PartsUsed": ("part_id", "quantity", "usage_date"),
}


def parts_to_reorder(spark: SparkSession, source: Source) -> DataFrame:
    """Return parts at or below their reorder level, with supplier details and maintenance usage.

    The raw operational export is scanned once. The supplier tables are deduplicated by key, keeping
    the row with the lowest ``row_id``.
    """
    required_columns = sorted(
        {column for columns in _COLUMNS.values() for column in columns}
    )
    export = open_tables(spark, source)["operational_rows"].select(
        "row_id", "table_name", *required_columns
    )
    partitioned = materialize_bulk(
        export.where(col("table_name").isin(*_COLUMNS)), ["table_name"]
    )

    def select_table(name: str) -> DataFrame:
        return partitioned.where(col("table_name") == name).select(
            "row_id", *_COLUMNS[name]
        )

    def deduplicate(name: str) -> DataFrame:
        return top_per_group(select_table(name), _COLUMNS[name][0], 1, "row_id").drop(
            "row_id"
        )

    suppliers = lookup(
        deduplicate("PartSuppliers"), deduplicate("Suppliers"), "supplier_id"
    )
    usage = totals(
        select_table("PartsUsed"),
        "part_id",
        used=F.sum("quantity"),
        last_used=F.max("usage_date"),
    )
    low_stock = select_table("PartInventory").where("quantity <= reorder_level")
    return lookup(
        lookup(low_stock, suppliers, "part_supplier_id"), usage, "part_id"
    ).selectExpr(
        *("row_id", "part_id", "part_name", "quantity", "reorder_level", "lead_time"),
        "name AS supplier_name",
        "active AS supplier_active",
        "zeroifnull(used) AS quantity_used",
        "last_used",
    )
