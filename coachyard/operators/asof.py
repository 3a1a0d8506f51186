"""As-of (point-in-time) joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachyard.operators.joins import lookup


def greatest_as_of(
    df: DataFrame, events: DataFrame, key_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Add the maximum ``value_col`` among events with the same key on or before each row's date.

    Rows and events with a null key or date are dropped. Both sides are first aggregated to one row
    per key and date, so window partitions are bounded by the number of dates even for hot keys.
    """
    running_window = (
        Window.partitionBy(key_col)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_max = (
        events.select(key_col, date_col, value_col)
        .unionByName(df.select(key_col, date_col), allowMissingColumns=True)
        .where(f"{key_col} IS NOT NULL AND {date_col} IS NOT NULL")
        .groupBy(key_col, date_col)
        .agg(F.max(value_col).alias(value_col))
        .withColumn(value_col, F.max(value_col).over(running_window))
    )
    return lookup(df, running_max, [key_col, date_col], "inner")
