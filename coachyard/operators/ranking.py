"""Ranking functions. Callers must end each sort order with a tie-breaker for determinism."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percent_rank

from coachyard.operators.joins import lookup
from coachyard.operators.ordered import OrderedGroups
from coachyard.operators.sizing import fits_one_task
from coachyard.scratch import materialize


def top_per_group(
    df: DataFrame, group_by: Column | str | list[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows of each group.

    Spark plans this as a ``WindowGroupLimit``: every task limits each group to ``n`` rows before
    the shuffle, so even a heavily skewed group is never sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(f"_place <= {n}").drop("_place")


def with_percent_rank(df: DataFrame, column: str, gauge: DataFrame) -> DataFrame:
    """Add ``percent_rank``: the fraction of other rows with a lower ``column`` (nulls lowest).

    ``gauge`` is used for size estimation and must have at least as many rows as ``df``. If it
    does not fit in one task, ranks are computed with a range-partitioned running count.
    """
    if fits_one_task(gauge):
        return df.withColumn(
            "percent_rank", percent_rank().over(Window.orderBy(column))
        )
    df = materialize(df)
    denominator = max(df.count() - 1, 1)
    ranks_df = (
        OrderedGroups.of(df.groupBy(column).count(), [], [column])
        .with_sum_before(lower=col("count"))
        .rows.selectExpr(column, f"lower / {denominator} AS percent_rank")
    )
    return lookup(df, ranks_df, column, nulls_match=True)
