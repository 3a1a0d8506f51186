"""Window functions over groups of any size.

A regular window processes each group in a single task. If any group is too large for that, the
rows are range-partitioned by sort order into similarly sized slices. The window then runs within
each slice and is combined with one summary row that aggregates the preceding or following slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from coachyard.operators.sizing import fits_one_task, hot_keys
from coachyard.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class _RunningAggregate:
    """A running aggregate: a window function, a per-slice aggregate and a combine function."""

    running: Callable[[str], Column]
    of_slice: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def _nearest_non_null(
    agg_func: Callable[[str, Column], Column], backwards: bool
) -> _RunningAggregate:
    return _RunningAggregate(
        running=partial(last, ignorenulls=True),
        of_slice=lambda column, sort_key: agg_func(
            column, when(isnotnull(column), sort_key)
        ),
        combine=coalesce,
        backwards=backwards,
    )


_PREVIOUS = _nearest_non_null(max_by, backwards=False)
_NEXT = _nearest_non_null(min_by, backwards=True)
_MAX_BEFORE = _RunningAggregate(
    running=F.max, of_slice=lambda column, _: F.max(column), combine=greatest
)
_SUM_BEFORE = _RunningAggregate(
    running=F.sum,
    of_slice=lambda column, _: F.sum(column),
    combine=lambda local_sum, offset: zeroifnull(local_sum) + zeroifnull(offset),
)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows sorted by ``order``, ascending with nulls first. Ties are not allowed."""

    _rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        gauge: DataFrame | None = None,
    ) -> OrderedGroups:
        """Create ordered groups from ``df``, slicing it if any group is too large for one task.

        An empty ``group_by`` treats all rows as one group. ``gauge`` is an optional, cheaper
        DataFrame to use in place of ``df`` for size estimation.
        """
        gauge = df if gauge is None else gauge
        is_oversized = (
            bool(hot_keys(gauge, [group_by])[0])
            if group_by
            else not fits_one_task(gauge)
        )
        if is_oversized:
            # Range boundaries are sampled, so materialize to keep slice assignments stable.
            partitioned_df = df.repartitionByRange(*group_by, *order_by)
            df = materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))
        return cls(df, group_by, order_by)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    @property
    def is_sliced(self) -> bool:
        """Whether the rows were range-partitioned because a group was too large for one task."""
        return _SLICE in self._rows.columns

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, _rows=self._rows.where(condition))

    def with_previous(self, **exprs: Column) -> OrderedGroups:
        """Add each expression's last non-null value over the group's preceding rows."""
        return self._scan(_PREVIOUS, exprs)

    def with_next(self, **exprs: Column) -> OrderedGroups:
        """Add each expression's first non-null value over the group's following rows."""
        return self._scan(_NEXT, exprs)

    def with_greatest_before(self, **exprs: Column) -> OrderedGroups:
        """Add each expression's maximum over the group's preceding rows."""
        return self._scan(_MAX_BEFORE, exprs)

    def with_sum_before(self, **exprs: Column) -> OrderedGroups:
        """Add each expression's sum over the group's preceding rows, or 0 if there are none."""
        summed_df = self._scan(_SUM_BEFORE, exprs)._rows
        return replace(self, _rows=summed_df.fillna(0, list(exprs)))

    def with_position(self, name: str) -> OrderedGroups:
        """Add a 1-based, 64-bit row number within each group."""
        counted_df = self.with_sum_before(**{name: lit(1)})._rows
        return replace(self, _rows=counted_df.withColumn(name, col(name) + 1))

    def _scan(
        self, aggregate: _RunningAggregate, exprs: Mapping[str, Column]
    ) -> OrderedGroups:
        def build_window_columns(
            partition_by: Sequence[str], order_by: Sequence[str]
        ) -> dict[str, Column]:
            window = (
                Window.partitionBy(*partition_by)
                .orderBy(*map(desc if aggregate.backwards else asc, order_by))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return {name: aggregate.running(name).over(window) for name in exprs}

        df = self._rows.withColumns(dict(exprs))
        if not self.is_sliced:
            return replace(
                self, _rows=df.withColumns(build_window_columns(self.group, self.order))
            )

        slice_key = [*self.group, _SLICE]
        sort_key = struct(*self.order)
        # Only one group can span a slice boundary, so each partition has at most one carry row.
        carry_df = materialize(
            df.groupBy(*slice_key)
            .agg(*[aggregate.of_slice(name, sort_key).alias(name) for name in exprs])
            .withColumns(build_window_columns(self.group, [_SLICE]))
            .where(" OR ".join(f"{name} IS NOT NULL" for name in exprs))
            .withColumnsRenamed(
                {name: f"_carried_{name}" for name in (*slice_key, *exprs)}
            )
        )
        join_condition = expr(
            " AND ".join(f"{name} <=> _carried_{name}" for name in slice_key)
        )
        combined_columns = {
            name: aggregate.combine(col(name), col(f"_carried_{name}"))
            for name in exprs
        }
        result_df = (
            df.withColumns(build_window_columns(slice_key, self.order))
            .join(carry_df, join_condition, "left")
            .withColumns(combined_columns)
            .drop(*carry_df.columns)
        )
        return replace(self, _rows=result_df)
