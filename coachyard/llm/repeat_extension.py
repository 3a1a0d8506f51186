"""Extend short repeated segments to maximal repeats, which no byte extends in every occurrence.

Groups whose occurrences differ only by a constant offset share a ``shape`` fingerprint and are
merged where they overlap. This covers most of a passage, but not a substring that also occurs in
additional documents, so each group then compares the bytes on both sides of its occurrences. The
common prefix of all these contexts equals that of their lexicographic minimum and maximum. Both are
aggregates, so no task has to collect a whole group. A group that matches across the full context
window is merged with any groups it now overlaps, then compared again with a larger window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    struct,
    xxhash64,
)

from coachyard.llm.arrays import (
    binary_array,
    batch_runs,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from coachyard.llm.tables import doc_sort_key, text_or_empty
from coachyard.llm.workers import summary_udf
from coachyard.operators.joins import lookup, prefilter_by_keys
from coachyard.scratch import materialize, materialize_bulk

_INITIAL_CONTEXT_BYTES = 16
_GROWTH_FACTOR = 32
_BYTES_PER_BATCH = 1 << 20


def holder() -> Column:
    """Return the ``holder`` key, a hash that distinguishes documents by both id and text."""
    return xxhash64(doc_sort_key(), text_or_empty()).alias("holder")


def extend_to_maximal_repeats(occurrences: DataFrame, docs: DataFrame) -> DataFrame:
    """Extend occurrences (``group_id``, ``length``, ``holder``, ``start``) in both directions.

    Groups that extend to the same repeat are merged. The number of passes is logarithmic in the
    longest extension, and each pass shuffles only the texts of groups that are still growing.
    """
    first_start = F.min(struct("holder", "start"))["start"]
    anchors = materialize(
        occurrences.groupBy("group_id").agg(first_start.alias("anchor"))
    )
    anchored = materialize_bulk(
        lookup(occurrences, anchors, "group_id").withColumn(
            "shift", expr("start - anchor")
        )
    )
    hash_sums = [
        F.sum(xxhash64(lit(seed), "holder", "shift").cast("decimal(38)"))
        for seed in range(2)
    ]
    groups = _merge_overlapping_groups(
        anchored.groupBy("group_id", "anchor", expr("anchor + length AS end"))
        .agg(array(*hash_sums).alias("shape"))
        .withColumn("growing", lit(True))
    )

    def get_occurrences(selected_groups: DataFrame) -> DataFrame:
        spans = selected_groups.selectExpr(
            "group_id", "anchor", "end - anchor AS length"
        )
        joined = lookup(anchored.drop("anchor", "length"), spans, "group_id", "inner")
        return joined.withColumn("start", expr("anchor + shift")).select(
            *occurrences.columns
        )

    reach = _INITIAL_CONTEXT_BYTES
    while not (active_groups := groups.where("growing")).isEmpty():
        shared_context = _measure_shared_context(
            get_occurrences(active_groups), docs, reach
        )
        extended_groups = active_groups.join(shared_context, "group_id").selectExpr(
            "group_id",
            "shape",
            "anchor - before AS anchor",
            "end + after AS end",
            f"greatest(before, after) = {reach} AS growing",
        )
        groups = _merge_overlapping_groups(
            groups.where("NOT growing").unionByName(extended_groups)
        )
        reach *= _GROWTH_FACTOR
    return get_occurrences(groups)


def _merge_overlapping_groups(groups: DataFrame) -> DataFrame:
    # Groups with the same shape all start in one document, which bounds the window partition size.
    window = Window.partitionBy("shape").orderBy("anchor", "group_id")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return materialize(
        groups.withColumn("gap", col("anchor") > prev_max_end)
        .withColumn("chain", count_if("gap").over(window))
        .groupBy("shape", "chain")
        .agg(
            F.min("group_id").alias("group_id"),
            F.min("anchor").alias("anchor"),
            F.max("end").alias("end"),
            bool_and("growing").alias("growing"),
        )
        .drop("chain")
    )


def _measure_shared_context(
    occurrences: DataFrame, docs: DataFrame, reach: int
) -> DataFrame:
    """Count the bytes shared ``before`` and ``after`` a group's occurrences, up to ``reach``."""
    spans = collect_set(struct("group_id", "start", "length")).alias("spans")
    spans_by_doc = materialize(occurrences.groupBy("holder").agg(spans))
    texts = prefilter_by_keys(
        docs.select(holder(), text_or_empty().alias("text")), spans_by_doc, "holder"
    )
    prefix_length_udf = summary_udf(
        docs.sparkSession, _compute_common_prefix_lengths, "long"
    )
    sides = ("before", "after")
    return (
        texts.dropDuplicates(["holder"])
        .join(spans_by_doc, "holder")
        .select(col("text").cast("binary"), "spans")
        .mapInArrow(
            partial(_extract_context, reach),
            "group_id long, before binary, after binary",
        )
        .groupBy("group_id")
        .agg(
            *[expr(f"struct(min({s}) AS low, max({s}) AS high) AS {s}") for s in sides]
        )
        .withColumns({side: prefix_length_udf(col(side)) for side in sides})
    )


def _extract_context(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``reach`` bytes on either side of each span, clipped to the bounds of its text.

    Both sides are read outwards from the span, so ``before`` is reversed.
    """

    def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return binary_array(data, lengths_to_offsets(lengths)).cast(pa.binary())

    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        row_ids = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
        )
        group_ids, start, length = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        start, end = offsets[row_ids] + start, offsets[row_ids] + start + length
        n_before = np.minimum(reach, start - offsets[row_ids])
        n_after = np.minimum(reach, offsets[row_ids + 1] - end)
        for chunk_bounds in batch_runs(
            lengths_to_offsets(n_before + n_after), _BYTES_PER_BATCH
        ):
            chunk = slice(*chunk_bounds)
            yield pa.record_batch(
                {
                    "group_id": group_ids[chunk],
                    "before": to_binary_array(
                        data[-concat_ranges(1 - start[chunk], n_before[chunk])],
                        n_before[chunk],
                    ),
                    "after": to_binary_array(
                        data[concat_ranges(end[chunk], n_after[chunk])], n_after[chunk]
                    ),
                }
            )


def _compute_common_prefix_lengths(pairs: pa.StructArray) -> pa.Array:
    def common_prefix_length(low: bytes, high: bytes) -> int:
        size = min(len(low), len(high))
        diff_bits = int.from_bytes(low[:size]) ^ int.from_bytes(high[:size])
        return size - (diff_bits.bit_length() + 7) // 8

    return pa.array(
        map(common_prefix_length, *(field.to_pylist() for field in pairs.flatten())),
        pa.int64(),
    )
