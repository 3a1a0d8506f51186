"""Detect boilerplate lines that recur across unrelated texts, such as notices, ads and signatures.

Document frequency alone is not enough, since every line of a widely duplicated article recurs too.
Lines are therefore counted per *context*: the minimum shingle hash of the text's other lines.
Near-duplicates usually share a context, while unrelated texts have different ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    make_valid_utf8,
    posexplode,
    sort_array,
)

from coachyard.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
    struct_array,
)
from coachyard.llm.shingles import build_shingle_bags, units
from coachyard.llm.tables import text_digest, text_or_empty, unwrap_row, wrap_row
from coachyard.llm.workers import sliced_udf
from coachyard.operators.joins import lookup
from coachyard.scratch import materialize, materialize_bulk

_SHINGLE_WORDS = 5
_OCCURRENCES_SCHEMA = "array<struct<line: long, context: long, is_first: boolean>>"


def with_boilerplate_lines(docs: DataFrame, min_spread: int = 3) -> DataFrame:
    """Add ``stock_lines``, the zero-based indices of the boilerplate lines in ``text``.

    Only lines containing a word are numbered. A line is boilerplate if the number of distinct texts
    containing it is at least ``min_spread`` times its count in its most common context. Case and
    spacing are ignored. Occurrences that make up half or more of their text are treated as the main
    content and all share one context.

    Texts are scanned in full. Null or empty texts have no lines, exact duplicates count once and
    get the same result, and empty input produces an empty result. Counts are partially aggregated
    before each shuffle, so a line present in every text does not become a hot key. Texts are
    shuffled only if the lookup table of texts with boilerplate is too large to broadcast.
    """
    extract_lines_udf = sliced_udf(
        docs.sparkSession, _extract_line_occurrences, _OCCURRENCES_SCHEMA, 1 << 18
    )
    occurrences = materialize_bulk(
        docs.select(
            text_digest(),
            extract_lines_udf(make_valid_utf8(text_or_empty())).alias("lines"),
        )
        .dropDuplicates(["digest"])
        .select("digest", posexplode("lines"))
        .select("digest", "pos", "col.*")
    )
    boilerplate_lines = materialize(
        occurrences.where("is_first")
        .groupBy("line", "context")
        .count()
        .groupBy("line")
        .agg((F.sum("count") / F.max("count")).alias("spread"))
        .where(col("spread") >= min_spread)
        .select("line")
    )
    positions_by_digest = materialize(
        lookup(occurrences, boilerplate_lines, "line", "left_semi")
        .groupBy("digest")
        .agg(sort_array(collect_list("pos")).alias("stock"))
    )
    marked = lookup(
        docs.select(wrap_row(), text_digest()), positions_by_digest, "digest"
    )
    return unwrap_row(marked, stock_lines=coalesce("stock", array().cast("array<int>")))


def _extract_line_occurrences(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    hashes, line_offsets = units(build_shingle_bags(lines.flatten(), _SHINGLE_WORDS))
    has_words = np.diff(line_offsets) > 0
    offsets = lengths_to_offsets(run_sums(has_words, lines.offsets.to_numpy()))
    starts = line_offsets[:-1][has_words]
    sizes = np.diff(line_offsets)[has_words]
    text_ids = offsets_to_run_ids(offsets)
    line_hashes = np.add.reduceat(hashes, starts)
    min_hashes = np.minimum.reduceat(hashes, starts)

    is_first = np.zeros(len(line_hashes), bool)
    text_line_keys = line_hashes.view(np.uint64) + mix64(text_ids.astype(np.uint64))
    is_first[np.unique(text_line_keys, return_index=True)[1]] = True
    sorted_hashes = min_hashes[np.lexsort((min_hashes, ~is_first, text_ids))]
    first = offsets[text_ids]
    last = offsets[text_ids + 1] - 1
    text_min = sorted_hashes[first]
    text_second_min = sorted_hashes[np.minimum(first + 1, last)]
    context = np.where(min_hashes == text_min, text_second_min, text_min)
    context[2 * sizes >= run_sums(sizes * is_first, offsets)[text_ids]] = 0
    return list_array(
        struct_array(line=line_hashes, context=context, is_first=is_first), offsets
    )
