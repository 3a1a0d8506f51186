"""Detect benchmark items in training documents using approximate string matching.

Both sides are normalised to lower-case letters and digits with single spaces. An item has leaked
into a document if any substring is within its maximum edit distance. Documents are not truncated.

The benchmark's size is computed first. If it fits the size limit, it is broadcast and indexed once
per worker. Otherwise it is split into partitions of that size and the corpus is scanned once per
partition. Only the matches are shuffled and joined back to the matching documents.

Null text is treated as empty and never matches. Document rows are evaluated independently, so
duplicates get the same result and empty input gives empty output. Benchmark rows are deduplicated.
An empty benchmark produces no matches, nor does an item without any letters or digits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from coachyard.llm.edit_matching import NormalizedTexts, PatternSet
from coachyard.llm.tables import text_digest, text_or_empty, unwrap_row, wrap_row
from coachyard.llm.workers import sliced_udf
from coachyard.operators.bloom import build_bloom_predicate
from coachyard.operators.joins import lookup
from coachyard.operators.mutations import delete_where, union_all
from coachyard.operators.sizing import is_broadcastable
from coachyard.scratch import materialize

_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "end": pa.int64(),
        "size": pa.int32(),
    }
)
_LEAKS_SCHEMA = "array<struct<item_id:long,distance:int,end:long,size:int>>"
_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching thresholds and partition size for leak detection.

    An item may differ by ``error_rate`` edits per normalised character. Items shorter than
    ``exact_below`` normalised characters must match exactly. Every match is reported, but one
    under ``evidence_bytes``, such as the answer "yes", does not by itself mark a document as
    contaminated. If ``excerpt_chars`` is set, consecutive excerpts of that length are also
    searched for, so an item is still detected when only a fragment twice that long remains.

    ``part_bytes`` only affects partitioning: it is the approximate maximum size of each benchmark
    broadcast. A worker needs about fifty times that much memory for its index.
    """

    error_rate: float = 0.1
    exact_below: int = 20
    evidence_bytes: int = 12
    excerpt_chars: int | None = None
    part_bytes: int = 6 << 20

    def is_contaminated(self) -> Column:
        """Return a predicate for whether ``leaks`` has a match of at least ``evidence_bytes``."""
        return exists("leaks", lambda leak: leak["size"] >= self.evidence_bytes)


DEFAULT_SEARCH_CONFIG = LeakSearchConfig()


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Add a ``leaks`` column listing the benchmark items (``item_id``, ``text``) found in ``text``.

    Each entry is a struct of ``item_id``, the minimum edit ``distance``, the exclusive ``end``
    offset in code points of the first match at that distance, and the ``size`` in bytes of the
    normalised item. If only excerpts match, the entry describes the first matching excerpt.
    Entries are sorted by ``item_id``.
    """
    return unwrap_row(
        _search_documents(docs_df, benchmark_df, search), leaks=sort_array("leaks")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Filter out contaminated documents (see :func:`find_leaks`), leaving other rows unchanged."""
    return unwrap_row(
        _search_documents(docs_df, benchmark_df, search).where(
            ~search.is_contaminated()
        )
    )


def _search_documents(
    docs_df: DataFrame, benchmark_df: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its unsorted ``leaks``."""
    if not 0 <= search.error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below 0.5")
    items_df = benchmark_df.select(
        col("item_id").cast("long"), _sanitize_text()
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0] or 1
    )
    num_partitions = -(
        -total_bytes * (2 if search.excerpt_chars else 1) // search.part_bytes
    )
    spark = docs_df.sparkSession

    def build_leaks_column(broadcast_items: Broadcast) -> Column:
        return sliced_udf(
            spark,
            partial(_match_benchmark_items, broadcast_items, search),
            _LEAKS_SCHEMA,
        )(_sanitize_text()).alias("leaks")

    def search_partition(partition_id: int) -> DataFrame:
        partition_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_partitions)) == partition_id
        )
        broadcast_items = spark.sparkContext.broadcast(partition_df.toArrow())
        hits_df = materialize(
            docs_df.select(text_digest(), build_leaks_column(broadcast_items))
            .where("size(leaks) > 0")
            .distinct()
        )
        broadcast_items.destroy()
        return hits_df

    if num_partitions == 1:
        return docs_df.select(
            wrap_row(),
            build_leaks_column(spark.sparkContext.broadcast(items_df.toArrow())),
        )
    hits_by_digest = union_all(map(search_partition, range(num_partitions))).groupBy(
        "digest"
    )
    return _join_hits(
        docs_df,
        materialize(hits_by_digest.agg(expr("flatten(collect_list(leaks)) AS leaks"))),
    )


def _join_hits(docs_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Join hits to documents on the text digest.

    If the hits are too large to broadcast, only documents that pass a Bloom filter are joined.
    """
    rows_df = docs_df.select(wrap_row(), text_digest())
    bloom_predicate = (
        None
        if is_broadcastable(hits_df)
        else build_bloom_predicate(hits_df.select("digest"))
    )
    if bloom_predicate is None:
        joined_df = lookup(rows_df, hits_df, "digest")
    else:
        unmatched_df = delete_where(rows_df, bloom_predicate)
        joined_df = lookup(
            rows_df.where(bloom_predicate), hits_df, "digest"
        ).unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df.select(
        "row", coalesce("leaks", array().cast(_LEAKS_SCHEMA)).alias("leaks")
    )


def _sanitize_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _match_benchmark_items(
    items: Broadcast, search: LeakSearchConfig, texts: pa.Array
) -> pa.Array:
    pattern_metadata, patterns = _get_pattern_index(items, search)
    leaks_by_row: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
    for row_idx, pattern_idx, distance, end in patterns.search(
        NormalizedTexts.of(texts.to_pylist())
    ):
        item_idx, item_id, size = pattern_metadata[pattern_idx]
        leaks_by_row[row_idx].setdefault(item_idx, (item_id, distance, end, size))
    return pa.array(
        [list(leaks.values()) for leaks in leaks_by_row], pa.list_(_LEAK_ARROW_TYPE)
    )


@lru_cache(maxsize=1)
def _get_pattern_index(
    items: Broadcast, search: LeakSearchConfig
) -> tuple[list[tuple], PatternSet]:
    """Return (item index, item id, size) per pattern and the pattern index, cached across tasks."""
    normalized = NormalizedTexts.of(items.value["text"].to_pylist())
    joined_text = normalized.joined()
    item_ids = items.value["item_id"].to_pylist()
    pattern_metadata, patterns = [], []
    for item_idx, (start, end) in enumerate(pairwise(normalized.offsets.tolist())):
        for pattern in _expand_with_excerpts(
            joined_text[start:end].rstrip(), search.excerpt_chars
        ):
            pattern_metadata.append(
                (item_idx, item_ids[item_idx], len(pattern.encode()))
            )
            patterns.append(pattern)
    return pattern_metadata, PatternSet(patterns, search.error_rate, search.exact_below)


def _expand_with_excerpts(text: str, excerpt_chars: int | None) -> list[str]:
    if not excerpt_chars or len(text) <= excerpt_chars:
        return [text] if text else []
    starts = [
        *range(0, len(text) - excerpt_chars, excerpt_chars),
        len(text) - excerpt_chars,
    ]
    return [text, *(text[start : start + excerpt_chars] for start in starts)]
