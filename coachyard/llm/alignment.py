"""Align the tokens of two tokenizers and count token id co-occurrences across a corpus.

Both sequences are split wherever an A token and a B token end on the same byte. The tokens between
two such boundaries form a *group*, and two tokens that overlap by at least one byte form a *link*.
Groups map per-token labels from one tokenizer to the other, and link counts identify the best
matching B token for each A token.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from coachyard.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
    run_sums,
    struct_array,
)
from coachyard.llm.shared_cuts import mark_group_ends, find_overlapping_tokens
from coachyard.llm.tables import text_or_empty, unwrap_row, wrap_row
from coachyard.llm.token_pairs import (
    TokenByteLengths,
    TokenizerPair,
    TokenBatch,
    pair_encoder,
)
from coachyard.llm.workers import iter_slices, ship_package, sliced_udf, summary_udf
from coachyard.operators.joins import lookup
from coachyard.scratch import materialize, materialize_bulk

# Ids are little-endian: 16-bit if the vocabulary fits, otherwise 32-bit. One flag byte per token
# marks whether it is the last in its group.
ALIGNMENT_SCHEMA = (
    "struct<a_ids: binary, b_ids: binary, a_closes: binary, b_closes: binary>"
)
GROUPS_SCHEMA = (
    "array<struct<a_ids: array<int>, b_ids: array<int>, start: long, end: long>>"
)
# Each broadcast pair takes 17 bytes, so this caps the broadcast at 68 MB.
MAX_BROADCAST_PAIRS = 4_000_000

_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
_SCORE_SCHEMA = (
    "struct<n_links: long, n_best: long, count_sum: long, unknown: array<long>>"
)
# An id pair and the text's index within its slice are packed into one 63-bit sort key.
_ID_BITS = 20
_TEXT_BITS = 23
# Above this many buffered pairs, a task merges its counts and flushes them if still large.
_MAX_BUFFERED_PAIRS = 2_000_000


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Add ``alignment``: both tokenisations of the space-prefixed ``text``, split into groups.

    The column is packed; use :func:`token_groups` to expand it. A text has no tokens if it is null
    or empty, or if either tokenizer cannot round-trip its bytes. Rows are aligned independently,
    without a shuffle. Each text is loaded in full, using about 100 bytes of memory per input byte.
    """
    align_udf = sliced_udf(
        docs.sparkSession, partial(_align, pair, pair.lengths), ALIGNMENT_SCHEMA
    )
    wrapped = docs.select(wrap_row(), align_udf(text_or_empty()).alias("alignment"))
    return unwrap_row(wrapped, alignment=col("alignment"))


def token_groups(spark: SparkSession, pair: TokenizerPair) -> Column:
    """Unpack ``alignment`` into groups of A and B ids with ``start`` and ``end`` byte offsets."""
    return sliced_udf(spark, partial(_build_groups, pair.lengths), GROUPS_SCHEMA)(
        "alignment"
    )


def group_digest(spark: SparkSession, pair: TokenizerPair) -> Column:
    """Return ``n_groups`` and the ``sha256`` of the groups ('' if there are none).

    Groups are serialised as ``a1,a2|b1;a3|b2,b3`` before hashing.
    """
    return_type = "struct<n_groups: long, sha256: string>"
    return summary_udf(spark, partial(_compute_digests, pair.lengths), return_type)(
        "alignment"
    )


def count_links(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Count the ``documents`` that contain each linked (``a_id``, ``b_id``) pair.

    ``is_best`` flags the pairs with the highest count for their A id, including ties. Duplicate
    rows are each counted. Counts are pre-aggregated per task, so frequent pairs do not cause skew.
    """
    ship_package(aligned.sparkSession)
    counts = materialize(
        aligned.select("alignment")
        .mapInArrow(
            partial(_count_pairs, pair.lengths), "a_id int, b_id int, documents long"
        )
        .groupBy("a_id", "b_id")
        .agg(F.sum("documents").alias("documents"))
    )
    max_counts = counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    counts_with_max = lookup(counts, materialize(max_counts), "a_id")
    return counts_with_max.selectExpr(*counts.columns, "documents = highest AS is_best")


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    pair: TokenizerPair,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add each row's link count (``n_links``), best-link count (``n_best``) and ``count_sum``.

    ``counts`` has the format returned by :func:`count_links`; missing pairs count as 0. Up to
    ``max_broadcast_pairs`` of the most frequent pairs are broadcast. Any remaining pairs are
    joined, and are too rare to be hot keys. The limit affects only the query plan, not the result.
    Rows without tokens get zeros.
    """
    spark = aligned.sparkSession
    key_expr = f"shiftleft(bigint(a_id), {_ID_BITS}) + b_id AS key"
    counts = counts.selectExpr(key_expr, "documents", "is_best")
    can_broadcast_all = counts.count() <= max_broadcast_pairs
    threshold = (
        0 if can_broadcast_all else _find_count_threshold(counts, max_broadcast_pairs)
    )
    table = counts.where(col("documents") > threshold).toArrow().sort_by("key")
    frequent = spark.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )
    score_udf = summary_udf(
        spark, partial(_score, pair.lengths, frequent), _SCORE_SCHEMA
    )
    scored = aligned.select(wrap_row(), score_udf("alignment").alias("score"))
    if can_broadcast_all:
        return unwrap_row(
            scored, **{name: col("score")[name] for name in _SCORE_COLUMNS}
        )

    scored = materialize_bulk(
        scored.withColumn("number", monotonically_increasing_id())
    )
    unmatched_links = scored.select("number", explode("score.unknown").alias("key"))
    rare_scores = (
        unmatched_links.join(counts.where(col("documents") <= threshold), "key")
        .groupBy("number")
        .agg(count_if("is_best").alias("n_best"), F.sum("documents").alias("count_sum"))
        .withColumn("n_links", lit(0))
    )
    totals = {name: col("score")[name] + zeroifnull(name) for name in _SCORE_COLUMNS}
    return unwrap_row(scored.join(rare_scores, "number", "left"), **totals)


def _find_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest document count 2^n - 1 that at most ``max_pairs`` pairs exceed."""
    # Collects at most 63 rows, one per bit length.
    histogram = counts.groupBy(length(F.bin("documents"))).count().collect()
    bits = next(
        n
        for n in range(64)
        if sum(count for width, count in histogram if width > n) <= max_pairs
    )
    return 2**bits - 1


@dataclass(frozen=True)
class _TokenSequence:
    """The tokens of one tokenizer (A or B) for a slice of alignments."""

    lengths: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray
    closes: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return _compute_end_offsets(self.lengths, self.ids)

    @property
    def group_offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.flatnonzero(self.closes) + 1])


def _compute_end_offsets(lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths.take(ids))


def _get_id_dtype(lengths: np.ndarray) -> np.dtype:
    if len(lengths) > 1 << _ID_BITS:
        raise ValueError(f"a vocabulary can have {1 << _ID_BITS} tokens at most")
    return np.dtype("<u2" if len(lengths) <= 1 << 16 else "<u4")


def _align(pair: TokenizerPair, lengths: TokenByteLengths, texts: pa.Array) -> pa.Array:
    a, b = pair_encoder(pair).encode(texts)
    is_group_end = mark_group_ends(
        _compute_end_offsets(lengths.a, a.ids),
        _compute_end_offsets(lengths.b, b.ids),
        a.offsets,
        b.offsets,
    )

    def pack(tokens: TokenBatch, values: np.ndarray) -> pa.Array:
        return binary_array(values, tokens.offsets * values.itemsize).cast(pa.binary())

    return struct_array(
        a_ids=pack(a, a.ids.astype(_get_id_dtype(lengths.a))),
        b_ids=pack(b, b.ids.astype(_get_id_dtype(lengths.b))),
        a_closes=pack(a, is_group_end[0].view(np.uint8)),
        b_closes=pack(b, is_group_end[1].view(np.uint8)),
    )


def _unpack_alignments(
    lengths: TokenByteLengths, alignments: pa.StructArray
) -> tuple[_TokenSequence, _TokenSequence]:
    def unpack_side(token_lengths: np.ndarray, side: str) -> _TokenSequence:
        ids, _ = flatten_bytes(alignments.field(f"{side}_ids"))
        is_group_end, offsets = flatten_bytes(alignments.field(f"{side}_closes"))
        return _TokenSequence(
            token_lengths,
            ids.view(_get_id_dtype(token_lengths)).astype(np.int64),
            offsets,
            is_group_end.view(bool),
        )

    return unpack_side(lengths.a, "a"), unpack_side(lengths.b, "b")


def _build_groups(lengths: TokenByteLengths, alignments: pa.StructArray) -> pa.Array:
    a, b = _unpack_alignments(lengths, alignments)
    text_offsets = np.searchsorted(a.group_offsets, a.offsets)
    byte_offsets = np.concatenate([[0], a.ends])[a.group_offsets]
    text_starts = byte_offsets[text_offsets[offsets_to_run_ids(text_offsets)]]
    groups = struct_array(
        a_ids=list_array(a.ids.astype(np.int32), a.group_offsets),
        b_ids=list_array(b.ids.astype(np.int32), b.group_offsets),
        start=byte_offsets[:-1] - text_starts,
        end=byte_offsets[1:] - text_starts,
    )
    return list_array(groups, text_offsets)


def _compute_digests(lengths: TokenByteLengths, alignments: pa.StructArray) -> pa.Array:
    a, b = _unpack_alignments(lengths, alignments)
    vocab_size = max(map(len, lengths))
    a_groups = a.group_offsets
    b_groups = b.group_offsets
    codes = np.empty(len(a.ids) + len(b.ids), np.int64)
    codes[concat_ranges(a_groups[:-1] + b_groups[:-1], np.diff(a_groups))] = (
        a.ids + vocab_size * a.closes
    )
    codes[concat_ranges(a_groups[1:] + b_groups[:-1], np.diff(b_groups))] = (
        b.ids + 2 * vocab_size * b.closes
    )
    serialised, token_offsets = flatten_bytes(_build_id_strings(vocab_size).take(codes))
    text_offsets = token_offsets[a.offsets + b.offsets]
    digests = [
        hashlib.sha256(serialised[start : end - 1]).hexdigest() if start < end else ""
        for start, end in zip(text_offsets[:-1], text_offsets[1:], strict=True)
    ]
    n_groups = np.diff(np.searchsorted(a_groups, a.offsets))
    return struct_array(n_groups=n_groups, sha256=pa.array(digests, pa.string()))


@lru_cache(maxsize=1)
def _build_id_strings(size: int) -> pa.Array:
    """Format every id with each delimiter: ``,`` within a side, ``|`` after A, ``;`` after B."""
    return pa.array(
        [f"{token_id}{delimiter}" for delimiter in ",|;" for token_id in range(size)],
        pa.large_binary(),
    )


def _encode_links(lengths: TokenByteLengths, alignments: pa.StructArray) -> np.ndarray:
    """Return sorted link keys, with the id pair in the high bits and the text index in the low."""
    a, b = _unpack_alignments(lengths, alignments)
    a_indices, b_indices = find_overlapping_tokens(a.ends, b.ends)
    a_keys = a.ids << _ID_BITS + _TEXT_BITS | offsets_to_run_ids(a.offsets)
    return np.sort(a_keys[a_indices] | (b.ids << _TEXT_BITS)[b_indices])


def _count_pairs(
    lengths: TokenByteLengths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        by_pair = pa.concat_tables(partial_counts).group_by("key", use_threads=False)
        sums = by_pair.aggregate([("documents", "sum")])
        return sums.rename_columns({"documents_sum": "documents"})

    def to_output_batches(counts: pa.Table) -> list[pa.RecordBatch]:
        a_ids, b_ids = np.divmod(counts["key"].to_numpy(), 1 << _ID_BITS)
        id_columns = {"a_id": a_ids.astype(np.int32), "b_id": b_ids.astype(np.int32)}
        return pa.table(id_columns | {"documents": counts["documents"]}).to_batches()

    buffer: list[pa.Table] = []
    for batch in batches:
        for row_slice in iter_slices(batch["alignment"], 1 << 18):
            links = _encode_links(lengths, batch["alignment"][row_slice])
            keys = links[run_offsets(links)[:-1]] >> _TEXT_BITS
            key_offsets = run_offsets(keys)
            buffer.append(
                pa.table(
                    {"key": keys[key_offsets[:-1]], "documents": np.diff(key_offsets)}
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_PAIRS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_PAIRS // 2:
                    yield from to_output_batches(buffer.pop())
    if buffer:
        yield from to_output_batches(merge_counts(buffer))


def _score(
    lengths: TokenByteLengths, frequent: Broadcast, alignments: pa.StructArray
) -> pa.Array:
    """Return scores for links found in the broadcast table, plus the keys of unmatched links."""
    broadcast_keys, doc_counts, is_best = frequent.value
    a, b = _unpack_alignments(lengths, alignments)
    a_indices, b_indices = find_overlapping_tokens(a.ends, b.ends)
    text_offsets = np.searchsorted(a_indices, a.offsets)
    keys = (a.ids << _ID_BITS)[a_indices] | b.ids[b_indices]
    encoded = pa.array(keys).dictionary_encode()
    distinct_keys = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()

    positions = np.searchsorted(broadcast_keys, distinct_keys)
    found = positions < len(broadcast_keys)
    found[found] = broadcast_keys[positions[found]] == distinct_keys[found]

    def lookup_link_values(values: np.ndarray) -> np.ndarray:
        key_values = np.zeros(len(distinct_keys), values.dtype)
        key_values[found] = values[positions[found]]
        return key_values.take(codes)

    unmatched = np.flatnonzero(~found.take(codes))
    return struct_array(
        n_links=np.diff(text_offsets),
        n_best=run_sums(lookup_link_values(is_best), text_offsets),
        count_sum=run_sums(lookup_link_values(doc_counts), text_offsets),
        unknown=list_array(keys[unmatched], np.searchsorted(unmatched, text_offsets)),
    )
