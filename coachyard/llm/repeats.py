"""Exact substring deduplication across documents, using partitioned suffix arrays.

Documents are shuffled once into blocks of a few megabytes. Blocks then exchange messages with an
equal number of buckets. Suffixes are bucketed by the key of their first window (see ``segments``):

1. Each block announces its keys, sending about four bytes per dozen bytes of text.
2. Each bucket returns the keys announced more than once. Only their segments can contain a repeat.
3. Each block deduplicates and sends the segments with those keys.
4. Each bucket builds their suffix array, scans its interval tree, and returns the maximal repeats.
5. Each block finds the occurrences of those repeats among its own segments.

Even a passage shared by a third of all documents therefore costs its bucket one record per block.
A hot key with many distinct segments, such as a boilerplate phrase, is scattered over all buckets.
Every stage is a pure function of its input, so failed tasks can safely be retried.

Texts are processed as UTF-8 bytes, and null text is treated as empty. Documents are ordered by
``doc_id`` with nulls last, and rows that share an id are not deduplicated against each other.
Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from coachyard.llm.arrays import (
    CodeIndex,
    binary_array,
    batch_runs,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    factorize_rows,
    run_offsets,
    struct_array,
    substrings,
)
from coachyard.llm.parcels import (
    EMPTY_MESSAGES,
    MESSAGE_SCHEMA,
    MessageCodec,
    compute_relay_group_size,
)
from coachyard.llm.repeat_extension import holder, extend_to_maximal_repeats
from coachyard.llm.segments import Segments, build_padded_rows
from coachyard.llm.suffix_array import find_maximal_repeats
from coachyard.llm.tables import doc_sort_key, text_or_empty, unwrap_row, wrap_row
from coachyard.llm.workers import ship_package
from coachyard.scratch import materialize_bulk

_SEGMENTS_PER_ARRAY = 2048
_BYTES_PER_ROW = 64
_MAX_WINDOW_BYTES = 1024


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for the repeated substring search.

    ``min_bytes`` is the minimum repeat length. The other settings do not affect which bytes are
    detected as repeated.

    A task needs about 20 times ``block_bytes`` of memory, or 20 times the document size if that is
    larger, since documents are never split. Larger blocks produce fewer, larger shuffle rows. A key
    announced more than ``crowded_key`` times is a hot key and is scattered across buckets. Above
    ``max_direct_blocks`` blocks, messages are routed through relays (see ``parcels``).
    """

    min_bytes: int = 50
    block_bytes: int = 4 << 20
    crowded_key: int = 8192
    max_direct_blocks: int = 1 << 15


DEFAULT_SEARCH_CONFIG = RepeatSearchConfig()


def find_repeat_groups(
    docs: DataFrame, search: RepeatSearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Find the maximal repeat around each ``min_bytes`` substring shared by multiple documents.

    Returns one row per occurrence: ``group_id``, ``length``, ``first_doc_id`` (the earliest
    document containing it), ``doc_id`` and the byte offset ``start``. A group contains every
    occurrence of such a substring, extended for as long as all occurrences match. A substring
    shared by more documents therefore forms its own group inside a longer one. Repeats made up
    entirely of such substrings are omitted, which avoids one group per pair when there are
    thousands of near-duplicates.
    """
    column_names = ["group_id", "length", "first_doc_id", "doc_id", "start", "holder"]

    def collect_occurrences(block: _DocumentBlock, repeats: pa.Table) -> pa.Table:
        schema = pa.schema(dict.fromkeys(column_names, pa.int64()))
        rows = block.rows["row"].combine_chunks()
        batches = []
        for group_id, first_doc, row, start, length in block.occurrences(repeats):
            doc_id, holder_id = (
                rows.field(name).take(row) for name in ("doc_id", "holder")
            )
            values = [
                group_id,
                length,
                first_doc,
                doc_id,
                start - block.offsets[row],
                holder_id,
            ]
            batches.append(pa.record_batch(values, schema=schema))
        return pa.Table.from_batches(batches, schema)

    output_ddl = ", ".join(f"{name} long" for name in column_names)
    texts = docs.select("doc_id", "text", holder())
    occurrences = materialize_bulk(
        _search(texts, search, collect_occurrences, output_ddl, with_row=False)
    )
    return extend_to_maximal_repeats(occurrences, docs).drop("holder")


def mark_repeats(
    docs: DataFrame, search: RepeatSearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Replace ``text`` with ``removed`` and ``kept_bytes``, returning one row per input row.

    ``removed`` lists the merged byte ranges (``start`` inclusive, ``end`` exclusive) of repeats
    that also occur in an earlier document. ``kept_bytes`` contains the remaining bytes.
    """

    def mark_block(block: _DocumentBlock, repeats: pa.Table) -> pa.Table:
        starts, ends = block.merged(*block.copied(repeats))
        range_offsets = np.searchsorted(starts, block.offsets)
        doc_starts = block.offsets[offsets_to_run_ids(range_offsets)]
        removed = list_array(
            struct_array(start=starts - doc_starts, end=ends - doc_starts),
            range_offsets,
        )
        kept_bytes = block.without(starts, ends)
        return pa.table(
            {"row": block.rows["row"], "removed": removed, "kept": kept_bytes}
        )

    marked = _search(
        docs,
        search,
        mark_block,
        "removed array<struct<start:long,end:long>>, kept binary",
    )
    return unwrap_row(marked, removed=col("removed"), kept_bytes=col("kept")).drop(
        "text"
    )


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Remove the byte ranges reported by :func:`mark_repeats` from ``text``.

    Ranges are expanded to character boundaries so texts stay valid UTF-8. Documents reduced to
    whitespace are dropped, and documents with nothing removed are returned unchanged. If an
    ``n_chars`` column exists, it is updated to the new length of each modified text.
    """

    def deduplicate_block(block: _DocumentBlock, repeats: pa.Table) -> pa.Table:
        starts, ends = block.copied(repeats)
        is_continuation = np.append(block.data & 0xC0 == 0x80, False)
        is_continuation[block.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
        kept_bytes = block.without(*block.merged(starts, ends))
        is_modified = pc.binary_length(kept_bytes).to_numpy() < np.diff(block.offsets)
        return pa.table(
            {"row": block.rows["row"], "cut": is_modified, "kept": kept_bytes}
        )

    text = col("kept").cast("string")
    row = col("row").withField("text", when(isnotnull("row.text"), text))
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("cut"), length).otherwise(col("row.n_chars"))
        )
    deduplicated = _search(docs, search, deduplicate_block, "cut boolean, kept binary")
    return unwrap_row(
        deduplicated.where(~col("cut") | text.rlike(r"\S")).select(row.alias("row"))
    )


def _search(
    docs: DataFrame,
    search: RepeatSearchConfig,
    final_stage: Callable[[_DocumentBlock, pa.Table], pa.Table],
    output_ddl: str,
    with_row: bool = True,
) -> DataFrame:
    """Run the five stages, ending with ``final_stage``. All three block reads share one shuffle."""
    if not 1 <= search.min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {_MAX_WINDOW_BYTES}")
    spark = docs.sparkSession
    ship_package(spark)
    total_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + _BYTES_PER_ROW)).first()[0] or 0
    )
    num_blocks = max(
        -(-total_bytes // search.block_bytes), spark.sparkContext.defaultParallelism
    )
    blocks = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int").alias("block"),
        doc_sort_key().alias("doc"),
        text_or_empty().cast("binary").alias("text"),
        wrap_row().withField("text", when(isnotnull("text"), "")).alias("row"),
    )

    codecs = _StageCodecs(
        compute_relay_group_size(num_blocks, search.max_direct_blocks)
    )

    def load_block(rows: pa.Table) -> _DocumentBlock:
        return _DocumentBlock(rows, search.min_bytes, num_blocks, codecs)

    def cogroup_with_blocks(
        messages: GroupedData,
        stage: Callable[[_DocumentBlock, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        cogrouped = blocks.groupBy("block").cogroup(messages)
        return cogrouped.applyInArrow(
            lambda rows, received: stage(load_block(rows), received), schema
        )

    announced_keys = blocks.groupBy("block").applyInArrow(
        lambda rows: load_block(rows).announce(), MESSAGE_SCHEMA
    )
    shared_keys = codecs.announced.deliver(announced_keys).applyInArrow(
        lambda messages: _find_shared_keys(messages, search.crowded_key, codecs),
        MESSAGE_SCHEMA,
    )
    segments = cogroup_with_blocks(
        codecs.shared.deliver(shared_keys), _DocumentBlock.send_segments, MESSAGE_SCHEMA
    )
    repeats = codecs.segments.deliver(segments).applyInArrow(
        lambda messages: _find_repeats(messages, search.min_bytes, codecs),
        MESSAGE_SCHEMA,
    )
    fields = [blocks.schema["row"]] * with_row + StructType.fromDDL(output_ddl).fields
    return cogroup_with_blocks(
        codecs.repeats.deliver(repeats), final_stage, StructType(fields)
    )


class _StageCodecs:
    """Message codecs for the outputs of the first four stages."""

    def __init__(self, relay_group_size: int):
        segment_fields = {"position": "<i4", "scatter": "?", "first_doc": "<i8"}
        self.announced = MessageCodec(relay_group_size, tag="<i4")
        self.shared = MessageCodec(relay_group_size, tag="<i4", scatter="?")
        self.segments = MessageCodec(
            relay_group_size,
            with_content=True,
            tag="<i4",
            **segment_fields,
            several_docs="?",
        )
        self.repeats = MessageCodec(
            relay_group_size, serial="<i4", start="<i2", length="<i2", **segment_fields
        )


class _DocumentBlock:
    """A block of documents and their segments, sorted to be independent of shuffle order."""

    def __init__(
        self, rows: pa.Table, window: int, num_buckets: int, codecs: _StageCodecs
    ):
        self.rows = rows.sort_by([("doc", "ascending"), ("text", "ascending")])
        self.data, self.offsets = flatten_bytes(self.rows["text"].combine_chunks())
        self._number = rows["block"][0].as_py()
        self._docs = self.rows["doc"].to_numpy()
        self._segments = Segments.of(self.data, self.offsets, window)
        self._buckets = np.uint64(num_buckets)
        self._mail = codecs

    def announce(self) -> pa.Table:
        """Emit each key once per distinct segment, and once more if it repeats within the block."""
        keys = np.sort(self._segments.keys)
        duplicate_keys = np.unique(keys[1:][keys[1:] == keys[:-1]])
        has_duplicate_key = _is_in(self._segments.keys, duplicate_keys)
        candidates = self._segments[has_duplicate_key]
        distinct_idx = np.unique(factorize_rows(candidates.rows()), return_index=True)[
            1
        ]
        announced_keys = [
            self._segments.keys[~has_duplicate_key],
            candidates.keys[distinct_idx],
            duplicate_keys,
        ]
        bucket, tag = self._address(np.concatenate(announced_keys))
        return self._mail.announced.pack(self._number, bucket, tag=tag)

    def send_segments(self, messages: pa.Table) -> pa.Table:
        responses = self._mail.shared.unpack(messages)
        shared_keys = _pack_int64(responses["sender"], responses["tag"])
        local_keys = _pack_int64(*self._address(self._segments.keys))
        segments, scatter = self._select(local_keys, shared_keys, responses["scatter"])
        rows = segments.rows()
        codes = factorize_rows(rows)
        docs = self._docs[self._row_at(segments.starts)]
        first_idx = np.unique(codes, return_index=True)[1]
        distinct_segments = segments[first_idx]
        row_starts = first_idx * rows.shape[1]
        bucket, tag = self._address(distinct_segments.keys)
        return self._mail.segments.pack(
            self._number,
            bucket,
            tag=tag,
            position=distinct_segments.starts,
            scatter=scatter[first_idx],
            first_doc=docs[first_idx],
            several_docs=np.bincount(codes, docs != docs[first_idx][codes]) > 0,
            content=substrings(
                rows.ravel(), row_starts, row_starts + distinct_segments.lengths
            ),
        )

    def occurrences(self, messages: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (group id, group's first document, row, offset in the block, length)."""
        repeats = self._mail.repeats.unpack(messages)
        keys = self._segments.keys
        repeat_keys = keys[
            np.searchsorted(self._segments.starts, repeats["position"], "right") - 1
        ]
        segments, _ = self._select(keys, repeat_keys, repeats["scatter"])
        codes = factorize_rows(segments.rows())
        rows = self._row_at(segments.starts)
        group_ids = _pack_int64(repeats["sender"], repeats["serial"])
        repeat_codes = codes[np.searchsorted(segments.starts, repeats["position"])]
        for repeat_idx, segment_idx in CodeIndex(codes, len(codes)).find(repeat_codes):
            yield (
                group_ids[repeat_idx],
                repeats["first_doc"][repeat_idx],
                rows[segment_idx],
                segments.starts[segment_idx] + repeats["start"][repeat_idx],
                repeats["length"][repeat_idx],
            )

    def copied(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return (starts, ends) of occurrences outside a group's first document, sorted by start."""
        max_lengths = np.zeros(len(self.data), np.int16)
        for _, first_doc, row, start, length in self.occurrences(messages):
            is_duplicate = self._docs[row] > first_doc
            np.maximum.at(max_lengths, start[is_duplicate], length[is_duplicate])
        starts = np.flatnonzero(max_lengths)
        return starts, starts + max_lengths[starts]

    def merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent ranges within each row. ``starts`` must be ascending."""
        ends = np.maximum.accumulate(ends)
        rows = self._row_at(starts)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        return starts[is_boundary[:-1]], ends[is_boundary[1:]]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each text with the given byte ranges removed."""
        remaining = substrings(
            self.data, np.append(0, ends), np.append(starts, len(self.data))
        )
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return binary_array(
            flatten_bytes(remaining)[0], self.offsets - removed_before
        ).cast(pa.binary())

    def _select(
        self, keys: np.ndarray, requested_keys: np.ndarray, scatter: np.ndarray
    ) -> tuple[Segments, np.ndarray]:
        """Select segments by key, scattering hot keys. Also return a mask of scattered segments."""
        mask = _is_in(keys, requested_keys)
        segments = self._segments[mask]
        is_hot_key = _is_in(keys[mask], requested_keys[scatter])
        split_counts = np.where(is_hot_key, segments.counts, 1)
        return segments.scattered(is_hot_key), np.repeat(is_hot_key, split_counts)

    def _address(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's bucket and 32-bit tag. A collision only costs an extra comparison."""
        return ((keys >> 32) % self._buckets).astype(np.int32), keys.astype(np.int32)

    def _row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def _find_shared_keys(
    messages: pa.Table, hot_key_threshold: int, codecs: _StageCodecs
) -> pa.Table:
    announced_keys = codecs.announced.unpack(messages)
    pairs = np.sort(_pack_int64(announced_keys["tag"], announced_keys["sender"]))
    counts = np.diff(run_offsets(pairs >> 32))
    distinct_idx = run_offsets(pairs)[:-1]
    pairs = pairs[distinct_idx]
    counts = np.repeat(counts, counts)[distinct_idx]
    pairs = pairs[counts > 1]
    counts = counts[counts > 1]
    bucket = messages["to"][0].as_py()
    blocks = pairs.astype(np.int32)
    return codecs.shared.pack(
        bucket, blocks, tag=pairs >> 32, scatter=counts > hot_key_threshold
    )


def _find_repeats(messages: pa.Table, min_bytes: int, codecs: _StageCodecs) -> pa.Table:
    """Find repeats in a bucket's distinct segments, batched by key, and reply to their senders."""
    received = codecs.segments.unpack(messages)
    contents = received["content"].dictionary_encode()
    codes = contents.indices.to_numpy()
    data, offsets = flatten_bytes(contents.dictionary)
    lengths = np.diff(offsets)
    rows = build_padded_rows(data, offsets[:-1], lengths, min_bytes)
    records_by_code = CodeIndex(codes, len(lengths))

    tags = np.zeros(len(rows), np.int32)
    first_doc = np.full(len(rows), np.iinfo(np.int64).max)
    tags[codes] = received["tag"]
    np.minimum.at(first_doc, codes, received["first_doc"])
    in_multiple_docs = (
        np.bincount(
            codes, received["several_docs"] | (received["first_doc"] > first_doc[codes])
        )
        > 0
    )

    tag_order = np.argsort(tags)
    tag_offsets = run_offsets(tags[tag_order])
    responses, next_serial = [], 0
    for batch_start, batch_end in batch_runs(tag_offsets, _SEGMENTS_PER_ARRAY):
        batch_idx = tag_order[tag_offsets[batch_start] : tag_offsets[batch_end]]
        repeats = find_maximal_repeats(
            rows[batch_idx], lengths[batch_idx], in_multiple_docs[batch_idx], min_bytes
        )
        segment_idx = batch_idx[repeats.strings]
        group_ids = offsets_to_run_ids(repeats.offsets)
        group_first_doc = np.minimum.reduceat(
            first_doc[segment_idx], repeats.offsets[:-1]
        )
        in_later_doc = in_multiple_docs[segment_idx] | (
            first_doc[segment_idx] > group_first_doc[group_ids]
        )
        cross_doc_idx = np.flatnonzero(
            (np.bincount(group_ids, in_later_doc) * repeats.owns_window)[group_ids]
        )
        for match_idx, record_idx in records_by_code.find(segment_idx[cross_doc_idx]):
            repeat_idx = group_ids[cross_doc_idx[match_idx]]
            start = repeats.starts[cross_doc_idx[match_idx]]
            length = repeats.lengths[repeat_idx]
            responses.append(
                (
                    record_idx,
                    next_serial + repeat_idx,
                    start,
                    length,
                    group_first_doc[repeat_idx],
                )
            )
        next_serial += len(repeats.lengths)
    if not responses:
        return EMPTY_MESSAGES
    record_idx, serials, start, length, group_first_doc = map(
        np.concatenate, zip(*responses, strict=True)
    )
    return codecs.repeats.pack(
        messages["to"][0].as_py(),
        received["sender"][record_idx],
        position=received["position"][record_idx],
        scatter=received["scatter"][record_idx],
        serial=serials,
        start=start,
        length=length,
        first_doc=group_first_doc,
    )


def _pack_int64(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low.astype(np.uint32)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
