"""Store a corpus as a single Simple-8b encoded stream of token ids, in ascending ``doc_id`` order.

A token folder contains two tables. Parquet is used only as a container format: it lets Spark commit
each task's files atomically on any file system and split them on read.

``chunks``
    One row per chunk of consecutive whole documents: ``part``, ``start`` (token offset within the
    partition), ``doc_ids``, ``lengths``, ``words`` (64-bit little-endian) and ``block_offsets``.
``parts``
    One row per partition, written last: ``part`` and ``part_start``, its global token offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from coachyard.llm import simple8b
from coachyard.llm.arrays import binary_array, list_array, lengths_to_offsets
from coachyard.llm.tables import doc_sort_key, text_or_empty
from coachyard.llm.tokenizer import WINDOW_BYTES, TokenizerFile, library_encoder
from coachyard.llm.workers import iter_slices, ship_package

_CHUNK_SCHEMA = (
    "part int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "block_offsets array<long>, words binary"
)
# By default Parquet checks the row group size every 100 rows, too rarely for rows this large.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 2,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled#words": False,
    "compression": "none",
}


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: TokenizerFile, end_id: int
) -> None:
    """Tokenize each ``text`` in full with the ``tokenizers`` library and write a new token folder.

    ``end_id`` is appended to each document, so null or empty text encodes to just that id. Rows are
    not deduplicated: ties on ``doc_id`` are ordered by text hash, and null ids sort last. Other
    columns are ignored. Empty input produces a folder with no documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            for row_slice in iter_slices(batch["text"], WINDOW_BYTES):
                ids, offsets = library_encoder(broadcast_tokenizer.value).encode(
                    batch["text"][row_slice]
                )
                ids = np.insert(ids, offsets[1:], end_id)
                yield _build_chunk_batch(
                    batch[row_slice], start, ids, np.diff(offsets) + 1
                )
                start += len(ids)

    sort_keys = [doc_sort_key(), xxhash64("text")]
    (
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
        .mapInArrow(encode_chunks, _CHUNK_SCHEMA)
        .write.options(**_LARGE_ROW_PARQUET_OPTIONS)
        .parquet(f"{folder}/chunks")
    )
    part_sizes = (
        _read_chunks(spark, folder).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary, with four little-endian bytes per id, readable with ``numpy.frombuffer``.
    """
    ship_package(spark)
    return (
        _read_chunks_with_global_offsets(spark, folder)
        .select("start", "doc_ids", "lengths", "words")
        .mapInArrow(_unpack, "doc_id long, start long, n_tokens long, ids binary")
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the tokens at offsets ``[start, end)`` as rows of ``start`` and binary ``ids``.

    Predicate pushdown skips partitions outside the range, and block offsets avoid fully decoding
    the first and last chunks. Out-of-bounds offsets and empty ranges produce no rows.
    """
    ship_package(spark)

    def decode_chunk_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_start, low, high, block_offsets, words in zip(
                *batch.columns, strict=True
            ):
                ids = simple8b.decode_range(
                    np.frombuffer(words.as_py(), "<u8"),
                    block_offsets.values.to_numpy(),
                    low.as_py() - chunk_start.as_py(),
                    high.as_py() - chunk_start.as_py(),
                )
                yield pa.record_batch(
                    {"start": [low], "ids": [ids.astype("<u4").tobytes()]}
                )

    part_bounds = [
        F.max(when(col("part_start") <= offset, col("part")))
        for offset in (start, end - 1)
    ]
    first_part, last_part = (
        _read_parts(spark, folder).agg(*map(zeroifnull, part_bounds)).first()
    )
    low = greatest("start", lit(start)).alias("low")
    high = least(col("start") + col("n_tokens"), lit(end)).alias("high")
    return (
        _read_chunks_with_global_offsets(spark, folder)
        .where(col("part").between(first_part, last_part))
        .select("start", low, high, "block_offsets", "words")
        .where("low < high")
        .mapInArrow(decode_chunk_ranges, "start long, ids binary")
    )


def _read_chunks_with_global_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the chunks, converting ``start`` from a partition offset to a global offset."""
    # Safe to broadcast: the parts table has one row per write task, regardless of corpus size.
    joined_df = _read_chunks(spark, folder).join(
        broadcast(_read_parts(spark, folder)), "part"
    )
    return joined_df.withColumn("start", col("part_start") + col("start"))


def _read_parts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("part int, part_start long").parquet(f"{folder}/parts")


def _read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(f"{folder}/chunks")


def _build_chunk_batch(
    docs: pa.RecordBatch, start: int, ids: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    def to_single_row_list(values: np.ndarray | pa.Array) -> pa.Array:
        return list_array(values, np.array([0, len(values)]))

    words, block_offsets = simple8b.encode(ids)
    return pa.record_batch(
        {
            "part": docs["part"][:1],
            "start": [start],
            "n_tokens": [len(ids)],
            "doc_ids": to_single_row_list(docs["doc_id"]),
            "lengths": to_single_row_list(lengths),
            "block_offsets": to_single_row_list(block_offsets),
            "words": [words.astype("<u8").tobytes()],
        }
    )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, words in zip(*batch.columns, strict=True):
            ids = simple8b.decode(np.frombuffer(words.as_py(), "<u8")).astype("<u4")
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if len(ids) != offsets[-1]:
                raise ValueError(
                    f"the chunk at {start} holds {len(ids)} ids, not {offsets[-1]}"
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": offsets[:-1] + start.as_py(),
                    "n_tokens": lengths.values,
                    "ids": binary_array(ids, 4 * offsets).cast(pa.binary()),
                }
            )
