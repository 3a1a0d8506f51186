import hashlib
import zlib

import numpy as np
from pyspark.sql.functions import col

import corpus_pipeline
from coachyard.llm import queries
from coachyard.llm.tables import read_corpus_table
from coachyard.llm.tokenizer import TokenizerFile
from coachyard.scratch import materialize_bulk
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import records, to_tuples


def test_each_stage_removes_its_injected_defects(spark, sample):
    item = read_corpus_table(spark, sample, "benchmark").first()["text"]
    passage = generate_prose(20, 60)
    # Synthetic documents: the first three are clean, and each of the others has one defect.
    rows = [
        (1, generate_prose(1, 300)),
        (2, f"{generate_prose(2, 200)}\n{passage}"),
        (None, generate_prose(3, 30_000)),
        (4, None),
        (5, generate_prose(5, 200).replace(" ", "$$$ ")),
        (1, generate_prose(1, 300)),
        (7, generate_prose(1, 300) + " Extra."),
        (8, f"{passage}{generate_prose(8, 200)}"),
        (9, f"{generate_prose(9, 100)} {item}"),
    ]
    docs, ids_by_stage = with_conflicting_columns(documents(spark, rows)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize_bulk(stage(spark, docs, sample))
        assert result.dtypes == docs.dtypes
        docs = result
        ids_by_stage.append(
            sorted(id_ or 0 for (id_,) in to_tuples(docs.select("doc_id")))
        )
    assert ids_by_stage == [
        [0, 1, 1, 2, 7, 8, 9],
        [0, 1, 2, 8, 9],
        [0, 1, 2, 8, 9],
        [0, 1, 2, 8],
    ]
    assert dict(to_tuples(docs.select("doc_id", "text"))) == dict(rows[:3]) | {
        8: generate_prose(8, 200)
    }
    encoded_df = corpus_pipeline.encode(spark, docs, sample)
    assert encoded_df.where(col("n_tokens") > 200).count() == 4
    assert_conflicting_columns_preserved(encoded_df)


def test_detects_benchmark_item_after_deduplication_removes_its_prefix(spark, sample):
    items = records(read_corpus_table(spark, sample, "benchmark"))
    item = max((row["text"] for row in items), key=len)
    rows = [
        (1, f"{generate_prose(1, 99)} {item[:55]}"),
        (2, f"{generate_prose(2, 99)} {item}"),
        (3, generate_prose(3, 99)),
    ]
    deduplicated_df = materialize_bulk(
        corpus_pipeline.deduplicate_passages(spark, documents(spark, rows), sample)
    )
    assert not any(
        item in text for (text,) in to_tuples(deduplicated_df.select("text"))
    )
    clean_df = corpus_pipeline.decontaminate(spark, deduplicated_df, sample)
    assert sorted(to_tuples(clean_df.select("doc_id"))) == [(1,), (3,)]


def test_empty_tables_pass_through_the_pipeline(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, sample, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert to_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_checksums_match_reference_text_and_token_ids(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    tokenizer = TokenizerFile.read().load()
    results = [
        records(query(spark, corpus_dir), "doc_id")
        for query in (
            queries.document_shards,
            queries.stored_token_ids,
            queries.token_round_trip,
        )
    ]
    offset = 0
    for doc, shard_row, token_row, round_trip_row in zip(
        records(read_corpus_table(spark, corpus_dir, "documents"), "doc_id"),
        *results,
        strict=True,
    ):
        data = doc["text"].encode()
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        assert (shard_row["size"], shard_row["text_crc32"]) == (
            len(data) + 1,
            zlib.crc32(data),
        )
        assert (token_row["start"], token_row["ids_crc32"]) == (
            offset,
            zlib.crc32(np.array([*ids, 2], "<u4")),
        )
        assert round_trip_row["n_tokens"] == token_row["n_tokens"] - 1 == len(ids)
        assert (
            round_trip_row["ids_sha256"]
            == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        )
        assert (
            round_trip_row["decoded_sha256"]
            == hashlib.sha256(tokenizer.decode(ids, False).encode()).hexdigest()
        )
        offset += len(ids) + 1
