"""Test queries against pure-Python references, and operators on output column name collisions."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from coachyard.llm import queries
from coachyard.llm.decontamination import find_leaks
from coachyard.llm.repeats import mark_repeats
from coachyard.llm.sharding import shuffle_into_shards
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose, table
from tests.support import to_multiset


def base_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    counts = (
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return len(words), *counts, failed


def test_quality_uses_only_base_counts_without_labels(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        (
            100,
            f"{generate_prose(1, 25)}\n<b> 5% \n{generate_prose(2, 200)}\n{generate_prose(1, 25)}",
        ),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = table(spark, [], doc_id="int64", quality="int32")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    expected = [(id_, *base_counts(text)) for id_, text in rows]
    result = queries.document_quality(spark, str(tmp_path)).drop("content_share")
    assert to_multiset(result) == Counter((*row, not row[-1]) for row in expected)


def test_keeps_lowest_id_in_each_duplicate_cluster(spark, tmp_path):
    rows = [
        (5, generate_prose(1, 300)),
        (2, generate_prose(1, 300)),
        (9, f"{generate_prose(1, 300)} More."),
        (7, generate_prose(2, 300)),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.duplicate_classes(spark, str(tmp_path)).select(
        "doc_id", "class_id", "kept"
    )
    assert to_multiset(result) == Counter(
        [(2, 2, True), (5, 2, False), (9, 2, False), (7, 7, True)]
    )


@pytest.mark.parametrize(
    ("operator", "outputs"),
    [
        (lambda docs: shuffle_into_shards(docs, 2), ["shard", "slot"]),
        (mark_repeats, ["removed", "kept_bytes"]),
        (
            lambda docs: find_leaks(docs, docs.withColumnRenamed("doc_id", "item_id")),
            ["leaks"],
        ),
        (
            lambda docs: corpus_pipeline.encode(docs.sparkSession, docs, ""),
            ["packed_ids", "decoded", "n_tokens"],
        ),
    ],
    ids=["shards", "repeats", "leaks", "tokens"],
)
def test_output_column_overwrites_input_column_with_same_name(spark, operator, outputs):
    docs = documents(spark, [(1, generate_prose(1, 30))])
    actual_df = operator(docs.withColumns(dict.fromkeys(outputs, lit("own"))))
    expected_df = operator(docs)
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert to_multiset(actual_df.select(*expected_df.columns)) == to_multiset(
        expected_df
    )
