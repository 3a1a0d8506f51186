"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output and the corpus directory. All but the
last preserve their input columns. The first stage drops null, empty and very short texts, the
second drops duplicate rows, and all five accept an empty table. A very long text is evaluated in
full by a single task. Extra columns pass through every stage regardless of name, except that the
last stage overwrites any that conflict with its output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coachyard.llm.bpe import round_trip
from coachyard.llm.decontamination import LeakSearchConfig, drop_contaminated
from coachyard.llm.near_duplicates import drop_near_duplicates
from coachyard.llm.quality import filter_by_quality, train_line_model
from coachyard.llm.repeats import remove_repeats
from coachyard.llm.tables import read_corpus_table
from coachyard.llm.tokenizer import TokenizerFile
from coachyard.scratch import materialize_bulk


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    training_tables = [
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    ]
    return filter_by_quality(docs, train_line_model(*training_tables))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of 50 bytes or more that appears in an earlier document."""
    return remove_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, or a fragment left by passage deduplication."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, LeakSearchConfig(excerpt_chars=64))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` and ``n_chars`` with ``packed_ids``, ``decoded`` and ``n_tokens``."""
    encoded_df = round_trip(docs, TokenizerFile.read()).drop("text", "n_chars")
    return encoded_df.withColumn("n_tokens", expr("length(packed_ids) DIV 4"))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_bulk(stage(spark, docs, sf_dir))
    return docs
