"""Queries that apply each operator to a full corpus table, reporting large outputs as digests."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    try_sum,
)

from coachyard.llm.alignment import align_tokens, count_links, group_digest, score_links
from coachyard.llm.bpe import round_trip
from coachyard.llm.chat import format_conversations
from coachyard.llm.decontamination import DEFAULT_SEARCH_CONFIG, find_leaks
from coachyard.llm.html_extraction import extract_main_text
from coachyard.llm.language import identify_languages, train_language_model
from coachyard.llm.near_duplicates import cluster_near_duplicates
from coachyard.llm.piece_lattice import Vocabulary
from coachyard.llm.quality import assess_quality, train_corpus_line_model
from coachyard.llm.repeats import mark_repeats
from coachyard.llm.sharding import shuffle_into_shards
from coachyard.llm.tables import read_corpus_table, text_or_empty
from coachyard.llm.token_files import read_token_files, write_token_files
from coachyard.llm.token_pairs import TokenizerPair
from coachyard.llm.tokenizer import TokenizerFile
from coachyard.llm.url_filter import UrlRule, classify_urls, train_url_model
from coachyard.llm.url_labels import build_seed_url_labels
from coachyard.llm.vector_codes import encode_vectors, fit_codebooks, is_finite_vector
from coachyard.operators.joins import lookup
from coachyard.scratch import materialize, materialize_bulk, new_scratch_path

SITE_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def document_shards(
    spark: SparkSession, source: str, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Return each document's shard, slot, size (byte length plus one) and checksum.

    ``law`` names the quantity balanced across shards. ``grown_shard`` is null because adding a
    shard can reassign any row.
    """
    return shuffle_into_shards(_read_texts(spark, source), shards, seed).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def chat_transcripts(spark: SparkSession, source: str) -> DataFrame:
    """Format conversations as training text, dropping any that are earlier snapshots of another."""
    spans = transform(
        "trained_spans", lambda span: concat_ws("-", span["start"], span["end"])
    )
    return format_conversations(
        read_corpus_table(spark, source, "conversations")
    ).select(
        *("conv_id", "part", "n_turns", "n_copies", "text"),
        size("trained_spans").cast("long").alias("n_replies"),
        array_join(spans, ",").alias("trained_spans"),
    )


def stored_token_ids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as token files under ``output`` and summarize the stored tokens."""
    output = output or new_scratch_path(spark, "tokens")
    write_token_files(
        _read_texts(spark, source), output, TokenizerFile.read(tokenizer), end_id
    )
    stored = read_token_files(spark, output)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, source, "pages").select("page_id", "url", "html")
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select(
        "page_id", "url", "text", n_chars, "content_path"
    )


def url_verdicts(
    spark: SparkSession,
    source: str,
    labels: str | None = None,
    rules: Sequence[UrlRule] = SITE_RULES,
) -> DataFrame:
    """Classify each page's URL by the longest matching rule, falling back to the model.

    The model is trained on the Parquet table at ``labels``, with columns ``url`` and ``blocked``.
    It defaults to the small seed dataset in ``url_labels``.
    """
    labelled = spark.read.parquet(labels) if labels else build_seed_url_labels(spark)
    pages = read_corpus_table(spark, source, "pages").select("page_id", "url")
    classified = classify_urls(pages, rules, train_url_model(labelled))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return substring deduplication counts and a digest of the remaining bytes per document.

    A passage is removed if it repeats at least 50 bytes of an earlier document.
    """
    n_removed = expr(
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start)"
    )
    return mark_repeats(_read_texts(spark, source)).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Assess each document's quality with a line model trained on ``labels`` and ``pages``."""
    model = train_corpus_line_model(spark, source)
    assessed = assess_quality(_read_texts(spark, source), model).drop(
        "text", "content_lines"
    )
    return assessed.select(*assessed.drop("content_share").columns, "content_share")


def duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    clusters = cluster_near_duplicates(_read_texts(spark, source))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum distance."""
    benchmark = read_corpus_table(spark, source, "benchmark")
    return find_leaks(_read_texts(spark, source), benchmark).select(
        "doc_id",
        DEFAULT_SEARCH_CONFIG.is_contaminated().alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("item_ids"),
        array_min("leaks.distance").alias("min_distance"),
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and of the token strings they decode to."""
    return round_trip(
        _read_texts(spark, source), TokenizerFile.read(tokenizer), as_tokens=True
    ).select(
        "doc_id",
        expr("length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_alignment(
    spark: SparkSession,
    source: str,
    tokenizer_a: str | None = None,
    tokenizer_b: str | None = None,
) -> DataFrame:
    """Align two tokenizations of each document and summarize groups, links and link frequencies."""
    pair = TokenizerPair.read(tokenizer_a, tokenizer_b)
    aligned = materialize_bulk(
        align_tokens(_read_texts(spark, source), pair).drop("text")
    )
    scored = score_links(aligned, count_links(aligned, pair), pair)
    return scored.withColumn("groups", group_digest(spark, pair)).selectExpr(
        "doc_id",
        "bigint(length(alignment.a_closes)) AS n_a",
        "bigint(length(alignment.b_closes)) AS n_b",
        *("groups.n_groups", "n_links", "n_best", "count_sum"),
        "groups.sha256 AS groups_sha256",
    )


def vector_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return each finite vector's code, quantization error, per-label error and codebook digest."""
    vectors = read_corpus_table(spark, source, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(vectors)
    encoded = materialize_bulk(
        encode_vectors(vectors.where(is_finite_vector()), codebooks).drop("embedding")
    )
    label_errors = materialize(
        encoded.groupBy("label").agg(try_sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    return lookup(encoded, label_errors, "label", nulls_match=True).selectExpr(
        *("vec_id", "lower(hex(code)) AS code", "error", "label_error"),
        f"'{digest}' AS codebooks_sha256",
    )


def document_languages(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_corpus_table(spark, source, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 4 <=> 2 AS held_out"
    )
    model = train_language_model(
        docs.where("NOT held_out"), Vocabulary.read(vocabulary)
    )
    return identify_languages(docs.drop("lang"), model).drop("text")


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus_table(spark, source, "documents").select("doc_id", "text")
