"""Quality filtering: keep documents that pass two base rules and are mostly content lines.

A conditional random field (CRF) labels each line as content or boilerplate. Labelling the whole
sequence lets neighbouring lines inform a short line that carries too little signal on its own.
The features are each line's shape and whether it recurs across unrelated texts (``stock_lines``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    lit,
    struct,
    xxhash64,
)

from coachyard.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_sums,
    struct_array,
)
from coachyard.llm.crf import LinearChainCRF
from coachyard.llm.line_labels import label_page_lines
from coachyard.llm.lines import Lines
from coachyard.llm.stock_lines import with_boilerplate_lines
from coachyard.llm.tables import (
    read_corpus_table,
    read_optional_table,
    text_or_empty,
    unwrap_row,
    wrap_row,
)
from coachyard.llm.workers import sliced_udf

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Line shape features, followed by the recurring-boilerplate flag.
_NUM_FEATURES = Lines.of(pa.array(["line"])).features().shape[1] + 1
_LINES_PER_SEQUENCE = 16


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


DEFAULT_RULES = QualityRules()


@dataclass(frozen=True)
class _CascadeModel(LinearChainCRF):
    """A CRF that labels a line as content only if the ``screen`` model agrees."""

    screen: LinearChainCRF

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return super().decode(features, offsets) & self.screen.decode(features, offsets)


def assess_quality(
    docs: DataFrame, model: LinearChainCRF, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add quality metrics, line labels and a document-level ``kept`` flag for each ``text``.

    Words are separated by ASCII whitespace, and lines by newlines.

    - ``n_words``: the word count.
    - ``word_chars``: the number of code points in words.
    - ``n_symbols``: the number of those code points that are in ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in 8-grams that occur at least twice in the text.
    - ``content_lines``: the label of each non-blank line; true means content.
    - ``content_share``: the fraction of ``word_chars`` in content lines; 0 if there are no words.
    - ``base_failed``: too few words, or too many in repeated 8-grams.
    - ``kept``: not ``base_failed``, and ``content_share`` meets the threshold.

    Null text is treated as empty, so it fails. Duplicate rows get identical results, and empty input
    gives empty output. Recurring boilerplate lines are detected across all of ``docs``; that shuffle
    is skipped if the model gives the feature zero weight.
    """
    marked = _mark_boilerplate_lines(docs, model)
    return unwrap_row(marked, **_build_quality_columns(marked, model, rules))


def filter_by_quality(
    docs: DataFrame, model: LinearChainCRF, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the input rows that :func:`assess_quality` flags as ``kept``, unchanged."""
    marked = _mark_boilerplate_lines(docs, model)
    return unwrap_row(
        marked.where(_build_quality_columns(marked, model, rules)["kept"])
    )


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    seed: int = 0,
    lines_per_document: int = 6,
    line_labels: DataFrame | None = None,
) -> LinearChainCRF:
    """Train the line model on documents with a ``quality`` of 1 or 0 in ``labels``.

    Samples up to ``max_documents`` labelled documents by lowest id hash, then up to
    ``lines_per_document`` lines from each, evenly spaced from first to last. Each line inherits its
    document's label. The per-document samples are concatenated in random order into training
    sequences, so that the model sees transitions both within and between labels.

    Document labels separate low-quality text from prose. The optional ``line_labels`` also provide
    supervision for boilerplate within good text and for the recurring-line feature. Its rows have a
    ``text`` and an ``is_content`` array, as from :func:`~coachyard.llm.line_labels.label_page_lines`.
    Up to ``max_documents`` of these texts are sampled, with twice ``lines_per_document`` lines each.
    Texts whose label count differs from their line count are skipped. An article can itself be low
    quality, so its content lines are first relabelled by the shape-only model. That model also gates
    the final predictions, so page labels can never turn a line it rejects into content.

    Null ids and null labels are ignored, and conflicting labels resolve to the minimum. Unless both
    classes are present in the training data, the model labels every line as content.
    """
    sample = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).cast("int").alias("good"))
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        .limit(max_documents)
    )
    spark = docs.sparkSession
    examples_udf = sliced_udf(
        spark,
        partial(_build_weakly_labelled_examples, lines_per_document),
        "array<double>",
    )
    weak_examples, _ = _collect_examples(
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", examples_udf(struct(text_or_empty(), "good")).alias("run"))
        .groupBy("doc_id")
        .agg(F.max("run").alias("run"))
        .select("run", xxhash64(lit(seed), "doc_id").alias("draw"))
    )
    shape_model = _fit_crf(weak_examples)
    if line_labels is None:
        return shape_model
    examples_udf = sliced_udf(
        spark,
        partial(_build_line_labelled_examples, 2 * lines_per_document),
        "array<double>",
    )
    udf_input = struct(text_or_empty(), "stock_lines", array_compact("is_content"))
    line_examples, offsets = _collect_examples(
        with_boilerplate_lines(
            line_labels.select("text", col("is_content").cast("array<int>"))
        )
        .select(
            examples_udf(udf_input).alias("run"),
            xxhash64(lit(seed), udf_input).alias("draw"),
        )
        .orderBy("draw")
        .limit(max_documents)
    )
    is_content = line_examples[:, -1] > 0
    content_offsets = lengths_to_offsets(run_sums(is_content, offsets))
    line_examples[is_content, -1] = shape_model.decode(
        line_examples[is_content, :-1], content_offsets
    )
    combined_model = _fit_crf(np.concatenate([weak_examples, line_examples]))
    return _CascadeModel(
        combined_model.weights, combined_model.transitions, shape_model
    )


def train_corpus_line_model(
    spark: SparkSession, source: str, max_documents: int = 2000
) -> LinearChainCRF:
    """Train the line model from a corpus directory's ``labels`` and optional ``pages`` tables.

    ``max_documents`` limits both the labelled documents and the pages used for training.
    """
    docs, labels = (
        read_corpus_table(spark, source, name) for name in ("documents", "labels")
    )
    pages = read_optional_table(spark, source, "pages")
    line_labels = None if pages is None else label_page_lines(pages, max_documents)
    return train_line_model(docs, labels, max_documents, line_labels=line_labels)


def _collect_examples(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect a matrix with one row per line (features, then label) and per-document offsets."""
    values, offsets = flatten_lists(
        examples.toArrow().sort_by("draw")["run"].combine_chunks()
    )
    return values.reshape(-1, _NUM_FEATURES + 1).copy(), offsets // (_NUM_FEATURES + 1)


def _fit_crf(examples: np.ndarray) -> LinearChainCRF:
    labels = examples[:, -1].astype(int)
    if len(np.unique(labels)) < 2:
        return LinearChainCRF(np.zeros(_NUM_FEATURES), np.zeros((2, 2)))
    n_sequences = -(-len(labels) // _LINES_PER_SEQUENCE)
    sequence_indices = np.resize(
        np.arange(len(labels)), (n_sequences, _LINES_PER_SEQUENCE)
    )
    return LinearChainCRF.fit(examples[sequence_indices, :-1], labels[sequence_indices])


def _build_weakly_labelled_examples(most: int, rows: pa.StructArray) -> pa.Array:
    lines = Lines.of(rows.field(0))
    labels = rows.field(1).to_numpy()[offsets_to_run_ids(lines.offsets)]
    return _sample_lines(
        most, lines, np.c_[lines.features(), np.zeros(len(labels)), labels]
    )


def _build_line_labelled_examples(most: int, rows: pa.StructArray) -> pa.Array:
    lines = Lines.of(rows.field(0))
    input_labels, offsets = flatten_lists(rows.field(2))
    counts_match = np.diff(offsets) == np.diff(lines.offsets)
    labels = np.zeros(len(lines.words))
    labels[counts_match[offsets_to_run_ids(lines.offsets)]] = input_labels[
        counts_match[offsets_to_run_ids(offsets)]
    ]
    return _sample_lines(
        most * counts_match, lines, np.c_[_build_features(lines, rows.field(1)), labels]
    )


def _sample_lines(
    most: int | np.ndarray, lines: Lines, examples: np.ndarray
) -> pa.Array:
    line_counts = np.diff(lines.offsets)
    sample_sizes = np.minimum(line_counts, most)
    text_ids = offsets_to_run_ids(lengths_to_offsets(sample_sizes))
    positions = (
        concat_ranges(0, sample_sizes)
        * (line_counts - 1)[text_ids]
        // np.maximum(sample_sizes - 1, 1)[text_ids]
    )
    line_indices = lines.offsets[text_ids] + positions
    return list_array(
        examples[line_indices].ravel(),
        lengths_to_offsets(sample_sizes * examples.shape[1]),
    )


def _build_features(lines: Lines, boilerplate_lines: pa.Array) -> np.ndarray:
    positions, offsets = flatten_lists(boilerplate_lines)
    is_boilerplate = np.zeros(len(lines.words))
    is_boilerplate[lines.offsets[offsets_to_run_ids(offsets)] + positions] = 1
    return np.c_[lines.features(), is_boilerplate]


def _mark_boilerplate_lines(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    wrapped = docs.select(wrap_row(), "text")
    if model.weights[-1] == 0:
        return wrapped.withColumn("stock_lines", array().cast("array<int>"))
    # Strip the text from the row struct and restore it afterwards to avoid shuffling two copies.
    stripped = wrapped.withColumn("row", col("row").withField("text", lit(0)))
    return with_boilerplate_lines(stripped).withColumn(
        "row", col("row").withField("text", col("text"))
    )


def _build_quality_columns(
    docs: DataFrame, model: LinearChainCRF, rules: QualityRules
) -> dict[str, Column]:
    def compute_metrics(rows: pa.StructArray) -> pa.Array:
        lines = Lines.of(rows.field(0))
        is_content = model.decode(_build_features(lines, rows.field(1)), lines.offsets)
        word_chars = lines.per_text(lines.chars)
        return struct_array(
            n_words=lines.per_text(lines.words),
            word_chars=word_chars,
            n_symbols=lines.per_text(lines.symbols),
            n_dup_lines=lines.per_text(lines.is_duplicate),
            n_repeat_words=lines.per_text(lines.repeat_words),
            content_lines=list_array(is_content, lines.offsets),
            content_share=lines.per_text(lines.chars * is_content)
            / np.maximum(word_chars, 1),
        )

    column_types = dict.fromkeys(_COUNT_COLUMNS, "long") | {
        "content_lines": "array<boolean>",
        "content_share": "double",
    }
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    udf_input = struct(text_or_empty(), "stock_lines")
    metrics = sliced_udf(docs.sparkSession, compute_metrics, schema, 1 << 18)(udf_input)
    base_failed = (metrics["n_words"] < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    return {name: metrics[name] for name in column_types} | {
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics["content_share"] >= rules.min_content_share),
    }
