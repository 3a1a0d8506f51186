"""Language identification using unigram models over a fixed subword vocabulary.

Each language is a probability distribution over the vocabulary's pieces. The likelihood of a text
is the sum over all its segmentations (see ``piece_lattice``). The probabilities are fitted by
expectation maximization (EM) on all labelled documents. The vocabulary itself is never trained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, lit, when

from coachyard.llm.arrays import struct_array
from coachyard.llm.piece_lattice import Lattice, Vocabulary, piece_index
from coachyard.llm.tables import text_or_empty, unwrap_row, wrap_row
from coachyard.llm.workers import iter_slices, ship_package, sliced_udf

UNDETERMINED = "und"
# Limits the size of the broadcast model: 100 MB at 50,000 pieces.
MAX_LANGUAGES = 512

# Bytes of text segmented per batch, large enough that most segments are duplicates.
_TEXT_BYTES = 4 << 20
# Batch limits for one forward pass: bytes of distinct segments, and number of languages.
_LATTICE_BYTES = 1 << 16
_LANGUAGES_PER_BATCH = 8
# Expected counts are summed as integer multiples of this unit, making the sum order-independent.
_COUNT_UNIT = 2**-12


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and per-piece log probabilities for each language."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    num_iterations: int = 2,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train a model on the full ``text`` of documents that have a ``lang`` and contain a letter.

    Training starts from a uniform distribution. Each EM iteration scans the documents once and
    shuffles one count per language, piece and task. A ``smoothing`` fraction of each language's
    probability mass is spread uniformly, so a piece unseen in training favours no language. Priors
    are proportional to document counts, including duplicates. Raises ``ValueError`` if there are
    more than ``MAX_LANGUAGES`` labels.
    """
    spark = docs_df.sparkSession
    labelled_df = docs_df.where(isnotnull("lang") & _has_letter()).select(
        col("lang").cast("string"), _prepare_text().alias("text")
    )
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    shape = len(doc_counts), len(vocabulary.pieces())
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    model = LanguageModel(
        vocabulary,
        tuple(doc_counts),
        log_priors,
        np.full(shape, -np.log(shape[1]), "f4"),
    )
    ship_package(spark)
    for _ in range(num_iterations if doc_counts else 0):
        broadcast_model = spark.sparkContext.broadcast(model)
        totals = (
            labelled_df.mapInArrow(
                partial(_compute_expected_counts, broadcast_model),
                "language long, piece long, units long",
            )
            .groupBy("language", "piece")
            .agg(F.sum("units").alias("units"))
            .toArrow()
        )
        broadcast_model.destroy()
        counts = np.zeros(shape)
        counts[totals["language"].to_numpy(), totals["piece"].to_numpy()] = totals[
            "units"
        ].to_numpy()
        probs = counts / counts.sum(axis=1, keepdims=True)
        smoothed = (1 - smoothing) * probs + smoothing / shape[1]
        model = replace(model, log_probabilities=np.log(smoothed).astype("f4"))
    return model


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the full ``text``, and its posterior ``score``.

    Ties resolve to the language that sorts first. Texts that are null or contain no letters get
    ``und`` with score 0, as do all texts if the model has no languages. No rows are dropped or
    shuffled.
    """
    spark = docs_df.sparkSession
    identify = partial(_identify, spark.sparkContext.broadcast(model))
    predict_udf = sliced_udf(
        spark, identify, "struct<lang: string, score: double>", _TEXT_BYTES
    )
    predictions_df = docs_df.select(
        wrap_row(), predict_udf(when(_has_letter(), _prepare_text())).alias("guess")
    )
    return unwrap_row(
        predictions_df, lang_pred=col("guess.lang"), score=col("guess.score")
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _prepare_text() -> Column:
    """Prepend a space to the text so that its first word is tokenized like any other."""
    return concat(lit(" "), text_or_empty())


def _compute_expected_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model: LanguageModel = shared.value
    index = piece_index(model.vocabulary)
    counts_by_language = {}
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        for code, label in enumerate(labels.dictionary.to_pylist()):
            language = model.languages.index(label)
            counts = counts_by_language.setdefault(
                language, np.zeros(len(index.lengths))
            )
            texts = batch["text"].filter(labels.indices.to_numpy() == code)
            for rows in iter_slices(texts, _TEXT_BYTES):
                unique_segments, codes, _ = index.segments(texts[rows])
                weights = np.bincount(codes)
                for chunk in iter_slices(unique_segments, _LATTICE_BYTES):
                    lattice = Lattice(index, unique_segments[chunk])
                    counts += lattice.expected_counts(
                        model.log_probabilities[language], weights[chunk]
                    )
    for language, counts in counts_by_language.items():
        units = np.rint(counts / _COUNT_UNIT).astype(np.int64)
        piece_ids = np.flatnonzero(units)
        yield pa.record_batch(
            {
                "language": np.full(len(piece_ids), language),
                "piece": piece_ids,
                "units": units[piece_ids],
            }
        )


def _identify(shared: Broadcast, texts: pa.Array) -> pa.Array:
    model: LanguageModel = shared.value
    predictions = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
    if model.languages and is_valid.any():
        log_joint = (
            _compute_log_likelihoods(model, texts.drop_null())
            + model.log_priors[:, None]
        )
        predictions[is_valid] = log_joint.argmax(axis=0)
        scores[is_valid] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    return struct_array(
        lang=pa.array([*model.languages, UNDETERMINED]).take(predictions), score=scores
    )


def _compute_log_likelihoods(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return log-likelihoods with shape ``(languages, texts)``. All texts must be non-empty."""
    index = piece_index(model.vocabulary)
    text_scores = []
    unique_segments, codes, offsets = index.segments(texts)
    for start in range(0, len(model.languages), _LANGUAGES_PER_BATCH):
        log_probs = model.log_probabilities[start : start + _LANGUAGES_PER_BATCH]
        chunks = iter_slices(unique_segments, _LATTICE_BYTES)
        segment_scores = np.hstack(
            [
                Lattice(index, unique_segments[c]).log_likelihoods(log_probs)
                for c in chunks
            ]
        )
        text_scores += [
            np.add.reduceat(row.take(codes), offsets[:-1]) for row in segment_scores
        ]
    return np.array(text_scores)
